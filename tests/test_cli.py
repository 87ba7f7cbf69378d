"""The command line runs backfill, refresh and checks end to end."""

from __future__ import annotations

import subprocess
import sys
import tempfile

import pytest

from txnvault.plans import jobs
from txnvault.plans import refresh as rf


def _run(*args: str) -> str:
    out = subprocess.run(
        [sys.executable, "-m", "txnvault", "--master", "local[2]", *args],
        capture_output=True,
        text=True,
        timeout=600,
        check=True,
    )
    return out.stdout


def test_backfill_refresh_and_checks(sf001):
    work = tempfile.mkdtemp(prefix="txnvault-cli-")
    _run("backfill", "--messages", sf001, "--landing", f"{work}/landing")
    counts = _run("refresh", "--landing", f"{work}/landing", "--warehouse", f"{work}/wh")
    assert "raw_transactions" in counts and "anomaly_transactions" in counts
    checks = _run("checks", "--warehouse", f"{work}/wh")
    rows = [line.split() for line in checks.splitlines() if line.startswith(("unique", "not_null", "parent_exists"))]
    assert len(rows) == 17 and all(row[-1] == "0" for row in rows)


def test_checks_fail_on_a_violation(spark, sf001):
    work = tempfile.mkdtemp(prefix="txnvault-cli-")
    warehouse = rf.load_vault(spark, jobs.landing(spark, sf001), f"{work}/wh")
    # A made-up fault: the merchant hub loses its rows.
    warehouse.write("hub_merchant", warehouse.read("hub_merchant").limit(0))
    with pytest.raises(subprocess.CalledProcessError):
        _run("checks", "--warehouse", f"{work}/wh")
