"""Stored tables on plain Parquet.

Two kinds of table cover every write the pipeline makes:

* **Versioned tables** (hubs, link, satellites, marts, snapshots). Each
  write goes to a new ``version=N`` folder, and a version is live once Spark
  has committed it (its ``_SUCCESS`` marker), so readers see either the old
  or the new content and a failed write leaves the old version readable. A
  version is either full or a delta of one incremental load, read together
  with the full version before it (``read_keyed``, ``read_sliced``). Old
  versions are kept; nothing is deleted.
* **The landing table** is append-only and partitioned by ``load_month``.
  Each append lands in its own ``load_batch=<name>/attempt=<id>`` folder. A
  batch name with a committed attempt is skipped, which makes stream
  micro-batches idempotent on their batch id, and readers take exactly one
  committed attempt per batch, so files of an attempt that failed, even
  during its commit, are never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnvault.operators.dedup import keep_one
from txnvault.operators.ingest import move
from txnvault.schemas import LANDING_COLUMNS, LANDING_SCHEMA
from txnvault.sources.files import child_dirs, exists, glob, make_dirs

VERSION_PREFIX = "version="
BATCH_COLUMN = "load_batch"
ATTEMPT_COLUMN = "attempt"
COMMIT_MARKER = "_SUCCESS"
LANDING_SORT = ("load_date", "transaction_hash_key")
#: Hash keys are hex text, which this codec stores in half the room.
COMPRESSION = "zstd"


def write_partitioned(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = ("load_month",),
    sort_by: Sequence[str] = LANDING_SORT,
    mode: str = "errorifexists",
    clustered: bool = False,
) -> None:
    """Write ``df`` partitioned by ``partition_by``, each file sorted by ``sort_by``.

    By default rows are sorted inside each task with the partition columns
    leading, so no data moves between tasks. ``clustered`` first
    range-partitions on the same columns, so the files of one partition
    cover consecutive, non-overlapping key ranges and Parquet min/max
    statistics skip whole files; it costs one shuffle, worth it for large
    batch loads.
    """
    keys = [*partition_by, *sort_by]
    ordered = move(df, keys, ranges=True) if clustered else df
    ordered = ordered.sortWithinPartitions(*keys)
    ordered.write.mode(mode).partitionBy(*partition_by).parquet(location, compression=COMPRESSION)


# Versioned tables
#
# A version folder is named ``version=<n>_<kind>_<from>_<to>``: ``kind`` is
# ``full`` (complete content) or ``delta`` (rows of one incremental load);
# ``from`` is the load-time mark at or after which a delta recomputed its
# rows (0 for a full version) and ``to`` the greatest load time the version
# has seen, both in microseconds since the epoch. Plain tables use full
# versions only.


class Version:
    def __init__(self, number: int, kind: str = "full", start: int = 0, end: int = 0):
        self.number, self.kind, self.start, self.end = number, kind, start, end

    @property
    def name(self) -> str:
        return f"{VERSION_PREFIX}{self.number:08d}_{self.kind}_{self.start}_{self.end}"

    @classmethod
    def parse(cls, name: str) -> "Version | None":
        if not name.startswith(VERSION_PREFIX):
            return None
        parts = name[len(VERSION_PREFIX) :].split("_")
        try:
            if len(parts) == 1:
                return cls(int(parts[0]))
            return cls(int(parts[0]), parts[1], int(parts[2]), int(parts[3]))
        except (ValueError, IndexError):
            return None


def committed(spark: SparkSession, location: str) -> list[Version]:
    """Committed versions of a table, oldest first."""
    out = []
    for name in child_dirs(spark, location):
        v = Version.parse(name)
        if v is not None and exists(spark, f"{location}/{name}/{COMMIT_MARKER}"):
            out.append(v)
    return sorted(out, key=lambda v: v.number)


def committed_versions(spark: SparkSession, location: str) -> list[int]:
    """Committed version numbers of a table, oldest first."""
    return [v.number for v in committed(spark, location)]


def _next_version(spark: SparkSession, location: str) -> int:
    numbers = [v.number for v in map(Version.parse, child_dirs(spark, location)) if v is not None]
    return max(numbers, default=0) + 1


def version_path(location: str, version: Version) -> str:
    return f"{location}/{version.name}"


def has_table(spark: SparkSession, location: str) -> bool:
    return bool(committed(spark, location))


def live_versions(spark: SparkSession, location: str) -> list[Version]:
    """The newest full version and every delta committed after it."""
    versions = committed(spark, location)
    fulls = [i for i, v in enumerate(versions) if v.kind == "full"]
    if not fulls:
        raise FileNotFoundError(f"no committed full version of {location}")
    return versions[fulls[-1] :]


def read_current(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed full version of a table."""
    versions = [v for v in committed(spark, location) if v.kind == "full"]
    if not versions:
        raise FileNotFoundError(f"no committed version of {location}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(location, versions[-1]))


def high_water(spark: SparkSession, location: str) -> int | None:
    """Greatest load time the table has seen, from its newest version's name."""
    versions = committed(spark, location)
    return versions[-1].end if versions else None


def write_version(
    df: DataFrame,
    location: str,
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    kind: str = "full",
    start: int = 0,
    end: int = 0,
) -> str:
    """Write ``df`` completely as the next version of the table and return its path.

    The new content becomes visible only when the write commits; until then,
    and if it fails, readers keep seeing the previous version.
    """
    spark = df.sparkSession
    path = version_path(location, Version(_next_version(spark, location), kind, start, end))
    out = df.sortWithinPartitions(*partition_by, *sort_by) if (sort_by or partition_by) else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=COMPRESSION)
    return path


def read_keyed(spark: SparkSession, location: str, keys: Sequence[str]) -> DataFrame:
    """A table of one row per key kept as a full version plus deltas: each
    key's row comes from the newest version that has it."""
    live = live_versions(spark, location)
    base = spark.read.parquet(version_path(location, live[0]))
    if len(live) == 1:
        return base
    parts = [base.withColumn("_version", F.lit(live[0].number))]
    for v in live[1:]:
        parts.append(spark.read.schema(base.schema).parquet(version_path(location, v)).withColumn("_version", F.lit(v.number)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return keep_one(union, keys, ["_version"], "last").drop("_version")


def read_sliced(spark: SparkSession, location: str, column: str = "load_date") -> DataFrame:
    """A table kept as a full version plus deltas that each replace the rows
    at or after their mark: every version contributes its rows below the
    smallest mark of the deltas after it. No shuffle is needed."""
    live = live_versions(spark, location)
    base = spark.read.parquet(version_path(location, live[0]))
    out = None
    for i, v in enumerate(live):
        rows = base if i == 0 else spark.read.schema(base.schema).parquet(version_path(location, v))
        later = [w.start for w in live[i + 1 :]]
        if later:
            rows = rows.filter(F.col(column) < F.timestamp_micros(F.lit(min(later))))
        out = rows if out is None else out.unionByName(rows)
    return out


def deltas_since_full(spark: SparkSession, location: str) -> int:
    return len(live_versions(spark, location)) - 1


def overwrite(df: DataFrame, location: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Replace a table with ``df`` and return the table as now stored."""
    path = write_version(df, location, sort_by)
    return df.sparkSession.read.parquet(path)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows replace target rows with the same key (null equal to null);
    other target rows stay."""
    keys = list(keys)
    batch_keys = batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(batch_keys[f"_k_{k}"])
        cond = c if cond is None else cond & c
    kept = target.join(batch_keys, cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


# The landing table

LANDING_READ_SCHEMA = T.StructType(
    [
        *LANDING_SCHEMA.fields,
        T.StructField(BATCH_COLUMN, T.StringType(), True),
        T.StructField(ATTEMPT_COLUMN, T.StringType(), True),
    ]
)


def ensure_landing(spark: SparkSession, location: str) -> None:
    """Create the landing table's folder if it is missing."""
    if not exists(spark, location):
        make_dirs(spark, location)


def batch_name(batch_id: int | None = None, stream: str = "stream") -> str:
    """Folder name of one append: the stream's own id with its batch id, or a
    unique name for a one-off batch append. Batch ids restart at 0 with a new
    checkpoint, so they name a batch only together with the stream."""
    if batch_id is not None:
        return f"{stream}-{batch_id:012d}"
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"batch-{stamp}-{uuid.uuid4().hex[:8]}"


def batch_committed(spark: SparkSession, location: str, name: str) -> bool:
    """Whether some attempt of the named batch has committed."""
    return bool(glob(spark, f"{location}/{BATCH_COLUMN}={name}/{ATTEMPT_COLUMN}=*/{COMMIT_MARKER}"))


def committed_batches(spark: SparkSession, location: str) -> list[str]:
    """Folder of one committed attempt per batch (the first by name), from a
    single listing of commit markers."""
    chosen: dict[str, str] = {}
    for marker in glob(spark, f"{location}/{BATCH_COLUMN}=*/{ATTEMPT_COLUMN}=*/{COMMIT_MARKER}"):
        attempt_dir = marker.rsplit("/", 1)[0]
        batch_dir = attempt_dir.rsplit("/", 1)[0]
        if batch_dir not in chosen or attempt_dir < chosen[batch_dir]:
            chosen[batch_dir] = attempt_dir
    return sorted(chosen.values())


def append_batch(
    df: DataFrame,
    location: str,
    batch: str | None = None,
    partition_by: Sequence[str] = ("load_month",),
    sort_by: Sequence[str] = LANDING_SORT,
    skip_empty: bool = True,
    clustered: bool = False,
) -> bool:
    """Append ``df`` to an append-only table as one named batch.

    Returns False, writing nothing, when the batch name is already committed
    or the batch is empty. Each try writes to a fresh attempt folder, so a
    failed try leaves nothing that readers pick up. Earlier batches are
    never touched.
    """
    spark = df.sparkSession
    ensure_landing(spark, location)
    name = batch or batch_name()
    if batch_committed(spark, location, name):
        return False
    if skip_empty and df.isEmpty():
        return False
    attempt = f"a{uuid.uuid4().hex}"
    target = f"{location}/{BATCH_COLUMN}={name}/{ATTEMPT_COLUMN}={attempt}"
    write_partitioned(df, target, partition_by, sort_by, clustered=clustered)
    return True


def append_raw(
    df: DataFrame,
    location: str,
    batch: str | None = None,
    skip_empty: bool = True,
    clustered: bool = False,
) -> bool:
    """Append landing rows as one batch, partitioned by load month and sorted
    by load time and transaction hash key (see ``append_batch``)."""
    return append_batch(df.select(*LANDING_COLUMNS), location, batch, skip_empty=skip_empty, clustered=clustered)


def read_appended(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Rows of every committed batch of an append-only table, without the
    batch and attempt columns; None when nothing is committed yet.

    The file list is fixed when this is called, so the DataFrame is a
    snapshot: later appends never show in it.
    """
    paths = committed_batches(spark, location)
    if not paths:
        return None
    reader = spark.read.option("basePath", location)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths).drop(BATCH_COLUMN, ATTEMPT_COLUMN)


def read_landing(spark: SparkSession, location: str) -> DataFrame:
    """All committed landing rows, with the landing columns, as a snapshot of
    the batches committed when it is called."""
    rows = read_appended(spark, location, LANDING_READ_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], LANDING_SCHEMA)
    return rows.select(*LANDING_COLUMNS)
