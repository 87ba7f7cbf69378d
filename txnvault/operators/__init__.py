"""Row-level operators: ingest steps, key collapsing, vault builders, marts and audits."""
