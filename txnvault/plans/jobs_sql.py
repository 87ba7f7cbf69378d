"""Reference SQL for the batch jobs, written for DuckDB over the same tables.

These are independent statements of what each job returns, used by the tests
to check the Spark plans. They read views named ``txn_messages``,
``txn_outbox`` and ``merchant_catalog``. Timestamps come back as UTC wall
time without a zone; "first" and "last" use the landing order (load stamp,
event time text, transaction id, then the other landing columns, ascending,
nulls first, text by bytes).
"""

from __future__ import annotations

from txnvault.schemas import EVENT_COLUMNS, LANDING_COLUMNS, LANDING_ORDER, LANDING_TIE_BREAK

_ORDER_COLS = LANDING_ORDER + LANDING_TIE_BREAK
FIRST_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _ORDER_COLS)
LAST_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in _ORDER_COLS)
LANDING_SELECT = ", ".join(LANDING_COLUMNS)

_TEXT_FIELDS = [
    "transaction_id",
    "customer_id",
    "account_id",
    "merchant_id",
    "currency",
    "status",
    "merchant_name",
    "category",
    "customer_name",
    "customer_email",
    "customer_country",
    "event_timestamp",
    "record_source",
]


def _text(field: str) -> str:
    return f"json_extract_string(_j, '$.{field}') AS {field}"


PARSED_CTE = f"""
msg AS (
  SELECT *, try(decode(value)) AS _txt, timezone('UTC', load_date) AS _load FROM txn_messages
),
obj AS (
  SELECT *, CASE WHEN _txt IS NOT NULL AND json_valid(_txt) AND json_type(_txt) = 'OBJECT' THEN _txt END AS _j
  FROM msg
),
parsed_all AS (
  SELECT
    topic, "partition", "offset", timezone('UTC', "timestamp") AS broker_time, key, value, _j,
    {_text('transaction_id')}, {_text('customer_id')}, {_text('account_id')}, {_text('merchant_id')},
    CASE
      WHEN json_type(_j, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
        THEN CAST(json_extract(_j, '$.amount') AS DOUBLE)
      WHEN json_type(_j, '$.amount') = 'VARCHAR'
           AND json_extract_string(_j, '$.amount') IN ('NaN', 'Infinity', '-Infinity')
        THEN CAST(json_extract_string(_j, '$.amount') AS DOUBLE)
    END AS amount,
    {_text('currency')}, {_text('status')}, {_text('merchant_name')}, {_text('category')},
    CASE WHEN json_type(_j, '$.is_suspicious') = 'BOOLEAN'
      THEN CAST(json_extract(_j, '$.is_suspicious') AS BOOLEAN) END AS is_suspicious,
    {_text('customer_name')}, {_text('customer_email')}, {_text('customer_country')},
    {_text('event_timestamp')}, {_text('record_source')},
    _load AS load_date
  FROM obj
),
parsed AS (
  SELECT transaction_id, customer_id, account_id, merchant_id, amount, currency, status, merchant_name,
         category, is_suspicious, customer_name, customer_email, customer_country, event_timestamp,
         record_source, load_date
  FROM parsed_all
)"""

VALID_CTE = (
    PARSED_CTE
    + """,
valid AS (
  SELECT * FROM parsed
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount < 1e16
)"""
)

LANDING_CTE = (
    VALID_CTE
    + """,
landing AS (
  SELECT
    md5(transaction_id) AS transaction_hash_key,
    md5(customer_id) AS customer_hash_key,
    md5(coalesce(account_id, 'UNKNOWN')) AS account_hash_key,
    md5(merchant_id) AS merchant_hash_key,
    transaction_id, customer_id, account_id, merchant_id, amount, currency, status, merchant_name, category,
    coalesce(is_suspicious, false) AS is_suspicious,
    customer_name, customer_email, customer_country, event_timestamp, load_date, record_source,
    CAST(year(load_date) * 100 + month(load_date) AS INTEGER) AS load_month
  FROM valid
)"""
)

# Amount text inside a digest: shortest round-trip decimal without a trailing ".0".
_AMOUNT_TEXT = "regexp_replace(CAST(amount AS VARCHAR), '\\.0$', '')"
_DETAILS_DIGEST = (
    f"md5(coalesce({_AMOUNT_TEXT}, '') || coalesce(currency, '') || coalesce(status, '') || "
    "coalesce(category, '') || coalesce(CAST(is_suspicious AS VARCHAR), ''))"
)
_CUSTOMER_DIGEST = "md5(coalesce(customer_name, '') || coalesce(customer_email, '') || coalesce(customer_country, ''))"


def _pick(source: str, keys: str, order: str) -> str:
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _rn "
        f"FROM {source}) WHERE _rn = 1"
    )


VAULT_CTE = (
    LANDING_CTE
    + f""",
hashed AS (
  SELECT *, transaction_hash_key AS link_hash_key, {_DETAILS_DIGEST} AS details_hashdiff,
         {_CUSTOMER_DIGEST} AS customer_hashdiff
  FROM landing
),
hub_customer AS (
  SELECT customer_id, customer_hash_key, load_date, record_source
  FROM ({_pick('landing', 'customer_hash_key', LAST_ORDER)})
),
hub_account AS (
  SELECT account_hash_key, account_id, load_date, record_source
  FROM ({_pick('landing', 'account_hash_key', LAST_ORDER)})
),
hub_merchant AS (
  SELECT merchant_id, merchant_hash_key, merchant_name, category, load_date, record_source
  FROM ({_pick('landing', 'merchant_hash_key', LAST_ORDER)})
),
link_transaction AS (
  SELECT link_hash_key, customer_hash_key, merchant_hash_key, account_hash_key, transaction_id, load_date,
         record_source
  FROM ({_pick('hashed', 'link_hash_key', LAST_ORDER)})
),
details_first AS ({_pick('hashed', 'link_hash_key, details_hashdiff', FIRST_ORDER)}),
sat_transaction_details AS (
  SELECT link_hash_key, amount, currency, status, category, is_suspicious, details_hashdiff AS hashdiff,
         load_date, record_source
  FROM ({_pick('details_first', 'link_hash_key, load_date', LAST_ORDER)})
),
customer_first AS ({_pick('hashed', 'customer_hash_key, customer_hashdiff', FIRST_ORDER)}),
sat_customer_info AS (
  SELECT customer_hash_key, customer_name, customer_email, customer_country, customer_hashdiff AS hashdiff,
         load_date, record_source
  FROM ({_pick('customer_first', 'customer_hash_key, load_date', LAST_ORDER)})
),
details_per_load AS ({_pick('hashed', 'link_hash_key, load_date', LAST_ORDER)}),
sat_transaction_details_consecutive AS (
  SELECT link_hash_key, amount, currency, status, category, is_suspicious, hashdiff, load_date, record_source
  FROM (
    SELECT *, details_hashdiff AS hashdiff,
           lag(details_hashdiff) OVER (PARTITION BY link_hash_key ORDER BY load_date) AS _prev
    FROM details_per_load
  ) WHERE _prev IS NULL OR _prev <> hashdiff
),
customer_per_load AS ({_pick('hashed', 'customer_hash_key, load_date', LAST_ORDER)}),
sat_customer_info_consecutive AS (
  SELECT customer_hash_key, customer_name, customer_email, customer_country, hashdiff, load_date, record_source
  FROM (
    SELECT *, customer_hashdiff AS hashdiff,
           lag(customer_hashdiff) OVER (PARTITION BY customer_hash_key ORDER BY load_date) AS _prev
    FROM customer_per_load
  ) WHERE _prev IS NULL OR _prev <> hashdiff
),
linked AS (
  SELECT s.* FROM sat_transaction_details s JOIN link_transaction l USING (link_hash_key)
),
current_details AS ({_pick('sat_transaction_details', 'link_hash_key', 'load_date DESC')}),
linked_current AS (
  SELECT s.* FROM current_details s JOIN link_transaction l USING (link_hash_key)
),
current_customer AS ({_pick('sat_customer_info', 'customer_hash_key', 'load_date DESC')})"""
)

_MONEY = "CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(20, 2))) AS DOUBLE)"


def _spending(source: str, by: str, sort: bool = True) -> str:
    order = f" ORDER BY total_amount DESC, {by}" if sort else ""
    return f"""
SELECT {by}, CAST(count(*) AS BIGINT) AS transaction_count, {_MONEY} AS total_amount,
       {_MONEY} / count(*) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount,
       CAST(count(*) FILTER (WHERE is_suspicious) AS BIGINT) AS suspicious_count
FROM {source} GROUP BY {by}{order}"""


def _top_merchants(source: str) -> str:
    return f"""
SELECT h.merchant_id, h.merchant_name, d.category, CAST(count(*) AS BIGINT) AS transaction_count,
       {_MONEY.replace('amount', 'd.amount')} AS total_amount,
       {_MONEY.replace('amount', 'd.amount')} / count(*) AS avg_amount,
       CAST(count(*) FILTER (WHERE d.status = 'completed') AS BIGINT) AS completed_count,
       CAST(count(*) FILTER (WHERE d.status = 'failed') AS BIGINT) AS failed_count,
       CAST(count(*) FILTER (WHERE d.is_suspicious) AS BIGINT) AS suspicious_count
FROM {source} d
JOIN link_transaction l USING (link_hash_key)
JOIN hub_merchant h ON h.merchant_hash_key = l.merchant_hash_key
GROUP BY h.merchant_id, h.merchant_name, d.category
ORDER BY total_amount DESC, h.merchant_id NULLS FIRST, h.merchant_name NULLS FIRST, d.category NULLS FIRST"""


_REASON = """CASE WHEN amount > 5000 THEN 'large_amount'
     WHEN status = 'failed' AND amount > 100 THEN 'large_failed'
     WHEN is_suspicious THEN 'flagged_by_system'
     ELSE 'unknown' END"""
_ANOMALOUS = "(coalesce(is_suspicious, false) OR amount > 5000 OR (status = 'failed' AND amount > 100))"


def _anomalies(details: str, customers: str) -> str:
    return f"""
SELECT l.transaction_id, l.link_hash_key, h.customer_id, c.customer_name, c.customer_email, c.customer_country,
       d.amount, d.currency, d.status, d.category,
       CASE WHEN d.amount > 5000 THEN 'large_amount'
            WHEN d.status = 'failed' AND d.amount > 100 THEN 'large_failed'
            WHEN d.is_suspicious THEN 'flagged_by_system' ELSE 'unknown' END AS anomaly_reason,
       d.load_date
FROM link_transaction l
JOIN {details} d ON d.link_hash_key = l.link_hash_key
JOIN hub_customer h ON h.customer_hash_key = l.customer_hash_key
JOIN {customers} c ON c.customer_hash_key = l.customer_hash_key
WHERE coalesce(d.is_suspicious, false) OR d.amount > 5000 OR (d.status = 'failed' AND d.amount > 100)
ORDER BY d.amount DESC"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte.strip()}\n{body.strip()}\n"


PARSE_EVENTS_SQL = _with(PARSED_CTE, "SELECT * FROM parsed")
FILTER_VALID_SQL = _with(VALID_CTE, "SELECT * FROM valid")
_REJECTION = """CASE
    WHEN _j IS NULL THEN 'unparsable'
    WHEN transaction_id IS NULL THEN 'missing_transaction_id'
    WHEN customer_id IS NULL THEN 'missing_customer_id'
    WHEN merchant_id IS NULL THEN 'missing_merchant_id'
    WHEN amount IS NULL THEN 'missing_amount'
    WHEN NOT isnan(amount) AND amount <= 0 THEN 'non_positive_amount'
    WHEN isnan(amount) OR amount >= 1e16 THEN 'amount_out_of_range'
  END"""
REJECTED_EVENTS_SQL = _with(
    PARSED_CTE,
    f"""
SELECT "partition", "offset", load_date, reason FROM (
  SELECT *, {_REJECTION} AS reason
  FROM parsed_all p
) WHERE reason IS NOT NULL""",
)
ADD_HASH_KEYS_SQL = _with(
    LANDING_CTE,
    """
SELECT transaction_id, customer_id, account_id, merchant_id, transaction_hash_key, customer_hash_key,
       account_hash_key, merchant_hash_key, load_date FROM landing""",
)
NULL_SAFE_HASH_KEYS_SQL = _with(
    PARSED_CTE,
    """
SELECT transaction_id, customer_id, account_id, merchant_id,
       md5(coalesce(transaction_id, 'UNKNOWN')) AS transaction_hash_key,
       md5(coalesce(customer_id, 'UNKNOWN')) AS customer_hash_key,
       md5(coalesce(account_id, 'UNKNOWN')) AS account_hash_key,
       md5(coalesce(merchant_id, 'UNKNOWN')) AS merchant_hash_key
FROM parsed""",
)
STAMP_LOAD_SQL = _with(LANDING_CTE, "SELECT transaction_id, is_suspicious, load_date, load_month FROM landing")
LANDING_ROWS_SQL = _with(LANDING_CTE, f"SELECT {LANDING_SELECT} FROM landing")
KEEP_FIRST_VERSION_SQL = _with(
    LANDING_CTE, f"SELECT {LANDING_SELECT} FROM ({_pick('landing', 'transaction_hash_key', FIRST_ORDER)})"
)

HUB_CUSTOMER_SQL = _with(VAULT_CTE, "SELECT * FROM hub_customer")
HUB_CUSTOMER_FIRST_SEEN_SQL = _with(
    LANDING_CTE,
    f"SELECT customer_id, customer_hash_key, load_date, record_source FROM ({_pick('landing', 'customer_hash_key', FIRST_ORDER)})",
)
HUB_ACCOUNT_SQL = _with(VAULT_CTE, "SELECT * FROM hub_account")
HUB_MERCHANT_SQL = _with(VAULT_CTE, "SELECT * FROM hub_merchant")
LINK_TRANSACTION_SQL = _with(VAULT_CTE, "SELECT * FROM link_transaction")
LANDING_HASHDIFFS_SQL = _with(
    VAULT_CTE,
    "SELECT transaction_hash_key, customer_hash_key, load_date, details_hashdiff, customer_hashdiff FROM hashed",
)
FIRST_SEEN_VERSIONS_SQL = _with(
    VAULT_CTE,
    """SELECT customer_hash_key, customer_name, customer_email, customer_country, customer_hashdiff AS hashdiff,
       load_date, record_source FROM customer_first""",
)
DISTINCT_ACCOUNT_ROWS_SQL = _with(
    LANDING_CTE, "SELECT DISTINCT account_hash_key, account_id, load_date, record_source FROM landing"
)
SAT_TRANSACTION_DETAILS_SQL = _with(VAULT_CTE, "SELECT * FROM sat_transaction_details")
SAT_TRANSACTION_DETAILS_CONSECUTIVE_SQL = _with(VAULT_CTE, "SELECT * FROM sat_transaction_details_consecutive")
SAT_CUSTOMER_INFO_SQL = _with(VAULT_CTE, "SELECT * FROM sat_customer_info")
SAT_CUSTOMER_INFO_CONSECUTIVE_SQL = _with(VAULT_CTE, "SELECT * FROM sat_customer_info_consecutive")
CUSTOMER_CURRENT_PROFILE_SQL = _with(
    VAULT_CTE,
    f"""
SELECT h.customer_id, s.customer_hash_key, s.customer_name, s.customer_email, s.customer_country, s.load_date
FROM ({_pick('sat_customer_info_consecutive', 'customer_hash_key', 'load_date DESC')}) s
JOIN hub_customer h USING (customer_hash_key)""",
)
TRANSACTION_CURRENT_STATE_SQL = _with(
    LANDING_CTE,
    f"""
SELECT transaction_id, transaction_hash_key, amount, currency, status, category, is_suspicious, load_date
FROM ({_pick('landing', 'transaction_hash_key', LAST_ORDER)})""",
)
STATUS_CORRECTIONS_SQL = _with(
    VAULT_CTE,
    """
SELECT l.transaction_id, p.from_status, p.to_status, p.from_load_date, p.to_load_date
FROM (
  SELECT link_hash_key,
         lag(status) OVER w AS from_status, status AS to_status,
         lag(load_date) OVER w AS from_load_date, load_date AS to_load_date
  FROM sat_transaction_details_consecutive
  WINDOW w AS (PARTITION BY link_hash_key ORDER BY load_date)
) p JOIN link_transaction l USING (link_hash_key)
WHERE p.from_load_date IS NOT NULL AND p.from_status IS DISTINCT FROM p.to_status""",
)

JOIN_LINK_SATELLITE_SQL = _with(
    VAULT_CTE,
    """
SELECT l.link_hash_key, l.transaction_id, l.customer_hash_key, l.merchant_hash_key,
       s.amount, s.currency, s.status, s.category, s.is_suspicious, s.load_date
FROM link_transaction l JOIN sat_transaction_details s USING (link_hash_key)""",
)
JOIN_LINK_HUB_SQL = _with(
    VAULT_CTE,
    """
SELECT l.link_hash_key, l.transaction_id, h.merchant_id, h.merchant_name, h.category
FROM link_transaction l JOIN hub_merchant h USING (merchant_hash_key)""",
)
JOIN_HUB_SATELLITE_SQL = _with(
    VAULT_CTE,
    """
SELECT h.customer_id, h.customer_hash_key, s.customer_name, s.customer_email, s.customer_country, s.load_date
FROM hub_customer h JOIN sat_customer_info s USING (customer_hash_key)""",
)

SPENDING_BY_CATEGORY_SQL = _with(VAULT_CTE, _spending("linked", "category"))
SPENDING_BY_CATEGORY_CURRENT_SQL = _with(VAULT_CTE, _spending("linked_current", "category"))
SPENDING_BY_CATEGORY_CURRENCY_SQL = _with(VAULT_CTE, _spending("linked", "category, currency"))
TOP_MERCHANTS_SQL = _with(VAULT_CTE, _top_merchants("sat_transaction_details"))
TOP_MERCHANTS_CURRENT_SQL = _with(VAULT_CTE, _top_merchants("current_details"))
MERCHANT_RANKING_SQL = _with(
    VAULT_CTE,
    f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, merchant_id NULLS FIRST, merchant_name NULLS FIRST,
                                        category NULLS FIRST) AS INTEGER) AS merchant_rank,
       merchant_id, merchant_name, category, transaction_count, total_amount
FROM ({_top_merchants('sat_transaction_details')}) t
ORDER BY merchant_rank""",
)
AMOUNT_STATS_SQL = _with(
    VAULT_CTE,
    f"""
SELECT currency, CAST(count(*) AS BIGINT) AS transaction_count, {_MONEY} AS total_amount,
       {_MONEY} / count(*) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM linked GROUP BY currency""",
)
STATUS_COUNTS_SQL = _with(
    VAULT_CTE,
    """
SELECT category,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_count,
       CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending_count,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_count,
       CAST(count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'failed')) AS BIGINT)
         AS other_status_count,
       CAST(count(*) FILTER (WHERE is_suspicious) AS BIGINT) AS suspicious_count
FROM linked GROUP BY category""",
)
ANOMALOUS_DETAILS_SQL = _with(
    VAULT_CTE,
    f"SELECT link_hash_key, amount, status, is_suspicious, load_date FROM sat_transaction_details WHERE {_ANOMALOUS}",
)
DETAILS_ANOMALY_REASON_SQL = _with(
    VAULT_CTE, f"SELECT link_hash_key, load_date, {_REASON} AS anomaly_reason FROM sat_transaction_details"
)
ANOMALY_TRANSACTIONS_SQL = _with(VAULT_CTE, _anomalies("sat_transaction_details", "sat_customer_info"))
ANOMALY_TRANSACTIONS_CURRENT_SQL = _with(VAULT_CTE, _anomalies("current_details", "current_customer"))

INGEST_VOLUME_BY_HOUR_SQL = _with(
    PARSED_CTE,
    """
SELECT date_trunc('hour', load_date) AS load_hour,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE _ok) AS BIGINT) AS valid_rows,
       CAST(count(*) FILTER (WHERE NOT _ok) AS BIGINT) AS rejected_rows,
       CAST(count(DISTINCT CASE WHEN _ok THEN transaction_id END) AS BIGINT) AS transactions
FROM (
  SELECT *, coalesce(transaction_id IS NOT NULL AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount < 1e16, false) AS _ok
  FROM parsed
) GROUP BY 1""",
)
REPLAYED_MESSAGES_SQL = _with(
    VALID_CTE,
    """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT load_date) AS BIGINT) AS loads,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM valid
GROUP BY transaction_id, customer_id, account_id, merchant_id, amount, currency, status, merchant_name,
         category, is_suspicious, customer_name, customer_email, customer_country, event_timestamp, record_source
HAVING count(*) > 1""",
)
MERCHANT_ATTRIBUTE_DRIFT_SQL = _with(
    LANDING_CTE,
    """
SELECT e.merchant_id, e.merchant_name, e.category, c.merchant_name AS catalog_name,
       c.category AS catalog_category, e.row_count
FROM (
  SELECT merchant_id, merchant_name, category, CAST(count(*) AS BIGINT) AS row_count
  FROM landing GROUP BY ALL
) e LEFT JOIN merchant_catalog c ON c.merchant_id = e.merchant_id
WHERE c.merchant_id IS NULL
   OR e.merchant_name IS DISTINCT FROM c.merchant_name
   OR e.category IS DISTINCT FROM c.category""",
)
HASHDIFF_COLLISIONS_SQL = _with(
    VAULT_CTE,
    """
SELECT customer_hash_key, customer_hashdiff AS hashdiff,
       CAST(count(DISTINCT to_json([customer_name, customer_email, customer_country])) AS BIGINT) AS versions,
       CAST(count(*) AS BIGINT) AS row_count
FROM hashed GROUP BY 1, 2
HAVING count(DISTINCT to_json([customer_name, customer_email, customer_country])) >= 2""",
)


def _unique(table: str, cols: str) -> str:
    return (
        f"SELECT 'unique' AS check_name, '{table}' AS table_name, '{cols.replace(' ', '')}' AS column_name, "
        f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS BIGINT) AS violations "
        f"FROM {table}"
    )


def _not_null(table: str, cols: str) -> str:
    cond = " OR ".join(f"{c.strip()} IS NULL" for c in cols.split(","))
    return (
        f"SELECT 'not_null', '{table}', '{cols.replace(' ', '')}', "
        f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) FROM {table}"
    )


def _parent(child: str, col: str, parent: str) -> str:
    return (
        f"SELECT 'parent_exists', '{child}', '{col}', CAST(count(*) AS BIGINT) FROM {child} c "
        f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = c.{col})"
    )


_KEYS = [
    ("hub_customer", "customer_hash_key"),
    ("hub_account", "account_hash_key"),
    ("hub_merchant", "merchant_hash_key"),
    ("link_transaction", "link_hash_key"),
    ("sat_transaction_details", "link_hash_key, load_date"),
    ("sat_customer_info", "customer_hash_key, load_date"),
]
_PARENTS = [
    ("link_transaction", "customer_hash_key", "hub_customer"),
    ("link_transaction", "merchant_hash_key", "hub_merchant"),
    ("link_transaction", "account_hash_key", "hub_account"),
    ("sat_transaction_details", "link_hash_key", "link_transaction"),
    ("sat_customer_info", "customer_hash_key", "hub_customer"),
]
POST_LOAD_CHECKS_SQL = _with(
    VAULT_CTE,
    "\nUNION ALL\n".join(
        [q for t, c in _KEYS for q in (_unique(t, c), _not_null(t, c))] + [_parent(*p) for p in _PARENTS]
    ),
)

# Row counts of the tables one full refresh writes, in write order.
REFRESH_TABLES = [
    "raw_transactions",
    "hub_customer",
    "hub_account",
    "hub_merchant",
    "link_transaction",
    "sat_transaction_details",
    "sat_customer_info",
    "spending_by_category",
    "top_merchants",
    "anomaly_transactions",
]
_MART_BODIES = {
    "spending_by_category": _spending("linked", "category", sort=False),
    "top_merchants": _top_merchants("sat_transaction_details"),
    "anomaly_transactions": _anomalies("sat_transaction_details", "sat_customer_info"),
}


def _count(name: str) -> str:
    source = "landing" if name == "raw_transactions" else name
    if name in _MART_BODIES:
        source = f"({_MART_BODIES[name]})"
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {source}"


REFRESH_LAYERS_SQL = _with(VAULT_CTE, "\nUNION ALL\n".join(_count(n) for n in REFRESH_TABLES))
REFRESH_MARTS_SQL = _with(
    VAULT_CTE, "\nUNION ALL\n".join(_count(n) for n in ["spending_by_category", "top_merchants", "anomaly_transactions"])
)
VAULT_TABLE_COUNTS_SQL = _with(
    VAULT_CTE,
    "\nUNION ALL\n".join(
        _count(n)
        for n in [
            "hub_customer",
            "hub_account",
            "hub_merchant",
            "link_transaction",
            "sat_transaction_details",
            "sat_customer_info",
        ]
    ),
)
PARTITIONED_LAYOUT_SQL = _with(
    LANDING_CTE,
    """
SELECT load_month, CAST(count(*) AS BIGINT) AS row_count, min(load_date) AS first_load_date,
       max(load_date) AS last_load_date
FROM landing GROUP BY load_month""",
)
STREAM_SOURCE_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType,
       timezone('UTC', load_date) AS load_date
FROM txn_messages
"""
STREAM_ANOMALY_ALERTS_SQL = _with(
    LANDING_CTE,
    f"""
SELECT transaction_id, customer_id, merchant_id, amount, currency, status, {_REASON} AS anomaly_reason, load_date
FROM landing WHERE {_ANOMALOUS}""",
)

_EVENT_TIME = (
    "try_strptime(replace(regexp_replace(event_timestamp, 'Z$', ''), ' ', 'T'), "
    "['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])"
)
BURST_PAYMENTS_SQL = _with(
    LANDING_CTE
    + f""",
first_rows AS ({_pick('landing', 'transaction_hash_key', FIRST_ORDER)}),
timed AS (
  SELECT customer_hash_key, merchant_hash_key, customer_id, merchant_id, transaction_id, amount,
         {_EVENT_TIME} AS event_time
  FROM first_rows
),
paired AS (
  SELECT *, lag(event_time) OVER w AS prev_time, lag(transaction_id) OVER w AS prev_id
  FROM timed WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY customer_hash_key, merchant_hash_key ORDER BY event_time, transaction_id)
)""",
    """
SELECT customer_id, merchant_id, transaction_id, amount, event_time, prev_id AS previous_transaction_id,
       (epoch_us(event_time) - epoch_us(prev_time)) / 1000000.0 AS seconds_after_previous
FROM paired
WHERE prev_time IS NOT NULL AND epoch_us(event_time) - epoch_us(prev_time) <= 10000000""",
)
OUTBOX_REENQUEUED_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS entries,
       timezone('UTC', min(created_at)) AS first_created_at, timezone('UTC', max(created_at)) AS last_created_at,
       count(DISTINCT to_json(struct_pack(transaction_id, customer_id, account_id, merchant_id, amount, currency,
             status, merchant_name, category, is_suspicious, customer_name, customer_email, customer_country,
             event_timestamp, record_source))) = 1 AS identical
FROM txn_outbox WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""
LATE_ARRIVALS_SQL = _with(
    LANDING_CTE,
    f"""
SELECT date_trunc('hour', load_date) AS load_hour, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE _delay > 60) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE _delay IS NULL) AS BIGINT) AS unreadable_event_time,
       max(_delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(load_date) - epoch_us({_EVENT_TIME})) / 1000000.0 AS _delay FROM landing)
GROUP BY 1""",
)
CUSTOMER_COUNTRY_MOVES_SQL = _with(
    VAULT_CTE,
    """
SELECT h.customer_id, p.from_country, p.to_country, p.from_load_date, p.to_load_date
FROM (
  SELECT customer_hash_key,
         lag(customer_country) OVER w AS from_country, customer_country AS to_country,
         lag(load_date) OVER w AS from_load_date, load_date AS to_load_date
  FROM sat_customer_info_consecutive
  WINDOW w AS (PARTITION BY customer_hash_key ORDER BY load_date)
) p JOIN hub_customer h USING (customer_hash_key)
WHERE p.from_load_date IS NOT NULL AND p.from_country IS DISTINCT FROM p.to_country""",
)

SETTLEMENT_TIMES_SQL = _with(
    VAULT_CTE,
    """SELECT merchant_id, count(seconds) AS settled_count, count(*) - count(seconds) AS open_count,
  CAST(quantile_disc(seconds, 0.5) AS BIGINT) AS median_seconds, CAST(quantile_disc(seconds, 0.95) AS BIGINT) AS p95_seconds
FROM (
  SELECT p.transaction_hash_key, date_diff('second', p.pending, min(l.load_date)) AS seconds
  FROM (SELECT transaction_hash_key, min(load_date) AS pending FROM landing WHERE status = 'pending' GROUP BY 1) p
  LEFT JOIN landing l ON l.transaction_hash_key = p.transaction_hash_key AND l.load_date >= p.pending
    AND l.status IN ('completed', 'failed')
  GROUP BY p.transaction_hash_key, p.pending
) t
JOIN link_transaction k ON k.link_hash_key = t.transaction_hash_key
JOIN hub_merchant m USING (merchant_hash_key)
GROUP BY merchant_id""",
)

_FIRST_ROW = _pick("landing", "transaction_hash_key", FIRST_ORDER)
_LAST_ROW = _pick("landing", "transaction_hash_key", LAST_ORDER)
PAYMENT_FACTS_SQL = _with(
    VAULT_CTE,
    f"""SELECT f.transaction_hash_key, f.transaction_id, f.customer_id, f.account_id, f.merchant_id,
  s.amount, s.currency, s.status, s.category, s.is_suspicious,
  c.customer_name, c.customer_email, c.customer_country, c.load_date AS customer_since, f.load_date AS first_load_date
FROM ({_FIRST_ROW}) f
JOIN ({_LAST_ROW}) s USING (transaction_hash_key)
ASOF JOIN sat_customer_info_consecutive c
  ON f.customer_hash_key = c.customer_hash_key AND f.load_date >= c.load_date""",
)

_TIMED_CTE = (
    LANDING_CTE
    + f""",
first_rows AS ({_pick('landing', 'transaction_hash_key', FIRST_ORDER)}),
timed AS (SELECT * FROM (SELECT *, {_EVENT_TIME} AS event_time FROM first_rows) WHERE event_time IS NOT NULL)"""
)
_CENTS = "CAST(CAST(amount AS VARCHAR) AS DECIMAL(20, 2))"
FRAUD_FEATURES_SQL = _with(
    _TIMED_CTE,
    f"""
SELECT transaction_id, customer_id, event_time,
       CAST(count(*) OVER day_before AS BIGINT) AS payments_before,
       CAST(count(*) FILTER (status = 'failed') OVER day_before AS BIGINT) AS failed_before,
       CAST(count(DISTINCT merchant_id) OVER day_before AS BIGINT) AS merchants_before,
       CAST(coalesce(sum({_CENTS}) OVER day_before, 0) AS DOUBLE) AS amount_before,
       event_time = min(event_time) OVER (PARTITION BY customer_id, merchant_id) AS new_merchant
FROM timed
WINDOW day_before AS (PARTITION BY customer_id ORDER BY event_time
  RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)""",
)
PAYMENT_SESSIONS_SQL = _with(
    _TIMED_CTE
    + """,
starts AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTES, true) AS starts
  FROM timed WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, transaction_id)
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY event_time, transaction_id ROWS UNBOUNDED PRECEDING) AS session
  FROM starts
)""",
    f"""
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(count(*) FILTER (status = 'failed') AS BIGINT) AS failed_count,
       CAST(count(DISTINCT merchant_id) AS BIGINT) AS merchant_count, CAST(sum({_CENTS}) AS DOUBLE) AS total_amount
FROM numbered GROUP BY customer_id, session""",
)
STREAM_MERCHANT_FAILURES_SQL = _with(
    PARSED_CTE
    + """,
messages AS (
  SELECT DISTINCT topic, "partition", "offset", merchant_id, status, time_bucket(INTERVAL 30 MINUTES, broker_time) AS window_start
  FROM parsed_all
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount < 1e16
)""",
    """
SELECT merchant_id, window_start, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(count(*) FILTER (status = 'failed') AS BIGINT) AS failed_count
FROM messages GROUP BY merchant_id, window_start""",
)
OUTBOX_DELIVERY_SQL = """
WITH judged AS (
  SELECT outbox_id, transaction_id,
         CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id' WHEN customer_id IS NULL THEN 'missing_customer_id'
              WHEN merchant_id IS NULL THEN 'missing_merchant_id' WHEN amount IS NULL THEN 'missing_amount'
              WHEN amount <= 0 THEN 'non_positive_amount' WHEN isnan(amount) OR amount >= 1e16 THEN 'amount_out_of_range'
              ELSE 'landed' END AS outcome
  FROM txn_outbox
)
SELECT outbox_id, transaction_id, outcome,
       CAST(CASE WHEN transaction_id IS NULL THEN 0
                 ELSE count(*) FILTER (outcome = 'landed') OVER (PARTITION BY transaction_id) END AS BIGINT) AS landing_rows
FROM judged"""

SETTLEMENT_STREAM_SQL = _with(
    LANDING_CTE,
    """SELECT transaction_id, pending_since, if(settled, 'settled', 'overdue') AS outcome,
  if(settled, settled_at, NULL) AS settled_at, if(settled, final_status, NULL) AS final_status
FROM (
  SELECT p.transaction_id, p.pending_since, min(l.load_date) AS settled_at, arg_min(l.status, (l.load_date, l.status)) AS final_status,
    coalesce(min(l.load_date) <= p.pending_since + INTERVAL 72 HOUR, false) AS settled
  FROM (SELECT transaction_id, min(load_date) AS pending_since FROM landing WHERE status = 'pending' GROUP BY 1) p
  LEFT JOIN landing l ON l.transaction_id = p.transaction_id AND l.load_date >= p.pending_since
    AND l.status IN ('completed', 'failed')
  GROUP BY 1, 2
) t
WHERE settled OR pending_since + INTERVAL 72 HOUR < (SELECT max(load_date) FROM landing)""",
)

PENDING_BY_DAY_SQL = _with(
    VAULT_CTE,
    """SELECT CAST(day AS DATE) AS day, currency, count(*) AS pending_count,
      CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(20, 2))) AS DOUBLE) AS pending_amount
    FROM (
      SELECT d.day, v.*
      FROM (SELECT unnest(generate_series(date_trunc('day', min(load_date)), max(load_date), INTERVAL 1 DAY)) AS day
            FROM sat_transaction_details_consecutive) d
      JOIN sat_transaction_details_consecutive v ON v.load_date < d.day + INTERVAL 1 DAY
      QUALIFY row_number() OVER (PARTITION BY d.day, v.link_hash_key ORDER BY v.load_date DESC) = 1
    )
    WHERE status = 'pending' GROUP BY ALL""",
)
SCHEMA_DRIFT_SQL = _with(
    PARSED_CTE,
    f"""SELECT field_name, json_type, count(*) AS row_count,
      count(*) FILTER (json_type <> 'null' AND NOT coalesce(list_contains(reached, field_name), false)) AS lost_count,
      min(load_date) AS first_load_date, max(load_date) AS last_load_date
    FROM (
      SELECT load_date, field_name, reached,
        CASE json_type(json_extract(_j, '$."' || field_name || '"'))
          WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
          WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
      FROM (
        SELECT _j, timezone('UTC', load_date) AS load_date, unnest(json_keys(_j)) AS field_name,
          [{", ".join(f"CASE WHEN {c} IS NOT NULL THEN '{c}' END" for c in EVENT_COLUMNS)}] AS reached
        FROM parsed_all WHERE _j IS NOT NULL
      )
    )
    GROUP BY ALL""",
)
RECOVER_REJECTED_SQL = _with(
    PARSED_CTE,
    f"""SELECT "partition", "offset", load_date, reason,
      CASE WHEN ok THEN 'recovered' ELSE 'rejected' END AS outcome,
      CASE WHEN ok THEN id END AS transaction_id, CASE WHEN ok THEN paid END AS amount
    FROM (
      SELECT *, coalesce(id IS NOT NULL AND json_extract_string(event, '$.customer_id') IS NOT NULL
        AND json_extract_string(event, '$.merchant_id') IS NOT NULL AND paid > 0 AND paid < 1e16, false) AS ok
      FROM (
        SELECT * EXCLUDE (amount, transaction_id),
          coalesce(json_extract_string(event, '$.transaction_id'), nullif(try(decode(key)), '')) AS id,
          CASE WHEN json_type(event, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              OR regexp_full_match(json_extract_string(event, '$.amount'), '[0-9]+([.][0-9]+)?')
            THEN TRY_CAST(json_extract_string(event, '$.amount') AS DOUBLE) END AS paid
        FROM (
          SELECT *, {_REJECTION} AS reason,
            CASE WHEN _j IS NOT NULL THEN CAST(_j AS JSON)
              WHEN NOT coalesce(json_valid(try(decode(value))), false) THEN NULL
              WHEN json_array_length(try(decode(value))) = 1 AND json_type(try(decode(value)), '$[0]') = 'OBJECT'
                THEN json_extract(try(decode(value)), '$[0]') END AS event
          FROM parsed_all
        ) WHERE reason IS NOT NULL
      )
    )""",
)
