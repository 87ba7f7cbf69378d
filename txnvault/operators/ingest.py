"""From topic messages to landing rows: parse, validate, hash, stamp.

Each step is a plain DataFrame-to-DataFrame function. They work the same on a
batch DataFrame and on a streaming one, which is what lets a backfill and the
live stream produce equal landing tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnvault.functions.hashing import hash_key, null_safe_hash_key
from txnvault.functions.times import utc_year_month
from txnvault.schemas import EVENT_COLUMNS, EVENT_SCHEMA, HASH_KEYS, LANDING_COLUMNS, PARSED_COLUMNS

REQUIRED_IDS = ["transaction_id", "customer_id", "merchant_id"]
# Amounts at or above this bound are treated as corrupt; it also keeps every
# valid amount inside the exact decimal used for totals.
MAX_AMOUNT = 1e16

# Quoted amounts that count as numbers; strict parsing reads them as null.
NON_FINITE_TEXT = {"NaN": "nan", "Infinity": "inf", "-Infinity": "-inf"}
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

TEXT_FIELDS = [f for f in EVENT_SCHEMA if f.dataType == T.StringType()]
# A field other than the amount that seems to hold a number, an object or an array.
UNQUOTED_VALUE = r'"(?<!"amount")\s*:\s*[-0-9{\[]'
JSON_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][-+.0-9eE]*+)'
MARKED_NUMBER = r'"?(?:\x01|\\u0001)([-+.0-9eE]+)(?:\x02|\\u0002)"?'


def _as_written(text: Column) -> Column:
    """A JSON object with every number made a string, so that its spelling is kept.

    The JSON reader respells numbers (``1.50`` as ``1.5``) but no strings. So each
    number is read as a string between two control characters, which a valid
    message never holds; ``_number_text`` takes them out again.
    """
    # Of a string and of a number, one is empty: strings get an empty mark, which goes.
    marked = F.regexp_replace(text, JSON_STRING_OR_NUMBER, "$1\x01$2\x02")
    for mark, spelled in {"\x01\x02": "", "\x01": r'"\u0001', "\x02": r'\u0002"'}.items():
        marked = F.replace(marked, F.lit(mark), F.lit(spelled))
    return marked


def _number_text(field: Column) -> Column:
    return F.regexp_replace(field, MARKED_NUMBER, "$1")


def _parse(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Parse ``value`` once and expand the event next to the ``keep`` columns and ``_valid``.

    ``_valid`` says whether the value is exactly one JSON object in valid UTF-8;
    if not, all event fields are null. The JSON reader stops after the first
    object, so the text is read as the only element of an array that has a field
    after it: anything behind the object breaks the reading.

    Both the parse and the finished fields sit inside a generator, so the
    optimizer cannot copy them into each later filter or projection: every message
    is parsed exactly once. Only where no amount was read, or where a text field
    holds something else than a string, is the raw text looked at again; such an
    object is framed a second time, as ``written``, with its numbers as text.
    """
    text = F.col("value").cast("string")
    framed_schema = T.StructType([
        T.StructField("only", T.ArrayType(EVENT_SCHEMA)),
        T.StructField("closed", T.IntegerType()),
        T.StructField("written", T.ArrayType(T.StructType(TEXT_FIELDS))),
    ])
    written = F.when(text.rlike(UNQUOTED_VALUE), F.concat(F.lit(',"written":['), _as_written(text), F.lit("]"))).otherwise("")
    framed = F.from_json(F.concat(F.lit('{"only":['), text, F.lit('],"closed":1'), written, F.lit("}")), framed_schema, STRICT_JSON)
    packed = F.struct(framed.alias("_framed"), F.col("value").alias("_raw"), *[F.col(c) for c in keep])
    parsed = messages.select(F.inline(F.array(packed)))
    event = F.get(F.col("_framed")["only"], F.lit(0))
    alone = (F.col("_framed")["closed"] == 1) & (F.size(F.col("_framed")["only"]) == 1) & event.isNotNull()
    valid = F.coalesce(alone & F.is_valid_utf8(F.col("_raw").cast("string")), F.lit(False))
    spelled = F.get_json_object(F.col("_raw").cast("string"), "$.amount")
    non_finite = F.lit(None).cast("double")
    for spelling, number in NON_FINITE_TEXT.items():
        non_finite = F.when(spelled == spelling, F.lit(float(number))).otherwise(non_finite)
    amount = F.when(event["amount"].isNull(), non_finite).otherwise(event["amount"])
    written = F.get(F.col("_framed")["written"], F.lit(0))
    values = {c: event[c] for c in EVENT_COLUMNS} | {"amount": amount}
    for f in TEXT_FIELDS:
        values[f.name] = F.when(written.isNotNull(), _number_text(written[f.name])).otherwise(event[f.name])
    fields = [F.when(valid, value).alias(c) for c, value in values.items()]
    finished = parsed.select(*fields, *keep, valid.alias("_valid"))
    return finished.select(F.inline(F.array(F.struct("*"))))


def parse_events(messages: DataFrame) -> DataFrame:
    """Decode each message value as a UTF-8 JSON payment event.

    One row per message. A null, empty, broken or non-object value gives 15
    null fields; a field of the wrong JSON type nulls only itself. Text is
    kept exactly as sent. The key, partition, offset and broker time are
    dropped; the load stamp is kept.
    """
    return _parse(messages, ["load_date"]).select(*PARSED_COLUMNS)


def valid_event() -> Column:
    """Ingest validity: the three ids present and 0 < amount < 1e16 (NaN fails)."""
    amount = F.col("amount")
    ids = [F.col(c).isNotNull() for c in REQUIRED_IDS]
    cond = ids[0]
    for c in ids[1:]:
        cond = cond & c
    return (
        cond
        & amount.isNotNull()
        & ~F.isnan(amount)
        & (amount > F.lit(0.0))
        & (amount < F.lit(MAX_AMOUNT))
    )


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Keep valid parsed events, unchanged; drop the others silently.

    Only the three ids and the amount decide. Empty ids and unknown merchants
    pass; other fields may be null.
    """
    return parsed.filter(F.coalesce(valid_event(), F.lit(False)))


def rejection_rules() -> list[tuple[str, Column]]:
    """(reason, condition) pairs in the order they are tested.

    Expects the parsed event fields plus ``_valid``: a value is ``unparsable``
    when it is null or not exactly one JSON object.
    """
    amount = F.col("amount")
    return [
        ("unparsable", ~F.col("_valid")),
        *[(f"missing_{c}", F.col(c).isNull()) for c in REQUIRED_IDS],
        ("missing_amount", amount.isNull()),
        ("non_positive_amount", amount <= F.lit(0.0)),
        ("amount_out_of_range", F.isnan(amount) | (amount >= F.lit(MAX_AMOUNT))),
    ]


def rejection_reason() -> Column:
    """First validation rule a parsed message breaks, or null if it is valid."""
    rules = rejection_rules()
    expr = F.when(rules[0][1], F.lit(rules[0][0]))
    for reason, cond in rules[1:]:
        expr = expr.when(cond, F.lit(reason))
    return expr


def rejected_events(messages: DataFrame) -> DataFrame:
    """Messages that validation drops, named by partition, offset and load stamp,
    with the first rule each breaks. Together with ``filter_valid`` they
    account for every message."""
    parsed = _parse(messages, ["partition", "offset", "load_date"])
    return (
        parsed.withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", "load_date", "reason")
    )


def _hash_of(id_column: str) -> Column:
    return null_safe_hash_key(id_column) if id_column == "account_id" else hash_key(id_column)


def add_hash_keys(events: DataFrame, keys: dict[str, str] | None = None) -> DataFrame:
    """Add the MD5 hash key of each business id.

    The account id may be missing; it then hashes as the text UNKNOWN so the
    row still links to an account hub row. The other ids are required by the
    validity filter and are hashed as they are.
    """
    return events.withColumns({key: _hash_of(c) for key, c in (HASH_KEYS if keys is None else keys).items()})


def move(landing: DataFrame, by: Sequence[str], ranges: bool = False) -> DataFrame:
    """Landing rows redistributed by the hash, or by ranges, of the columns ``by``.

    Hash keys, which take much of the room in a shuffle, are left behind and
    made again from their ids.
    """
    has = set(landing.columns)
    derived = {key: c for key, c in HASH_KEYS.items() if {key, c} <= has}
    where = [_hash_of(derived[c]) if c in derived else F.col(c) for c in by]
    rows = landing.drop(*derived)
    moved = rows.repartitionByRange(*where) if ranges else rows.repartition(*where)
    return add_hash_keys(moved, derived).select(*landing.columns)


def load_month(c: str | Column = "load_date") -> Column:
    """Year times 100 plus month of the load stamp in UTC, such as 202602."""
    return utc_year_month(c)


def stamp_load(events: DataFrame, load_date: Column | None = None) -> DataFrame:
    """Set the load stamp and its month, and turn a missing flag into false.

    By default the stamp already on the row is kept (the landing side assigns
    it per micro-batch); without one, or with ``load_date`` given, the stamp
    is that value truncated to whole seconds.
    """
    if load_date is None:
        load_date = F.col("load_date") if "load_date" in events.columns else F.current_timestamp()
    stamped = events.withColumn("load_date", F.date_trunc("second", load_date).cast("timestamp"))
    return stamped.withColumns(
        {
            "is_suspicious": F.coalesce(F.col("is_suspicious"), F.lit(False)),
            "load_month": load_month("load_date"),
        }
    )


def landing_rows(messages: DataFrame) -> DataFrame:
    """Parse, validate, hash and stamp topic messages into landing rows.

    One landing row per valid message, repeats included: replays and copies
    land again and are absorbed later by the vault loaders.
    """
    valid = filter_valid(parse_events(messages))
    return stamp_load(add_hash_keys(valid)).select(*LANDING_COLUMNS)
