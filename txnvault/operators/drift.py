"""Which fields producers send, and what parsing loses of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnvault.operators.ingest import _parse
from txnvault.schemas import EVENT_COLUMNS

#: How the type of a variant value begins, and what JSON calls it; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def schema_drift(messages: DataFrame) -> DataFrame:
    """Every top-level field and JSON type in the events, with how often it came and how often its value was lost.

    A value is lost if it isn't null but reaches no column of the parsed event:
    the field is unknown, or the value has a type that its column can't hold.
    Only values that are one JSON object count, each message as often as it came. An object
    that repeats a field name is left out, as it has no single value for it.
    """
    parsed = _parse(messages, ["value", "load_date"]).where("_valid")
    # Names of the fields whose values reached their column.
    reached = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in EVENT_COLUMNS]))
    fields = F.try_parse_json(F.col("value").cast("string")).cast("map<string,variant>")
    found = parsed.select("load_date", reached.alias("reached"), F.explode(fields).alias("field_name", "field"))
    kind = F.schema_of_variant("field")
    json_type = F.lit("number")
    for prefix, name in JSON_TYPES.items():
        json_type = F.when(kind.startswith(prefix), name).otherwise(json_type)
    kept = F.array_contains("reached", F.col("field_name"))
    typed = found.select("load_date", "field_name", F.when(kind.isNull(), "null").otherwise(json_type).alias("json_type"), kept.alias("kept"))
    return typed.groupBy("field_name", "json_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~F.col("kept") & (F.col("json_type") != "null")).alias("lost_count"),
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
    )
