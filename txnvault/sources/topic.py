"""The payment topic: reading messages and publishing events as messages.

A broker topic and a folder of message files have the same columns, so every
transformation downstream runs unchanged on either. The broker connector is
only needed on the classpath when a broker is actually used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnvault.schemas import EVENT_COLUMNS, MESSAGE_COLUMNS, MESSAGE_SCHEMA

MESSAGE_TABLE = "txn_messages"
OUTBOX_TABLE = "txn_outbox"
CATALOG_TABLE = "merchant_catalog"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored topic messages, as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, MESSAGE_TABLE))


def read_message_stream(
    spark: SparkSession,
    directory: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic messages arriving as Parquet files in a folder, as a stream.

    Each new file is read once; the checkpoint of the consuming query records
    which files are done.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def topic_options(
    servers: str,
    topic: str,
    starting: str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Broker source options: subscribe to one topic, start at the newest
    offset when there is no checkpoint, and keep running when retained
    offsets have expired."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a broker topic as a stream of raw messages.

    The broker adds no load stamp, so ``load_date`` is set to the time the
    micro-batch is planned, in whole seconds.
    """
    opts = topic_options(servers, topic, starting, fail_on_data_loss, max_offsets_per_trigger)
    raw = spark.readStream.format("kafka").options(**opts).load()
    return raw.withColumn("load_date", F.date_trunc("second", F.current_timestamp())).select(*MESSAGE_COLUMNS)


def to_messages(events: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Serialise event rows as keyed JSON messages.

    ``key`` is the UTF-8 bytes of the key column (null stays null); ``value``
    is one JSON object with exactly the 15 event fields in declared order,
    nulls written as JSON null. Non-finite amounts are written as the quoted
    strings the parser reads back.
    """
    return events.select(F.col(key).cast("binary").alias("key"), message_value().alias("value"))


def message_value() -> Column:
    """The message value of an event row."""
    return F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), {"ignoreNullFields": "false"}).cast("binary")


def publish_options(servers: str, topic: str, retries: int = 3) -> dict[str, str]:
    """Broker sink options: wait for every in-sync replica, retry failed sends."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": str(retries),
        "kafka.enable.idempotence": "true",
    }


def publish(messages: DataFrame, servers: str, topic: str, retries: int = 3) -> None:
    """Send keyed messages to a broker topic from the executors."""
    messages.write.format("kafka").options(**publish_options(servers, topic, retries)).save()


def publish_to_folder(messages: DataFrame, directory: str, topic: str = "transactions") -> None:
    """Write keyed messages as a new topic in a folder, for runs without a broker.

    Each task fills one topic partition, with offsets from 0.
    """
    partition = F.spark_partition_id()
    numbered = messages.withColumns({
        "topic": F.lit(topic),
        "partition": partition,
        "offset": F.monotonically_increasing_id() - F.shiftleft(partition.cast("long"), 33),
        "timestamp": F.current_timestamp(),
        "timestampType": F.lit(0),
        "load_date": F.date_trunc("second", F.current_timestamp()),
    })
    numbered.select(*MESSAGE_COLUMNS).write.parquet(directory)
