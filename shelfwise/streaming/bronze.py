"""Message log to bronze: decode each message's value into one struct column.

The load is a Structured Streaming query with a Parquet file sink, so each
micro-batch is committed exactly once and the checkpoint (one per target
table) lets a stopped load resume at the first unread message.  Messages
whose body does not hold a complete record are not dropped: they land in the
same table under ``load_status=quarantined`` with their raw bytes and the
reason, so one query reads the log once and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.entities import Entity
from shelfwise.functions import avro
from shelfwise.plans.messages import decode_values
from shelfwise.sources.topics import LOG_SCHEMA

LOADED = "loaded"
QUARANTINED = "quarantined"

# Triggers: micro-batches back to back for the live feed, and catch up then
# stop for loads run on demand.
BACK_TO_BACK = {"processingTime": "0 seconds"}
CATCH_UP = {"availableNow": True}


def bronze_records(messages: DataFrame, entity: Entity) -> DataFrame:
    """Bronze rows of a (batch or streaming) frame of one topic's messages.

    The first five value bytes are skipped unread and the rest is decoded
    with the entity's value schema; ``schema_id`` still records what the
    header named.
    """
    decoded = decode_values(messages, entity)
    ok = F.col("_avro_ok")
    return decoded.select(
        F.when(ok, avro.decoded_struct(entity.fields, "_f_")).alias("avro_value"),
        avro.schema_id(F.col("value")).alias("schema_id"),
        "partition", "offset", "timestamp",
        F.when(~ok, F.lit("bad_body")).alias("reason"),
        F.when(~ok, F.col("key")).alias("raw_key"),
        F.when(~ok, F.col("value")).alias("raw_value"),
        F.when(ok, F.lit(LOADED)).otherwise(F.lit(QUARANTINED)).alias("load_status"),
    )


def start_bronze_load(messages: DataFrame, entity: Entity, table: str, checkpoint: str,
                      trigger: dict, query_name: str | None = None) -> StreamingQuery:
    """Start appending decoded messages of a topic stream to a bronze table."""
    writer = (bronze_records(messages, entity).writeStream
              .format("parquet")
              .partitionBy("load_status")
              .option("path", table)
              .option("checkpointLocation", checkpoint)
              .outputMode("append")
              .trigger(**trigger))
    writer = writer.queryName(query_name or f"bronze_{entity.name}")
    return writer.start()


def read_bronze(spark: SparkSession, table: str) -> DataFrame:
    """Loaded bronze rows: avro_value, schema_id, partition, offset, timestamp."""
    return (spark.read.parquet(table).where(F.col("load_status") == LOADED)
            .select("avro_value", "schema_id", "partition", "offset", "timestamp"))


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Quarantined messages with their raw bytes and reason."""
    return (spark.read.parquet(table).where(F.col("load_status") == QUARANTINED)
            .select("partition", "offset", "timestamp", "reason", "raw_key", "raw_value"))


def bronze_stream(spark: SparkSession, table: str, entity: Entity) -> DataFrame:
    """Loaded rows of a bronze table as a stream, in the order files were committed."""
    schema = bronze_records(spark.createDataFrame([], LOG_SCHEMA), entity).schema
    return (spark.readStream.schema(schema).parquet(table)
            .where(F.col("load_status") == LOADED))
