"""Message-log jobs: publishing files as framed Avro, decoding and checking the log.

The message log has the columns a Kafka source delivers (key, value, topic,
partition, offset, timestamp, timestampType).  Every job here is a plain
DataFrame transformation, so the same code runs over a batch read of the
log, a streaming read, or a Kafka source on a cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.entities import ALL, ITEM_VERSIONS, ITEMS, SNAPSHOTS, TRANSACTIONS, Entity
from shelfwise.functions import avro, parse_event_time
from shelfwise.session import new_run_folder, use_utc
from shelfwise.sources.tables import CHANNELS, read_table, union_channels

LOG_TABLE = "topic_messages"
LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The message log as a batch DataFrame."""
    return read_table(spark, folder, LOG_TABLE).select(*LOG_COLUMNS)


# ---------------------------------------------------------------- publishing

def no_null_field(entity: Entity):
    cond = F.lit(True)
    for c in entity.columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def rejection_reason(entity: Entity):
    """'null_field:<column>' for the first null field, else null."""
    reason = None
    for c in entity.columns:
        branch = F.col(c).isNull()
        label = F.lit(f"null_field:{c}")
        reason = F.when(branch, label) if reason is None else reason.when(branch, label)
    return reason


def encode_messages(rows: DataFrame, entity: Entity, keep: Sequence[str] = ()) -> DataFrame:
    """Key and value bytes for every row without a null field, repeats kept, and the columns in ``keep``."""
    return rows.where(no_null_field(entity)).select(
        avro.encode_record(entity.key_fields, entity.key_schema_id).alias("key"),
        avro.encode_record(entity.fields, entity.value_schema_id).alias("value"), *keep)


def entity_rows(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """The raw rows of an entity, both channels merged for the facts."""
    if entity is TRANSACTIONS:
        return union_channels(read_table(spark, folder, CHANNELS[0]),
                              read_table(spark, folder, CHANNELS[1]))
    return read_table(spark, folder, entity.raw_tables[0]).select(*entity.columns)


def publish_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Publish the six raw files as framed messages, one topic folder per entity.

    Rows with a null field are not published; they are written to
    ``out/_rejected`` with the reason.  Returns the published messages.
    """
    use_utc(spark)
    rejected = []
    for entity in ALL:
        rows = entity_rows(spark, folder, entity).withColumn("_reason", rejection_reason(entity))
        # Written to its topic's folder directly: dealing rows out to folders would sort every task's messages.
        encode_messages(rows.where(F.col("_reason").isNull()), entity).write.parquet(f"{out}/messages/topic={entity.topic}")
        rejected.append(rows.where(F.col("_reason").isNotNull()).select(
            F.lit(entity.topic).alias("topic"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*entity.columns)).alias("row")))
    bad = rejected[0]
    for r in rejected[1:]:
        bad = bad.unionByName(r)
    bad.write.parquet(f"{out}/_rejected")
    return spark.read.parquet(f"{out}/messages").select("topic", "key", "value")


# ------------------------------------------------------------------ decoding

def message_headers(log: DataFrame) -> DataFrame:
    """Magic byte, schema id and body of every message value; nothing validated."""
    v = F.col("value")
    return log.select("topic", "partition", "offset", avro.magic_byte(v).alias("magic"),
                      avro.schema_id(v).alias("schema_id"), avro.body(v).alias("body"))


def decode_values(log: DataFrame, entity: Entity, prefix: str = "_f_") -> DataFrame:
    """Decode each value's body with the entity's value schema, header unread.

    Adds the decoded fields (``prefix``-named), ``_avro_ok`` (a complete record
    was read) and ``_avro_exact`` (and no bytes were left over).
    """
    with_body = log.withColumn("_body", avro.body(F.col("value")))
    decoded = avro.decode_fields(with_body, "_body", entity.fields, prefix)
    return decoded.withColumn(
        "_avro_exact", F.col("_avro_ok") & (F.col("_avro_end") == F.octet_length("_body")))


def bronze_rows(log: DataFrame, entity: Entity) -> DataFrame:
    """Decodable messages in bronze layout: avro_value, schema_id, partition, offset, timestamp."""
    decoded = decode_values(log, entity)
    return decoded.where(F.col("_avro_ok")).select(
        avro.decoded_struct(entity.fields, "_f_").alias("avro_value"),
        avro.schema_id(F.col("value")).alias("schema_id"), "partition", "offset", "timestamp")


def decode_snapshot_messages(log: DataFrame) -> DataFrame:
    """Flat count rows from the snapshots topic, as the bronze load reads them."""
    rows = log.where(F.col("topic") == SNAPSHOTS.topic)
    decoded = decode_values(rows, SNAPSHOTS)
    return decoded.where(F.col("_avro_ok")).select(
        "partition", "offset", *[F.col(f"_f_{c}").alias(c) for c in SNAPSHOTS.columns])


def quarantine_reasons(log: DataFrame,
                       expected: Iterable[Entity] = (TRANSACTIONS, SNAPSHOTS)) -> DataFrame:
    """Every damaged message of the fact topics with the first failing check.

    Checks, in order: 'bad_magic' (first byte not 0), 'unknown_schema' (header
    id is not the topic's value schema), 'bad_body' (the body is not exactly
    one complete record: it ends early or bytes are left over).
    """
    parts = []
    for entity in expected:
        rows = log.where(F.col("topic") == entity.topic)
        decoded = decode_values(rows, entity)
        v = F.col("value")
        reason = (F.when(~F.coalesce(avro.magic_byte(v) == 0, F.lit(False)), F.lit("bad_magic"))
                  .when(~F.coalesce(avro.schema_id(v) == entity.value_schema_id, F.lit(False)),
                        F.lit("unknown_schema"))
                  .when(~F.col("_avro_exact"), F.lit("bad_body")))
        parts.append(decoded.withColumn("reason", reason).where(F.col("reason").isNotNull())
                     .select(*LOG_COLUMNS, "reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decode_by_header(log: DataFrame, schemas: dict[int, Sequence[tuple[str, str]]]) -> DataFrame:
    """Decode each value by the schema its header names; ``schemas`` maps ids to fields.

    Adds ``schema_id``, one column per field of any schema (null where the
    message's own schema lacks it) and ``reason``: null for a message that is
    exactly one record, else ``bad_magic``, ``unknown_schema`` or ``bad_body``.
    The log is scanned once.
    """
    v, named = F.col("value"), F.col("schema_id")
    framed = F.coalesce(avro.magic_byte(v) == 0, F.lit(False))
    out = log.withColumn("schema_id", avro.schema_id(v))
    found: dict[str, list[Column]] = {}
    whole = F.lit(False)
    for number, fields in schemas.items():
        prefix, exact = f"_{number}_", F.col(f"_{number}_exact")
        out = avro.decode_fields(out.withColumn("_body", F.when(framed & (named == number), avro.body(v))),
                                 "_body", fields, prefix)
        complete = F.col("_avro_ok") & (F.col("_avro_end") == F.octet_length("_body"))
        out = out.withColumn(f"{prefix}exact", F.coalesce(complete, F.lit(False))).drop("_avro_ok", "_avro_end", "_body")
        whole = whole | exact
        for name, _ in fields:
            found.setdefault(name, []).append(F.when(exact, F.col(prefix + name)))
    reason = (F.when(~framed, "bad_magic").when(~F.coalesce(named.isin(*schemas), F.lit(False)), "unknown_schema")
              .when(~whole, "bad_body"))
    return out.select(*log.columns, "schema_id", reason.alias("reason"),
                      *[F.coalesce(*values).alias(name) for name, values in found.items()])


def item_master_history(log: DataFrame, out: str) -> DataFrame:
    """Every change of an item's master data, with the time from which and up to which it held.

    Both versions of the item record are decoded, each message by its own.  All
    messages are written under ``out``; damaged ones are kept in the partition
    ``state=quarantined`` with their bytes and the reason.  Publications that
    change nothing give no row.
    """
    decoded = decode_by_header(log.where(F.col("topic") == ITEMS.topic), ITEM_VERSIONS)
    damaged = F.col("reason").isNotNull()
    (decoded.withColumn("value", F.when(damaged, F.col("value")))
     .withColumn("state", F.when(damaged, "quarantined").otherwise("good"))
     .write.partitionBy("state").parquet(out))
    good = log.sparkSession.read.schema(decoded.schema.add("state", "string")).parquet(out).where("state = 'good'")
    published = Window.partitionBy("item_id").orderBy("timestamp", "partition", "offset")
    held = F.struct("name", "category", "supplier_id", "safety_stock_quantity")
    changes = (good.withColumn("held", held).withColumn("before", F.lag("held").over(published))
               .where(~F.col("held").eqNullSafe(F.col("before"))))
    return changes.select("item_id", "held.*", F.col("timestamp").alias("valid_from"),
                          F.lead("timestamp").over(published).alias("valid_to"), "partition", "offset")


# ------------------------------------------------------------- log checks

def duplicate_messages(log: DataFrame) -> DataFrame:
    """Producer retries: identical key and value more than once in a topic partition."""
    return log.groupBy("topic", "partition", "key", "value").agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") >= 2).select("topic", "partition", "first_offset", "copies")


def offset_gap_check(log: DataFrame) -> DataFrame:
    """Lost and repeated offsets per topic partition."""
    agg = log.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"), F.count_distinct("offset").alias("distinct_offsets"))
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("messages") - F.col("distinct_offsets")).alias("repeated"))


def floor_seconds(micros):
    """Whole seconds of a microsecond difference, rounded down (exact integer arithmetic)."""
    whole = micros - F.pmod(micros, F.lit(1_000_000))
    return F.try_divide(whole, F.lit(1_000_000)).cast("bigint")


def feed_lateness(log: DataFrame) -> DataFrame:
    """Messages, late messages (over an hour) and largest broker lag per store and event day."""
    rows = log.where(F.col("topic") == TRANSACTIONS.topic)
    decoded = decode_values(rows, TRANSACTIONS).where(F.col("_avro_ok"))
    timed = decoded.withColumn("event_time", parse_event_time("_f_date_time")) \
        .where(F.col("event_time").isNotNull())
    lag = floor_seconds(F.unix_micros("timestamp") - F.unix_micros("event_time"))
    return timed.withColumn("lag", lag).groupBy(
        F.col("_f_store_id").alias("store_id"), F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag") > 3600, True)).alias("late"),
        F.max("lag").alias("max_lag_seconds"))


# ------------------------------------------------------- entry points by folder

def run_encode_messages(spark, folder):
    return encode_messages(read_table(spark, folder, CHANNELS[0]), TRANSACTIONS)


def run_publish_files(spark, folder):
    return publish_files(spark, folder, new_run_folder(spark, "publish"))


def run_message_headers(spark, folder):
    return message_headers(read_log(spark, folder))


def run_decode_messages(spark, folder):
    return decode_snapshot_messages(read_log(spark, folder))


def run_quarantine_bad_messages(spark, folder):
    out = new_run_folder(spark, "quarantine")
    quarantine_reasons(read_log(spark, folder)).write.parquet(out)
    return spark.read.parquet(out).select("topic", "partition", "offset", "reason")


def run_decode_evolving_schema(spark, folder):
    """Every logged message, decoded by its own schema; damaged ones with the reason and no fields."""
    versions = {entity.value_schema_id: entity.fields for entity in ALL} | ITEM_VERSIONS
    return decode_by_header(read_log(spark, folder), versions).drop("key", "value", "timestamp", "timestampType")


def run_item_master_history(spark, folder):
    use_utc(spark)
    log = read_table(spark, folder, "master_messages").select(*LOG_COLUMNS)
    return item_master_history(log, new_run_folder(spark, "item-history"))


def run_duplicate_messages(spark, folder):
    return duplicate_messages(read_log(spark, folder))


def run_offset_gap_check(spark, folder):
    return offset_gap_check(read_log(spark, folder))


def run_feed_lateness(spark, folder):
    use_utc(spark)
    return feed_lateness(read_log(spark, folder))


def run_union_channels(spark, folder):
    return union_channels(read_table(spark, folder, CHANNELS[0]), read_table(spark, folder, CHANNELS[1]))


# Reference SQL (DuckDB dialect) for the header-level checks.
MESSAGE_HEADERS_SQL = """
SELECT topic, "partition", "offset",
       CAST(('0x' || substr(hex(value), 1, 2)) AS INTEGER) AS magic,
       CASE WHEN octet_length(value) >= 5 THEN
         CAST(CAST(('0x' || substr(hex(value), 3, 8)) AS UBIGINT) AS BIGINT)
         - CASE WHEN CAST(('0x' || substr(hex(value), 3, 8)) AS UBIGINT) >= 2147483648
                THEN 4294967296 ELSE 0 END END AS schema_id,
       unhex(substr(hex(value), 11)) AS body
FROM topic_messages"""

DUPLICATE_MESSAGES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, count(*) AS copies
FROM topic_messages GROUP BY topic, "partition", key, value HAVING count(*) >= 2"""

OFFSET_GAP_CHECK_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated
FROM topic_messages GROUP BY topic, "partition\""""

UNION_CHANNELS_SQL = """
SELECT trans_id, item_id, store_id, date_time, quantity, change_type_id FROM instore_transactions
UNION ALL
SELECT trans_id, item_id, store_id, date_time, quantity, change_type_id FROM online_transactions"""
