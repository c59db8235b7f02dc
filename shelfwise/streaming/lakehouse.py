"""Named bronze, silver and gold tables that every session finds by their root folder.

``Lakehouse(spark, root)`` gives all tables and views below ``root`` their names
in the session's catalog; no metastore has to remember them.  ``refresh`` loads
what has arrived on the five topics since the last refresh, in whatever session
that ran: each target table has one streaming checkpoint under ``root``.

* Bronze tables are appended to by streaming queries, one row per message, with
  undecodable messages marked and kept.
* Silver master tables are replaced as a whole.  A new version is written beside
  the old one and the name then moves to it, so readers see either of them,
  never a mix.  A later session takes the newest complete version.
* Silver movements and counts keep the first arrival of each key.  The keys are
  in Spark's state store, so a run costs as much as its new messages.
* Gold views are stored as SQL text over the named tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from shelfwise.entities import ALL, CHANGE_TYPES, ITEM_VERSIONS, ITEMS, SNAPSHOTS, STORES, TRANSACTIONS, Entity
from shelfwise.operators.dedup import last_per_key
from shelfwise.plans.gold_views import GOLD_VIEWS
from shelfwise.plans.messages import decode_by_header
from shelfwise.plans.silver import SNAPSHOT_KEY, TRANSACTION_KEY, clean_snapshots, clean_transactions
from shelfwise.session import path_exists, use_utc
from shelfwise.sources.daily import VERSION, complete_versions
from shelfwise.sources.tables import ARRIVAL
from shelfwise.sources.topics import LOG_SCHEMA, file_topic_stream, kafka_topic_stream
from shelfwise.streaming.bronze import CATCH_UP, LOADED, QUARANTINED, bronze_records
from shelfwise.streaming.silver import LOAD_BATCH, start_first_arrivals

Source = Callable[[SparkSession, str], DataFrame]
MASTERS = (STORES, ITEMS, CHANGE_TYPES)
FACTS = {TRANSACTIONS: (clean_transactions, TRANSACTION_KEY), SNAPSHOTS: (clean_snapshots, SNAPSHOT_KEY)}
VIEWS = "views"


def folder_source(folder: str) -> Source:
    """Messages from a folder of Parquet files, to which new files are added."""
    return lambda spark, topic: file_topic_stream(spark, folder, topic)


def kafka_source(options: dict[str, str]) -> Source:
    """Messages from a Kafka cluster; ``options`` has its ``kafka.*`` connection settings."""
    return lambda spark, topic: kafka_topic_stream(spark, topic, options)


def item_records(messages: DataFrame) -> DataFrame:
    """Bronze rows of item messages, each decoded by the record version its header names."""
    decoded = decode_by_header(messages, ITEM_VERSIONS)
    ok = F.col("reason").isNull()
    return decoded.select(
        F.when(ok, F.struct("item_id", "name", "category", "supplier_id", "safety_stock_quantity")).alias("avro_value"),
        "schema_id", "partition", "offset", "timestamp", "reason", F.when(~ok, F.col("key")).alias("raw_key"),
        F.when(~ok, F.col("value")).alias("raw_value"), F.when(ok, LOADED).otherwise(QUARANTINED).alias("load_status"))


def records_of(messages: DataFrame, entity: Entity) -> DataFrame:
    return item_records(messages) if entity is ITEMS else bronze_records(messages, entity)


class Lakehouse:
    """The tables and views below ``root``, under the databases ``<prefix>_bronze``, ``_silver`` and ``_gold``.

    Opening it again, or another root under the same prefix, moves the names to
    the tables as they are now.  Only catalog entries are replaced, never files.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "pos"):
        use_utc(spark)
        self.spark, self.root, self.prefix = spark, root.rstrip("/"), prefix
        for layer in ("bronze", "silver", "gold"):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}_{layer}")
        empty = spark.createDataFrame([], LOG_SCHEMA)
        for entity in ALL:
            record = records_of(empty, entity).schema
            self._name_table(self.name("bronze", entity), self.path("bronze", entity), record)
            self._name_table(self.name("silver", entity), self._current(entity), self._silver_schema(entity, record),
                             partition=LOAD_BATCH if entity in FACTS else None)
        self._open_views()

    def name(self, layer: str, entity: Entity) -> str:
        return f"{self.prefix}_{layer}.{entity.name}"

    def path(self, layer: str, entity: Entity) -> str:
        return f"{self.root}/{layer}/{entity.name}"

    def table(self, layer: str, name: str) -> DataFrame:
        """A table or view by name, for example ``table("gold", "current_inventory")``."""
        return self.spark.table(f"{self.prefix}_{layer}.{name}")

    # ------------------------------------------------------------- catalog

    def _silver_schema(self, entity: Entity, record: StructType) -> StructType:
        """Silver columns, the arrival by which rows were chosen, and for facts the load that added them."""
        out = StructType([StructField(f.name, TimestampType() if f.name == "date_time" else f.dataType)
                          for f in record["avro_value"].dataType])
        out = out.add(ARRIVAL, StructType([record["timestamp"], record["partition"], record["offset"]]))
        return out.add(LOAD_BATCH, IntegerType()) if entity in FACTS else out

    def _name_table(self, name: str, path: str, schema: StructType, partition: str | None = None) -> None:
        spark = self.spark
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} is a table of its own; choose another prefix")
            spark.sql(f"DROP TABLE {name}")  # external: its files stay
        by = f"PARTITIONED BY ({partition})" if partition else ""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {by} LOCATION '{path}'")
        if partition and path_exists(spark, path):
            spark.catalog.recoverPartitions(name)

    def _versions(self, path: str) -> list[int]:
        return complete_versions(self.spark, path)

    def _current(self, entity: Entity) -> str:
        path = self.path("silver", entity)
        if entity in FACTS:
            return path
        return f"{path}/{VERSION}-{(self._versions(path) or [-1])[-1]}"

    # --------------------------------------------------------------- views

    def publish_views(self, views: dict[str, str] = GOLD_VIEWS) -> None:
        """Keep view definitions under the root and give them their names; later ones may read earlier ones.

        ``{silver}`` and ``{gold}`` in a definition stand for the databases.
        """
        path = f"{self.root}/gold/{VIEWS}"
        kept = self._versions(path)
        rows = [(k, name, query) for k, (name, query) in enumerate(views.items())]
        if not kept or self._definitions() != rows:
            (self.spark.createDataFrame(rows, "place int, name string, query string").coalesce(1)
             .write.mode("overwrite").parquet(f"{path}/{VERSION}-{kept[-1] + 1 if kept else 0}"))
        self._open_views()

    def _definitions(self) -> list[tuple[int, str, str]]:
        path = f"{self.root}/gold/{VIEWS}"
        kept = self._versions(path)
        return [] if not kept else sorted(map(tuple, self.spark.read.parquet(f"{path}/{VERSION}-{kept[-1]}").collect()))

    def _open_views(self) -> None:
        names = {"silver": f"{self.prefix}_silver", "gold": f"{self.prefix}_gold"}
        for _, name, query in self._definitions():
            self.spark.sql(f"CREATE OR REPLACE VIEW {names['gold']}.{name} AS {query.format(**names)}")

    # --------------------------------------------------------------- loads

    def refresh(self, source: Source) -> None:
        """Load all messages that no earlier refresh has loaded, up to the gold views."""
        waiting = [self._load_bronze(source, entity) for entity in ALL]
        _await_all(waiting)
        _await_all([self._load_master(entity) for entity in MASTERS] + [self._load_fact(entity) for entity in FACTS])
        for entity in FACTS:
            if path_exists(self.spark, self.path("silver", entity)):
                self.spark.catalog.recoverPartitions(self.name("silver", entity))
            self.spark.catalog.refreshTable(self.name("silver", entity))
        self.publish_views()

    def _checkpoint(self, layer: str, entity: Entity) -> str:
        return f"{self.root}/checkpoints/{layer}_{entity.name}"

    def _load_bronze(self, source: Source, entity: Entity):
        return (records_of(source(self.spark, entity.topic), entity).writeStream.format("parquet").outputMode("append")
                .queryName(f"{self.prefix}_bronze_{entity.name}").trigger(**CATCH_UP)
                .option("checkpointLocation", self._checkpoint("bronze", entity))
                .toTable(self.name("bronze", entity)))

    def _arrivals(self, entity: Entity) -> DataFrame:
        """New decodable rows of a bronze table as a stream, flat, with their arrival."""
        return (self.spark.readStream.table(self.name("bronze", entity)).where(F.col("load_status") == LOADED)
                .select("avro_value.*", F.struct("timestamp", "partition", "offset").alias(ARRIVAL)))

    def _load_fact(self, entity: Entity):
        clean, keys = FACTS[entity]
        return start_first_arrivals(clean(self._arrivals(entity)), self.path("silver", entity),
                                    self._checkpoint("silver", entity), CATCH_UP, keys, entity.columns,
                                    query_name=f"{self.prefix}_silver_{entity.name}")

    def _load_master(self, entity: Entity):
        """Replace a master table by its rows and the new messages, each id with its last message."""
        name, path = self.name("silver", entity), self.path("silver", entity)

        def replace(batch: DataFrame, batch_id: int) -> None:
            version = f"{path}/{VERSION}-{batch_id}"
            if batch_id not in self._versions(path):
                held = batch.sparkSession.read.schema(batch.schema).parquet(self._current(entity)) \
                    if self._versions(path) else batch.limit(0)
                rows = last_per_key(held.unionByName(batch), list(entity.key), F.col(ARRIVAL), batch.columns)
                rows.select(*batch.columns).write.mode("overwrite").parquet(version)
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
            self.spark.catalog.refreshTable(name)

        return (self._arrivals(entity).writeStream.foreachBatch(replace).trigger(**CATCH_UP)
                .option("checkpointLocation", self._checkpoint("silver", entity))
                .queryName(f"{self.prefix}_silver_{entity.name}").start())


def _await_all(queries: list) -> None:
    """Wait for all loads; the first failure is raised once the others have ended."""
    failed = None
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as error:
            failed = failed or error
    if failed:
        raise failed
