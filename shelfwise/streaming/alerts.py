"""Low-stock alerts from the live feed, with each store and item's stock in Spark's state store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwise.plans import gold
from shelfwise.plans.silver import Silver
from shelfwise.sources.tables import ARRIVAL

ALERTS = ("store_id int, item_id int, trans_id string, date_time timestamp, quantity int, stock long, "
          "safety_stock_quantity int")


def starting_stock(silver: Silver) -> DataFrame:
    """Known stock, latest count and safety stock of every pair that can raise an alert."""
    stock = gold.current_inventory_corrected(silver).select("store_id", "item_id", F.col("current_inventory").alias("start"))
    counted = gold.baseline_snapshots(silver.snapshots, latest=True).select(
        "store_id", "item_id", F.col("date_time").alias("count_time"))
    return (stock.where("start IS NOT NULL").join(counted, ["store_id", "item_id"])
            .join(silver.items.select("item_id", "safety_stock_quantity"), "item_id")
            .where("safety_stock_quantity IS NOT NULL"))


def follow_stock(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts of one store and item for the movements of one micro-batch, in their order of arrival."""
    rows = pd.concat(parts).sort_values(["sent", "partition", "offset"])
    before = state.get[0] if state.exists else int(rows["start"].iloc[0])
    rows["stock"] = before + rows["quantity"].astype("int64").cumsum()
    state.update((int(rows["stock"].iloc[-1]),))
    safety = rows["safety_stock_quantity"]
    fell = (rows["stock"] < safety) & (rows["stock"] - rows["quantity"] >= safety)
    yield rows.loc[fell, ["store_id", "item_id", "trans_id", "date_time", "quantity", "stock", "safety_stock_quantity"]]


def low_stock_alerts(feed: DataFrame, silver: Silver, stock: DataFrame | None = None) -> DataFrame:
    """Movements on the feed that take a pair's stock from its safety stock or above to below it.

    ``feed`` is a stream of silver movements with ``_arrival`` (broker time,
    partition, offset).  A pair starts with its stock from the files; movements
    before its latest count, web-shop pickups and rows without a time or quantity
    change nothing.  A pair that is below alerts again only after it has recovered.
    ``stock`` may hold the rows of ``starting_stock``, worked out beforehand.
    """
    stock = starting_stock(silver) if stock is None else stock
    moves = (feed.where("quantity IS NOT NULL").join(gold.store_names(silver), "store_id")
             .join(gold.change_type_names(silver), "change_type_id").where(~gold.is_online_pickup())
             .join(stock, ["store_id", "item_id"]).where(F.col("date_time") >= F.col("count_time")))
    rows = moves.select("store_id", "item_id", "trans_id", "date_time", "quantity", "start", "safety_stock_quantity",
                        F.col(f"{ARRIVAL}.timestamp").alias("sent"), f"{ARRIVAL}.partition", f"{ARRIVAL}.offset")
    return rows.groupBy("store_id", "item_id").applyInPandasWithState(
        follow_stock, ALERTS, "stock long", "append", GroupStateTimeout.NoTimeout)


def start_low_stock_alerts(feed: DataFrame, silver: Silver, table: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Start appending alerts to a Parquet table, each once, also across restarts.

    The starting stock is worked out once per start and kept beside the checkpoint;
    otherwise every micro-batch would go through all movements of the files.
    """
    spark, kept = feed.sparkSession, f"{checkpoint.rstrip('/')}_stock/{uuid.uuid4().hex}"
    starting_stock(silver).write.parquet(kept)
    return (low_stock_alerts(feed, silver, spark.read.parquet(kept)).writeStream.format("parquet").outputMode("append")
            .option("path", table).option("checkpointLocation", checkpoint)
            .queryName("low_stock_alerts").trigger(**trigger).start())
