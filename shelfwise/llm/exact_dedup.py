"""Exact deduplication by skew-safe combining.

Equal texts are combined in three steps: within each input partition (the
map-side half of the first aggregation), within salted groups, and over the
salts.  Every step groups by the digest and the full text, so two texts that
merely share a digest never meet.  However many copies a text has, no task sees
more than one row of it per salt after the first step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import read_table


def sha256(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hexadecimal."""
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest id.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, digest``.

    * A null text counts as an empty one; all empty texts are one group.
    * Rows that repeat an id and its text are all marked ``kept`` when the id is
      the group's largest; ``keep_one`` leaves one of them.
    * A row with a null id is kept only when its whole group has null ids.
    * Other columns of ``docs`` are ignored, whatever their names.
    * An empty input gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    salted = (rows.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "text", "salt")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    # Partitioned by digest alone, both groupings below need no further shuffle.
    groups = (salted.repartition("digest").groupBy("digest", "text")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    by_digest = (groups.groupBy("digest")
                 .agg(F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"),
                      F.max("group_size").alias("group_size"))).checkpoint()
    shared = by_digest.where("texts > 1").select("digest")
    found = rows.select("doc_id", "digest").join(by_digest.where("texts = 1").drop("texts"), "digest")
    if not shared.isEmpty():
        # Different texts with one digest: these rows are told apart by the text itself.
        apart = groups.join(shared, "digest", "left_semi")
        found = found.unionByName(rows.join(apart, ["digest", "text"]).drop("text"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one per distinct text."""
    key = ["_kept_id", "_kept_digest"]

    def keys(found: Column, digest: Column) -> list[Column]:
        return [F.coalesce(found.cast("string"), F.lit("")).alias(key[0]), digest.alias(key[1])]

    result = exact_duplicates(docs, id_col, text_col)
    kept = result.where("kept").select(*keys(F.col("doc_id"), F.col("digest"))).distinct()
    rows = docs.select("*", *keys(F.col(id_col), sha256(F.coalesce(F.col(text_col), F.lit("")))))
    # Both steps need the rows of one id and text together, so they share one shuffle.
    return rows.join(kept, key, "left_semi").dropDuplicates(key).drop(*key)


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it, its group's size and its text's digest."""
    return (exact_duplicates(read_table(spark, folder, "documents"))
            .withColumnRenamed("digest", "text_sha256"))
