"""Bounded samples to learn from: labelled documents outside the held-out third."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from learning: CRC-32 of its id as text leaves 1 modulo 3."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """At most about ``most`` labelled documents of each label as ``(text, label)``.

    The sample is chosen by a hash of the id, so it is the same on every run.
    Rows with a null id, text or label, and held-out ones, are left out.
    """
    key = F.xxhash64(F.col(id_col).cast("string"))
    known = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
             .where("_id IS NOT NULL AND label IS NOT NULL").groupBy("_id").agg(F.max("label").alias("label"))
             .where(~held_out("_id")))
    parts = [known.where(F.col("label") == value).orderBy(F.xxhash64(F.col("_id").cast("string")), "_id").limit(most)
             for value in (0, 1)]
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"), key.alias("_key"))
    # Both sides hold at most twice ``most`` ids, which bounds what is broadcast.
    return (rows.join(F.broadcast(parts[0].unionByName(parts[1])), "_id")
            .where("text IS NOT NULL").select("text", "label", "_key"))
