"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the data
folder, and returns the documents it keeps with all their columns; the last one
returns packed pieces.  Every stage's result is written to the shared folder
and read again, so a failed run loses one stage at most and no plan grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.exact_dedup import keep_one
from shelfwise.llm.language_parsing import FOREIGN_BITS, UNKNOWN, identify_language, language_samples
from shelfwise.llm.neighbour_quality import fit_quality, score_quality
from shelfwise.llm.setsketch_dedup import keep_representatives
from shelfwise.llm.vector_packing import pack_documents, read_tokenizer
from shelfwise.session import new_run_folder
from shelfwise.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the languages learned; texts without a letter or far from every sample go.

    Where no document names its language, nothing is learned and all stay.
    """
    samples = language_samples(docs)
    if not samples:
        return docs
    found = identify_language(docs, samples, into=("_language", "_language_score"), most_bits=FOREIGN_BITS)
    return found.where(F.col("_language") != UNKNOWN).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly good ones."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model, into="_quality").where("_quality >= 0.5").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per distinct text, the one with the largest id."""
    return keep_one(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per group that shares four fifths of its five-word sequences."""
    return keep_representatives(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents' tokens in training sequences, one row per piece."""
    return pack_documents(docs, read_tokenizer(None, "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    target = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
