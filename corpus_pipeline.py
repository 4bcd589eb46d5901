"""From raw documents to packed training sequences, in five stages that each write a table.

``run`` applies the stages to the ``documents`` table of a folder. Every stage takes
(spark, docs, data folder); all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_features.llm import languages
from matchup_features.llm.mixing import mixed_documents
from matchup_features.llm.near_duplicates import near_duplicates
from matchup_features.llm.packing import pack_documents
from matchup_features.llm.repeats import without_repeats
from matchup_features.session import fresh_folder


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns and types of ``docs``, and texts counted anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text"))
    return changed.select(*(F.col(c).cast(docs.schema[c].dataType) for c in docs.columns))


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with letters, with the language found where ``lang`` is null; if all are null, nothing is learned and they stay so."""
    model = languages.train(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify(docs, model, with_row=True)
    row = F.col("row")
    return found.where(F.col("lang_pred") != languages.UNKNOWN) \
        .select(*(F.coalesce(row[c], "lang_pred").alias(c) if c == "lang" else row[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates, and one row of each ``doc_id``; rows without an id go."""
    stays = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(stays, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else go."""
    clean = without_repeats(docs, with_row=True).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return _like(docs, clean.select("row.*", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target weight wants them."""
    return _like(docs, mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents, packed into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``sf_dir``'s documents; each stage's table is written and read again."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
