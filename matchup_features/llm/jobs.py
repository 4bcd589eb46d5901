"""Training-data jobs over a folder of tables: ``documents``, ``embeddings`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_features.llm import languages
from matchup_features.llm.contamination import contamination
from matchup_features.llm.licences import scan_licences
from matchup_features.llm.main_text import main_text
from matchup_features.llm.mixing import mixture
from matchup_features.llm.near_duplicates import near_duplicates
from matchup_features.llm.packing import pack_documents
from matchup_features.llm.ranked_search import search
from matchup_features.llm.repeats import without_repeats
from matchup_features.llm.token_counts import section_tokens
from matchup_features.llm.vector_duplicates import linked_vectors
from matchup_features.llm.vector_search import nearest


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    return nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 4,096."""
    return pack_documents(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(_table(spark, data_dir, "pages"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, components and the vector to keep of each, at a cosine of 0.9."""
    return linked_vectors(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return languages.identify(docs, languages.train(docs.where(~held_out))) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    return scan_licences(_table(spark, data_dir, "documents"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate documents and the one to keep of each."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    return mixture(_table(spark, data_dir, "documents"))


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of every document."""
    return section_tokens(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return without_repeats(_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and a digest of those items' ids."""
    found = contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans")


def best_documents_of_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
