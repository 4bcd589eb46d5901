"""Mixing sources to target weights by Sainte-Lague apportionment of equal token blocks.

Each source has a target of words. Equal blocks are given to the sources by
highest quotients, then in the same way to the shards of a source, which gives
every shard a whole number of blocks. A shard lays its documents out in a seeded
order and takes its blocks from the start of that line, going round again where
the quota exceeds the shard. So a shard cuts one document at most, and no task
needs more than one shard.
"""

from __future__ import annotations

import heapq
import itertools
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchup_features.llm.batches import map_columns, whole_row
from matchup_features.session import freeze


def sainte_lague(shares: np.ndarray, seats: int) -> np.ndarray:
    """``seats`` given one by one to the highest ``share / (2 * seats held + 1)``; ties go to the earlier share."""
    shares = np.asarray(shares, dtype=np.float64)
    if seats <= 0 or not shares.sum() > 0:
        return np.zeros(len(shares), dtype=np.int64)
    # A party holds as many seats as its share has whole and rounded-up divisors: find one that gives slightly too few.
    low, high = 0.0, 2 * shares.sum() / seats + shares.max() * 2
    for _ in range(200):
        middle = (low + high) / 2
        if np.floor(shares / middle + 0.5).sum() >= seats:
            low = middle
        else:
            high = middle
    held = np.floor(shares / high + 0.5).astype(np.int64)
    quotients = [(-s / (2 * h + 1), i) for i, (s, h) in enumerate(zip(shares, held, strict=True)) if s > 0]
    heapq.heapify(quotients)
    for _ in range(int(seats - held.sum())):
        _, i = heapq.heappop(quotients)
        held[i] += 1
        heapq.heappush(quotients, (-shares[i] / (2 * held[i] + 1), i))
    return held


def water_fill(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """``total`` shared by weight, no share above ``most`` times its size; what exceeds that is shared again."""
    sizes, weights = np.asarray(sizes, dtype=np.float64), np.asarray(weights, dtype=np.float64)
    limit = most * sizes
    full = np.zeros(len(sizes), dtype=bool)
    while not full.all():
        level = max(0.0, total - limit[full].sum()) / weights[~full].sum()
        over = ~full & (weights * level > limit)
        if not over.any():
            return np.where(full, limit, weights * level)
        full |= over
    return limit


def word_sizes(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of ``docs`` plus ``size``: runs of characters other than ASCII white space; 0 for null."""
    schema = docs.select(*columns).schema
    ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in schema] + ["size long"])

    def make():
        return lambda c: {k: c[k] for k in columns} | {"size": [len(t.encode().split()) if t else 0 for t in c["_text"]]}

    return map_columns(docs.select(*columns, F.col("text").alias("_text")), make, ddl)


def mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: float = 2.0,
            block_words: int = 32, shard_words: int = 1 << 24, seed: int = 17) -> DataFrame:
    """How many words a mix takes of each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Sources by code point, a null source last, have ``weights`` in turn and share
    ``total`` times all words; a target stops at ``most`` times its source's size.
    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``,
    and ``passes``, the times that a document is taken whole; the rest of ``taken``
    are its first words. Empty texts have size 0 and nothing taken. Runs agree.
    """
    sizes = freeze(word_sizes(docs.select("doc_id", F.col("source").cast("string"), "text"), ["doc_id", "source"]))
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil((F.col("source_size") + 1) / F.lit(shard_words)))
    placed = sizes.join(by_source.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))) \
        .select("doc_id", "source", "size", "source_size", shard.alias("shard"))
    # One row for each shard of up to shard_words words.
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"))

    def allocate(cells: pd.DataFrame) -> pd.DataFrame:
        names = [None if pd.isna(s) else s for s in cells["source"]]
        order = {s: i for i, s in enumerate(sorted(set(names), key=lambda s: (s is None, s or "")))}
        cells = cells.assign(place=[order[s] for s in names]).sort_values(["place", "shard"], ignore_index=True)
        source_sizes = cells.groupby("place")["source_size"].first().to_numpy()
        words = total * float(source_sizes.sum())
        targets = water_fill(source_sizes, np.resize(np.asarray(weights, dtype=np.float64), len(order)), words, most)
        blocks = sainte_lague(targets, round(words / block_words))
        cells["target"] = targets[cells["place"]]
        for place, own in cells.groupby("place"):
            wanted = sainte_lague(own["shard_size"].to_numpy(), int(blocks[place])) * block_words
            cells.loc[own.index, "quota"] = np.minimum(wanted, np.floor(most * own["shard_size"]))
        return cells[["source", "shard", "shard_size", "target", "quota"]].astype({"quota": np.int64})

    quotas = shards.groupBy().applyInPandas(
        allocate, "source string, shard long, shard_size long, target double, quota long") \
        .withColumnsRenamed({"source": "_source", "shard": "_shard"})
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    ends = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = placed.withColumn("_end", ends) \
        .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(F.lit(0))
    more = F.col("quota") - F.col("passes") * F.col("shard_size") - (F.col("_end") - F.col("size"))
    return joined.withColumn("passes", passes.cast("long")).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), more))).cast("long").alias("taken"),
        "passes")


_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@F.pandas_udf(StringType())
def first_words(text: pd.Series, words: pd.Series) -> pd.Series:
    """The first so many words of each text, with the white space between them; null for null."""
    def cut(t: str | None, n: int) -> str | None:
        return t if t is None else t[:next(itertools.islice(_WORD.finditer(t), int(n) - 1, None)).end()]

    return pd.Series([cut(t, n) for t, n in zip(text, words, strict=True)], dtype=object)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mixture` takes them, with its columns.

    Where a mix takes only the first words of a document, the text ends there. Each
    ``doc_id`` must occur once; rows without one aren't taken.
    """
    taken = mixture(docs, **options).where("taken > 0") \
        .select(F.col("doc_id").alias("_id"), "passes", (F.col("taken") - F.col("passes") * F.col("size")).alias("part"))
    joined = docs.select(whole_row(docs), F.col("doc_id").alias("_key"), F.col("text").alias("_text")) \
        .join(taken, F.col("_key") == F.col("_id"))
    cut = first_words(F.when(F.col("part") > 0, F.col("_text")), F.col("part"))
    texts = F.concat(F.array_repeat("_text", F.col("passes").cast("int")), F.array_repeat("cut", (F.col("part") > 0).cast("int")))
    return joined.withColumn("cut", cut).select("row", F.explode(texts).alias("_text")) \
        .select(*(F.col("_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
