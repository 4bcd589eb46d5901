"""Ranked lexical search for many queries at once, sharing the sums that queries have in common.

A document's score for a query is a sum over the query's terms, and queries share terms. Terms that the
same queries hold are summed once, as one set. Queries then list their sets, those of most
queries first, and queries that begin alike share that beginning: each partial sum of a document is made once and
handed down to all queries below it. Documents are read once into counts of the terms asked for, and every task
keeps only the best documents of each query.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from matchup_features.llm.batches import map_columns
from matchup_features.llm.contamination import words_of
from matchup_features.session import freeze

#: Numbers that a task holds at once for the partial sums of a slice of documents.
HELD_SUMS = 1 << 22


class SharedSums:
    """Which sums the queries share: ``set_of`` each term, and ``steps``, a walk over the sharing tree.

    A step (depth, set, queries) adds the set to the sum at ``depth`` and gives the result to the queries that end there.
    """

    def __init__(self, queries: list[list[int]], n_terms: int):
        holders = defaultdict(list)
        for query, terms in enumerate(queries):
            for term in terms:
                holders[term].append(query)
        sets: dict[tuple[int, ...], int] = {}
        self.set_of = np.zeros(n_terms, dtype=np.int64)
        for term, held_by in holders.items():
            self.set_of[term] = sets.setdefault(tuple(held_by), len(sets))
        self.n_sets = len(sets)
        lists: list[list[int]] = [[] for _ in queries]
        rank = {}
        for held_by, number in sorted(sets.items(), key=lambda s: (-len(s[0]), s[1])):
            rank[number] = len(rank)
            for query in held_by:
                lists[query].append(number)
        self.steps: list[tuple[int, int, list[int]]] = []
        before: list[int] = []
        for query in sorted(range(len(queries)), key=lambda q: [rank[s] for s in lists[q]]):
            own = lists[query]
            same = next((k for k, (a, b) in enumerate(zip(before, own)) if a != b), min(len(before), len(own)))
            self.steps += [(depth, own[depth], []) for depth in range(same, len(own))]
            if own:
                self.steps[-1][2].append(query)
            before = own

    def scores(self, sums: np.ndarray, n_queries: int) -> np.ndarray:
        """The score of each query (row) and document (column), from the documents' ``sums`` over each set."""
        found = np.zeros((n_queries, sums.shape[1]), dtype=np.int64)
        path: list[np.ndarray] = []
        for depth, number, queries in self.steps:
            del path[depth:]
            path.append(path[-1] + sums[number] if path else sums[number])
            for query in queries:
                found[query] = path[-1]
        return found


class Best:
    """The ``k`` best documents of each query so far; equal scores go to the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.k, self.least = k, np.ones(n_queries, dtype=np.int64)
        self.found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in range(n_queries)]

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for query in np.nonzero((scores >= self.least[:, None]).any(axis=1))[0]:
            near = scores[query] >= self.least[query]
            own, docs = np.append(self.found[query][0], scores[query][near]), np.append(self.found[query][1], ids[near])
            order = np.lexsort((docs, -own))[:self.k]
            self.found[query] = own[order], docs[order]
            if len(order) == self.k:
                self.least[query] = own[order[-1]]


def term_counts(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_terms``, and ``terms`` with their ``counts``: how often each document has each of the ``known`` terms."""
    def make():
        def run(columns):
            out = {"doc_id": columns["doc_id"], "n_terms": [], "terms": [], "counts": []}
            for text in columns["text"]:
                words = words_of(text)
                own, counts = np.unique(np.array([known[w] for w in words if w in known], dtype=np.int32), return_counts=True)
                out["n_terms"].append(len(words))
                out["terms"].append(own.tobytes())
                out["counts"].append(counts.astype(np.int32).tobytes())
            return out
        return run

    return map_columns(docs, make, "doc_id long, n_terms long, terms binary, counts binary")


def documents_with(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents of ``counted`` (from :func:`term_counts`) hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), dtype=np.int32), minlength=n_terms)
        own = np.nonzero(held)[0]
        yield pa.RecordBatch.from_pydict({"term": own, "n": held[own]})

    found = np.zeros(n_terms, dtype=np.int64)
    for row in counted.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row["term"]] = row["n"]
    return found


def search(docs: DataFrame, queries: DataFrame, k: int = 50, terms_at_once: int = 200_000) -> DataFrame:
    """The ``k`` best documents of ``docs`` (``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Terms are runs of ASCII letters, digits and
    non-ASCII characters. A term that few documents hold weighs more; its count in a document tells less the higher it is and the
    longer the document. Scores are whole numbers, so that they don't depend on the order of sums. Only scores above 0 are returned, ties go
    to the smaller ``doc_id``, and repeated rows of ``docs`` rank one by one. Rows of ``queries`` with one id are one
    query; rows without an id, and texts without terms, take no part.

    Queries with about ``terms_at_once`` terms in all are answered in one pass over the documents, more in several.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")

    def terms():
        def run(columns):
            rows = [(item, term.decode()) for item, text in zip(columns["item_id"], columns["text"], strict=True) for term in {*words_of(text)}]
            return {"item_id": [r[0] for r in rows], "term": [r[1] for r in rows]}
        return run

    key = queries.schema["item_id"].dataType.simpleString()
    asked = freeze(map_columns(queries.select("item_id", "text").where("item_id is not null"), terms, f"item_id {key}, term string").distinct())
    passes = -(-asked.count() // terms_at_once)
    found = asked.sparkSession.createDataFrame([], f"item_id {key}, doc_id long, score long")
    for number in range(passes):
        own = defaultdict(list)
        known: dict[bytes, int] = {}
        for item, term in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).sort("item_id", "term").collect():
            own[item].append(known.setdefault(term.encode(), len(known)))
        if own:
            found = found.unionAll(best_documents(freeze(term_counts(docs, known)), own, len(known), k, found.schema))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def best_documents(counted: DataFrame, queries: dict, n_terms: int, k: int, schema: StructType) -> DataFrame:
    """Each task's ``k`` best documents for each of ``queries``, lists of terms by id."""
    n_docs, size = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in documents_with(counted, n_terms).tolist()], dtype=np.int64)
    items, shared = list(queries), SharedSums(list(queries.values()), n_terms)
    item_type = to_arrow_type(schema["item_id"].dataType)
    at_once = max(1, HELD_SUMS // (shared.n_sets + len(items)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), k)
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                terms, counts = (part[c].to_pylist() for c in ("terms", "counts"))
                doc = np.repeat(np.arange(len(terms)), [len(t) // 4 for t in terms])
                term, count = np.frombuffer(b"".join(terms), dtype=np.int32), np.frombuffer(b"".join(counts), dtype=np.int32).astype(np.int64)
                length = 50 + 50 * part["n_terms"].to_numpy() * n_docs // max(size, 1)
                sums = np.zeros((shared.n_sets, len(terms)), dtype=np.int64)
                np.add.at(sums, (shared.set_of[term], doc), weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[doc])))
                best.add(part["doc_id"].to_numpy(), shared.scores(sums, len(items)))
        for item, (scores, docs) in zip(items, best.found, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(docs), type=item_type), pa.array(docs), pa.array(scores)],
                                             names=["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, schema)
