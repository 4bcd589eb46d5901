"""Nearest neighbours by Euclidean distance, with one-bit codes deciding which vectors are compared exactly.

Every vector is stored with the packed signs of its random rotations and a
correction factor. Queries come in blocks of bounded size that each task holds;
a task estimates all its distances from the bits, and computes exactly only those
that could, within the error bound, be among the nearest it has found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchup_features.llm.batches import map_columns
from matchup_features.llm.rotated_codes import Codes, error_bound, estimates, rotations, usable
from matchup_features.session import freeze

_FOUND = "query_id long, vec_id long, score double"


def dimensions_of(vectors: DataFrame) -> int:
    """The most common length of non-empty vectors; 0 if there are none."""
    lengths = vectors.select(F.size("embedding").alias("length")).where("length > 0").groupBy("length").count()
    first = lengths.orderBy(F.col("count").desc(), "length").first()
    return first[0] if first else 0


def index(vectors: DataFrame, dimensions: int, times: int) -> DataFrame:
    """``vec_id``, vector, packed code, match and norm of each vector that takes part."""
    def make():
        turned = rotations(dimensions, times)

        def run(columns):
            rows = [(i, v) for i, v in zip(columns["vec_id"], columns["embedding"], strict=True)
                    if i is not None and usable(v) and len(v) == dimensions]
            held = np.array([v for _, v in rows], dtype=np.float64).reshape(-1, dimensions)
            codes = Codes(held, turned)
            return {"vec_id": [i for i, _ in rows], "vector": [v.tobytes() for v in held],
                    "code": [c.tobytes() for c in codes.packed], "match": codes.match, "norm": codes.norms}
        return run

    return map_columns(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), make,
                       "vec_id long, vector binary, code binary, match double, norm double")


def stacked(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """Rows of equal binary values as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, width)


class Nearest:
    """The ``k`` nearest vectors of each query of a block among the rows seen so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, turned: np.ndarray, k: int, width: float):
        self.ids, self.queries, self.k, self.width, self.bits = ids, queries, k, width, turned.shape[1]
        self.norms = np.linalg.norm(queries, axis=1)
        self.rotated = (queries / self.norms[:, None]) @ turned
        self.found = [(np.zeros(0), np.zeros(0, dtype=np.int64)) for _ in ids]

    def add(self, ids: np.ndarray, vectors: np.ndarray, packed: np.ndarray, match: np.ndarray, norms: np.ndarray) -> None:
        likeness = estimates(packed, match, self.bits, vectors.shape[1], self.rotated)
        slack = error_bound(match, self.bits, self.width)[:, None]
        least = norms[:, None] ** 2 + self.norms ** 2 - 2 * norms[:, None] * self.norms * np.minimum(likeness + slack, 1)
        for i, query in enumerate(self.queries):
            def exact(rows: np.ndarray) -> None:
                rows = rows[ids[rows] != self.ids[i]]
                away = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
                away, own = np.concatenate([self.found[i][0], away]), np.concatenate([self.found[i][1], ids[rows]])
                best = np.lexsort((own, away))[:self.k]
                self.found[i] = away[best], own[best]

            bound = least[:, i]
            most = min(self.k + 1, len(ids))
            promising = np.argpartition(bound, most - 1)[:most]
            exact(promising)
            far = self.found[i][0][-1] ** 2 * (1 + 1e-9) if len(self.found[i][0]) == self.k else np.inf
            near = bound <= far
            near[promising] = False
            exact(np.nonzero(near)[0])


def nearest(vectors: DataFrame, queries: Column, k: int = 10, times: int = 8, width: float = 4.0,
            block: int = 16_384) -> DataFrame:
    """The ``k`` nearest other vectors of each row of ``vectors`` (``vec_id``, ``embedding``) that ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    distance; ties go to the smaller id. A repeated ``vec_id`` asks once, but each of its
    rows can be found. Vectors that are null, zero, of another length than most, or hold null or non-finite components take no part.
    ``width`` is the error bound in standard errors: at 4, one true neighbour in
    some ten thousand is missed. About ``block`` queries are held by a task at once.
    """
    spark, dimensions = vectors.sparkSession, dimensions_of(vectors)
    stored = freeze(index(vectors, dimensions or 1, times))
    asked = stored.where(queries).dropDuplicates(["vec_id"])
    blocks = -(-asked.count() // block)
    found = spark.createDataFrame([], _FOUND)
    for number in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).select("vec_id", "vector").toArrow()
        held = spark.sparkContext.broadcast((own["vec_id"].to_numpy(), stacked(own["vector"], np.float64, dimensions)))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            turned = rotations(dimensions, times)
            best = Nearest(*held.value, turned, k, width)
            for batch in batches:
                for at in range(0, batch.num_rows, 2048):
                    part = batch.slice(at, 2048)
                    best.add(part["vec_id"].to_numpy(), stacked(part["vector"], np.float64, dimensions),
                             stacked(part["code"], np.uint8, -(-turned.shape[1] // 8)),
                             part["match"].to_numpy(), part["norm"].to_numpy())
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(best.ids, [len(ids) for _, ids in best.found]),
                "vec_id": np.concatenate([ids for _, ids in best.found] or [np.zeros(0, dtype=np.int64)]),
                "score": np.concatenate([away for away, _ in best.found] or [np.zeros(0)])})

        found = found.unionAll(stored.mapInArrow(search, _FOUND))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
