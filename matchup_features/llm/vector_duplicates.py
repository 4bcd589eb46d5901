"""Near-duplicate vectors by cosine, with one-bit codes choosing which pairs are computed exactly.

The signs of randomly rotated vectors serve twice. Bands of them are bucket keys:
similar vectors share at least one band almost surely. Inside a bucket the bits and a
correction factor estimate each cosine with an error bound, and only pairs that
may reach the threshold are computed from the vectors. A pair counts in the first
band that it shares, so links are counted where they are found and pairs never
leave their task. Large buckets are cut into blocks that meet in separate tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.llm.components import components
from matchup_features.llm.rotated_codes import error_bound, estimates, rotations
from matchup_features.llm.vector_search import dimensions_of, index, stacked
from matchup_features.session import freeze


def band_shape(rows: int, threshold: float, missed: float, bucket_rows: int = 64) -> tuple[int, int]:
    """Bits in a band and number of bands.

    Bands lengthen with the logarithm of ``rows``, so buckets of unlike vectors keep their size; their number
    follows from the share of pairs at ``threshold`` that may be ``missed``.
    """
    bits = min(30, max(8, math.ceil(math.log2(max(rows, 1) / bucket_rows))))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - shared))


def band_values(packed: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """The value of each band of each code."""
    signs = np.unpackbits(packed, axis=1, count=bits * bands).reshape(len(packed), bands, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def lowest_labels(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``ids``, the smallest id that links between positions ``a`` and ``b`` reach."""
    labels = ids.copy()
    while True:
        before = labels.copy()
        np.minimum.at(labels, a, before[b])
        np.minimum.at(labels, b, before[a])
        if np.array_equal(before, labels):
            return labels


def linked_vectors(vectors: DataFrame, threshold: float = 0.9, missed: float = 1e-3, width: float = 5.0,
                   block: int = 2048) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``,
    ``component_id`` is the smallest id that links reach and ``kept`` marks it. A
    vector that is null, zero, of another length than most, or holds null or
    non-finite components has no links. Rows with a null id are dropped, and rows
    with one id don't link with each other.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    dimensions = dimensions_of(vectors) or 1
    bits, bands = band_shape(vectors.count(), threshold, missed)
    times = max(4, -(-bits * bands // dimensions))
    bytes_each = -(-times * dimensions // 8)

    def keys(batches):
        for batch in batches:
            if batch.num_rows:
                values = band_values(stacked(batch["code"], np.uint8, bytes_each), bits, bands)
                values += np.arange(bands, dtype=np.int64) << bits
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(values), type=pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"])

    stored = freeze(index(vectors, dimensions, times))
    entries = stored.mapInArrow(keys, "vec_id long, vector binary, code binary, match double, norm double, keys array<long>") \
        .select("vec_id", "vector", "code", "match", F.explode("keys").alias("bucket"))
    sizes = freeze(stored.select("vec_id", "code").mapInArrow(keys, "vec_id long, code binary, keys array<long>")
                   .select(F.explode("keys").alias("bucket")).groupBy("bucket").agg(F.count("bucket").alias("n")).where("n > 1"))
    blocks = F.ceil(F.col("n") / F.lit(block)).cast("int")
    # Each row of a bucket's block meets its own block and every other one.
    placed = entries.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("vec_id"), blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .select("bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "vec_id", "vector", "code", "match")

    def compare(table: pa.Table) -> pa.Table:
        one, two, own = table["one"][0].as_py(), table["two"][0].as_py(), table["own"].to_numpy()
        band = table["bucket"][0].as_py() >> bits
        ids = table["vec_id"].to_numpy()
        units = stacked(table["vector"], np.float64, dimensions)
        units = units / np.linalg.norm(units, axis=1)[:, None]
        packed, match = stacked(table["code"], np.uint8, bytes_each), table["match"].to_numpy()
        values = band_values(packed, bits, bands)
        left, right = np.nonzero(own == one)[0], np.nonzero(own == two)[0]
        likely = estimates(packed[left], match[left], times * dimensions, dimensions, units[right] @ rotations(dimensions, times))
        a, b = np.nonzero(likely + error_bound(match[left], times * dimensions, width)[:, None] >= threshold)
        a, b = left[a], right[b]
        apart = ids[a] < ids[b] if one == two else ids[a] != ids[b]
        a, b = a[apart], b[apart]
        kept = [np.zeros((2, 0), dtype=np.int64)]
        for at in range(0, len(a), 100_000):
            i, j = a[at:at + 100_000], b[at:at + 100_000]
            near = np.einsum("ij,ij->i", units[i], units[j]) >= threshold
            i, j = i[near], j[near]
            kept.append(np.stack([i, j])[:, (values[i] == values[j]).argmax(axis=1) == band])
        a, b = np.concatenate(kept, axis=1)
        links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        some = links > 0
        return pa.table({"vec_id": ids[some], "n": links[some], "low": lowest_labels(ids, a, b)[some]})

    found = freeze(placed.groupBy("bucket", "one", "two").applyInArrow(compare, "vec_id long, n long, low long"))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    classes = components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    return vectors.select("vec_id").join(counts, "vec_id", "left") \
        .join(classes.withColumnRenamed("id", "vec_id"), "vec_id", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
