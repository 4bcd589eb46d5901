"""Near-duplicate documents by ProbMinHash over weighted word shingles, banding and an exact check.

Every shingle fires a Poisson process whose rate is its weight; an arrival lands
in a random register, and a register keeps the shingle that came first. Two
documents agree in a register with the probability Jaccard similarity of their
weighted shingles. Documents that agree in a whole band of registers become
candidates, and only those whose shingle sets truly are similar enough link.
"""

from __future__ import annotations

import zlib
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.llm.batches import map_columns
from matchup_features.llm.components import components
from matchup_features.session import freeze

_M1, _M2, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)
_SPACE_OUT = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit values of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: runs of letters, digits and non-ASCII characters."""
    return (text or "").lower().encode().translate(_SPACE_OUT).split()


def shingles(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit value for each run of ``width`` words; fewer words make one shingle, no words none."""
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashed = mix(np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words)) + _STEP)
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = total * _M1 + hashed[k:len(words) - width + 1 + k]
    return mix(total)


def signature(keys: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """For each register, the key of the shingle that arrived first.

    Processes end as soon as their next arrival is later than every register's first.
    """
    first, owner = np.full(registers, np.inf), np.zeros(registers, dtype=np.uint64)
    alive, at, fired = np.arange(len(keys)), np.zeros(len(keys)), 0
    while len(alive):
        # Registers fill after about m ln m arrivals, so few shingles fire several times at once.
        steps = int(np.clip(registers * 6 // len(alive), 1, 256)) if fired == 0 else int(np.clip(registers // len(alive), 1, 64))
        turns = (np.arange(fired + 1, fired + steps + 1, dtype=np.uint64) * _STEP)[:, None]
        drawn = mix(keys[alive][None, :] + turns)
        waits = -np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / weights[alive]
        times = at[alive] + np.cumsum(waits, axis=0)
        at[alive] = times[-1]
        places = (mix(drawn + _STEP) % np.uint64(registers)).astype(np.int64)
        early = np.nonzero((times < first[places]).ravel())[0]
        flat_times, flat_places = times.ravel()[early], places.ravel()[early]
        order = np.argsort(-flat_times)  # the earliest is written last and stays
        first[flat_places[order]] = flat_times[order]
        owner[flat_places[order]] = keys[alive][(early % len(alive))[order]]
        fired += steps
        alive = alive[at[alive] < first.max()]
    return owner


def band_keys(owner: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit value for each of ``bands`` equal runs of registers."""
    rows = owner.reshape(bands, -1)
    total = np.arange(1, bands + 1, dtype=np.uint64) * _STEP
    for k in range(rows.shape[1]):
        total = mix(total + rows[:, k])
    return total.view(np.int64)


def sketches(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``digest`` of the words, number of distinct shingles and ``keys``, the bands' values, of each document with words."""
    def make():
        def run(columns):
            out = {"doc_id": [], "digest": [], "size": [], "keys": []}
            for doc, text in zip(columns["doc_id"], columns["text"], strict=True):
                if not (words := words_of(text)):
                    continue
                keys, counts = np.unique(shingles(words, width), return_counts=True)
                out["doc_id"].append(doc)
                out["digest"].append(blake2b(b" ".join(words), digest_size=16).digest())
                out["size"].append(len(keys))
                out["keys"].append(band_keys(signature(keys, 1 + np.log(counts), bands * rows), bands))
            return out
        return run

    return map_columns(docs, make, "doc_id long, digest binary, size long, keys array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and the sorted 32-bit values of its distinct shingles, for one row of each ``doc_id``."""
    def make():
        def run(columns):
            return {"doc_id": columns["doc_id"],
                    "shingles": [np.unique((shingles(words_of(t), width) >> np.uint64(32)).astype(np.uint32)).tobytes()
                                 for t in columns["text"]]}
        return run

    return map_columns(docs.dropDuplicates(["doc_id"]), make, "doc_id long, shingles binary")


def alike(one: np.ndarray, two: np.ndarray, threshold: float) -> bool:
    """Whether two sorted sets have at least ``threshold`` in common."""
    if min(len(one), len(two)) < threshold * max(len(one), len(two)):
        return False
    both = len(np.intersect1d(one, two, assume_unique=True))
    return both >= threshold * (len(one) + len(two) - both)


def similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose ``sets`` of shingles have at least ``threshold`` in common."""
    joined = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a") \
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b").select("a", "b", "sa", "sb")

    def compare():
        def run(columns):
            kept = []
            for a, b, sa, sb in zip(*(columns[k] for k in ("a", "b", "sa", "sb")), strict=True):
                if alike(np.frombuffer(sa, dtype=np.uint32), np.frombuffer(sb, dtype=np.uint32), threshold):
                    kept.append((a, b))
            return {"a": [k[0] for k in kept], "b": [k[1] for k in kept]}
        return run

    return map_columns(joined, compare, "a long, b long")


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, a row of bits that tell on which places an odd number of its values falls.

    Two rows differ in at most as many bits as their sets differ in values.
    """
    bits = 1 << min(15, max(8, int(4 * np.mean([len(s) for s in sets])).bit_length()))
    return np.stack([np.packbits(np.bincount(s & np.uint32(bits - 1), minlength=bits).astype(np.uint8) & 1) for s in sets]).view(np.uint64)


def joining_links(ids: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                  threshold: float) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` positions that join all classes that any of their pairs would join.

    ``labels`` holds each position's class at first. Pairs of one class need no link, and pairs whose
    parities already differ too much can't be similar.
    """
    labels, sizes, odd, links = labels.copy(), np.array([len(s) for s in sets]), parities(sets), []
    for i in left:
        others = right[labels[right] != labels[i]]
        differ = np.bitwise_count(odd[others] ^ odd[i]).sum(axis=1, dtype=np.int64)
        others = others[differ <= (1 - threshold) / (1 + threshold) * (sizes[others] + sizes[i]) + 1e-6]
        while len(others):
            if alike(sets[i], sets[others[0]], threshold):
                links.append((int(ids[i]), int(ids[others[0]])))
                labels[labels == labels[others[0]]] = labels[i]
                others = others[labels[others] != labels[i]]
            else:
                others = others[1:]
    return links


def links_in_buckets(members: DataFrame, sets: DataFrame, threshold: float, block_rows: int, block_shingles: int = 1 << 22) -> DataFrame:
    """Links (``a``, ``b``) between the classes of each bucket of ``members`` (``bucket``, ``doc_id``, ``size``, ``class_id``).

    Every member meets every other one of another class. Large buckets are cut into
    blocks that meet in separate tasks, and pairs never leave their task.
    """
    buckets = members.groupBy("bucket").agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.count("doc_id").alias("n"), F.sum("size").alias("total"),
        F.bit_xor(F.xxhash64("doc_id")).alias("one"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("two")).where("low < high")
    # Bands often put the same documents together; one bucket of each such set is enough.
    buckets = buckets.groupBy("n", "one", "two").agg(F.min("bucket").alias("bucket"), F.max("total").alias("total")) \
        .select("bucket", F.greatest(F.ceil(F.col("n") / block_rows), F.ceil(F.col("total") / block_shingles)).cast("int").alias("blocks"))
    placed = members.join(buckets, "bucket").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "doc_id", "class_id")

    def compare(table: pa.Table) -> pa.Table:
        one, two, own = table["one"][0].as_py(), table["two"][0].as_py(), table["own"].to_numpy()
        found = joining_links(table["doc_id"].to_numpy(), table["class_id"].to_numpy(), [np.frombuffer(s, dtype=np.uint32) for s in table["shingles"].to_pylist()],
                              np.nonzero(own == one)[0], np.nonzero(own == two)[0], threshold)
        return pa.table({"a": pa.array([k[0] for k in found], pa.int64()), "b": pa.array([k[1] for k in found], pa.int64())})

    return placed.join(sets, "doc_id").groupBy("bucket", "one", "two").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8, bands: int = 30, rows: int = 7,
                    block_rows: int = 2048) -> DataFrame:
    """``doc_id``, ``class_id`` and ``kept`` for each document of ``docs`` (``doc_id``, ``text``).

    A class holds documents that links of at least ``threshold`` join; ``class_id``
    is its smallest ``doc_id`` and ``kept`` marks that document. Texts with the same
    words are one node. In each band, documents are first compared with the smallest
    id of their bucket, which joins most of them. Buckets that still hold several
    classes then have all pairs across these compared, whoever was linked before.
    Texts without words link with nothing. Rows with a null ``doc_id``
    are dropped and rows with one ``doc_id`` count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    held = freeze(sketches(docs, width, bands, rows))
    same = held.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    nodes = held.join(same, "digest").select("doc_id", "first_id", "size", "keys")
    # Copies follow their first document, so only first documents are compared.
    firsts = freeze(nodes.groupBy("doc_id").agg(F.min("first_id").alias("first_id")))
    same_id = nodes.select("doc_id", F.col("first_id").alias("a")).join(firsts, "doc_id").where("a <> first_id").select("a", F.col("first_id").alias("b"))
    entries = nodes.where("doc_id = first_id").select(F.explode("keys").alias("bucket"), "doc_id", "size") \
        .groupBy("bucket", "doc_id").agg(F.max("size").alias("size"))
    shared = entries.groupBy("bucket").agg(F.count("doc_id").alias("n"), F.min("doc_id").alias("leader")).where("n > 1")
    members = freeze(entries.join(shared.drop("n"), "bucket"))
    sets = freeze(shingle_sets(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), width))
    pairs = members.where("leader < doc_id").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    classes = freeze(components(same_id.unionAll(similar(pairs, sets, threshold))))
    now = members.join(classes, F.col("doc_id") == F.col("id"), "left") \
        .select("bucket", "doc_id", "size", F.coalesce("component_id", "doc_id").alias("class_id"))
    found = freeze(links_in_buckets(now, sets, threshold, block_rows))
    if not found.isEmpty():
        classes = freeze(components(classes.select(F.col("id").alias("a"), F.col("component_id").alias("b")).unionAll(found)))
    return docs.select("doc_id").distinct().join(firsts, "doc_id", "left").join(classes, F.col("first_id") == F.col("id"), "left") \
        .select("doc_id", F.coalesce("component_id", "first_id", "doc_id").alias("class_id")).withColumn("kept", F.col("doc_id") == F.col("class_id"))
