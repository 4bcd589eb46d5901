"""Removing passages that an earlier document already has, wherever they start and end.

A passage of ``min_words`` words is repeated if an earlier document has the same words in
a row. To find these without a row for each word, the smallest hash of the short
word runs in a passage stands for it: equal passages have equal ones, and neighbours
mostly share theirs. Only passages whose smallest hash recurs are then hashed whole.
Each hash travels once, with all documents of its task that hold it, and learns on
arrival who has it first.
Sentences and lines are units of their own: a run of repeated units goes as well if it
has ``min_words`` words, even if they come from different documents, so that a
short common sentence in otherwise new text stays.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchup_features.llm.batches import map_columns, slices, whole_row
from matchup_features.llm.near_duplicates import shingles
from matchup_features.session import freeze

#: Units meet behind a line's end, and between a sentence's last mark and the space that follows.
BETWEEN = re.compile(r"(?<=\n)|(?<=[.!?])(?=[^\S\n])")


def units(text: str) -> list[tuple[int, int, int, int]]:
    """(start, end, words, digest) of each unit that has a word; digests ignore case and the amount of white space."""
    found, at = [], 0
    for part in BETWEEN.split(text):
        words = part.lower().split()
        if words:
            found.append((at, at + len(part), len(words), xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63) & -4))
        at += len(part)
    return found


def smallest_hashes(words: list[bytes], min_words: int) -> np.ndarray:
    """The smallest hash in each run of ``min_words`` words."""
    short, n = max(1, min_words * 2 // 5), len(words) - min_words + 1
    if n < 1:
        return np.zeros(0, dtype=np.int64)
    runs = shingles(words, short).view(np.int64)
    smallest = runs[:n].copy()
    for k in range(1, min_words - short + 1):
        np.minimum(smallest, runs[k:k + n], out=smallest)
    return smallest & -4 | PASSAGE


def whole_hashes(words: list[bytes], min_words: int) -> np.ndarray:
    """The hash of each run of ``min_words`` words."""
    return shingles(words, min_words).view(np.int64) if len(words) >= min_words else np.zeros(0, dtype=np.int64)


def plain_words(text: str) -> list[bytes]:
    """The words of ``text`` without case."""
    return " ".join(text.lower().split()).encode().split()


def tell_apart(text: str) -> int:
    """Tells the texts of rows with one ``doc_id`` apart."""
    return zlib.crc32(text.encode()) >> 1


def first_copy(text: str, copies: list[dict] | None) -> int | None:
    """The first document with the same words as ``text``, if ``copies`` names an earlier one."""
    own = tell_apart(text) << 32 if copies else None
    return next((c["doc_id"] for c in copies or () if c["place"] == own), None)


def digests_of(text: str, min_words: int) -> np.ndarray:
    """What stands for ``text`` as a whole, first, its units and its passages; what it repeats itself stands there twice."""
    own, counts = np.unique(np.array([u[3] for u in units(text)], dtype=np.int64), return_counts=True)
    words = plain_words(text)
    whole = xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63) & -4 | TEXT
    smallest = smallest_hashes(words, min_words)
    order = np.argsort(smallest, kind="stable")
    starts = np.nonzero(np.append(True, np.diff(smallest[order]) != 0))[0] if len(order) else order
    first, last = order[starts], order[np.append(starts[1:], len(order)) - 1] if len(order) else order
    return np.concatenate([[whole], own, own[counts > 1], smallest[first], smallest[first][last - first >= min_words]])


def held_by(digests: np.ndarray, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row for each digest, with the documents and places that hold it, in order."""
    order = np.lexsort((places, docs, digests))
    starts = np.nonzero(np.append(True, np.diff(digests[order]) != 0))[0] if len(order) else order
    ends = pa.array(np.append(starts, len(order)), type=pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(digests[order][starts]), *(pa.ListArray.from_arrays(ends, pa.array(v[order])) for v in (docs, places))],
                                      names=["digest", "docs", "places"])


#: The last two bits of a digest tell what it stands for.
UNIT, PASSAGE, TEXT = 0, 1, 2
_HELD = "digest long, docs array<long>, places array<long>"


def repeated_within(whole: np.ndarray, min_words: int) -> np.ndarray:
    """The passages (``whole``) that stand further up too, without overlap."""
    _, first, which = np.unique(whole, return_index=True, return_inverse=True)
    return np.nonzero(np.arange(len(whole)) - first[which] >= min_words)[0] if len(whole) else first


def spans_of(text: str | None, passages: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Where the ``passages`` of ``text``, numbered by their first words, start and end."""
    if not len(passages):
        return []
    ends = [0, *(m.end() for m in re.finditer(r"\S+", text))]
    return [(ends[k], ends[k + min_words]) for k in passages.tolist()]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, with those that touch as one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


def shared(held: DataFrame) -> DataFrame:
    """A row for each document and place that holds a digest of ``held`` (from :func:`held_by`) which is held more than once.

    ``first`` is the document and place that has it first.
    """
    same = Window.partitionBy("digest")
    # Moved first, so that what the window compares is made behind the exchange.
    return held.repartition("digest").select("*", F.min(F.struct(F.col("docs")[0].alias("doc_id"), F.col("places")[0].alias("place"))).over(same).alias("first"),
                       F.sum(F.size("docs")).over(same).alias("n")).where("n > 1") \
        .select("digest", "first", F.inline(F.arrays_zip("docs", "places"))).toDF("digest", "first", "_id", "place")


def repeated_runs(found: list[tuple[int, int, int, int]], elsewhere: set[int], min_words: int) -> list[tuple[int, int]]:
    """Spans of ``found`` to remove: runs of units seen before, here or ``elsewhere``, with enough words."""
    spans, seen, run, words = [], set(), None, 0
    for start, end, n, digest in [*found, (0, 0, 0, None)]:
        if digest is not None and (digest in elsewhere or digest in seen):
            run, words = (run[0] if run else start, end), words + n
            continue
        if run and words >= min_words:
            spans.append(run)
        run, words = None, 0
        seen.add(digest)
    return spans


def without_repeats(docs: DataFrame, min_words: int = 20, with_row: bool = False) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, and what was removed, for each row of ``docs``.

    ``removed`` holds start and end of each removed span in the original text,
    in characters; ``n_removed`` counts their characters; ``repeats_of`` lists the
    documents that have the passages first, or the first one with the same words throughout. Null texts stay null, rows without a
    ``doc_id`` lose only repeats within themselves, and rows with one ``doc_id``
    don't count as repeats of each other. ``with_row`` adds the other columns of
    ``docs`` as the column ``row``.
    """
    others = whole_row(docs.drop("text"))
    docs = docs.select(*[others] * with_row, F.col("doc_id").cast("long").alias("doc_id"), "text")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [(doc, digests_of(text, min_words), tell_apart(text)) for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True)
                        if text and doc is not None]
                found = np.concatenate([r[1] for r in rows] or [np.zeros(0, dtype=np.int64)])
                sizes = np.array([len(r[1]) for r in rows], dtype=np.int64)
                places = np.zeros_like(found)
                places[np.cumsum(sizes) - sizes] = [r[2] << 32 for r in rows]
                yield held_by(found, np.repeat(np.array([r[0] for r in rows], dtype=np.int64), sizes), places)

    def whole_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc, text, likely, copies in zip(*(part[c].to_pylist() for c in ("doc_id", "text", "likely", "copies")), strict=True):
                    if likely and first_copy(text, copies) is None:
                        words = plain_words(text)
                        at = np.nonzero(np.isin(smallest_hashes(words, min_words), np.array(likely, dtype=np.int64)))[0]
                        rows.append((whole_hashes(words, min_words)[at], np.full(len(at), doc), at + (tell_apart(text) << 32)))
                yield held_by(*(np.concatenate([r[k] for r in rows] or [np.zeros(0, dtype=np.int64)]) for k in range(3)))

    # What each document shares: whole texts and units that an earlier one has, and smallest hashes of passages that may be shared.
    kind, first, earlier = F.col("digest").bitwiseAND(3), F.col("first.doc_id").alias("doc_id"), F.col("first.doc_id") < F.col("_id")
    known = freeze(shared(docs.select("doc_id", "text").mapInArrow(digests, _HELD)).where(earlier | (kind != TEXT)).groupBy("_id").agg(
        F.collect_set(F.when(kind == PASSAGE, F.col("digest"))).alias("likely"), F.collect_set(F.when(kind == UNIT, F.struct("digest", first))).alias("units"),
        F.collect_set(F.when(kind == TEXT, F.struct("place", first))).alias("copies")))
    # Both uses of the texts beside what is known of them read one exchange.
    beside = docs.join(known, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    again = (F.col("first.doc_id") == F.col("_id")) & (F.col("place") - F.col("first.place")).between(min_words, (1 << 32) - 1) \
        & (F.shiftright("place", 32) == F.shiftright("first.place", 32))
    repeated = shared(beside.mapInArrow(whole_passages, _HELD)).where(earlier | again) \
        .groupBy("_id").agg(F.collect_list("place").alias("places"), F.collect_set(F.when(earlier, F.col("first.doc_id"))).alias("keepers"))

    def clean():
        def run(columns):
            out = {k: [] for k in ("doc_id", "text", "removed", "n_removed", "repeats_of")}
            for doc, text, known_units, copies, places, keepers in zip(
                    *(columns[k] for k in ("doc_id", "text", "units", "copies", "places", "keepers")), strict=True):
                found, at = [], np.zeros(0, dtype=np.int64)
                if text and (copied := first_copy(text, copies)) is not None:
                    at = np.arange(len(text.split()) - min_words + 1)
                    known_units, keepers = None, [copied] * (len(at) > 0)
                elif text and doc is None:
                    found, at = units(text), repeated_within(whole_hashes(plain_words(text), min_words), min_words)
                elif text and known_units:
                    found = units(text)
                if text and places and copied is None:
                    at = np.array(places, dtype=np.int64)
                    at = np.unique(at[at >> 32 == tell_apart(text)] & 0xFFFFFFFF)
                owner = {u["digest"]: u["doc_id"] for u in known_units or () if u["doc_id"] < doc}
                spans = merged(repeated_runs(found, owner.keys(), min_words) + spans_of(text, at, min_words))
                kept, end = [], 0
                for start, stop in spans:
                    kept.append(text[end:start])
                    end = stop
                out["doc_id"].append(doc)
                out["text"].append("".join([*kept, text[end:]]) if spans else text)
                out["removed"].append([{"start": a, "end": b} for a, b in spans])
                out["n_removed"].append(sum(b - a for a, b in spans))
                own = {owner[d] for a, b, _, d in found if d in owner and any(s <= a and b <= e for s, e in spans)} if spans else set()
                out["repeats_of"].append(sorted(own | set(keepers or ())))
            return out
        return run

    joined = beside.join(repeated, F.col("doc_id") == F.col("_id"), "left").drop("_id", "likely")
    return map_columns(joined, clean, "doc_id long, text string, removed array<struct<start: long, end: long>>, "
                                      "n_removed long, repeats_of array<long>")
