"""Test items that training documents contain, found by winnowed fingerprints.

Every window of ``width`` words is known by the smallest hash among the shorter word runs in it.
Neighbouring windows mostly share that one, so a text has few fingerprints, and still every window
that a document shares with an item has the same fingerprint on both sides. Equal fingerprints are
then extended: the words around them are compared, so that no hash decides the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.llm.batches import map_columns, whole_row
from matchup_features.llm.count_min import count_min
from matchup_features.llm.near_duplicates import shingles
from matchup_features.session import freeze

#: Makes A-Z small and turns ASCII that is neither letter nor digit into spaces.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, with only A-Z made small."""
    return (text or "").encode().translate(_WORDS).split()


def winnow(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of ``words``, and the first and last window that each stands for; windows count from 0.

    A fingerprint that returns after another one is listed again.
    """
    if len(words) < width:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    short = (width + 1) // 2
    runs, n = shingles(words, short), len(words) - width + 1
    smallest = runs[:n].copy()
    for k in range(1, width - short + 1):
        np.minimum(smallest, runs[k:k + n], out=smallest)
    firsts = np.concatenate([[0], np.nonzero(smallest[1:] != smallest[:-1])[0] + 1])
    return smallest[firsts].view(np.int64), firsts, np.append(firsts[1:], n) - 1


def matches(own: str, other: str, width: int) -> list[int]:
    """The windows of the words ``own`` that ``other`` has too."""
    mine, theirs = own.split(" "), other.split(" ")
    known = {tuple(theirs[k:k + width]) for k in range(len(theirs) - width + 1)}
    return [k for k in range(len(mine) - width + 1) if tuple(mine[k:k + width]) in known]


def covered(windows: list[tuple[int, int]]) -> list[dict[str, int]]:
    """``windows`` (first word, number of words) as spans that neither touch nor overlap."""
    spans: list[dict[str, int]] = []
    for at, n in sorted(windows):
        if spans and at <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], at + n)
        else:
            spans.append({"start": at, "end": at + n})
    return spans


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """``print``, ``width``, ``item_id`` and ``theirs``: the words of each fingerprint's windows in each item.

    An item with fewer words than ``width`` is one window of its own width.
    """
    def make():
        def run(columns):
            out = {"print": [], "width": [], "item_id": [], "theirs": []}
            for item, text in zip(columns["item_id"], columns["text"], strict=True):
                words = words_of(text)
                own = min(width, len(words))
                for key, first, last in zip(*(c.tolist() for c in winnow(words, own)), strict=True) if own else ():
                    out["print"].append(key)
                    out["width"].append(own)
                    out["item_id"].append(item)
                    out["theirs"].append(b" ".join(words[first:last + own]).decode())
            return out
        return run

    return map_columns(items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null"),
                       make, "print long, width int, item_id string, theirs string").distinct()


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, broadcast_rows: int = 200_000, with_row: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``spans`` and ``items`` for each row of ``docs`` (``doc_id``, ``text``).

    ``spans`` are the words, from 0, that lie in a run of ``width`` words of one of ``items`` (``item_id``,
    ``text``); of an item with fewer words, all must stand in a row. ``items`` lists the ids of the items found.
    Null and wordless texts have no words and match nothing, items without an id take no part, and rows with one
    ``item_id`` are one item. Repeated rows of ``docs`` are each returned. ``with_row`` adds the other columns of
    ``docs`` as the column ``row``. Texts are read once and never shuffled: only the words around fingerprints that
    items seem to have leave their task.
    """
    wanted = freeze(item_windows(items, width))
    widths = sorted(r["width"] for r in wanted.select("width").distinct().collect())
    known = count_min(wanted.select("print"))

    def make():
        def run(columns):
            out = {"doc_id": columns["doc_id"], "n_words": [], "likely": []}
            for text in columns["text"]:
                words, likely = words_of(text), []
                for own in widths:
                    keys, firsts, lasts = winnow(words, own)
                    for k in np.nonzero(known.at_least(keys, 1))[0].tolist():
                        likely.append({"print": int(keys[k]), "width": own, "at": int(firsts[k]),
                                       "own": b" ".join(words[firsts[k]:lasts[k] + own]).decode()})
                out["n_words"].append(len(words))
                out["likely"].append(likely)
            return out
        return run

    others = [whole_row(docs.drop("text"))] * with_row
    held = freeze(map_columns(docs.select(*others, F.col("doc_id").cast("long").alias("doc_id"), "text"), make,
                              "doc_id long, n_words long, likely array<struct<print: long, width: int, at: long, own: string>>")) \
        .withColumn("_line", F.monotonically_increasing_id())

    def extend():
        def run(columns):
            found = [[at + k for k in matches(own, theirs, n)]
                     for own, theirs, n, at in zip(columns["own"], columns["theirs"], columns["width"], columns["at"], strict=True)]
            return {"line": columns["_line"], "item_id": columns["item_id"], "width": columns["width"], "starts": found}
        return run

    small = wanted.count() <= broadcast_rows
    pairs = held.select("_line", F.inline("likely")).join(F.broadcast(wanted) if small else wanted, ["print", "width"])
    found = map_columns(pairs.drop("print"), extend, "line long, item_id string, width int, starts array<long>").where(F.size("starts") > 0) \
        .groupBy("line").agg(F.collect_set("item_id").alias("items"),
                             F.collect_set(F.struct("width", "starts")).alias("windows"))

    def join_spans():
        def run(columns):
            return {"line": columns["line"], "items": [sorted(i) for i in columns["items"]],
                    "spans": [covered([(at, w["width"]) for w in ws for at in w["starts"]]) for ws in columns["windows"]]}
        return run

    found = map_columns(found, join_spans, "line long, items array<string>, spans array<struct<start: long, end: long>>")
    none = F.array()
    return held.join(found, F.col("_line") == F.col("line"), "left").select(
        *["row"] * with_row, "doc_id", "n_words", F.coalesce("spans", none.cast(found.schema["spans"].dataType)).alias("spans"),
        F.coalesce("items", none.cast("array<string>")).alias("items"))
