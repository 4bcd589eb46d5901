"""Packing documents into training sequences by repeated best fit.

Every document becomes token pieces no longer than a sequence. Partitions then
pack their pieces by best fit, largest first. Nearly full sequences are final;
the others go on as items of their own to fewer partitions, until one is left or
merging no longer helps. A task never holds more than ``items_per_task`` items.
"""

from __future__ import annotations

import math
import os
import re
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchup_features.llm.batches import map_columns
from matchup_features.session import freeze

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_BIN = ("used long, final boolean, items array<struct<doc_id: long, piece: int, start: long, length: long, "
        "ids_crc32: long, offset: long>>")
#: Python splits words here, the tokenizer doesn't.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


#: Byte-level merges write bytes that Latin-1 doesn't print as characters from 256 on.
_BYTE_FORMS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of words between white space.

    The tokenizer neither merges nor normalises across white space, so a text's
    ids are those of its words in a row. Frequent words are encoded once.
    """

    def __init__(self, tokenizer_file: str, most: int = 600_000):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer, self._most = Tokenizer.from_file(tokenizer_file), most
        self._merges = self._tokenizer.model

    def encode(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ".," and word[-2:-1].isalnum():  # a mark after a letter or digit is a token of its own
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and max(word) < "\u0250" and (lower := word.lower()).isalpha():
            # Latin letters need no normaliser and stay one piece, so the merges alone give the ids.
            ids = _packed([t.id for t in self._merges.tokenize(lower.encode().decode("latin-1").translate(_BYTE_FORMS))])
        else:
            ids = self.encode(word)
        if len(word) <= 64:
            if len(self) >= self._most:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if _NOT_SPACE.search(text):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096,
                 end_id: int = 1) -> DataFrame:
    """One row per piece of each row of ``docs`` (``doc_id``, ``text``): its place and a checksum of its ids.

    A document's ids end with ``end_id``; only one with more than ``capacity`` ids
    is cut. A null text counts as empty and gives one piece with the end id. The
    tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names
    unless a file is given.
    """
    def make():
        words = WordIds(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        end = _packed([end_id])

        def pieces(columns):
            rows = []
            for doc, text in zip(columns["doc_id"], columns["text"], strict=True):
                ids = words.of_text(text or "") + end
                rows += [(doc, k, at // 4, len(part) // 4, zlib.crc32(part))
                         for k, at in enumerate(range(0, len(ids), 4 * capacity))
                         for part in [ids[at:at + 4 * capacity]]]
            return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows, strict=True), strict=True)) \
                if rows else dict.fromkeys(("doc_id", "piece", "start", "length", "ids_crc32"), [])

        return pieces

    return map_columns(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), make, PIECE)


def best_fit(bins: list[tuple[int, list[dict]]], capacity: int) -> list[tuple[int, list[dict]]]:
    """Merge ``bins`` (used length, items), each into the fullest one that still has room, largest first."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some merged bin has room r
    merged: list[tuple[int, list[dict]]] = []
    for used, items in sorted(bins, key=lambda b: -b[0]):
        fitting = rooms >> used
        if fitting:
            room = used + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            before, held = merged[k]
            held += [item | {"offset": item["offset"] + before} for item in items]
        else:
            k, room, before, held = len(merged), capacity, 0, list(items)
            merged.append((used, held))
        merged[k] = (before + used, held)
        left = room - used
        if left:
            by_room[left].append(k)
            rooms |= 1 << left
    return merged


def pack(pieces: DataFrame, capacity: int = 4096, items_per_task: int = 100_000, slack: int = 8) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, their place in a sequence of at most ``capacity`` ids.

    Sequences with at most ``slack`` free places are final in any round; those of
    the last round all are. Repeated rows are packed once each.
    """
    schema = to_arrow_schema(StructType.fromDDL(_BIN))

    def pack_partition(last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bins = [(row["used"], row["items"]) for batch in batches for row in batch.to_pylist()]
            merged = best_fit(bins, capacity)
            for at in range(0, len(merged), 10_000):
                part = merged[at:at + 10_000]
                yield pa.RecordBatch.from_pydict({
                    "used": [used for used, _ in part],
                    "final": [last or used >= capacity - slack for used, _ in part],
                    "items": [items for _, items in part]}, schema=schema)

        return run

    item = F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset"))
    rest = pieces.select(F.col("length").alias("used"), F.lit(False).alias("final"), F.array(item).alias("items"))
    left, finals, last = pieces.count(), [], False
    while not last:
        tasks = max(1, math.ceil(left / items_per_task))
        # With one task, or if a round has merged little, another round would find no better fit.
        last = tasks == 1 or (bool(finals) and left > 0.8 * before)
        packed = freeze(rest.repartition(tasks).mapInArrow(pack_partition(last), _BIN))
        finals.append(packed.where("final"))
        rest = packed.where("not final")
        before, left = left, 0 if last else rest.count()
    sequences = finals[0]
    for more in finals[1:]:
        sequences = sequences.unionAll(more)
    return (sequences.withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", F.inline("items"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096) -> DataFrame:
    """All rows of ``docs`` as token pieces packed into sequences; other columns are ignored.

    An empty table gives no rows; equal rows are packed as often as they occur.
    """
    return pack(freeze(token_pieces(docs, tokenizer_file, capacity)), capacity)
