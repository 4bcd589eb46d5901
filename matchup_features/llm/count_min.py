"""Count-min sketches that tell keys seen never, once and more often, without shuffling the keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchup_features.llm.near_duplicates import mix

#: Bytes of counters that travel as one row when sketches are merged.
BLOCK = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


class CountMin:
    """``rows`` hashed rows of ``cells`` counters, each kept as two bits: seen at all, and seen more than once.

    An estimate is never too low: of a key estimated at one there is no second copy.
    """

    def __init__(self, cells: int, rows: int):
        self.cells, self.rows = cells, rows
        self.seen = np.zeros((2, rows * cells), dtype=bool)

    def __getstate__(self) -> tuple[int, int, np.ndarray]:
        return self.cells, self.rows, np.packbits(self.seen, axis=1)

    def __setstate__(self, state: tuple[int, int, np.ndarray]) -> None:
        self.cells, self.rows, packed = state
        self.seen = np.unpackbits(packed, axis=1).astype(bool)

    def places(self, keys: np.ndarray) -> list[np.ndarray]:
        turned = [keys.astype(np.uint64) + turn for turn in np.arange(1, self.rows + 1, dtype=np.uint64) * _STEP]
        return [(mix(k) % np.uint64(self.cells)).astype(np.int64) + row * self.cells for row, k in enumerate(turned)]

    def add(self, keys: np.ndarray) -> None:
        for places in self.places(keys):
            own, counts = np.unique(places, return_counts=True)
            self.seen[1, own] |= self.seen[0, own] | (counts > 1)
            self.seen[0, own] = True

    def at_least(self, keys: np.ndarray, times: int) -> np.ndarray:
        """Whether the estimate of each key is at least ``times``, one or two."""
        return np.logical_and.reduce([self.seen[times - 1, places] for places in self.places(keys)])


def merged(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """The blocks of several sketches as one: a counter that two of them have seen is above one."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, bits in zip(batch["block"].to_pylist(), batch["bits"].to_pylist(), strict=True):
            new = np.frombuffer(bits, dtype=np.uint8).reshape(2, -1)
            if block not in found:
                found[block] = new.copy()
                continue
            old = found[block]
            old[1] |= new[1] | (old[0] & new[0])
            old[0] |= new[0]
    return found


def count_min(keys: DataFrame, cells: int = 1 << 22, rows: int = 2) -> CountMin:
    """The sketch of the only column of ``keys``, 64-bit values without nulls.

    Tasks send the parts of their sketches that aren't empty, and ``rows * cells / 4`` bytes at most reach
    the driver whatever the number of keys. More keys than cells make estimates too high, never too low.
    """
    ddl = "block long, bits binary"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = CountMin(cells, rows)
        for batch in batches:
            own.add(batch.column(0).to_numpy())
        packed = np.packbits(own.seen, axis=1).reshape(2, -1, BLOCK)
        used = np.nonzero(packed[0].any(axis=1))[0]
        for at in range(0, len(used), 256):
            part = used[at:at + 256]
            yield pa.RecordBatch.from_pydict({"block": part, "bits": [packed[:, k].tobytes() for k in part]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, bits in merged(batches).items():
            yield pa.RecordBatch.from_pydict({"block": [block], "bits": [bits.tobytes()]})

    if rows * cells % (8 * BLOCK):
        raise ValueError(f"rows * cells must be a multiple of {8 * BLOCK}")
    whole = CountMin(cells, rows)
    packed = np.zeros((2, rows * cells // 8 // BLOCK, BLOCK), dtype=np.uint8)
    for row in keys.mapInArrow(sketch, ddl).repartition("block").mapInArrow(merge, ddl).collect():
        packed[:, row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8).reshape(2, BLOCK)
    whole.seen = np.unpackbits(packed.reshape(2, -1), axis=1).astype(bool)
    return whole
