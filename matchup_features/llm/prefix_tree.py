"""The tree of conversation beginnings: who shares which first turns, and what that saves.

Each conversation's turns are read in order into running digests, one for each beginning. A count-min
sketch of these tells which beginnings only one conversation can have. From the first such one on, a
conversation shares nothing, so the rest of it becomes nodes where it stands; only beginnings that others
may have are shuffled and grouped exactly.

What a node sums over its subtree is found without walking the tree: every node is entered once, with its
smallest conversation, and a conversation passes all that is entered below on to its own beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchup_features.llm.count_min import count_min
from matchup_features.session import freeze

#: The digest of having said nothing yet.
ROOT = bytes(16)
_BEGINNINGS = "conv_id long, depth long, digest binary, parent binary, n_bytes long, more boolean"


def beginnings(turns: DataFrame) -> DataFrame:
    """A row for each beginning of each conversation of ``turns``, in order, the empty one included.

    ``digest`` and ``parent`` stand for the beginning with and without its last turn, ``n_bytes`` is the length of
    that turn's text, and ``more`` tells whether the conversation goes on. Turns are read as a
    stream, so that a conversation of any length needs no more memory than a short one.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    said = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    ordered = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", said.alias("said"),
                                                        F.octet_length(text).cast("long").alias("n_bytes")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "n_bytes", "said")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the newest beginning, given out once it is known whether the conversation goes on
        for batch in batches:
            out = []
            for conv, said, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "said", "n_bytes")), strict=True):
                if last is None or conv != last[0]:
                    out += [(*last, False)] if last else []
                    last = (conv, 0, ROOT, None, 0)
                out.append((*last, True))
                last = (conv, last[1] + 1, blake2b(last[2] + said, digest_size=16).digest(), last[2], size)
            yield table(out)
        if last:
            yield table([(*last, False)])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())
        names = ("conv_id", "depth", "digest", "parent", "n_bytes", "more")
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], type=t) for k, t in enumerate(types)], names=names)

    return ordered.mapInArrow(read, _BEGINNINGS)


def first_bytes(digests: pa.Array) -> np.ndarray:
    """The first half of each 16-byte digest as a number."""
    return np.frombuffer(b"".join(digests.to_pylist()), dtype=np.int64)[::2]


def with_alone(held: DataFrame) -> DataFrame:
    """``held`` (from :func:`beginnings`) with ``alone`` and ``first_alone``.

    No other conversation can have a beginning that is ``alone``, or a longer one; ``first_alone`` marks the shortest.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(first_bytes(batch["digest"]))], names=["key"])

    sketch = count_min(held.where("depth > 0").select("digest").mapInArrow(keys, "key long"))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, gone = 0, False  # the last conversation of the batch before, and whether it was alone by then
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, depths = batch["conv_id"].to_numpy(), batch["depth"].to_numpy()
            once = ~sketch.at_least(first_bytes(batch["digest"]), 2) & (depths > 0)
            at = np.arange(len(ids))
            starts = np.maximum.accumulate(np.where(np.append(True, ids[1:] != ids[:-1]), at, 0))
            alone = np.maximum.accumulate(np.where(once, at, -1)) >= starts
            if gone:
                alone |= ids == conv
            first = alone & ~(np.append(gone, alone[:-1]) & (ids == np.append(conv, ids[:-1])))
            conv, gone = ids[-1], bool(alone[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone), pa.array(first)], names=[*batch.schema.names, "alone", "first_alone"])

    return held.mapInArrow(screen, f"{_BEGINNINGS}, alone boolean, first_alone boolean")


def ends_digests(ends: DataFrame, block: int = 10_000) -> DataFrame:
    """``digest`` and ``ends_sha256`` of the ``conv_id`` that end there, in order and joined by commas.

    Ids are first joined in blocks of neighbours, so that a beginning at which very many end is
    mostly put together in many tasks; one then hashes the blocks as a stream.
    """
    blocks = ends.groupBy("digest", F.floor(F.col("conv_id") / block).alias("block")) \
        .agg(F.array_join(F.transform(F.array_sort(F.collect_set("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = running = None
        for batch in batches:
            done = []
            for own, ids in zip(batch["digest"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if own == key:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    done.append((key, running.hexdigest()))
                key, running = own, sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], type=t) for k, t in enumerate((pa.binary(), pa.string()))],
                                             names=["digest", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_pydict({"digest": pa.array([key], pa.binary()), "ends_sha256": [running.hexdigest()]})

    return blocks.repartition("digest").sortWithinPartitions("digest", "block").mapInArrow(digest, "digest binary, ends_sha256 string")


def with_parents(nodes: DataFrame, parents: DataFrame, wide: int) -> DataFrame:
    """``nodes`` with ``parent_conv_id``, the smallest conversation of ``parent`` among ``parents``.

    Parents with more than ``wide`` children are few, and go to all tasks; the children of others are joined by digest.
    """
    known = parents.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    broad = F.broadcast(known.where(F.col("n_children") > wide).drop("n_children").withColumnRenamed("parent_conv_id", "_broad"))
    found = nodes.join(broad, "parent", "left")
    placed = found.where("_broad is not null").withColumnRenamed("_broad", "parent_conv_id")
    return placed.unionByName(found.where("_broad is null").drop("_broad")
                              .join(known.where(F.col("n_children") <= wide).drop("n_children"), "parent", "left"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each node of the tree of beginnings of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns, told apart by role and text; the root has none. Its ``conv_id`` is
    the smallest of its ``n_convs`` conversations and ``depth`` its number of turns, which together name it;
    ``parent_conv_id`` is that of the node above. ``n_children`` counts the nodes right below, ``n_leaves`` those
    without children in its subtree, itself included. ``saved_tokens`` is what storing each turn of the subtree
    once saves, in bytes of text. ``ends_sha256`` is the digest of the ids of conversations that end there.

    Turns are ordered by ``turn``, null first; of those with one number the shorter text comes first. Null roles and
    texts count as empty, repeated rows as turns. Rows without ``conv_id`` are dropped. ``conversations`` can list
    further ``conv_id``, whose conversations have no turns and end at the root. No conversations give no rows.
    """
    zero, one, no_digest = F.lit(0).cast("long"), F.lit(1).cast("long"), F.lit(None).cast("binary")
    held = with_alone(freeze(beginnings(turns)))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().where("conv_id is not null") \
            .join(turns.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), "conv_id", "left_anti")
        no = F.lit(False)
        held = held.unionAll(silent.select("conv_id", zero, F.lit(ROOT), no_digest, zero, no, no, no))
    held = freeze(held)
    shared, alone = held.where("not alone"), held.where("alone")
    nodes = freeze(shared.groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("n_bytes").alias("n_bytes"), F.max("more").alias("more")))

    # Each shared node is entered with its smallest conversation, and what a conversation has alone with that one.
    entered = nodes.select("conv_id", "depth", no_digest.alias("digest"), one.alias("node"), F.when(F.col("more"), zero).otherwise(one).alias("leaf"),
                           ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")) \
        .unionAll(alone.where("first_alone").select("conv_id", "depth", no_digest, one, one, zero)) \
        .unionAll(shared.select("conv_id", "depth", "digest", zero, zero, zero))
    deepest_first = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    below = deepest_first.rangeBetween(Window.unboundedPreceding, 0)
    sums = entered.select("digest", F.coalesce(F.sum("node").over(deepest_first.rangeBetween(-1, -1)), zero).alias("n_children"),
                          F.sum("leaf").over(below).alias("n_leaves"), F.sum("saved").over(below).alias("saved_tokens")) \
        .where("digest is not null").groupBy("digest").agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    ends = ends_digests(shared.where("not more").select("digest", "conv_id"))
    grouped = freeze(nodes.join(sums, "digest").join(ends, "digest", "left")
                     .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))))

    own = F.when(F.col("more"), "").otherwise(F.col("conv_id").cast("string"))
    names = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    tails = alone.select("parent", "first_alone", "conv_id", "depth", one.alias("n_convs"), F.col("more").cast("long").alias("n_children"),
                         one.alias("n_leaves"), zero.alias("saved_tokens"), F.sha2(own, 256).alias("ends_sha256"))
    wide = max(10_000, grouped.count() // 100_000)
    above = with_parents(tails.where("first_alone").select("parent", *names).unionAll(grouped.select("parent", *names)), grouped, wide)
    return above.unionByName(tails.where("not first_alone").withColumn("parent_conv_id", F.col("conv_id")).drop("first_alone")) \
        .select("conv_id", "depth", "parent_conv_id", *names[2:])
