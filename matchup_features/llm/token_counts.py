"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections on their own gives other tokens at their edges, so their counts
don't add up. Here each document is encoded once and the tokens' spans are joined
with the sections' spans. A token that crosses a boundary belongs to the section
that holds its middle byte, the earlier of two, so counts add up exactly.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.llm.batches import map_columns

#: How the byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(ranks_file: str):
    """The encoding of a rank file, and the length in bytes of each of its tokens."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def attribute(lengths: np.ndarray, sections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and those among them that cross its boundaries; both arguments are lengths in bytes."""
    ends, borders = np.cumsum(lengths), np.cumsum(sections)
    starts = ends - lengths
    own = np.searchsorted(borders, (starts + ends - 1) // 2, side="right")
    crosses = (starts < borders[own] - sections[own]) | (ends > borders[own])
    return np.bincount(own, minlength=len(sections)), np.bincount(own[crosses], minlength=len(sections))


def section_tokens(docs: DataFrame, fields: Sequence[str] = ("text",), ranks_file: str | None = None) -> DataFrame:
    """One row for each line of each field of ``docs``: its span in the field, in characters, and its tokens.

    A document is its ``fields`` in a row, each but the last ended by a line break; a
    section is a line with its break. ``n_tokens`` sums to the document's tokens, and
    ``n_crossing`` counts those that a neighbour shares. A null or empty field has one
    empty section. The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that
    ``TOKENIZER_DIR`` names unless a file is given.
    """
    fields = list(fields)

    def make():
        encoding, lengths = load_encoding(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

        def run(columns):
            out = {k: [] for k in ("doc_id", "field", "section", "start", "end", "n_tokens", "n_crossing")}
            for doc, *texts in zip(columns["doc_id"], *(columns[f"f{i}"] for i in range(len(fields))), strict=True):
                texts = [(t or "") + "\n" * (i < len(fields) - 1) for i, t in enumerate(texts)]
                parts = [(f, k, line) for f, t in zip(fields, texts, strict=True)
                         for k, line in enumerate(t.split("\n")[:-1] if t.endswith("\n") else t.split("\n"))]
                parts = [(f, k, line + "\n") for f, k, line in parts]
                if not texts[-1].endswith("\n"):
                    parts[-1] = (*parts[-1][:2], parts[-1][2][:-1])
                ids = encoding.encode_ordinary("".join(texts))
                own, crossing = attribute(lengths[np.array(ids, dtype=np.int64)],
                                          np.array([len(line.encode()) for *_, line in parts]))
                at = 0
                for (f, k, line), n, shared in zip(parts, own.tolist(), crossing.tolist(), strict=True):
                    at = at if k else 0
                    for name, value in zip(out, (doc, f, k, at, at + len(line), n, shared), strict=True):
                        out[name].append(value)
                    at += len(line)
            return out
        return run

    return map_columns(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(f).cast("string").alias(f"f{i}") for i, f in enumerate(fields))),
                       make, "doc_id long, field string, section int, start long, end long, n_tokens long, n_crossing long")
