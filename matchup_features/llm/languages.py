"""Languages of documents as mixtures, fitted by expectation-maximisation over letter n-grams.

Training counts letter triples for each language over all labelled documents.
A document is then a mixture of languages: each word comes from one of them, with
the likelihood of its triples. Expectation-maximisation estimates the proportions,
and a penalty for each further language decides how many the document has.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.llm.batches import map_columns, whole_row

UNKNOWN = "und"


def triples(text: str, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each letter with its two neighbours, and the places where words start among them."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
    letter = (codes >= 0xAA) & ~((codes >= 0x2000) & (codes < 0x2C00)) | (codes >= 97) & (codes <= 122)
    codes = np.where(letter, codes, np.uint32(32))
    at = np.nonzero(letter)[0]
    at = at[(at > 0) & (at < len(codes) - 1)]
    drawn = (codes[at - 1] * np.uint32(0x9E3779B1) + codes[at]) * np.uint32(0x85EBCA6B) + codes[at + 1]
    drawn = (drawn ^ (drawn >> np.uint32(15))) * np.uint32(0xC2B2AE35)
    return (drawn >> np.uint32(8)) % np.uint32(buckets), np.nonzero(~letter[at - 1])[0]


class LanguageModel:
    """Log probabilities of letter triples in each language: one row of ``buckets`` numbers for a language."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        self.most_common = int(counts.sum(axis=1).argmax()) if names else None
        smoothed = counts + 0.5
        self.scores = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.astype(np.float32).copy()

    def mixture(self, text: str | None, penalty: float = 3.0) -> dict[str, float]:
        """Proportion of each language found in ``text``; empty if it has no letters.

        Letters that tell nothing, such as mathematical ones, leave all languages alike; the most common one stands for them.
        """
        if not self.names or not any(map(str.isalpha, text or "")):
            return {}
        drawn, starts = triples(text, len(self.scores))
        if not len(starts):
            return {self.names[self.most_common]: 1 / len(self.names)}
        likelihood = np.add.reduceat(self.scores[drawn], starts, axis=0).astype(np.float64)
        best = likelihood.sum(axis=0)
        shares, _ = proportions(likelihood)
        order = np.lexsort((-best, -shares))
        chosen, found, value = order[:1], np.ones(1), best[order[0]]
        for size in range(2, len(order) + 1):
            more, total = proportions(likelihood[:, order[:size]])
            if total - value <= penalty * math.log(len(starts) + 1):
                break
            chosen, found, value = order[:size], more, total
        return {self.names[k]: float(p) for k, p in zip(chosen, found, strict=True)}


def proportions(likelihood: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Mixture proportions of the columns by expectation-maximisation, and the log likelihood they give."""
    top = likelihood.max(axis=1, keepdims=True)
    relative = np.exp(likelihood - top)
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(rounds):
        weighted = relative * shares
        new = (weighted / weighted.sum(axis=1, keepdims=True)).mean(axis=0)
        done = np.abs(new - shares).max() < 1e-3
        shares = new
        if done:
            break
    return shares, float((np.log(relative @ shares) + top[:, 0]).sum())


def train(labelled: DataFrame, buckets: int = 1 << 15) -> LanguageModel:
    """A model from all rows of ``labelled`` (``text``, ``lang``); rows without either are left out.

    The counts are summed by Spark; at most languages times ``buckets`` of them reach the driver.
    """
    def make():
        def run(columns):
            counts: dict[str, np.ndarray] = {}
            for text, lang in zip(columns["text"], columns["lang"], strict=True):
                own = counts.setdefault(lang, np.zeros(buckets, dtype=np.int64))
                own += np.bincount(triples(text, buckets)[0], minlength=buckets)
            rows = [(lang, np.nonzero(own)[0], own) for lang, own in counts.items()]
            return {"lang": [lang for lang, at, _ in rows for _ in at],
                    "bucket": np.concatenate([at for _, at, _ in rows]) if rows else [],
                    "n": np.concatenate([own[at] for _, at, own in rows]) if rows else []}
        return run

    texts = labelled.select("text", "lang").where("text is not null and lang is not null")
    summed = map_columns(texts, make, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(summed["lang"].unique())
    counts = np.zeros((len(names), buckets))
    counts[np.searchsorted(names, summed["lang"]) if names else [], summed["bucket"]] = summed["n"]
    return LanguageModel(names, counts)


def identify(docs: DataFrame, model: LanguageModel, with_row: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` for each row of ``docs`` (``doc_id``, ``text``).

    ``languages`` holds the proportion of each language found; ``lang_pred`` is the
    largest one and ``score`` its proportion. A text that is null or has no letters
    gives ``und`` and 0. Equal rows give equal results. ``with_row`` adds the whole
    row of ``docs`` as the column ``row``.
    """
    def make():
        def run(columns):
            mixtures = [model.mixture(t) for t in columns["text"]]
            best = [max(m, key=m.get) if m else UNKNOWN for m in mixtures]
            return {"doc_id": columns["doc_id"], "lang_pred": best,
                    "score": [min(1.0, m.get(b, 0.0)) for m, b in zip(mixtures, best, strict=True)],
                    "languages": [list(m.items()) for m in mixtures]}
        return run

    return map_columns(docs.select(*[whole_row(docs)] * with_row, F.col("doc_id").cast("long").alias("doc_id"), "text"), make,
                       "doc_id long, lang_pred string, score double, languages map<string, double>")
