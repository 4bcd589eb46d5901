"""Ranked search, benchmark contamination and the prefix tree against plain versions, on small made-up rows that include odd ones."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchup_features.llm.contamination import contamination, winnow, words_of
from matchup_features.llm.count_min import CountMin, count_min
from matchup_features.llm.prefix_tree import prefix_tree
from matchup_features.llm.ranked_search import SharedSums, search

# Texts made up for these tests.
WORDS = "stone Bridge über ЖУК old kettle 42 drum, river lamp—post moss fox".split()
ODD_TEXTS = [None, "", " \n ", "?!", "x", "A\x85b c D", "river", "river river river river river river river river river river river river"]


def texts(seed, n, longest):
    random = np.random.default_rng(seed)
    return [" ".join(WORDS[k] for k in random.integers(len(WORDS), size=random.integers(1, longest))) for _ in range(n)]


def plain_words(text):
    small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


@pytest.fixture(scope="module")
def docs(spark):
    own = [*ODD_TEXTS, *texts(1, 60, 60), "moss " * 3000 + "river " * 15]
    rows = [*enumerate(own), (3, "moss fox"), (20, own[20]), (20, own[20])]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"item_id": F.lit("x"), "width": F.lit(1), "row": F.lit(2)})


@pytest.fixture(scope="module")
def items(spark, docs):
    long = [" ".join(t.split()[5:30]) for (t,) in docs.where("doc_id between 10 and 14").select("text").collect()]
    rows = [*enumerate([*ODD_TEXTS, *long, *texts(2, 6, 12), "river " * 12]), (None, "moss fox"), (9, "kettle")]
    return spark.createDataFrame(rows, "item_id long, text string").withColumn("doc_id", F.lit("y"))


def test_contamination_finds_every_shared_window(docs, items):
    windows = defaultdict(set)
    for item, text in items.select("item_id", "text").collect():
        words = plain_words(text)
        for k in range(max(1, len(words) - 9) if words and item is not None else 0):
            windows[tuple(words[k:k + 10])].add(str(item))
    expected = []
    for doc, text in docs.select("doc_id", "text").collect():
        words, hit, found = plain_words(text), set(), set()
        for k in range(len(words)):
            for n in range(1, 11):
                if k + n <= len(words) and (own := windows.get(tuple(words[k:k + n]))):
                    hit.update(range(k, k + n))
                    found |= own
        expected.append((doc, len(words), tuple(sorted(hit)), tuple(sorted(found))))
    for rows in (200_000, 0):
        got = [(r.doc_id, r.n_words, tuple(w for s in r.spans for w in range(s.start, s.end)), tuple(r["items"]))
               for r in contamination(docs, items, broadcast_rows=rows, with_row=True).collect()]
        assert Counter(got) == Counter(expected)
    assert sum(bool(e[2]) for e in expected) > 10


def test_contamination_of_and_by_nothing(spark, docs, items):
    assert contamination(docs.limit(0), items).count() == 0
    assert contamination(docs, items.limit(0)).where("size(spans) > 0 or size(items) > 0").count() == 0


def test_equal_windows_have_equal_fingerprints():
    own = words_of(" ".join(texts(5, 1, 400)))
    def prints(words):
        return {k: p for p, first, last in zip(*winnow(words, 10), strict=True) for k in range(first, last + 1)}
    whole = prints(own)
    assert sorted(whole) == list(range(max(0, len(own) - 9)))
    assert all(prints(own[k:k + 10]) == {0: whole[k]} for k in whole)


def test_sketch_never_estimates_too_low(spark):
    keys = [*range(3000), *range(500)]
    sketch = count_min(spark.createDataFrame([(k,) for k in keys], "key long").repartition(5), cells=1 << 14)
    assert sketch.at_least(np.arange(3000), 1).all() and sketch.at_least(np.arange(500), 2).all()
    assert sketch.at_least(np.arange(500, 3000), 2).mean() < 0.2
    assert sketch.at_least(np.arange(10_000, 20_000), 1).mean() < 0.2
    assert not CountMin(1 << 14, 2).at_least(np.arange(9), 1).any()


def test_search_equals_scoring_every_document(docs, items):
    counted = [(d, Counter(plain_words(t))) for d, t in docs.select("doc_id", "text").collect()]
    n_docs, size = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    queries = defaultdict(set)
    for item, text in items.select("item_id", "text").collect():
        queries[item] |= {*plain_words(text)}
    expected = []
    for item, terms in queries.items():
        scored = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * n_docs // size
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            scored += [(-score, doc)] * (score > 0 and item is not None)
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:7], 1)]
    for at_once in (200_000, 20):
        assert sorted(tuple(r) for r in search(docs, items, k=7, terms_at_once=at_once).collect()) == sorted(expected)


def test_search_in_and_for_nothing(docs, items):
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    assert search(docs.where("text is null"), items).count() == 0


def test_shared_sums_add_up_and_are_made_once():
    random = np.random.default_rng(3)
    queries = [sorted(random.choice(30, size=n, replace=False).tolist()) for n in random.integers(0, 20, 25)]
    shared, values = SharedSums(queries, 30), random.integers(0, 1000, (30, 4))
    sums = np.zeros((shared.n_sets, 4), dtype=np.int64)
    asked = sorted({t for q in queries for t in q})
    np.add.at(sums, shared.set_of[asked], values[asked])
    assert (shared.scores(sums, len(queries)) == [values[q].sum(axis=0) for q in queries]).all()
    assert len(shared.steps) < sum(map(len, queries))


def plain_tree(conversations):
    nodes, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    for node in nodes:
        children[node[:-1]] += bool(node)
    for node, convs in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(convs), len(node), min(nodes[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, convs in nodes.items())


def test_prefix_tree_equals_a_plain_one(spark):
    random = np.random.default_rng(4)
    talks = {int(c): [("user" if k % 2 else None, ["hi", "", "déjà", None][random.integers(4)]) for k in range(random.integers(1, 7))]
             for c in random.choice(50_000, size=120, replace=False)}
    talks |= {60_000: [("user", "hi")] * 900, 60_001: [("user", "hi")] * 900}
    rows = [(c, None if k == 0 else k, role, text) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(7).withColumn("depth", F.lit("x"))
    silent = spark.createDataFrame([(70_000,), (70_001,), (60_000,), (None,)], "conv_id long")
    expected = plain_tree({c: [(r or "", t or "") for r, t in turns] for c, turns in talks.items()} | {70_000: [], 70_001: []})
    assert sorted(tuple(-1 if v is None else v for v in r) for r in prefix_tree(table, silent).collect()) == expected


def test_prefix_tree_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree(none).count() == 0
    assert [tuple(r)[:7] for r in prefix_tree(none, spark.createDataFrame([(4,)], "conv_id long")).collect()] == [(4, 0, None, 1, 0, 1, 0)]
