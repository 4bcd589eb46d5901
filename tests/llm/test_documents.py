"""Document operators against plain versions, on small made-up rows that include odd ones."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import identify_languages
from matchup_features.llm import languages, licences, near_duplicates, packing, repeats, token_counts
from matchup_features.llm.licences import scan_licences
from matchup_features.llm.mixing import mixed_documents, mixture, sainte_lague, water_fill

# Texts made up for these tests.
FILLER = "the quick brown fox jumps over the lazy dog while seven wizards boil a large pot of green tea near old stone bridges".split()


def words(seed, n):
    random = np.random.default_rng(seed)
    return [f"{FILLER[i]}{random.integers(50)}" for i in random.integers(len(FILLER), size=n)]


def table(spark, rows, extra=True):
    """Documents with columns whose names clash with those that operators make."""
    df = spark.createDataFrame([(i, t, s) for i, t, s in rows], "doc_id long, text string, source string")
    return df.withColumns({"row": F.lit(1), "size": F.lit("x"), "kept": F.lit(None).cast("boolean"), "score": F.lit(0.5)}) if extra else df


ODD = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "!?", "b"), (5, "one", "b"), (6, "one", "b"), (6, "one", "b")]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_packing_keeps_every_token_once(spark, tokenizer):
    rows = [*ODD, (7, "Ünïted don't 3.14, x\x1cy <|endoftext|> ΣΑΣ İ 漢字 " * 40, "c"), *((10 + k, " ".join(words(k, 30 + k)), "c") for k in range(40))]
    capacity = 64
    found = packing.pack_documents(table(spark, rows), capacity=capacity).collect()
    texts = Counter()
    for i, t, _ in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        texts.update((i, k, at, len(ids[at:at + capacity]), zlib.crc32(np.array(ids[at:at + capacity], dtype="<u4").tobytes()))
                     for k, at in enumerate(range(0, len(ids), capacity)))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == texts
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= capacity
    assert len(sequences) <= 1.1 * sum(r.length for r in found) / capacity + 1


def test_packing_in_rounds_leaves_no_half_empty_sequences(spark):
    pieces = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
                                      (F.col("id") % 37 + 1).alias("length"), F.lit(0).cast("long").alias("ids_crc32"))
    found = packing.pack(pieces, capacity=100, items_per_task=500, slack=0)
    assert found.count() == 3000
    full = found.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.count("n"), F.sum("n"), F.max("n")).first()
    assert full[2] <= 100 and full[0] <= full[1] / 100 * 1.02 + 1


def test_seats_go_to_the_highest_quotients():
    random = np.random.default_rng(1)
    for _ in range(20):
        shares, seats = random.integers(0, 50, 6), int(random.integers(1, 60))
        held = np.zeros(6, dtype=int)
        for _ in range(seats * bool(shares.sum())):
            held[np.argmax(shares / (2 * held + 1))] += 1
        assert sainte_lague(shares, seats).tolist() == held.tolist()


def test_excess_over_a_limit_is_shared_again():
    assert water_fill([10, 100, 100], [5, 2, 1], 150, 2).tolist() == pytest.approx([20, 130 * 2 / 3, 130 / 3])
    assert water_fill([0, 0], [1, 1], 0, 2).tolist() == [0, 0]


def test_mixture_meets_targets(spark):
    rows = [*ODD[:-1], *((k, " ".join(words(k, 20 + k % 90)), f"s{k % 4}") for k in range(10, 400))]
    found = mixture(table(spark, rows), block_words=8).toPandas()
    assert sorted(found["doc_id"]) == sorted(r[0] for r in rows)
    assert (found["size"] == [len(re.findall(r"[^\x20\x09-\x0D]+", dict((r[0], r[1] or "") for r in rows)[i])) for i in found["doc_id"]]).all()
    assert (found["taken"] <= 2 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source["taken"] - by_source["target"]) <= 16).all()
    again = mixture(table(spark, rows[::-1]), block_words=8).toPandas()
    assert dict(zip(found["doc_id"], found["taken"], strict=True)) == dict(zip(again["doc_id"], again["taken"], strict=True))
    docs = table(spark, rows)
    mixed = mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    counted = Counter()
    for r in mixed.collect():
        counted[r.doc_id] += len(r.text.split())
    assert counted == Counter({i: t for i, t in zip(found["doc_id"], found["taken"], strict=True) if t})


def test_repeated_passages_go_and_short_sentences_stay(spark):
    passage = ". ".join(" ".join(words(k, 15)) for k in range(4)) + "."
    own = [" ".join(words(100 + k, 30)) + "." for k in range(6)]
    rows = [*ODD, (20, f"{own[0]} Same here. {passage}", "x"), (21, f"{own[1]} {passage.upper()} {own[2]}\nSame here.", "x"),
            (22, f"{passage}\n{own[3]}", "x"), (23, f"{own[4]} {own[4]}", "x")]
    found = {r.doc_id: r for r in repeats.without_repeats(table(spark, rows)).collect()}
    texts = {i: t for i, t, _ in rows}
    assert found[20].text == texts[20] and found[1].text is None and found[2].text == ""
    assert found[21].text == f"{own[1]} {own[2]}\nSame here." and found[21].repeats_of == [20]
    assert found[22].text == own[3] or found[22].text.strip() == own[3]
    assert found[23].text == own[4]
    for i, r in found.items():
        kept, at = "", 0
        for a, b in r.removed:
            kept, at = kept + texts[i][at:a], b
        assert (r.text or "") == kept + (texts[i] or "")[at:]
        assert r.n_removed == len(texts[i] or "") - len(r.text or "")


def test_repeated_passages_go_wherever_they_start_and_end(spark):
    # Made-up texts that share 60 words from the middle of one sentence to the middle of another.
    passage, own = " ".join(words(200, 30)) + ". " + " ".join(words(201, 30)), [" ".join(words(210 + k, 25)) for k in range(4)]
    rows = [(1, f"{own[0]} {passage} {own[1]}.", "x"), (2, f"{own[2]} {passage} {own[3]}.", "x"), (3, "ha " * 50, "x")]
    found = {r.doc_id: r for r in repeats.without_repeats(table(spark, rows)).collect()}
    assert found[1].text == rows[0][1]
    assert found[2].text == f"{own[2]} {own[3]}." and found[2].repeats_of == [1]
    assert found[3].text.split() == ["ha"] * 20


def jaccard(a, b):
    def runs(t):
        w = t.lower().split()
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}
    return len(runs(a) & runs(b)) / len(runs(a) | runs(b))


def test_near_duplicates_match_all_pairs(spark):
    random = np.random.default_rng(5)
    rows = [*ODD]
    for group in range(12):
        base = words(group, 150)
        for copy in range(8):
            changed = list(base)
            for at in random.integers(150, size=copy // 2):
                changed[at] = f"new{random.integers(10**6)}"
            rows.append((100 + group * 10 + copy, " ".join(changed), "x"))
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, rows)).collect()}
    texts = {i: t for i, t, _ in rows if re.search(r"\w", t or "")}
    classes = {i: i for i, *_ in rows}
    for a in texts:
        for b in texts:
            if a < b and classes[a] != classes[b] and jaccard(texts[a], texts[b]) >= 0.8:
                low, high = sorted((classes[a], classes[b]))
                classes = {i: low if c == high else c for i, c in classes.items()}
    assert {i: r.class_id for i, r in found.items()} == classes
    assert all(r.kept == (r.doc_id == r.class_id) for r in found.values())


@pytest.mark.parametrize("block_rows", [2048, 50])
def test_copies_of_an_original_with_the_largest_id_are_one_class(spark, block_rows):
    # Copies made up so that each is similar to the original but not to the other copies.
    random, original = np.random.default_rng(6), words(900, 400)
    rows = [(5000, " ".join(original), "x")]
    for copy in range(300):
        changed = list(original)
        for at in random.choice(np.arange(3, 400, 6), size=7, replace=False):
            changed[at] = f"new{random.integers(10**9)}"
        rows.append((copy, " ".join(changed), "x"))
    assert min(jaccard(rows[0][1], t) for _, t, _ in rows[1:]) >= 0.8 > jaccard(rows[1][1], rows[2][1])
    found = near_duplicates.near_duplicates(table(spark, rows), block_rows=block_rows).collect()
    linked = [r for r in found if r.class_id == 0]
    assert len(linked) >= 0.99 * len(rows) and [r.doc_id for r in linked if r.kept] == [0]


def test_signatures_estimate_weighted_similarity():
    random, hits = np.random.default_rng(2), []
    for _ in range(60):
        keys = random.integers(0, 2**63, 300).astype(np.uint64)
        a, b = near_duplicates.signature(keys[:250], np.ones(250), 200), near_duplicates.signature(keys[50:], np.ones(250), 200)
        hits.append((a == b).mean())
    assert np.mean(hits) == pytest.approx(200 / 300, abs=0.02)
    assert len(near_duplicates.signature(keys[:1], np.ones(1), 200)) == 200


def test_languages_of_held_out_and_mixed_texts(spark):
    # Letters of two made-up languages.
    random = np.random.default_rng(3)
    sounds = {"aa": ["ba", "do", "ki", "lum", "ner"], "bb": ["scht", "ö", "pf", "ung", "ei"]}

    def speak(lang, n):
        return " ".join("".join(random.choice(sounds[lang], 3)) for _ in range(n))

    labelled = spark.createDataFrame([(speak(k, 40), k) for k in ("aa", "bb") for _ in range(20)] + [(None, "aa"), ("", "bb"), ("x", None)], "text string, lang string")
    model = languages.train(labelled)
    assert model.names == ["aa", "bb"]
    texts = {1: speak("aa", 30), 2: speak("bb", 30), 3: speak("aa", 60) + " " + speak("bb", 30), 4: None, 5: "", 6: "12 !?"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("lang_pred", F.lit(1))
    found = {r.doc_id: r for r in languages.identify(docs, model, with_row=True).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert found[1].languages == {"aa": 1.0} and found[3].score == pytest.approx(2 / 3, abs=0.05)
    assert found[1].row.lang_pred == 1
    untaught = languages.train(labelled.where("false"))
    assert {r.lang_pred for r in languages.identify(docs, untaught).collect()} == {"und"}


def test_documents_without_any_language_label_stay(spark):
    docs = table(spark, [*ODD[:5], (7, "Über 3 漢字", "c")]).withColumn("lang", F.lit(None).cast("string"))
    found = identify_languages(spark, docs, "")
    assert found.columns == docs.columns and sorted(r.doc_id for r in found.collect()) == [5, 7]


def test_missing_languages_are_filled_and_given_ones_stay(spark):
    rows = [(i, text * 20, lang) for i, (text, lang) in enumerate([("the old house ", "en"), ("das alte haus ", "de"), ("the old haus ", None), ("das haus ", None)])]
    docs = spark.createDataFrame([*rows, (9, "12 ½", "en")], "doc_id long, text string, lang string").withColumns({"lang_pred": F.lit("x"), "row": F.lit(1)})
    found = identify_languages(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.doc_id: (r.lang, r.lang_pred) for r in found.collect()} == {0: ("en", "x"), 1: ("de", "x"), 2: ("en", "x"), 3: ("de", "x")}


@pytest.mark.parametrize("expression, names, permissive", [
    ("MIT", ["mit"], True),
    ("GPL-2.0-only WITH Classpath-exception-2.0 OR MIT", ["gpl", "mit"], True),
    ("MIT AND (LGPL-2.1+ OR Apache-2.0) */", ["mit", "lgpl", "apache"], True),
    ("MIT OR Apache-2.0 AND GPL-3.0", ["mit", "apache", "gpl"], True),
    ("(MIT OR Apache-2.0) AND GPL-3.0", ["mit", "apache", "gpl"], False),
    ("CC0-1.0 OR CC-BY-SA-4.0", ["cc0", "cc"], True), ("MS-PL AND CDDL-1.1", ["ms-pl", "cddl"], False),
    ("MIT AND", ["mit"], None), ("(MIT", ["mit"], None), ("Unheard-1.0", [], None), ("", [], None),
])
def test_licence_expressions(expression, names, permissive):
    assert licences.evaluate(expression) == (names, permissive)


def test_licence_places_match_a_plain_search(spark):
    texts = {1: "Under the MIT License; see mit-license and MITlicense. Apache\nLicense", 2: None, 3: "", 4: "x " * 5000 + "GNU General Public License v3",
             5: "// SPDX-License-Identifier: (MIT OR GPL-2.0)\nété", 6: "mit license mit license", 7: "GNU Affero General Public License, or the ISC License"}
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for i, text in texts.items():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for phrase, label in licences.NAMES.items() for k in range(len(own)) if own[k:k + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(own), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        joined = " ".join(own)
        inside = {k for phrase in (*licences.NAMES, *licences.NOTICES, licences.TAG) for m in re.finditer(rf"(?<!\S)(?={phrase}(?!\S))", joined)
                  for k in range(m.start(), m.start() + len(phrase) + 1)}
        assert r.score == pytest.approx(len(inside) / (len(joined.encode()) + 2)) and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert found[5].labels == "gpl,mit" and found[5].permissive


def test_section_tokens_add_up(spark):
    texts = {1: "One line.\nÜber die Brücke\n\n\n  tail", 2: None, 3: "", 4: "\n", 5: "word " * 3000 + "\nend"}
    docs = spark.createDataFrame([(i, t, "a title") for i, t in texts.items()], "doc_id long, text string, title string")
    encoding, _ = token_counts.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = token_counts.section_tokens(docs).toPandas()
    for i, text in texts.items():
        own = found[found["doc_id"] == i].sort_values("section")
        assert own["n_tokens"].sum() == len(encoding.encode_ordinary(text or ""))
        assert "".join((text or "")[a:b] for a, b in zip(own["start"], own["end"], strict=True)) == (text or "")
    both = token_counts.section_tokens(docs, fields=("title", "text")).groupBy("doc_id").agg(F.sum("n_tokens")).collect()
    assert dict(map(tuple, both)) == {i: len(encoding.encode_ordinary("a title\n" + (t or ""))) for i, t in texts.items()}
    assert token_counts.attribute(np.array([3, 4, 2]), np.array([5, 4])) == (pytest.approx([2, 1]), pytest.approx([1, 0]))


@pytest.mark.parametrize("operator", [packing.pack_documents, mixture, repeats.without_repeats, near_duplicates.near_duplicates,
                                      scan_licences, token_counts.section_tokens])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_every_text_with_a_letter_gets_a_learned_language():
    model = languages.LanguageModel(["aa", "bb"], np.array([[1.0] * 64, [2.0] * 64]))
    assert [model.mixture(t) for t in ("½ ²", "12 !", "", None)] == [{}] * 4
    assert model.mixture("ℵ") == {"bb": 0.5} and set(model.mixture("ß")) <= {"aa", "bb"} and model.mixture("ß")
