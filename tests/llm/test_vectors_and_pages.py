"""Vector operators against all pairs, and page texts, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchup_features.llm.main_text import main_text, read_page
from matchup_features.llm.vector_duplicates import linked_vectors
from matchup_features.llm.vector_search import nearest


def test_vectors_match_all_pairs(spark):
    random = np.random.default_rng(4)
    held = random.standard_normal((200, 16))
    held[100:140] = held[:40] + 0.1 * random.standard_normal((40, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(held)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    units = held / np.linalg.norm(held, axis=1)[:, None]
    links = ((units @ units.T >= 0.9).sum(axis=1) - 1).tolist()
    found = {r.vec_id: r for r in linked_vectors(df, missed=1e-6).collect()}
    assert [found[i].n_links for i in range(200)] == links and sum(links) > 0
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 904))
    near = nearest(df, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect()
    for q in range(0, 200, 50):
        away = np.linalg.norm(held - held[q], axis=1)
        assert [r.vec_id for r in near if r.query_id == q] == np.argsort(away)[1:6].tolist()


def test_odd_lengths_and_repeated_vectors(spark):
    random = np.random.default_rng(6)
    rows = [(0, [1.0, 2.0]), (1, [3.0])] + [(i, random.standard_normal(8).tolist()) for i in range(10, 50)]
    df = spark.createDataFrame([*rows, rows[12], rows[12]], "vec_id long, embedding array<double>").coalesce(1)
    asked = rows[12][0]
    found = nearest(df, F.col("vec_id") == asked, k=10).collect()
    assert len(found) == 10 and len({r.vec_id for r in found}) == 10
    assert nearest(df.limit(0), F.lit(True)).count() == 0 and linked_vectors(df.limit(0)).count() == 0


def test_links_at_the_default_settings(spark):
    # Made-up vectors: 1,000 pairs with a cosine of 0.90 to 0.93.
    random = np.random.default_rng(8)
    one, other = (v / np.linalg.norm(v, axis=1)[:, None] for v in random.standard_normal((2, 1000, 64)))
    other -= (one * other).sum(axis=1)[:, None] * one
    other /= np.linalg.norm(other, axis=1)[:, None]
    cosine = random.uniform(0.9001, 0.93, 1000)[:, None]
    rows = [(2 * i + k, v.tolist()) for k, held in enumerate((one, cosine * one + np.sqrt(1 - cosine ** 2) * other)) for i, v in enumerate(held)]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("n_links > 0").count()
    assert found >= 1990


def test_page_text_without_template(spark):
    page = "<body><div><p>Join our club</div><p>Text {0} &amp; more<nav>Menu {0}</nav></body>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(6)] + [(7, None, None), (8, "http://b.example", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    expected = {i: f"Text {i} & more" for i in range(6)} | {7: "", 8: ""}
    for limit in (1000, 0):
        assert {r.page_id: r.text for r in main_text(df, broadcast_rows=limit).collect()} == expected


def test_recurring_parts_of_articles_and_rare_copies_stay(spark):
    # Made-up pages: a list item in every article, and a text without a marked article on 5 of 120 pages.
    article = "<body><div>Our club</div><article><ul><li>Salt</li><li>Item {0}</li></ul></article></body>"
    copied = "<body><div>Our club</div><div><p>A report that many carry</p></div><p>Page {0}</p></body>"
    rows = [(i, "http://a.example/x", (copied if i < 5 else article).format(i)) for i in range(120)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    expected = {i: f"A report that many carry\nPage {i}" if i < 5 else f"Salt\nItem {i}" for i in range(120)}
    for limit in (1000, 0):
        assert {r.page_id: r.text for r in main_text(df, broadcast_rows=limit).collect()} == expected


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article><p>Long text</p></article></div>",
    "<form action=x><main><p>Long text</p></main><div class='comments'><article>I disagree with all of it</article></div></form>",
    "<form action=x><p>Long text</p><div class='ad'>Buy</div></form>",
    "<div class='no-sidebar'><p>Long text</p></div><div class='share'>Share</div>",
    "<p>Long text</p><div class='sidebar'><p>The many, many links of this sidebar</p></div>",
    "<p>Long text</p><div id='cookie-notice'>We use more cookies than this page has words</div>",
    "<p>Long text</p><form>Sign up to our letter, it is much longer than the text <input name=a></form>",
    "<article><p>Long text</p></article><aside><article>A teaser of another text</article></aside>",
    "<article><p>Long text</p></article><div class='related'><article>A teaser of another text</article></div>",
    "<p>Long text</p><aside><article>A teaser of another text</article></aside>",
    "<form action=x><header>Site</header><p>Long text</p><div class='ad'>Buy</div></form><p class='footer'>Imprint</p>",
])
def test_wrappers_around_the_text_do_not_hide_it(page):
    assert read_page(f"<body>{page}</body>", "a.example") == "Long text"
