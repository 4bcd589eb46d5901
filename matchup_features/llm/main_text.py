"""Main text of web pages, without what a site's template repeats.

Each page is cut into nested elements. The digest of an element covers its whole
subtree; Spark counts on how many different pages of a host each digest occurs,
and elements that recur on many are deleted. What is unique to a page but marked
as a menu, advert, form or the like goes as well, however long it is, and if a page marks its
article, only that stays; teasers in a sidebar are no articles. Nothing inside a marked article is template for recurring
alone: articles may quote or repeat each other.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Container

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.llm.batches import map_columns
from matchup_features.session import freeze

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*'|["'])*+)>?|<[!?/][^>]*>?""", re.DOTALL)
_WORDS = re.compile(r"[a-z]+")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
#: Elements whose content isn't markup.
RAW = ("script", "style", "textarea", "title", "noscript", "template", "iframe")
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section select summary table tbody tfoot thead tr ul""".split())
#: Elements that are never main text.
OUTSIDE = frozenset("aside button datalist dialog footer form head menu nav object select svg".split())
#: Words in a class, id or role that mark what isn't main text.
MARKS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies
    disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo promoted related share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split())
#: Those of them that mark what readers wrote.
COMMENTS = frozenset("comment comments disqus".split())
#: A class or id with one of these words beside such a mark tells of the layout around the text.
LAYOUT = frozenset("has no with without layout".split())
#: Elements of a page's structure; a form around one of them is a wrapper of the page, not an input form.
STRUCTURE = frozenset("article footer h1 header main nav".split())
#: An open element is ended by the start of one of these.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}


class Element:
    """An open element: where its text starts among the page's blocks, and a running digest of its subtree.

    ``wrappers`` numbers the forms and marked elements around its text, which only count if the page has nothing else.
    """

    __slots__ = ("tag", "start", "digest", "outside", "article", "comments", "wrappers")

    def __init__(self, tag: str, start: int, outside: bool = False, article: bool = False, comments: bool = False, wrappers: tuple[int, ...] = ()):
        self.tag, self.start, self.outside, self.article, self.comments, self.wrappers = tag, start, outside, article, comments, wrappers
        self.digest = xxhash.xxh3_64(tag)


def marks_of(attributes: str) -> set[str]:
    """What the classes, ids and roles among ``attributes`` say about an element, but for those that tell of the layout."""
    names = (set(_WORDS.findall(name)) for value in _NAMED.findall(attributes) for name in value.lower().split())
    return {mark for words in names if not words & LAYOUT for mark in words & MARKS}


def read_page(page: str, host: str, template: Container[int] = (), seen: Callable[[int], None] | None = None) -> str:
    """The main text of ``page``, one line for each block, without elements whose digest is in ``template``.

    ``seen`` gets the digest of each element that may be template.
    """
    blocks: list[tuple[str, bool, tuple[int, ...]]] = []  # text, whether it stands in a marked article, and its wrappers
    text: list[str] = []
    stack = [Element(host, 0)]
    of_the_page: list[bool] = []  # for each wrapper, whether it turned out to be a form around the page

    def end_block() -> None:
        if text:
            line = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if line:
                stack[-1].digest.update(line)
                if not stack[-1].outside:
                    blocks.append((line, stack[-1].article, stack[-1].wrappers))

    def end_element() -> None:
        end_block()
        element = stack.pop()
        own = element.digest.intdigest()
        stack[-1].digest.update(own.to_bytes(8, "little"))
        if element.tag in ("html", "body") or element.article and not element.wrappers:
            return
        own = xxhash.xxh3_64_intdigest(own.to_bytes(8, "little"), xxhash.xxh3_64_intdigest(host)) - (1 << 63)
        if seen:
            seen(own)
        if own in template:
            del blocks[element.start:]

    at, size = 0, len(page)
    while at < size:
        found = _MARKUP.search(page, at)
        if not found:
            text.append(page[at:])
            break
        text.append(page[at:found.start()])
        at = found.end()
        if not (tag := (found[2] or "").lower()):
            continue
        if found[1]:
            if tag in BLOCKS and any(e.tag == tag for e in stack[1:]):
                while stack[-1].tag != tag:
                    end_element()
                end_element()
            elif tag in OUTSIDE and stack[-1].tag == tag:
                end_element()
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = close.end() if close else size
            continue
        if tag == "br" or tag in ("td", "th", "img"):
            text.append(" ")
        if tag not in BLOCKS and tag not in OUTSIDE:
            continue
        end_block()
        while len(stack) > 1 and tag in ENDED_BY.get(stack[-1].tag, ()):
            end_element()
        if tag in VOID or found[3].endswith("/"):
            continue
        above = stack[-1]
        if tag in STRUCTURE:
            for e in stack:
                if e.tag == "form":
                    of_the_page[e.wrappers[-1]] = True
        marks = marks_of(found[3]) if tag not in ("html", "body") else set()
        comments, wrappers = above.comments or bool(marks & COMMENTS), above.wrappers
        marked = tag in ("article", "main") and not comments
        if tag == "form" or marks and not marked or marked and above.outside:
            wrappers = (*wrappers, len(of_the_page))
            of_the_page.append(False)
        outside = not marked and (above.outside or comments or tag in OUTSIDE and tag != "form" or tag == "header" and not above.article)
        stack.append(Element(tag, len(blocks), outside, above.article or marked, comments, wrappers))
    while len(stack) > 1:
        end_element()
    end_block()
    found = [(sum(not of_the_page[k] for k in wrappers), not article, line) for line, article, wrappers in blocks]
    best = min((f[:2] for f in found), default=None)  # the fewest wrappers, then what a marked article holds
    return "\n".join(line for *place, line in found if tuple(place) == best)


def main_text(pages: DataFrame, min_pages: int = 5, min_share: float = 0.05, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    An element outside marked articles is template if it occurs on at least ``min_pages`` pages of one host
    whose html differs, and on at least ``min_share`` of all such pages there; pages without a url count as one host. Digests of up to
    ``broadcast_rows`` template elements go to all tasks; more are joined to the
    pages that hold them. Null html counts as empty, and an empty page has the text ``''``.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))

    def elements():
        def run(columns):
            page, place, digest = [], [], []
            for site, source in zip(columns["host"], columns["html"], strict=True):
                own: set[int] = set()
                read_page(source, site, seen=own.add)
                own_site = xxhash.xxh3_64_intdigest(site) - (1 << 63)
                own.add(own_site)  # counts the host's pages
                page += [xxhash.xxh3_64_intdigest(source) - (1 << 63)] * len(own)
                place += [own_site] * len(own)
                digest += own
            return {"page": page, "site": place, "digest": digest}
        return run

    def texts(known: Container[int] | None):
        def make():
            def run(columns):
                found = [read_page(source or "", site, known if known is not None else set(own or ()))
                         for source, site, own in zip(columns["html"], columns["host"], columns["template"], strict=True)]
                return {"page_id": columns["page_id"], "url": columns["url"], "text": found, "n_chars": [len(t) for t in found]}
            return run
        return make

    result = "page_id long, url string, text string, n_chars long"
    with_host = pages.withColumn("host", host)
    held = map_columns(with_host.where("html is not null").select("host", "html"), elements, "page long, site long, digest long")
    often = freeze(held.distinct().groupBy("site", "digest").agg(F.count("page").alias("n")).where(F.col("n") >= min_pages))
    sizes = often.where("digest = site").select("site", F.col("n").alias("pages"))
    template = freeze(often.where("digest <> site").join(sizes, "site").where(F.col("n") >= min_share * F.col("pages")).select("digest"))
    none = F.lit(None).cast("array<bigint>")
    if template.count() <= broadcast_rows:
        return map_columns(with_host.withColumn("template", none), texts(frozenset(r[0] for r in template.collect())), result)
    by_page = held.join(template, "digest").select("page", "digest").distinct().groupBy("page").agg(F.collect_list("digest").alias("template"))
    keyed = map_columns(with_host, lambda: lambda c: c | {"page": [xxhash.xxh3_64_intdigest(h or "") - (1 << 63) for h in c["html"]]},
                        "page_id long, url string, html string, host string, page long")
    return map_columns(keyed.join(by_page, "page", "left"), texts(None), result)
