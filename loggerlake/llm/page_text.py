"""Main text of web pages, without markup and without what a host repeats on its pages.

A page is read as blocks of text. Blocks in menus, footers, adverts, forms and
the like are marked as such by their elements. If a page declares its article,
all unmarked blocks of the article are its text, whatever other pages hold. On
other pages every unmarked block may be text or boilerplate without a mark, and
the host's suffix array decides:
the word streams of its pages are taken together, and a run of words that also
occurs on pages with other content is boilerplate. Only runs of ``RUN_WORDS``
words or more count, so suffixes need sorting by their first ``RUN_WORDS``
words alone: suffixes that agree in these are neighbours in the array, and Spark
brings them together as a group.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loggerlake.llm.url_templates import url_host

#: Words of a repeated run at least.
RUN_WORDS = 8

#: Outside quotes a tag holds no ``<``, so broken markup is never read further than to the next tag.
_ATTRIBUTES = r"""(?:"[^"]*+"|'[^']*+'|[^'"<>])*+"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>", re.S)
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "object"}
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in _RAW}
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "fieldset", "head"}
_BLOCKS = {
    *("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6".split()),
    *("header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()),
}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_NAMED = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Names in an element's class, id or role that mark it as something other than the article.
_ASIDE_NAMES = set(
    "ad ads adv advert advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice notices alert popup modal overlay "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar complementary footer contentinfo header masthead search login signup subscribe newsletter "
    "comment comments disqus respond replies related recommended share sharing social widget pagination pager toolbar".split()
)
#: Words that may stand around these in a longer name, as in ``site-footer`` or ``comment-list``.
_AROUND = set("site page post entry top list box bar links buttons area section container wrapper block".split())
_ARTICLE_NAMES = {"main", "articlebody"}
#: Elements whose names say nothing against the text inside, unless an article's names tell that it is not the page's own.
_NEVER_ASIDE = {"html", "body", "main", "article"}
#: Wrappers with these names hold articles other than the page's own.
_OTHER_ARTICLES = set("ad ads advert advertisement sponsored promo comment comments disqus respond replies related recommended".split())


class Block(NamedTuple):
    """One block's text; ``article``: inside the declared article; ``aside``: marked as no text of the article."""

    text: str
    article: bool
    aside: bool


def _aside_names(names: list[str]) -> set[str]:
    """The marking words of those names that consist of nothing else but words that may stand around them."""
    found = set()
    for name in names:
        parts = set(re.split(r"[^a-z]+", name)) - {""}
        if parts <= _ASIDE_NAMES | _AROUND:
            found |= parts & _ASIDE_NAMES
    return found


def page_blocks(html: str) -> list[Block]:
    """Blocks of visible text in page order, with references decoded and white space made single.

    An article declared inside a marked wrapper counts as if it stood outside,
    unless the wrapper holds other articles, such as comments or related ones.
    """
    blocks: list[Block] = []
    pending: list[str] = []
    opened: list[tuple[str, tuple[bool, bool, bool]]] = []
    open_count: Counter[str] = Counter()
    never_closed: set[str] = set()
    article = aside = others = False
    at = 0

    def close_block() -> None:
        if pending:
            if text := " ".join(unescape("".join(pending)).split()):
                blocks.append(Block(text, article, aside))
            pending.clear()

    while at < len(html):
        found = _MARKUP.search(html, at)
        pending.append(html[at : found.start()] if found else html[at:])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name == "br":
            pending.append(" ")
        if found[1]:
            if name in _BLOCKS:
                close_block()
            while open_count[name]:
                own, before = opened.pop()
                open_count[own] -= 1
                if own == name:
                    article, aside, others = before
                    break
            continue
        if name in _RAW:
            if name == "noscript" or not found[3].endswith("/"):
                end = None if name in never_closed else _RAW_END[name].search(html, at)
                if end is None:
                    never_closed.add(name)
                at = end.end() if end else len(html) if name in ("script", "style") else at
            continue
        if name in _BLOCKS:
            close_block()
        if name in _EMPTY or not (name in _BLOCKS or name in _ASIDE):
            continue
        names = [w for _, *value in _NAMED.findall(found[3]) for w in "".join(value).lower().split()] if "=" in found[3] else []
        marks = _aside_names(names)
        if name in _NEVER_ASIDE:  # but an article may be a comment or a related one
            marks &= _OTHER_ARTICLES if name == "article" else set()
        opened.append((name, (article, aside, others)))
        open_count[name] += 1
        if name in _ASIDE or marks:
            aside, others = True, others or name in ("nav", "aside", "footer") or bool(marks & _OTHER_ARTICLES)
        elif name in ("article", "main") or "articlebody" in names:
            article, aside = True, aside and others
        elif any(w in _ARTICLE_NAMES for n in names for w in re.split(r"[^a-z]+", n)):
            article = True
    close_block()
    return blocks


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page: the declared article's text, or else its unmarked blocks; and hashes of the word runs outside an article."""
    for batch in batches:
        texts, loose, runs, contents = [], [], [], []
        for html in batch.column("html").to_pylist():
            blocks = page_blocks(html or "")
            main = [b.text for b in blocks if b.article and not b.aside]
            free = [] if main else [b.text for b in blocks if not b.aside]
            words = " ".join(free or [b.text for b in blocks if not b.article]).split()
            texts.append("\n".join(main))
            loose.append(free)
            runs.append([_run_hash(words[i : i + RUN_WORDS]) for i in range(len(words) - RUN_WORDS + 1)])
            contents.append(xxhash.xxh64_intdigest(max(main or free, key=len, default="")) >> 1)
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("page_id", "url", "host")),
                pa.array(texts, pa.string()),
                pa.array(loose, pa.list_(pa.string())),
                pa.array(runs, pa.list_(pa.int64())),
                pa.array(contents, pa.int64()),
            ],
            ["page_id", "url", "host", "text", "loose", "runs", "content"],
        )


def _run_hash(words: list[str]) -> int:
    return xxhash.xxh64_intdigest(" ".join(words)) >> 1


def unique_runs(blocks: list[str], repeated: set[int]) -> str:
    """Blocks without the words that lie in a repeated run; blocks that lose all words go."""
    words = " ".join(blocks).split()
    covered = bytearray(len(words))
    for i in range(len(words) - RUN_WORDS + 1):
        if _run_hash(words[i : i + RUN_WORDS]) in repeated:
            covered[i : i + RUN_WORDS] = b"\x01" * RUN_WORDS
    kept, at = [], 0
    for block in blocks:
        own = block.split()
        left = [w for n, w in enumerate(own, at) if not covered[n]]
        at += len(own)
        if left:
            kept.append(" ".join(left))
    return "\n".join(kept)


def _strip_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        loose, repeated = batch.column("loose").to_pylist(), batch.column("repeated").to_pylist()
        texts = [unique_runs(blocks, set(known or ())) for blocks, known in zip(loose, repeated, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` of every page.

    ``text`` holds the article's blocks, joined by line breaks. Null or empty
    HTML gives an empty text. Pages that share their longest block count as one
    page when runs are compared, so copies of an article don't erase each other.
    Pages without a host have no neighbours to compare with but one another.
    Repeated rows stay; ``page_id`` should be unique, as copies of it would
    share what was found repeated. Columns other than ``page_id``, ``url`` and
    ``html`` are ignored.
    """
    rows = pages.select(
        "page_id", F.col("url").cast("string").alias("url"), url_host(F.coalesce("url", F.lit(""))).alias("host"), F.col("html").cast("string").alias("html")
    )
    key = f"page_id {dict(pages.dtypes)['page_id']}, url string"
    found = "loose array<string>, runs array<bigint>, content bigint"
    read = rows.mapInArrow(_read_pages, f"{key}, host string, text string, {found}").checkpoint()
    undeclared = read.where(F.size("loose") > 0)
    runs = read.select("host", "content", F.explode("runs").alias("run"))
    repeated = runs.groupBy("host", "run").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high")
    on_page = (
        undeclared.select("page_id", "host", F.explode("runs").alias("run"))
        .join(repeated.select("host", "run"), ["host", "run"])
        .groupBy("page_id")
        .agg(F.collect_set("run").alias("repeated"))
    )
    judged = undeclared.select("page_id", "url", "loose").join(on_page, "page_id", "left").mapInArrow(_strip_repeated, f"{key}, text string")
    declared = read.where(F.size("loose") == 0).select("page_id", "url", "text")
    return declared.unionByName(judged).withColumn("n_chars", F.length("text").cast("bigint"))
