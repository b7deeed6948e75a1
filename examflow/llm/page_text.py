"""Main text of web pages, by deducing the template that a host's pages share.

The tokens of a page are its container elements, named by their path with classes and
ids. A token's occurrence vector says how often each page of the host has it; tokens with
equal vectors form an equivalence class. The vectors themselves are never built: a sum of
random page numbers, each times the token's count, is equal for equal vectors and adds up
in any order. The class that covers most pages, once each, is the template, and nests by
its paths. The slot that holds the article is then read from every page; menus, adverts,
comments and the like are left out wherever they stand.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.stored import store
from examflow.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|select|title|object)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|</?[a-z!?][^>]*+>", re.S | re.I)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"[\x20\x09-\x0D]+")

CONTAINERS = {"article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "menu", "dialog",
              "table", "ul", "ol", "dl", "blockquote", "figure", "details", "fieldset", "center", "button"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "pre", "hr", "figcaption",
                       "address", "summary", "caption", "legend", "body", "html", "head", "option"}
SPACED = {"br", "td", "th", "img", "input"}
LEFT_OUT = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset", "button"}
ARTICLES = {"article", "main"}
# Words in a class, id or role that mark parts other than the article.
LEFT_OUT_NAMES = {
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "header", "masthead", "footer",
    "sidebar", "aside", "complementary", "notice", "cookie", "cookies", "consent", "gdpr", "banner", "alert", "popup",
    "modal", "ad", "ads", "adsense", "advert", "adverts", "advertisement", "promo", "sponsor", "sponsored", "form",
    "search", "login", "newsletter", "subscribe", "signup", "share", "sharing", "social", "related", "recommended",
    "comment", "comments", "respond", "disqus", "replies", "widget", "contentinfo"}


@dataclass
class Page:
    """Texts of a page by container path, and how often each container occurs."""

    blocks: list[tuple[str, str]] = field(default_factory=list)
    containers: dict[str, int] = field(default_factory=dict)

    def characters(self) -> dict[str, int]:
        """Characters of text within each container, nested ones included."""
        sizes = dict.fromkeys(self.containers, 0)
        for path, text in self.blocks:
            while path:
                sizes[path] += len(text)
                path = path.rpartition(">")[0]
        return sizes


def _is_left_out(tag: str, names: list[str], in_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True
    return tag not in ARTICLES and any(word in LEFT_OUT_NAMES for name in names for word in re.split(r"[^a-z0-9]+", name))


def parse_page(source: str) -> Page:
    """Split a page into blocks of text; parts that never belong to an article are skipped."""
    page, pieces = Page(), []
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, left out

    def close_block() -> None:
        text = SPACE.sub(" ", html.unescape("".join(pieces))).strip(" ")
        pieces.clear()
        if text and not stack[-1][2]:
            page.blocks.append((stack[-1][1], text))

    at = 0
    for token in TOKEN.finditer(source):
        pieces.append(source[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in SPACED:
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        close_block()
        if tag not in CONTAINERS:
            continue
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if depth:
                del stack[depth:]
            continue
        names = sorted((m[2] or m[3] or m[4] or "").lower() for m in NAMED.finditer(token[4] or ""))
        _, above, out = stack[-1]
        out = out or _is_left_out(tag, names, any(s[0] in ARTICLES for s in stack))
        name = re.sub(r"[>\s]+", ".", ".".join([tag, *names]))
        path = f"{above}>{name}" if above else name
        stack.append((tag, path, out))
        if not out:
            page.containers[path] = page.containers.get(path, 0) + 1
    pieces.append(source[at:])
    close_block()
    return page


def _is_article(path: str) -> bool:
    return path.rpartition(">")[2].partition(".")[0] in ARTICLES


def own_slot(page: Page) -> str:
    """The article's container judged by one page alone; empty for the whole page."""
    sizes = page.characters()
    total = sum(len(text) for _, text in page.blocks)
    single = [p for p, n in page.containers.items() if n == 1]
    articles = [p for p in single if _is_article(p) and sizes[p]]
    if articles:
        return max(articles, key=lambda p: (sizes[p], p))
    return max((p for p in single if sizes[p] >= 0.7 * total > 0), key=lambda p: (p.count(">"), p), default="")


def text_in_slot(page: Page, slot: str | None) -> str:
    if slot is None or (slot and slot not in page.containers):
        slot = own_slot(page)
    return "\n".join(text for path, text in page.blocks if not slot or path == slot or path.startswith(slot + ">"))


def host_slots(pages: DataFrame) -> DataFrame:
    """``host, slot``: where each host's template holds the article.

    Rows are one per host and container path before any grouping by host, so a host with
    a large share of all pages spreads over tasks.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for host, number, source in zip(*(batch.column(i) for i in range(3))):
                page = parse_page(source.as_py() or "")
                sizes = page.characters()
                rows.append((host.as_py(), number.as_py(), "", 1, sum(len(text) for _, text in page.blocks)))
                rows += [(host.as_py(), number.as_py(), path, n, sizes[path]) for path, n in page.containers.items()]
            types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["host", "number", "path", "n", "chars"])

    found = pages.select("host", F.shiftrightunsigned(F.xxhash64("page_id", "html"), 20).alias("number"), "html").mapInArrow(
        tokens, "host string, number long, path string, n long, chars long")
    totals = found.groupBy("host", "path").agg(
        F.sum(F.col("number").cast("decimal(38,0)") * F.col("n")).alias("vector"), F.count("*").alias("pages"),
        F.max("n").alias("most"), F.sum("chars").alias("chars"))
    totals = store(totals, "page-tokens")
    whole = totals.where("path = ''").select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    tokens_once = totals.where("most = 1 AND path <> ''").join(whole, "host").where("2 * pages > all_pages")
    template = tokens_once.groupBy("host", "vector").agg(
        F.max(F.struct("pages", F.lit(1).alias("one"))).alias("covers"), F.count("*").alias("tokens")).groupBy("host").agg(
        F.max(F.struct("covers", "tokens", "vector")).alias("best")).select("host", F.col("best.vector").alias("vector"))
    last = F.element_at(F.split("path", ">"), -1)
    article = F.element_at(F.split(last, "\\."), 1).isin(*ARTICLES) & (F.col("chars") > 0)
    depth = F.size(F.split("path", ">")).cast("long")
    return tokens_once.join(template, ["host", "vector"]).where(article | (F.col("chars") >= 0.7 * F.col("all_chars"))).groupBy(
        "host").agg(F.max(F.struct(article.alias("a"), F.when(article, F.col("chars")).otherwise(depth).alias("s"),
                                   "path")).alias("best")).select("host", F.col("best.path").alias("slot"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every whole page: ``page_id, url, text, n_chars``.

    Blocks stand in page order, one to a line, with character references decoded and
    white space runs made one space. A page without its host's article slot, or whose host
    has no clear template, is judged on its own. A null or empty page has an empty text;
    pages with a null url form one host. Repeated rows are repeated.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_in_slot(parse_page(source.as_py() or ""), slot.as_py())
                     for source, slot in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return rows.join(store(host_slots(rows), "slots"), "host", "left").select("page_id", "url", "html", "slot").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(read_table(spark, folder, "pages"))
