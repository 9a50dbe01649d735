"""Main text of web pages, by a style tree of each site.

The pages of one host are merged into a style tree: containers with the same
tags and classes on the way from the root are one node. The importance of a
node is the entropy of its content over the host's pages, between 0 (the same
everywhere) and 1 (different on every page). Where a host's pages differ, a
branch that stays the same is boilerplate and is cut from each page.

Presentation counts as well. Elements made for navigation, forms, adverts,
notices or comments have no importance, whatever they contain, since menus and
adverts often differ from page to page. If a page marks its article, only that
part is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwise.llm.scratch import Scratch
from cropwise.llm.words import text_chunks
from cropwise.session import ship_code

#: A branch is cut below this importance, relative to the most varied branch of its host.
MIN_IMPORTANCE = 0.2
#: Pages of a host that must have a branch before it is judged.
MIN_PAGES = 10

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|textarea|iframe|svg|math|object|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_LEAF = _INLINE | frozenset("p h1 h2 h3 h4 h5 h6 br hr pre blockquote html".split())
#: Elements that the next block ends, whether or not they are closed.
_PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 pre".split())
_BOILERPLATE = frozenset("nav footer aside form button menu dialog head".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer form menu nav navbar navigation newsletter notice notices popup promo promoted related search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE = frozenset(("article", "main"))


def _names(attributes: str) -> list[str]:
    return sorted({n for m in _ATTRIBUTE.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()})


def _is_boilerplate(tag: str, names: list[str], in_article: bool) -> bool:
    if tag in _BOILERPLATE or tag == "header" and not in_article:
        return True
    return tag not in ("body", "html", "main") and any(part in _BOILERPLATE_NAMES for n in names for part in (n, *re.split(r"[-_]", n)[:1]))


def blocks(html: str) -> list[tuple[str, bool, str]]:
    """The text blocks of a page in order: path of containers, whether inside an article, text. Boilerplate elements are left out."""
    # An entry of the stack: tag, path, whether in an article, whether in boilerplate.
    stack, out, text, at = [("", "", False, False)], [], [], 0

    def end_block() -> None:
        body = " ".join(unescape("".join(text)).split())
        if body:
            out.append((stack[-1][1], stack[-1][2], body))
        text.clear()

    for m in _TOKEN.finditer(html):
        if m.start() > at and not stack[-1][3]:
            text.append(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in _INLINE:
            continue
        end_block()
        if not m["end"] and stack[-1][0] in _PARAGRAPH:
            stack.pop()
        if m["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in _VOID and tag not in _LEAF and not m["rest"].endswith("/"):
            if tag in ("li", "td", "th", "tr", "dt", "dd", "option", "body") and stack[-1][0] == tag:
                stack.pop()
            if tag == "body" and stack[-1][0] == "head":
                stack.pop()
            _, path, article, gone = stack[-1]
            names = _names(m["rest"]) if m["rest"] else []
            stack.append((tag, f"{path}/{'.'.join((tag, *names))}", article or tag in _ARTICLE or "main" in names, gone or _is_boilerplate(tag, names, article)))
        elif tag in _LEAF and m["rest"] and _is_boilerplate("", _names(m["rest"]), True):
            stack.append((tag, stack[-1][1], stack[-1][2], True))
    if at < len(html) and not stack[-1][3]:
        text.append(html[at:])
    end_block()
    return out


def main_text(html: str, unimportant: frozenset[str] = frozenset()) -> str:
    """The blocks of a page without those in unimportant branches, joined by spaces."""
    found = blocks(html)
    if any(article for _, article, _ in found):
        found = [b for b in found if b[1]]
    return " ".join(text for path, _, text in found if not any(path == p or path.startswith(p + "/") for p in unimportant))


def _style_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each container of each page once, with a hash of its own text."""
    for batch in text_chunks(batches, "html"):
        hosts, paths, contents = [], [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            nodes: dict[str, list[str]] = {}
            for path, _, text in blocks(html):
                nodes.setdefault(path, []).append(text)
            hosts += [host] * len(nodes)
            paths += nodes
            contents += [_text_hash(" ".join(t)) for t in nodes.values()]
        yield pa.record_batch({"host": pa.array(hosts, pa.string()), "path": pa.array(paths, pa.string()), "content": pa.array(contents, pa.int64())})


def _text_hash(text: str) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """(host, unimportant): paths of the style tree whose content hardly varies although the host's pages do."""
    nodes = pages.select("host", "html").mapInArrow(_style_nodes, "host string, path string, content long")
    variants = nodes.groupBy("host", "path", "content").agg(F.count("*").alias("n"))
    entropy = F.expr("(ln(sum(n)) - sum(n * ln(n)) / sum(n)) / ln(greatest(sum(n), 2))")
    importance = variants.groupBy("host", "path").agg(F.sum("n").alias("pages"), entropy.alias("importance")).where(F.col("pages") >= MIN_PAGES)
    most = importance.groupBy("host").agg(F.max("importance").alias("most"))
    low = importance.join(most, "host").where((F.col("most") > 0.5) & (F.col("importance") < MIN_IMPORTANCE * F.col("most")))
    return low.groupBy("host").agg(F.collect_list("path").alias("unimportant"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space. A null or empty html, or one
    without main text, gives an empty text. Pages without a host in their url
    count as one site. Repeated rows each give a row.
    """
    ship_code(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), host.alias("host"))
    # Written first, so that both sides of the join are dealt out for it alone and Spark can split a large host.
    unimportant = Scratch(pages.sparkSession, "page-text").save(unimportant_branches(pages), "unimportant")
    marked = pages.join(unimportant.hint("merge"), "host", "left").select("page_id", "url", "html", "unimportant")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "html"):
            texts = [main_text(h, frozenset(u or ())) for h, u in zip(batch.column("html").to_pylist(), batch.column("unimportant").to_pylist(), strict=True)]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    kinds = dict(marked.dtypes)
    return marked.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
