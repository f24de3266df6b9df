"""Main text of web pages, without what a site repeats around it.

Element subtrees outside the running text are hashed and counted per host. Those that recur on many pages
of a host are its template and are deleted, as are elements that by name hold no article text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from html import unescape
from operator import or_

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import checkpointed

# A template's subtree is on at least so many pages of its host, and on at least this share of them.
RECURRING = ((10, 0.01), (3, 0.5))
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|noscript|template|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements that never hold article text, and those that do only if they are wrapped around it.
NO_TEXT = set("nav footer aside button select menu object".split())
DOUBTFUL = set("form dialog".split())
# Whole names in class or id, and roles, that say the same as a doubtful element.
NO_TEXT_NAMES = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|primary|secondary|mobile|user|reader)[-_]+)*"
    r"(?:ads?|adverts?|advertisements?|advertising|sponsored|promo|cookies?|gdpr|popup|modal|newsletter|subscribe|notices?|nav|navbar|navigation"
    r"|menu|breadcrumbs?|pagination|pager|sidebar|footer|masthead|(?P<comment>comments?|disqus)|(?P<header>header))"
    r"(?:[-_]+(?:left|right|top|bottom|bar|banner|box|list|area|section|items?|wrapper|container|inner|body|text|content|thread|consent|notice"
    r"|slot|unit|links|signup|form|author|meta|reply|replies|widget|panel|\d+))*"
    r"|share-buttons|share-links|social-links|social-share|related-articles|related-links|related-posts|search-box|search-form|login-form"
)
NO_TEXT_ROLES = set("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
HOLDERS = set("body html article main h1 h2 h3 h4 h5 h6".split())
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main"
    " nav ol p pre section summary table tbody td tfoot th thead tr ul aside footer form".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
TEMPLATES = set("div section header nav aside footer form figure".split())
# Elements that end when the next of their kind begins, unless one of the second kind was opened between them.
NEXT_ENDS = {
    "p": ({"p"}, BLOCKS - {"p"}), "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
SPACE = re.compile(r"\s+")
KEPT, IN_DOUBT, DROPPED = range(3)


def _judged(tag: str, attributes: str, in_article: bool) -> int:
    """What an element's tag, class, id and role say about the text in it."""
    if tag in NO_TEXT:
        return DROPPED
    found = IN_DOUBT if tag in DOUBTFUL or tag == "header" and not in_article else KEPT
    for name, value in NAMES.findall(attributes) if "=" in attributes else ():
        words = value.strip("\"'").lower().split()
        if name.lower() == "role":
            said = [] if tag in HOLDERS or NO_TEXT_ROLES.isdisjoint(words) else [IN_DOUBT]
        else:
            names = [m for m in map(NO_TEXT_NAMES.fullmatch, words) if m and not (m["header"] and in_article)]
            # A comment may be marked up as an article of its own.
            said = [DROPPED if m["comment"] else IN_DOUBT for m in names if tag not in HOLDERS or m["comment"] and tag == "article"]
        found = max([found, *said])
    return found


class Page:
    """Blocks of text, each with the innermost element around it, and the subtrees a template may hold.

    Every element knows only its parent, so memory and time stay linear however deep unclosed elements nest.
    """

    def __init__(self, html: str):
        self.blocks: list[tuple[str, int]] = []
        self.spans: list[list] = []  # tag, judgement, start, end, number of the parent or -1
        self.html, self.opened, self.count = html, [], Counter()
        parts, at = [], 0
        for found in TOKEN.finditer(html):
            if found.start() > at:
                parts.append(html[at : found.start()])
            at = found.end()
            tag = (found["tag"] or "").lower()
            if tag == "br":
                parts.append(" ")
            if tag in BLOCKS:
                self._block(parts)
            if found["end"]:
                if self.count[tag]:
                    last = next(k for k in range(len(self.opened) - 1, -1, -1) if self.spans[self.opened[k]][0] == tag)
                    if any(self.spans[k][0] in BLOCKS or self.spans[k][1] for k in self.opened[last:]):
                        self._block(parts)
                    self._close(last, at)
            elif tag and tag not in EMPTY and (tag in BLOCKS or tag in NO_TEXT or tag in DOUBTFUL or found["attributes"]):
                self._end_before(tag, found.start())
                judged = _judged(tag, found["attributes"], bool(self.count["article"] or self.count["main"]))
                if judged:
                    self._block(parts)
                self.spans.append([tag, judged, found.start(), len(html), self.opened[-1] if self.opened else -1])
                self.opened.append(len(self.spans) - 1)
                self.count[tag] += 1
        parts.append(html[at:])
        self._block(parts)
        self._keep_wrappers()

    def _block(self, parts: list[str]) -> None:
        """Ends the block whose parts were gathered."""
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            self.blocks.append((text, self.opened[-1] if self.opened else -1))
        parts.clear()

    def _close(self, first: int, at: int) -> None:
        for k in self.opened[first:]:
            self.spans[k][3] = at
            self.count[self.spans[k][0]] -= 1
        del self.opened[first:]

    def _end_before(self, tag: str, at: int) -> None:
        """Closes the element that ends because this one begins."""
        ended, between = NEXT_ENDS.get(tag, ((), ()))
        if any(self.count[t] for t in ended):
            for k in range(len(self.opened) - 1, -1, -1):
                around = self.spans[self.opened[k]][0]
                if around in ended:
                    return self._close(k, at)
                if around in between:
                    return None
        return None

    def _under(self, marked: list[bool]) -> list[bool]:
        """Whether each element or one around it is marked."""
        out: list[bool] = []
        for mark, span in zip(marked, self.spans):
            out.append(mark or span[4] >= 0 and out[span[4]])
        return out

    def _article(self, gone: list[bool]) -> list[tuple[str, int]]:
        """Blocks outside the elements that are gone: those of the marked article, or all if the page marks none."""
        gone = self._under(gone)
        left = [b for b in self.blocks if b[1] < 0 or not gone[b[1]]]
        tags = {span[0] for span, g in zip(self.spans, gone) if not g}
        main = next((tag for tag in ("article", "main") if tag in tags), None)
        if main is None:
            return left
        inside = self._under([span[0] == main for span in self.spans])
        return [b for b in left if b[1] >= 0 and inside[b[1]]]

    def _sizes(self, blocks: list[tuple[str, int]]) -> tuple[list[int], int]:
        """Length of the text in each element, and of all text."""
        size = [0] * len(self.spans)
        for text, inner in blocks:
            if inner >= 0:
                size[inner] += len(text)
        for k in range(len(size) - 1, -1, -1):
            if self.spans[k][4] >= 0:
                size[self.spans[k][4]] += size[k]
        return size, sum(len(text) for text, _ in blocks)

    def _keep_wrappers(self) -> None:
        """An element in doubt stays if most of the article's text is in it."""
        if any(span[1] == IN_DOUBT for span in self.spans):
            size, whole = self._sizes(self._article([span[1] == DROPPED for span in self.spans]))
            for span, n in zip(self.spans, size):
                if span[1] == IN_DOUBT:
                    span[1] = KEPT if 2 * n > whole else DROPPED

    def templates(self) -> list[tuple[int, int]]:
        """Hash and number of each subtree that may belong to a template: none that is dropped anyway or holds most of the text."""
        dropped = [span[1] == DROPPED for span in self.spans]
        size, whole = self._sizes(self._article(dropped))
        gone = self._under(dropped)
        return [
            (xxhash.xxh64_intdigest(self.html[start:end].encode()) - (1 << 63), k)
            for k, (tag, _, start, end, _) in enumerate(self.spans) if tag in TEMPLATES and 0 < 2 * size[k] <= whole and not gone[k]
        ]

    def text(self, recurring: set[int]) -> str:
        gone = [span[1] == DROPPED for span in self.spans]
        for h, k in self.templates() if recurring else ():
            gone[k] = gone[k] or h in recurring
        return "\n".join(text for text, _ in self._article(gone))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's subtrees with a hash of its text; the null subtree stands for the page."""
    for batch in batches:
        hosts, hashes, contents = [], [], []
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = Page(html.as_py() or "")
            found = {None, *(h for h, _ in page.templates())}
            hosts += [host] * len(found)
            hashes += found
            contents += [xxhash.xxh64_intdigest(page.text(set()).encode()) - (1 << 63)] * len(found)
        yield pa.RecordBatch.from_pydict({
            "host": pa.array(hosts, pa.string()), "subtree": pa.array(hashes, pa.int64()), "content": pa.array(contents, pa.int64()),
        })


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(html.as_py() or "").text(set(recurring or ())) for html, recurring in zip(batch["html"], batch["recurring"].to_pylist())]
        yield pa.RecordBatch.from_pydict({
            "page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64()),
        })


def extract_main_text(pages: DataFrame, recurring: tuple[tuple[int, float], ...] = RECURRING) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    `pages` has page_id, url and html. A subtree belongs to a host's template if, for one pair in
    `recurring`, at least that many pages and that share of the host's pages have it; pages of equal text count once.
    Blocks are joined by a line break, white space inside a block is one space, character references are decoded. A page that marks its article gives just that. Null and
    empty pages give an empty text; pages without a host in their url form one group.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    named = pages.select("page_id", "url", "html", host.alias("host"))
    subtrees = named.select("host", "html").mapInArrow(_subtrees, "host string, subtree long, content long").distinct()
    fewest = min(n for n, _ in recurring)
    often = reduce(or_, ((F.col("n") >= n) & (F.col("n") >= share * F.col("all")) for n, share in recurring))
    # Written once, as both the pages and their subtrees are read from it.
    counts = checkpointed(subtrees.groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("subtree").isNull() | (F.col("n") >= fewest)), "subtrees")
    sizes = counts.where("subtree is null").select("host", F.col("n").alias("all"))
    templates = counts.where("subtree is not null").join(sizes, "host").where(often)
    templates = templates.groupBy("host").agg(F.collect_list("subtree").alias("recurring"))
    return named.join(templates, "host", "left").select("page_id", "url", "html", "recurring").mapInArrow(
        _texts, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the folder's web pages."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
