"""Main text of web pages as a maximum-scoring run of their tokens.

A page is a sequence of words and tags.  Words score positive.  A tag scores
negative, the more so the more often it stands outside the main text of
labelled pages.  One scan finds the run with the highest sum, which is the
article.  Elements that do not belong to an article (menus, adverts, forms,
comments, scripts) are closed to the scan, unless they wrap the article.  A wrapper
stays open, and the words that mark it lower the score like tags.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages that training reads at most.
TRAINING_PAGES = 2000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)"
    # a quote opens a value only after "="; one without an end runs to the end of the page
    r"(?P<rest>(?:[^>=]|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|[^<]+|<", re.S)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is markup or code, never text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
#: Elements that hold no part of an article.
CLOSED = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head",
          "object", "video", "audio", "canvas", *RAW}
#: Words in a class, id or role that mark an element as no part of an article.
CLOSED_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsor",
                "sponsored", "promo", "cookie", "cookies", "consent", "notice", "alert", "popup",
                "modal", "newsletter", "subscribe", "signup", "sidebar", "menu", "nav", "navbar",
                "navigation", "breadcrumb", "breadcrumbs", "pagination", "footer", "comment",
                "comments", "respond", "disqus", "share", "sharing", "social", "related",
                "recommended", "widget", "toolbar", "search", "login", "contentinfo",
                "complementary"}
#: Those of them that mark what readers wrote.
COMMENT_WORDS = {"comment", "comments", "respond", "disqus"}
#: Closed elements that pages without an article element may put around everything.
WRAPPERS = {"form", "header"}
#: Elements that start the text after a closed element whose end is missing.
TEXT_STARTS = {"p", "h1", "article", "main", "section"}
#: Elements that end where the next one of their kind begins.
REPEATED = {"li", "dd", "dt", "tr", "td", "th"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
#: Elements that start a new block of text.
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details",
          "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table",
          "tbody", "td", "tfoot", "th", "thead", "tr", "ul", *CLOSED}


def _class_words(attributes: str) -> list[str]:
    """The words of a tag's class, id and role."""
    if "=" not in attributes:
        return []
    return [word for match in _ATTRIBUTE.findall(attributes)
            for word in re.split(r"[^a-z]+", "".join(match).lower())]


def _marks(name: str, attributes: str) -> list[str]:
    """The words of a tag's class, id and role that speak against an article."""
    if name in ("html", "body", "article", "main"):
        return []
    return [word for word in _class_words(attributes) if word in CLOSED_WORDS]


class _Page:
    """The tags and texts of a page, and where each element ends.

    An element without an end tag ends with its parent.
    """

    def __init__(self, html: str):
        self.items: list[tuple[str, bool, str]] = []  # name (empty for text), end tag, rest
        self.words = [0]  # before each item
        self.ends: dict[int, int] = {}
        self.own_end: set[int] = set()
        self.open: list[int] = []
        self.count: Counter[str] = Counter()
        at = 0
        while match := _TOKEN.match(html, at):
            at = match.end()
            name, rest, ends = (match["name"] or "").lower(), match["rest"] or "", bool(match["end"])
            size = 0
            if not name:
                if match[0].startswith(("<!", "<?")):
                    continue
                rest = unescape(match[0])
                size = len(rest.split())
            elif name in RAW and not ends:  # its content is no markup
                end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
                name, rest = "hr", ""  # a gap between two blocks
            elif ends:
                self._end(name)
            elif name not in VOID:
                self._start(name, rest)
            self.items.append((name, ends, rest))
            self.words.append(self.words[-1] + size)
        while self.open:
            self._pop()
        found = [i for i in sorted(self.ends) if self.items[i][0] in ("article", "main")]
        self.article = max(self._not_comments(found) or found,
                           key=lambda i: (self.items[i][0] == "main", self.size(i)), default=None)

    def _not_comments(self, found: list[int]) -> list[int]:
        """The elements that are no reader's comment and stand in no block of comments."""
        if not found:
            return []
        inside, until = set(), 0
        for i in sorted(self.ends):
            name, _, rest = self.items[i]
            if name not in ("html", "body") and COMMENT_WORDS.intersection(_class_words(rest)):
                until = max(until, self.ends[i])
            if i < until:
                inside.add(i)
        return [i for i in found if i not in inside]

    def size(self, i: int) -> int:
        return self.words[self.ends[i]] - self.words[i]

    def _pop(self) -> int:
        i = self.open.pop()
        self.count[self.items[i][0]] -= 1
        self.ends[i] = len(self.items)
        return i

    def _block(self) -> int:
        """Depth of the innermost open block."""
        depth = len(self.open) - 1
        while depth >= 0 and self.items[self.open[depth]][0] not in BLOCKS:
            depth -= 1
        return depth

    def _start(self, name: str, rest: str) -> None:
        if name in BLOCKS and (self.count["p"] or name in REPEATED):
            depth = self._block()
            last = self.items[self.open[depth]][0] if depth >= 0 else ""
            if last == "p" or (last == name and name in REPEATED):
                while len(self.open) > depth:
                    self._pop()
        if not rest.endswith("/"):
            self.open.append(len(self.items))
            self.count[name] += 1

    def _end(self, name: str) -> None:
        if not self.count[name]:
            return
        if name == "p" or name not in BLOCKS:  # does not end the blocks inside it
            inner = self.open[max(0, self._block()):]
            if all(self.items[i][0] != name for i in inner):
                return
        while self.items[i := self._pop()][0] != name:
            pass
        self.own_end.add(i)

    def wraps_article(self, i: int, marked: bool) -> bool:
        """Whether element ``i`` holds the article, or most words of a page
        that marks none."""
        if self.article is not None:
            return i <= self.article < self.ends[i]
        return ((marked or self.items[i][0] in WRAPPERS) and i in self.own_end
                and 2 * self.size(i) > self.words[-1])

    def after(self, i: int) -> int:
        """The item that follows the closed element ``i``."""
        end = self.ends[i]
        if i in self.own_end:
            return end + 1
        if end == len(self.items) or self.items[end][0] in ("body", "html"):
            return next((k for k in range(i + 1, end) if self.items[k][0] in TEXT_STARTS
                         and not self.items[k][1]), end)
        return end


def page_tokens(html: str) -> Iterator[tuple[str, str, bool]]:
    """The tags and open texts of a page: kind (tag name, a dot and a marking
    word, or empty for text), text, and whether an article or main element is open."""
    page = _Page(html)
    articles = at = 0
    while at < len(page.items):
        name, ends, rest = page.items[at]
        if not name:
            yield "", rest, articles > 0
        elif name in ("article", "main"):
            articles = max(0, articles + (-1 if ends else 1))
            yield name, "", True
        else:
            marks = [] if ends or name in VOID else _marks(name, rest)
            if not ends and (marks or name in CLOSED or (name == "header" and not articles)):
                if at not in page.ends or not page.wraps_article(at, bool(marks)):
                    yield "div", "", True  # a gap between two blocks
                    at = page.after(at) if at in page.ends else at + 1
                    continue
                for word in marks:
                    yield f".{word}", "", articles > 0
            yield name, "", articles > 0
        at += 1


def _count_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each tag stands inside and outside the marked main text."""
    inside: Counter[str] = Counter()
    outside: Counter[str] = Counter()
    for batch in batches:
        for html in batch.column("html"):
            for name, _, marked in page_tokens(html.as_py()):
                if name:
                    (inside if marked else outside)[name] += 1
    names = sorted(inside | outside)
    yield pa.record_batch([pa.array(names, pa.string()),
                           pa.array([inside[n] for n in names], pa.int64()),
                           pa.array([outside[n] for n in names], pa.int64())],
                          ["name", "inside", "outside"])


def tag_weight(inside: int, outside: int) -> float:
    """A tag that only occurs inside main text costs less than any word, one
    that only occurs outside costs as much as a paragraph gains."""
    return -0.01 - 20.0 * (outside / (inside + outside + 1)) ** 2


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The best contiguous run of a page's open words, one block per line."""
    blocks: list[tuple[str, float]] = []  # text, and the cost of the tags before it
    parts: list[str] = []
    cost = 0.0
    for name, text, _ in [*page_tokens(html or ""), ("p", "", False)]:
        if not name:
            parts.append(text)
            continue
        if name == "br":
            parts.append(" ")
        elif name in BLOCKS and parts:
            if words := "".join(parts).split():
                blocks.append((" ".join(words), cost))
                cost = 0.0
            parts = []
        cost += weights.get(name, -0.01)
    best = total = 0.0
    start, span = 0, (0, 0)
    for i, (text, before) in enumerate(blocks):
        total += before
        if total <= 0:
            total, start = 0.0, i
        total += text.count(" ") + 1
        if total > best:
            best, span = total, (start, i + 1)
    return "\n".join(text for text, _ in blocks[span[0]:span[1]])


def extract_main_text(pages: DataFrame, training_pages: int = TRAINING_PAGES,
                      out_col: str = "text") -> DataFrame:
    """The main text of ``html`` for every page: ``page_id, url`` and ``out_col``.

    Tag weights come from at most ``training_pages`` pages that mark their main
    text with an article or main element, those with the smallest hashes; every
    page is read whole.  Null and empty pages, and pages without words, give
    the empty text.  Other columns are ignored.
    """
    marked = pages.select("html", F.xxhash64("html").alias("h")).filter(
        F.col("html").rlike("(?i)<(article|main)[ >]"))
    # choose by hash alone, so that no task gathers whole pages
    chosen = marked.select("h").distinct().orderBy("h").limit(training_pages)
    labelled = (marked.join(F.broadcast(chosen), "h", "left_semi").dropDuplicates(["h"])
                .select("html"))
    counted = (labelled.mapInArrow(_count_tags, "name string, inside long, outside long")
               .groupBy("name").agg(F.sum("inside").alias("i"), F.sum("outside").alias("o")))
    # one row per tag name of the bounded sample
    weights = {r.name: tag_weight(r.i, r.o) for r in counted.collect()}
    kinds = {n: pages.schema[n].dataType.simpleString() for n in ("page_id", "url")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), weights) for h in batch.column("html")]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"),
                                   pa.array(texts, pa.string())], ["page_id", "url", out_col])
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, `{out_col}` string")
