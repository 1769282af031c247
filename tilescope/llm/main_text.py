"""The main text of a web page.

The standard library's parser streams over the page once. Its events are folded
into lines, one per block of text, each with the number of tags around it and
the containers that hold it. Text-to-tag ratios per line, smoothed with a
Gaussian, fall into two clusters: running text and the rest. The regions that
hold the running text are returned whole, so a short paragraph or a heading
inside the article stays although its own ratio is low. Regions are marked articles
or, on pages without any, the parts side by side in the page; there, parts with a
heading of their own count too, and lines of nothing but links do not.

Never part of the text: scripts, styles, menus, page headers, footers, sidebars,
notices, adverts, forms and reader comments, known by tag, role, or the words of
their class and id. Words that also name ordinary content (``related-work``) only
count among other words of page furniture (``related-posts``).

A null page gives an empty text, as does a page without running text. Broken
markup and unclosed tags are read as far as they go. Pages of any length are
read whole. Repeated rows get equal texts. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown or never part of an article.
UNSEEN = {"script", "style", "noscript", "template", "head", "iframe", "svg", "canvas", "object", "audio", "video",
          "select", "button", "textarea"}
OUTSIDE = {"nav", "aside", "footer", "form", "menu", "dialog"}
CONTAINERS = {"html", "body", "div", "section", "article", "main", "header", "table", "ul", "ol", "dl", "td", "figure",
              "details", "fieldset", "center", "th"} | UNSEEN | OUTSIDE
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "dt", "dd", "pre", "blockquote", "hr",
                       "address", "caption", "figcaption", "summary", "legend", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu",
         "menubar", "toolbar", "form"}
#: Words in a class or id that mark something other than the article.
MARKS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
         "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu",
         "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pager", "pagination", "popup",
         "promo", "promoted", "related", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor",
         "sponsored", "subscribe", "toolbar", "topbar", "widget"}
#: Marks that also occur in names of ordinary content, and the words that may stand beside them.
DOUBTFUL = {"banner", "notice", "related", "respond", "share", "sharing", "social", "widget"}
FURNITURE = MARKS | {"area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "fixed",
                     "group", "icons", "inner", "item", "items", "left", "links", "list", "media", "outer", "panel", "post",
                     "posts", "right", "row", "section", "site", "slot", "stories", "top", "wrap", "wrapper"}
#: Marks that take out single paragraphs and phrases, too.
ADVERTS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "promo", "promoted", "sponsor", "sponsored"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: What may stand in the head of a page; anything else ends it.
HEAD = {"html", "head", "title", "meta", "link", "script", "style", "base", "noscript", "template"}
#: Open elements that the start of these others ends.
ENDED_BY = {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
            "button": BLOCKS - {"div"}, "p": BLOCKS} | dict.fromkeys(HEADINGS | {"span", "a", "em", "strong", "b", "i", "small"}, BLOCKS)
SMOOTHING = 1.0
#: A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"</?[A-Za-z!][^>]*\Z")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Lines(HTMLParser):
    """Folds parser events into lines of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Containers: tag, parent, whether its own attributes or tag put it outside, whether an
        # article or headline stands directly in it, whether its text is left out at once.
        self.tags, self.parents, self.outside, self.holds, self.hidden = ["html"], [-1], [0], [False], [False]
        self.open = [0]
        self.unseen = 0
        self.pieces: list[str] = []
        self.count = 0
        self.heading = ""
        self.in_link, self.linked = False, 0
        self.lines: list[tuple[str, int, int, str, int]] = []  # text, tags, container, heading, letters in links

    def _end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        if text:
            self.lines.append((text, self.count, self.open[-1], self.heading, self.linked))
            self.count = 0
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self.tags[self.open[-1]] == "head" and tag not in HEAD or tag in ENDED_BY.get(self.tags[self.open[-1]], ()):
            self._close(len(self.open) - 1)
        if tag in BLOCKS:
            self._end_line()
            self.heading = tag if tag in HEADINGS else ""
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.in_link = True
        self.count += 1
        if tag == "h1":
            self.holds[self.open[-1]] = True
        advert = tag not in CONTAINERS and tag not in VOID and bool(attrs) and bool(self._marks(dict(attrs)) & ADVERTS)
        if tag in CONTAINERS or advert:
            self.hidden.append(tag in UNSEEN or advert)
            self.unseen += self.hidden[-1]
            self.tags.append(tag)
            self.parents.append(self.open[-1])
            self.outside.append(self._outside(tag, attrs))
            self.holds.append(tag in ("article", "main"))
            self.open.append(len(self.tags) - 1)

    def _outside(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """2: certainly not part of the article; 1: not, unless it holds an article itself."""
        if tag in UNSEEN or tag in OUTSIDE:
            return 2
        if tag == "header":
            return 2 * all(self.tags[c] not in ("article", "main") for c in self.open)
        if not attrs or tag in ("html", "body"):
            return 0
        values = {name: value or "" for name, value in attrs}
        if "hidden" in values or values.get("role", "").lower() in ROLES or re.search(
                r"display\s*:\s*none", values.get("style", "").lower()):
            return 2
        words = self._marks(values)
        if words & {"comment", "comments"}:
            return 2
        return int(bool(words)) if tag not in ("article", "main") else 0

    @staticmethod
    def _marks(values: dict[str, str | None]) -> set[str]:
        """The words of class and id that mark something other than the article."""
        found = set()
        for name in f"{values.get('class') or ''} {values.get('id') or ''}".split():
            words = {w.lower() for w in _WORD.findall(name)}
            found |= words & MARKS if words <= FURNITURE else words & MARKS - DOUBTFUL
        return found

    def _close(self, depth: int) -> None:
        """Ends the open containers from ``depth`` on."""
        self.unseen -= sum(self.hidden[c] for c in self.open[depth:])
        del self.open[depth:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in UNSEEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
            self.heading, self.in_link = "", False
        elif tag == "a":
            self.in_link = False
        self.count += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self._close(depth)
                break
            if tag not in CONTAINERS and self.tags[self.open[depth]] in CONTAINERS - {"button"}:
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            self.linked += self.in_link * len(data)


def _smoothed(ratios: np.ndarray) -> np.ndarray:
    reach = min(int(3 * SMOOTHING), len(ratios) - 1)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    padded = np.pad(ratios, reach, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), mode="valid")


def _threshold(values: np.ndarray) -> float:
    """The border between the two clusters of values (two means, in logarithms)."""
    logs = np.log1p(values)
    border = (logs.min() + logs.max()) / 2
    for _ in range(20):
        low, high = logs[logs < border], logs[logs >= border]
        moved = (low.mean() + high.mean()) / 2 if len(low) and len(high) else border
        if abs(moved - border) < 1e-6:
            break
        border = moved
    return float(np.expm1(border))


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by line breaks."""
    parser = _Lines()
    parser.feed(html or "")
    parser.rawdata = _CUT_TAG.sub("", parser.rawdata)
    parser.close()
    parser._end_line()
    parents, tags, holds = parser.parents, parser.tags, parser.holds
    for i in range(len(parents) - 1, 0, -1):
        holds[parents[i]] |= holds[i] or tags[i] in ("article", "main")
    # By container: whether it is outside, and the outermost article around it.
    outside, article = [False], [-1]
    for i, parent in enumerate(parents[1:], 1):
        own = parser.outside[i] == 2 or parser.outside[i] == 1 and not holds[i]
        outside.append(own or outside[parent])
        article.append(i if article[parent] < 0 and tags[i] in ("article", "main") else article[parent])
    lines = [line for line in parser.lines if not outside[line[2]]]
    if not lines:
        return ""
    ratios = np.array([len(line[0]) / (1 + line[1]) for line in lines])
    smooth = _smoothed(ratios)
    border = _threshold(smooth)
    running = np.flatnonzero(smooth >= border)
    region = [article[line[2]] for line in lines]
    chosen = {region[i] for i in running} - {-1} or set(region) - {-1}
    if not chosen:  # no marked article
        lines = [line for line in lines if line[4] < len(line[0]) / 2] or lines
        held = np.bincount([line[2] for line in lines], minlength=len(parents)).tolist()
        for i in range(len(parents) - 1, 0, -1):
            held[parents[i]] += held[i]
        shared = max(i for i, n in enumerate(held) if n == len(lines))  # the innermost container of all lines
        part = list(range(len(parents)))  # the container right below the shared one
        for i, parent in enumerate(parents):
            if parent >= 0 and parent != shared:
                part[i] = part[parent]
        region = [part[line[2]] for line in lines]
        ratios = np.array([len(line[0]) / (1 + line[1]) for line in lines])
        chosen = {r for r, ratio, line in zip(region, ratios, lines, strict=True)
                  if ratio >= border or line[3] or line[2] == shared}
        chosen = chosen or set(region)
    inside = [r in chosen for r in region]
    first = inside.index(True)
    if first and lines[first - 1][3] == "h1":  # a headline just above the region belongs to it
        inside[first - 1] = True
    return "\n".join(line[0] for line, kept in zip(lines, inside, strict=True) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) to (page_id, url, text, n_chars)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")
                        ).mapInArrow(run, "page_id long, url string, text string, n_chars long")
