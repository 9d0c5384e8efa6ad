"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page as events.  Block elements cut the
stream into lines, so pages written on a single source line work too.  A line's
score is its text length over its number of tags.  Menus score low and prose
scores high, but short paragraphs and long menu entries overlap.  Lines are
therefore clustered by the element that holds them, a Gaussian kernel evens out
neighbouring scores within a cluster, and a cluster is content when its best
smoothed score reaches the page's threshold.  Whole clusters are kept or left
out, so a short paragraph stays with its article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coursepulse.sources.tables import read_table

# Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements whose lines are judged together; inside an article or main element none starts anew.
REGIONS = frozenset("article aside body div main section td".split())
# Elements that never hold main text.
SKIPPED = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template "
    "textarea title".split()
)
# All that a head may hold: anything else ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
# Words in class names, ids and roles that mark something other than main text.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related replies reply share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that make such a name one of a layout (with-sidebar, no-comments) or a subject (category-social).
LAYOUT_NAMES = frozenset("category format has no tag with without".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_KERNEL = [math.exp(-(i * i) / 2) for i in range(-2, 3)]
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _is_marked(attrs: list[tuple[str, str | None]]) -> bool:
    names = [name for key, value in attrs if key in ("class", "id", "role") and value for name in value.split()]
    words = [{word.lower() for word in _NAME_WORDS.findall(name)} for name in names]
    return any(not SKIPPED_NAMES.isdisjoint(found) and LAYOUT_NAMES.isdisjoint(found) for found in words)


@dataclass(eq=False)
class _Marked:
    """A form, or an element whose name marks it as something other than main text."""

    around: _Marked | None
    is_form: bool
    has_article: bool = False
    length: int = 0
    kept: bool = False


class _Open(NamedTuple):
    """An open element, and what holds for the text in it."""

    tag: str = ""
    region: int = 0
    skipped: bool = False
    marked: _Marked | None = None
    in_article: bool = False
    in_main: bool = False
    in_link: bool = False
    # Inline elements opened since the region around began.
    inline: Counter | None = None


class _Lines(HTMLParser):
    """Collects the lines of text outside skipped elements.

    Whether a marked element goes shows only at the end of the page, as layout
    wrappers carry such names too: one that holds an article or main element stays,
    and so does a form with most of the page's text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open(inline=Counter())]
        self.count: Counter = Counter()
        self.parents = [0]
        self.marked: list[_Marked] = []
        self.lines: list[tuple[int, list[tuple[str, _Open]], int]] = []
        self.text: list[tuple[str, _Open]] = []
        self.tags = 0

    def _end_line(self) -> None:
        if self.text:
            self.lines.append((self.open[-1].region, self.text, max(1, self.tags)))
        self.text, self.tags = [], 0

    def _close_from(self, i: int) -> None:
        for entry in self.open[i:]:
            self.count[entry.tag] -= 1
            if entry.tag not in BLOCKS and entry.tag not in REGIONS:
                entry.inline[entry.tag] -= 1
        del self.open[i:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.count["head"] and tag not in HEAD:
            self.handle_endtag("head")
        around = self.open[-1]
        if tag in BLOCKS:
            self._end_line()
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.text.append((" ", around))
            return
        if tag in ("td", "th"):
            self.text.append((" ", around))
        if tag == "p" and around.tag == "p":
            self._close_from(len(self.open) - 1)
            around = self.open[-1]
        inside = around.in_article or around.in_main
        region, inline, marked = around.region, around.inline, around.marked
        if tag in REGIONS:
            inline = Counter()
            if not inside:
                self.parents.append(region)
                region = len(self.parents) - 1
        elif tag not in BLOCKS:
            inline[tag] += 1
        # An article within an article is a comment or the like, and its name counts.
        if tag == "main" or (tag == "article" and not around.in_article):
            while marked and not marked.has_article:
                marked.has_article = True
                marked = marked.around
            marked = around.marked
        elif tag == "form" or (tag not in ("html", "body") and attrs and _is_marked(attrs)):
            marked = _Marked(marked, tag == "form")
            self.marked.append(marked)
        self.count[tag] += 1
        self.open.append(_Open(
            tag, region, around.skipped or tag in SKIPPED or (tag == "header" and not inside), marked,
            around.in_article or tag == "article", around.in_main or tag == "main", around.in_link or tag == "a", inline,
        ))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self.tags += 1
        inline = tag not in BLOCKS and tag not in REGIONS
        # A stray inline end tag closes nothing outside its region.
        if not self.count[tag] or (inline and not self.open[-1].inline[tag]):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._close_from(i)
                return

    def handle_data(self, data: str) -> None:
        around = self.open[-1]
        if not around.skipped:
            self.text.append((data, around))
            if around.marked:
                around.marked.length += len(data)

    def finish(self) -> list[_Line]:
        self.close()
        self._end_line()
        total = sum(len(piece) for _, pieces, _ in self.lines for piece, _ in pieces)
        for marked in reversed(self.marked):
            if marked.around:
                marked.around.length += marked.length
        for marked in self.marked:
            stays = marked.has_article or (marked.is_form and 2 * marked.length > total)
            marked.kept = stays and (marked.around is None or marked.around.kept)
        # If there is nothing else on the page, names don't count.
        return self._kept_lines(False) or self._kept_lines(True)

    def _kept_lines(self, everything: bool) -> list[_Line]:
        lines = []
        for region, pieces, tags in self.lines:
            kept = [(piece, around) for piece, around in pieces if everything or around.marked is None or around.marked.kept]
            text = " ".join("".join([piece for piece, _ in kept]).split())
            if text:
                linked = sum(len(piece) for piece, around in kept if around.in_link)
                lines.append(_Line(region, text, tags, linked))
        return lines


class _Line(NamedTuple):
    region: int
    text: str
    tags: int
    linked: int


def main_text(html: str | None, strictness: float = 1.0) -> str:
    """The content blocks of a page in page order, joined by an empty line.

    ``strictness`` scales the threshold, which is the standard deviation of the
    page's smoothed scores.  The best region is always content, so a page that
    has any text outside skipped elements never comes out empty.  A short region beside a
    content region stays with it unless it has links or a copyright sign.
    """
    parser = _Lines()
    parser.feed(html or "")
    lines = parser.finish()
    if not lines:
        return ""
    ratios = [len(line.text) / line.tags for line in lines]
    smooth = []
    for i in range(len(ratios)):
        near = [
            (w, ratios[j]) for w, j in zip(_KERNEL, range(i - 2, i + 3)) if 0 <= j < len(ratios) and lines[j].region == lines[i].region
        ]
        smooth.append(sum(w * r for w, r in near) / sum(w for w, _ in near))
    mean = sum(smooth) / len(smooth)
    deviation = math.sqrt(sum((s - mean) ** 2 for s in smooth) / len(smooth))
    best: dict[int, float] = {}
    linked: Counter = Counter()
    apart = set()  # regions that are no part of a story beside them
    for line, score in zip(lines, smooth):
        best[line.region] = max(best.get(line.region, 0.0), score)
        linked[line.region] += 2 * line.linked - len(line.text)
        if line.linked or "©" in line.text:
            apart.add(line.region)
    # Links alone are content only where there is nothing else.
    told = {region: score for region, score in best.items() if linked[region] < 0} or best
    threshold = min(strictness * deviation, max(told.values()))
    content = {region for region, score in told.items() if score >= threshold}
    around = set()
    for region in content:
        while region not in around:
            around.add(region)
            region = parser.parents[region]
    content |= {region for region in best if region not in apart and parser.parents[region] in around}
    return "\n\n".join(line.text for line in lines if line.region in content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    Null, empty and text-free pages give an empty text.  Repeated rows give
    repeated results; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    chosen = pages.select("page_id", "url", "html")
    kinds = dict(chosen.dtypes)
    return chosen.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")


def run_extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the snapshot in ``folder``."""
    return extract_main_text(read_table(spark, folder, "pages"))
