"""Main text of web pages by text-to-tag ratios.

A page is read once, as a stream of parser events. Parts that are no article by
their element or role are left out, and the rest becomes lines, one for each block. A line's ratio is its text length over its tags; smoothed over its
neighbours, the ratios fall into content and clutter at a threshold. Lines in an
article or main element count for more, and those in an element whose class or id
names clutter for less, but all are held to it. Whole regions of a
page are kept or dropped, so short paragraphs between long ones stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What can stand in a head; anything else ends it.
HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
SPACES = frozenset("br td th img".split())
CLUTTER = frozenset(
    "head script style template noscript nav menu header footer aside form button select textarea dialog iframe object svg canvas audio video".split())
CLUTTER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar toolbar".split())
#: Words in a class or id that hint at what isn't part of an article. Wrappers of articles have them too, so they only count against a region.
CLUTTER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header menu "
    "modal nav navbar navigation newsletter notice notices notification overlay pagination popup promo promotion related replies share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())
REGIONS = frozenset("article main section div body td".split())
#: Widths in lines of the smoothing, and the share of the mean ratio that content must reach.
RADIUS, SIGMA, THRESHOLD = 2, 1.0, 0.5
#: What the ratios of lines in an article or main element are multiplied by.
ARTICLE = 2
#: The same for lines in elements with a clutter name.
NAMED = 0.1
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_clutter(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    if tag in CLUTTER:
        return True
    return tag not in ("html", "body", "main") and any(name == "hidden" or name == "role" and value in CLUTTER_ROLES for name, value in attributes)


def _is_named_clutter(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    return tag not in ("html", "body", "main") and any(
        value and name in ("class", "id") and not CLUTTER_NAMES.isdisjoint(x.lower() for x in _NAME.findall(value)) for name, value in attributes)


class _Lines(HTMLParser):
    """Collects (region, whether it is an article, clutter name, tags, text) for each block with text."""

    def __init__(self, forms_hide: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.forms_hide = forms_hide
        #: Characters of text that stand in forms only.
        self.in_forms = 0
        #: Where the header of an article stands among the open elements; only headings in it are read.
        self.headings_from = 0
        self.lines: list[tuple[int, bool, int, int, str]] = []
        #: Tag, region, 2 in an article element or else 1 in a main element, and the number of the innermost element with a clutter name.
        self.open: list[tuple[str, int, int, int]] = [("", 0, 0, 0)]
        self.hidden = 0
        self.regions = 0
        self.parts: list[str] = []
        self.tags = 0
        #: For each element with a clutter name, the one around it; 0 is the page.
        self.around = [0]
        #: The outermost of these that holds text of the line, and the one that holds the page's title.
        self.named: int | None = None
        self.title: int | None = None

    def _end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                _, region, article, named = self.open[-1]
                if self.named is not None and self.named != named:  # a link or label by itself
                    self.regions += 1
                    region = self.regions
                self.lines.append((region, article > 0, self.named or 0, self.tags, text))
                self.tags = 0
            self.parts = []
            self.named = None

    def _close(self, k: int) -> None:
        del self.open[k:]
        if len(self.open) < self.hidden:
            self.hidden = 0
        if len(self.open) < self.headings_from:
            self.headings_from = 0

    def _end_implied(self, tag: str) -> None:
        """End the elements whose end tags may be left out before this start tag."""
        if tag not in HEAD and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)
        elif tag == "body":
            self._close(next((k for k, x in enumerate(self.open) if x[0] == "head"), len(self.open)))
        if tag in BLOCKS:
            ends = "li" if tag == "li" else "p"
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] == ends:
                    self._close(k)
                    break
                if self.open[k][0] in BLOCKS and self.open[k][0] != "p":
                    break

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and not self.hidden:
            self._end_line()
        self._end_implied(tag)
        if self.hidden:
            if tag not in VOID:
                self.open.append((tag, 0, 0, 0))
            return
        clutter = _is_clutter(tag, attributes) and (self.forms_hide or tag != "form")
        if clutter and tag == "header" and self.open[-1][2] == 2 and not self.headings_from:
            clutter, self.headings_from = False, len(self.open) + 1
        if tag in SPACES and tag not in BLOCKS:
            self.parts.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        _, region, article, named = self.open[-1]
        own = _is_named_clutter(tag, attributes)
        if own:
            self.around.append(named)
            named = len(self.around) - 1
        if tag == "h1" and self.title is None and not clutter:
            self.title = named
        # What an article is made of stays together.
        if own and tag in BLOCKS or tag in REGIONS and (tag in ("article", "main") or article < 2):
            self.regions += 1
            region, article = self.regions, max(article, {"article": 2, "main": 1}.get(tag, 0))
        self.open.append((tag, region, article, named))
        if clutter:
            self.hidden = len(self.open)

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                break
        else:
            return
        if self.hidden:
            self._close(k)
            return
        if tag in BLOCKS:
            self._end_line()
        self.tags += 1
        self._close(k)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._close(len(self.open) - 1)
        if self.hidden:
            if self.open[self.hidden - 1][0] == "form" and CLUTTER.isdisjoint(x[0] for x in self.open[self.hidden :]):
                self.in_forms += len(data.strip())
        elif not self.headings_from or any(x[0] in HEADINGS for x in self.open[self.headings_from :]):
            self.parts.append(data)
            if data.strip():
                named = self.open[-1][3]
                self.named = named if self.named is None else min(named, self.named)

    def weighted(self) -> list[tuple[int, float, int, str]]:
        """(region, weight, tags, text) for each line.

        A clutter name doesn't count on an element that holds most of the page's text and its title.
        """
        held, titled = [0] * len(self.around), [self.title is None or k == self.title for k in range(len(self.around))]
        for _, _, named, _, text in self.lines:
            held[named] += len(text)
        for k in range(len(held) - 1, 0, -1):
            held[self.around[k]] += held[k]
            titled[self.around[k]] |= titled[k]
        clutter = [False]
        for k in range(1, len(held)):
            clutter.append(clutter[self.around[k]] or not (titled[k] and 2 * held[k] > held[0]))
        return [(region, (ARTICLE if article else 1) * (NAMED if clutter[named] else 1), tags, text) for region, article, named, tags, text in self.lines]


def _content(lines: list[tuple[int, float, int, str]]) -> list[str]:
    ratios = np.array([len(text) / max(1, tags) for _, _, tags, text in lines])
    weights = np.exp(-0.5 * (np.arange(-RADIUS, RADIUS + 1) / SIGMA) ** 2)
    near = np.convolve(np.pad(ratios, RADIUS, mode="edge"), weights / weights.sum(), mode="valid")
    weight = np.array([weight for _, weight, _, _ in lines])
    near *= weight
    # However much of the page has a clutter name, it doesn't lower the threshold.
    plain = near[weight >= 1] if (weight >= 1).any() else near
    good = {lines[k][0] for k in np.flatnonzero(near >= THRESHOLD * plain.mean())}
    return [text for region, _, _, text in lines if region in good]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; empty for null and for pages without text.

    Forms are left out, unless they hold most of the page: some sites wrap all of it in one.
    """
    if not html:
        return ""
    for forms_hide in (True, False):
        parser = _Lines(forms_hide)
        parser.feed(html)
        parser.close()
        parser._end_line()
        if parser.in_forms <= sum(len(line[-1]) for line in parser.lines):
            break
    return "\n\n".join(_content(parser.weighted())) if parser.lines else ""


def extract_main_text(pages: DataFrame, column: str = "html", to: str = "text") -> DataFrame:
    """The table with ``column`` replaced by the page's main text in ``to``, which must not be another column's name.

    Each page is read by itself: repeated rows get equal texts, and a null page an empty one.
    """
    schema = pages.select("*").drop(column).schema.add(to, "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index(column)
            texts = pa.array([main_text(x.as_py()) for x in batch.column(at)], pa.string())
            rest = [k for k in range(batch.num_columns) if k != at]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in rest), texts], [*(batch.schema.names[k] for k in rest), to])

    return pages.withColumn(column, F.col(column).cast("string")).mapInArrow(extract, schema)
