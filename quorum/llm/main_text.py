"""The main text of web pages.

A page is read as a stream of parser events and cut into lines, one for each block of text. Each line has a
text-to-tag ratio: prose has much text between few tags, menus the opposite. The ratios are smoothed along
the page by a Gaussian, so a short paragraph among long ones counts as prose, and a threshold between
their two clusters parts content from the rest. The region that holds the content is the innermost
element around most of it, or the article around that; it is returned whole, without the parts that markup names as something else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.hashing import text_slices

#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin and end one.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that may be the region of the main text.
REGIONS = frozenset("html body main article section div center table tbody tr td".split())
#: Elements that never hold main text.
UNREAD = frozenset("head title script style template noscript iframe object svg math canvas audio video select datalist textarea button "
                   "label legend nav aside footer dialog".split())
#: Words in a class, id or role that name a part beside the main text.
BESIDE = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice "
                   "notices notification alert popup modal overlay nav navbar navigation menu menus breadcrumb breadcrumbs pager "
                   "pagination toolbar sidebar aside widget complementary footer contentinfo comment comments disqus reply replies respond "
                   "share sharing social related recommended newsletter subscribe signup login search".split())
#: The same for parts that belong to the main text if they stand inside an article.
HEADING = frozenset("header masthead".split())
#: Width of the smoothing, in lines, and how much of the content a region must hold.
SPREAD, SHARE = 1.0, 0.8


class PageLines(HTMLParser):
    """Collects the lines of a page that may belong to its main text.

    ``lines`` has (text, characters outside links, tags, region) for each; ``parents`` has the region around each
    region, and ``articles`` the article or main element around it, 0 if none. With ``read_forms`` the text in forms
    counts too.
    """

    def __init__(self, read_forms: bool = False):
        super().__init__(convert_charrefs=True)
        self.read_forms = read_forms
        self.lines: list[tuple[str, int, int, int]] = []
        self.parents, self.articles = [0], [0]
        #: Open elements: tag, region, and whether their text is unread.
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.count: dict[str, int] = {}
        self.parts: list[str] = []
        self.unlinked = self.tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.unlinked, self.tags, self.open[-1][1]))
        self.parts, self.unlinked, self.tags = [], 0, 0

    def _close(self, tag: str) -> None:
        while self.count.get(tag):
            ended = self.open.pop()[0]
            self.count[ended] -= 1
            if ended == tag:
                return

    def _unread(self, tag: str, attributes: dict[str, str | None], region: int) -> bool:
        if tag in UNREAD or (tag == "form" and not self.read_forms) or "hidden" in attributes:
            return True
        if tag in ("html", "body", "main"):
            return False
        named = " ".join(attributes.get(k) or "" for k in ("class", "id", "role"))
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())) if named.strip() else set()
        return bool(words & BESIDE) or (not self.articles[region] and (tag == "header" or bool(words & HEADING)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_line()
            if tag in ("li", "dt", "dd", "tr", "td", "th", "option") and self.open[-1][0] == tag:
                self._close(tag)
            self._close("p")
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, region, unread = self.open[-1]
        unread = unread or self._unread(tag, dict(attrs), region)
        if tag in REGIONS and not unread:
            self.parents.append(region)
            self.articles.append(len(self.articles) if tag in ("article", "main") else self.articles[region])
            region = len(self.parents) - 1
        self.open.append((tag, region, unread))
        self.count[tag] = self.count.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)
            if not self.count.get("a"):
                self.unlinked += len(data)

    def read(self, html: str) -> PageLines:
        """Read a whole page. A tag or comment that the end of the page cuts off is left out, as browsers do."""
        self.feed(html)
        if not re.match(r"<[A-Za-z!/?]", self.rawdata):
            self.close()
        self._end_line()
        return self


def smoothed(ratios: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """The ratios averaged with their neighbours, weighted by a Gaussian."""
    reach = int(3 * spread)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    return (np.convolve(ratios, weights)[reach:reach + len(ratios)] / np.convolve(np.ones(len(ratios)), weights)[reach:reach + len(ratios)])


def content_threshold(ratios: np.ndarray) -> float:
    """The threshold midway between the centres of the low and the high ratios."""
    threshold = (ratios.min() + ratios.max()) / 2
    for _ in range(20):
        high = ratios >= threshold
        if high.all():
            break
        new = (ratios[high].mean() + ratios[~high].mean()) / 2
        if new == threshold:
            break
        threshold = new
    return float(threshold)


def main_text(html: str | None) -> str:
    """The blocks of the main text, in page order, joined by line ends; empty if there is none.

    White space inside a block counts as one space and character references are decoded. Forms are only read on pages
    that have no other text.
    """
    page = PageLines().read(html or "")
    if not page.lines and "<form" in (html or "").lower():
        page = PageLines(read_forms=True).read(html)
    if not page.lines:
        return ""
    texts, unlinked, tags, regions = zip(*page.lines, strict=True)
    ratios = smoothed(np.array(unlinked) / np.maximum(tags, 1))
    content = ratios >= content_threshold(ratios)
    held = np.bincount(regions, weights=np.where(content, unlinked, 0), minlength=len(page.parents))
    inside: list[list[int]] = [[] for _ in page.parents]
    for k in range(len(page.parents) - 1, 0, -1):  # regions follow those around them
        held[page.parents[k]] += held[k]
        inside[page.parents[k]].append(k)
    chosen = 0
    while within := [k for k in inside[chosen] if held[k] > SHARE * held[0]]:
        chosen = within[0]
    chosen = page.articles[chosen] or chosen
    belongs = np.zeros(len(page.parents), dtype=bool)
    belongs[chosen] = True
    for k in range(chosen + 1, len(page.parents)):
        belongs[k] = belongs[page.parents[k]]
    return "\n".join(t for t, r, u, c in zip(texts, regions, unlinked, content, strict=True) if belongs[r] and (u or c))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id`` and ``text``, the main text, of every row; a null page counts as empty, repeated rows each have theirs.

    Other columns are ignored, whatever their names.
    """
    rows = pages.select(F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{html_col}`").alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = pa.array(map(main_text, part.column("html").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), texts], ["page_id", "text"])

    return rows.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, text string")


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").withColumn("page", F.struct("page_id", "url"))
    return (extract_main_text(pages, "page")
            .select("page_id.page_id", "page_id.url", "text", F.char_length("text").cast("long").alias("n_chars")))
