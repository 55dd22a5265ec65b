"""Main text of web pages by comparing neighbours on the same host.

Pages whose URLs are close share their template.  Each page is paired with the
nearest one by URL path, their text lines are aligned by longest common
subsequence, and the lines they share go: menus, notices, footers.  Copies of a
page share its story as well, so they are passed over for the next page.

Two things are known without a neighbour and take precedence: what the markup
names as something else than content is dropped though it differs from page to
page, and the inside of an article stays though another page repeats it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import SLICE_BYTES, short_batches, slices
from tillroll.llm.url_rules import url_parts

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
UNSEEN = frozenset("head script style noscript template iframe object svg select textarea button".split())
APART = frozenset("nav footer aside form dialog menu".split())
CONTENT = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag may be left out, with the open ones that they end.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
        "tr": {"td", "th", "tr", "p"}} | dict.fromkeys(
    "address article aside blockquote details div dl fieldset figcaption figure footer form header hr main menu nav ol p "
    "pre section table ul".split(), {"p"}) | dict.fromkeys(HEADINGS, {"p"})
# Words in class, id or role that name parts other than the main text.
APART_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies disqus footer header menu nav navbar navigation newsletter notice popup promo related search share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())


PAGES_PER_TASK = 2_000


class Line(NamedTuple):
    text: str
    place: str      # "content", "apart" or "open"


def part_names(attrs: list[tuple[str, str | None]], place: str) -> set[str]:
    """Names that may tell what a part is.  Around the main text a word of a name
    is enough, as in "site-header"; inside it only whole names count."""
    names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
    return set(names.split() if place == "content" else re.split(r"[\s_-]+", names))


class PageLines(HTMLParser):
    """Text of a page, a line for each block, with where it stands."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.words: list[str] = []
        self.open: list[tuple[str, str]] = [("", "open")]   # blocks only: inline tags don't change the place
        self.counts: Counter[str] = Counter()

    def end_line(self):
        text = " ".join("".join(self.words).split())
        if text and self.open[-1][1] != "unseen":
            self.lines.append(Line(text, self.open[-1][1]))
        self.words = []

    def close_block(self):
        self.counts[self.open.pop()[0]] -= 1

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.words.append(" ")
        if tag in INLINE:
            return
        self.end_line()
        while self.open[-1][0] in ENDS.get(tag, ()):
            self.close_block()
        if tag in VOID:
            return
        place = self.open[-1][1]
        if place != "unseen":
            if tag in UNSEEN:
                place = "unseen"
            elif tag in APART or tag == "header" and place != "content" or (
                    tag not in ("html", "body") and tag not in HEADINGS and part_names(attrs, place) & APART_NAMES):
                place = "apart"
            elif tag in CONTENT and place == "open":
                place = "content"
        self.open.append((tag, place))
        self.counts[tag] += 1

    def handle_endtag(self, tag):
        if tag in INLINE:
            return
        self.end_line()
        if self.counts[tag]:
            while self.open[-1][0] != tag:
                self.close_block()
            self.close_block()

    def handle_data(self, data):
        if self.open[-1][1] != "unseen":
            self.words.append(data)


def page_lines(html: str | None) -> list[Line]:
    parser = PageLines()
    # A tag that is cut off at the end of the page is no text.
    parser.feed(re.sub(r"<[/!a-zA-Z][^<>]*\Z", "", html or ""))
    parser.close()
    parser.end_line()
    return parser.lines


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Places in ``page`` of a longest common subsequence with ``other``.

    Works on whole rows of the usual table, held as bits of one number: a zero
    in a row marks a column where the subsequence grows.
    """
    begin = 0
    while begin < min(len(page), len(other)) and page[begin] == other[begin]:
        begin += 1
    found, theirs = set(range(begin)), set(page[begin:])
    columns = [line for line in other[begin:] if line in theirs]
    where: dict[str, int] = {}
    for i, line in enumerate(columns):
        where[line] = where.get(line, 0) | 1 << i
    full = (1 << len(columns)) - 1
    rows, row = [], full
    places = [i for i in range(begin, len(page)) if page[i] in where]
    for i in places:
        match = row & where[page[i]]
        row = ((row + match) | (row & ~match)) & full
        rows.append(row)
    column = len(columns)
    for n in range(len(places) - 1, -1, -1):
        above = rows[n - 1] if n else full
        below = (1 << column) - 1
        # The line belongs to it if the count up to here needs this row.
        if (~rows[n] & below).bit_count() > (~above & below).bit_count():
            found.add(places[n])
            grown = ~rows[n] & below
            column = grown.bit_length() - 1
    return found


def main_text(lines: list[Line], shared: set[int] | None) -> str:
    """The lines of a marked article, and those outside marked parts that the
    neighbour doesn't share.  Without a neighbour (``None``) the latter count
    only if the page marks no article."""
    alone = shared is None and any(line.place == "content" for line in lines)
    return "\n\n".join(line.text for i, line in enumerate(lines) if line.place == "content" or (
        line.place == "open" and not alone and i not in (shared or ())))


def body(page: dict) -> list[str]:
    """The lines that may be main text; copies of a page agree in them."""
    return [line.text for line in page["lines"] if line.place != "apart"]


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", key: str = "page_id") -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_shared_lines`` of each page.

    Blocks of text are separated by an empty line.  A null or empty page has an
    empty text.  Pages are sorted by host and path over all tasks, some thousands
    to a task; each is compared with the next one before it or after it in its task
    that isn't a copy of it, whichever path agrees longer.  The first and last page
    of a task have a neighbour on one side only, as have those of a host.  Pages without a URL, and those that have only copies
    beside them on their host, are compared with none.
    """
    short_batches(pages.sparkSession)
    host, path = url_parts(F.col(url))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), host.alias("host"),
                        path.alias("path"), F.col(html).cast("string").alias("html"))
    order = ("host", "path", "key")

    def nearness(a, b):
        if a is None or b is None or a["host"] != b["host"] or not a["host"]:
            return -1
        n = 0
        while n < min(len(a["path"]), len(b["path"])) and a["path"][n] == b["path"][n]:
            n += 1
        return n

    def compared(before, page, after):
        other = before if nearness(before, page) >= nearness(page, after) else after
        shared = None if nearness(page, other) < 0 else shared_lines(
            [line.text for line in page["lines"]], [line.text for line in other["lines"]])
        return {"key": page["key"], "url": page["url"], "text": main_text(page["lines"], shared),
                "n_shared_lines": len(shared or ())}

    def results(batches):
        before, copies, held = None, [], None
        for batch in slices(batches, "html"):
            for page in batch.to_pylist():
                page["lines"] = page_lines(page.pop("html"))
                found = body(page)
                if copies and (page["host"] != copies[0]["host"] or found != held):
                    yield from (compared(before, copy, page) for copy in copies)
                    before, copies = copies[-1], []
                elif copies and page["lines"] == copies[-1]["lines"]:
                    page["lines"] = copies[-1]["lines"]     # held once
                copies.append(page)
                held = found
        yield from (compared(before, copy, None) for copy in copies)

    def extract(batches):
        done, chars = [], 0
        for row in results(batches):
            done.append(row)
            chars += len(row["text"])
            if len(done) == 250 or chars >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(done, schema)
                done, chars = [], 0
        yield pa.RecordBatch.from_pylist(done, schema)

    kind = pages.schema[key].dataType.simpleString()
    schema = pa.schema([("key", pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()),
                        ("url", pa.string()), ("text", pa.string()), ("n_shared_lines", pa.int64())])
    tasks = -(-pages.count() // PAGES_PER_TASK) or 1    # not left to the session's settings
    return (rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
            .mapInArrow(extract, f"key {kind}, url string, text string, n_shared_lines bigint")
            .withColumnRenamed("key", key))
