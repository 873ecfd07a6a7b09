"""Render the visible text of web pages with its layout.

The parser keeps the stack of open elements, closing those whose end tags HTML lets
authors omit, and renders each element when it closes: blocks stand on lines of
their own, paragraphs and tables apart by an empty line, list items behind their
marks, table cells in aligned columns.  Elements that a browser does not show are
left out with everything in them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate, zip_longest
from textwrap import wrap
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import tables
from tripyard.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title datalist iframe object audio video canvas".split())
#: Parts of a drawing that are not drawn where they stand.
UNDRAWN = frozenset("desc defs metadata symbol clippath mask pattern marker".split())
#: Start tags that end a drawing whose end tag is missing.
NOT_IN_SVG = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre "
    "ruby s small span strong strike sub sup table tt u ul var".split()
)
#: Blocks with an empty line around them, and blocks that only begin a new line.
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre hr figure".split())
BLOCKS = APART | frozenset(
    "html body div section article header footer nav aside main form fieldset address figcaption details summary legend li dt dd "
    "caption thead tbody tfoot tr td th center menu dialog".split()
)
#: Elements with lines of their own, placed in the parent when they end.
BOXES = frozenset("li dd blockquote td th tr caption table select option".split())
#: Tag -> open elements that its start tag ends, and elements that shield those further out.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th", "caption"}, {"tr", "table"}),
    "th": ({"td", "th", "caption"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "body": ({"head"}, {"body"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
}
#: End tags that reach out of a cell.
TABLE_PARTS = frozenset("tr table thead tbody tfoot body html".split())
_HIDDEN = re.compile(r"(?i)display\s*:\s*none")
_VISIBILITY = re.compile(r"(?i)visibility\s*:\s*(visible|hidden|collapse)")
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: Longer lines of aligned cells continue on the next line of their column.
WIDEST_CELL = 60
#: Cells that span columns or rows are placed within this many columns.
WIDEST_TABLE = 1000
#: Lists and quotes nested deeper are not indented further.
DEEPEST_INDENT = 20
#: A table with these in a cell lays out a page; its columns are not aligned.
LAYOUT = frozenset("table section article header footer nav aside main form".split())


class _Cell(NamedTuple):
    lines: list[str]
    across: int = 1
    down: int = 1


class _Box:
    """Finished lines, the line being written, and the cells or rows of a table."""

    __slots__ = ("lines", "line", "apart", "cells", "rows", "is_table", "layout")

    def __init__(self, is_table: bool = False) -> None:
        self.is_table = is_table
        self.lines: list[str] = []
        self.line: list[str] = []
        self.apart = self.layout = False
        self.cells: list[_Cell] = []
        self.rows: list[list[_Cell]] = []

    def end_line(self, apart: bool = False, kept: bool = False) -> None:
        text = "".join(self.line)
        self.line.clear()
        if kept:
            text = text.strip("\n")
        else:
            text = _SPACE.sub(" ", text).strip(" ")
        if text:
            self.put(text.split("\n"))
        self.apart |= apart

    def put(self, lines: list[str]) -> None:
        if self.apart and self.lines:
            self.lines.append("")
        self.apart = False
        self.lines += lines


class _Items:
    """The marks of a list."""

    def __init__(self, numbered: bool, first: int = 1):
        self.numbered, self.next = numbered, first

    def mark(self) -> str:
        self.next += 1
        return f"{self.next - 1}. " if self.numbered else "- "


class _Choice:
    """The options of a select element, of which a browser shows the chosen one or, in a list box, all."""

    def __init__(self, values: dict) -> None:
        size = values.get("size") or ""
        self.is_list = "multiple" in values or (re.fullmatch(r"[0-9]{1,9}", size) is not None and int(size) > 1)
        self.texts: list[str] = []
        self.listed: list[bool] = []
        self.chosen = self.first = -1
        self.group_disabled = False

    def add(self, values: dict, hidden: bool, in_group: bool) -> None:
        if "selected" in values:
            self.chosen = len(self.texts)
        elif self.first < 0 and "disabled" not in values and not (in_group and self.group_disabled):
            self.first = len(self.texts)
        self.texts.append(values.get("label") or "")
        self.listed.append(not hidden)

    def add_group(self, values: dict, hidden: bool) -> None:
        self.group_disabled = "disabled" in values
        self.texts.append(values.get("label") or "")
        self.listed.append(not hidden)

    def shown(self) -> list[str]:
        if self.is_list:
            return [text for text, listed in zip(self.texts, self.listed, strict=True) if listed and text]
        k = self.chosen if self.chosen >= 0 else self.first
        return [self.texts[k]] if k >= 0 and self.texts[k] else []


class _Element:
    """An open element.  ``hidden`` holds for all that is in it; ``invisible`` until an
    element in it is made visible; ``closed`` for all but the first summary in it."""

    __slots__ = ("tag", "hidden", "invisible", "closed", "summarized", "box", "items", "span")

    def __init__(self, tag: str, hidden: bool, box: _Box, items: _Items, invisible: bool = False):
        self.tag, self.hidden, self.invisible, self.box, self.items = tag, hidden, invisible, box, items
        self.closed = self.summarized = False
        self.span = 1, 1


class PageText(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, _Box(), _Items(False))]
        self.depth: Counter[str] = Counter()  # open elements by tag
        self.choice = _Choice({})  # of the open select element

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in NOT_IN_SVG and self.depth["svg"]:
            self._end_open({"svg"}, {"foreignobject"}, outermost=True)
        if tag in ("select", "input", "textarea") and self.depth["select"]:
            self._end_open({"select"}, set())
            if tag == "select":  # stands for the end tag
                return
        if tag in BLOCKS:
            self._end_open({"p"}, BOXES)
        if tag in ENDED_BY:
            self._end_open(*ENDED_BY[tag], outermost=True)
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self.handle_starttag("tr", [])
        parent = self.open[-1]
        if not (parent.hidden or parent.closed):
            parent.box.layout |= tag in LAYOUT
            if tag == "br" and self.depth["pre"]:
                parent.box.line.append("\n")
            elif tag == "br" or tag in BLOCKS:
                parent.box.end_line(tag in APART, self.depth["pre"] > 0)
        if tag in VOID:
            return
        values = dict(attrs)
        style = values.get("style") or ""
        hidden = tag in UNSEEN or "hidden" in values or bool(_HIDDEN.search(style)) or tag == "dialog" and "open" not in values
        visibility = _VISIBILITY.findall(style)
        if self.depth["svg"]:
            hidden |= tag in UNDRAWN or values.get("display") == "none"
            visibility = visibility or _VISIBILITY.findall(f"visibility:{values.get('visibility')}")
            if tag == "text" and not parent.hidden:
                parent.box.end_line(kept=self.depth["pre"] > 0)
            elif tag == "tspan" and not parent.hidden and not values.keys().isdisjoint(("x", "y", "dy")):
                parent.box.line.append(" ")
        if tag == "select":
            self.choice = _Choice(values)
        elif tag == "optgroup" and self.depth["select"]:
            self.choice.add_group(values, hidden)
        elif tag == "option" and self.depth["select"]:
            self.choice.add(values, hidden, self.depth["optgroup"] > 0)
            hidden = False  # the chosen option is shown even so
        hidden |= parent.hidden or parent.closed and (tag != "summary" or parent.summarized)
        parent.summarized |= tag == "summary"
        invisible = visibility[-1].lower() != "visible" if visibility else parent.invisible
        items = parent.items
        if tag in ("ul", "ol", "menu"):
            first = values.get("start") or "1"
            items = _Items(tag == "ol", int(first) if re.fullmatch(r"-?[0-9]{1,9}", first) else 1)
        element = _Element(tag, hidden, _Box(tag == "table") if tag in BOXES else parent.box, items, invisible)
        element.closed = tag == "details" and "open" not in values
        if tag in ("td", "th"):
            element.span = _number(values.get("colspan")), _number(values.get("rowspan"))
        self.open.append(element)
        self.depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        elif self.depth[tag]:
            # A cell's content does not end what is around its table.
            self._end_open({tag}, set() if tag in TABLE_PARTS else {"td", "th", "table"} - {tag})

    def handle_data(self, data: str) -> None:
        if self.depth["svg"] and not (self.depth["text"] or self.depth["foreignobject"]):
            return  # only text elements of a drawing are drawn
        element = self.open[-1]
        if not (element.hidden or element.invisible or element.closed):
            element.box.line.append(data)

    def _end_open(self, tags: set[str], shields: frozenset | set[str], outermost: bool = False) -> None:
        """Close the nearest (or outermost) of ``tags`` with what is in it, as far as the first shield."""
        last = 0
        for k in range(len(self.open) - 1, 0, -1) if any(map(self.depth.get, tags)) else ():
            tag = self.open[k].tag
            if tag in tags:
                last = k
                if not outermost:
                    break
            elif tag in shields:
                break
        while last and len(self.open) > last:
            self._close()

    def _close(self) -> None:
        element, parent = self.open.pop(), self.open[-1]
        tag, box, outer = element.tag, element.box, parent.box
        if not element.hidden and tag in BLOCKS:
            box.end_line(tag in APART and box is outer, self.depth["pre"] > 0)
        self.depth[tag] -= 1
        if tag == "text" and self.depth["svg"] and not element.hidden:
            box.end_line(kept=self.depth["pre"] > 0)
        if element.hidden or box is outer:
            return
        if tag == "option":
            box.end_line()
            if not self.depth["select"]:
                outer.line.append(f" {' '.join(box.lines)} ")
            elif not self.choice.texts[-1]:
                self.choice.texts[-1] = " ".join(filter(None, box.lines))
            return
        if tag == "select":
            shown = [] if element.invisible else self.choice.shown()
            if self.choice.is_list and shown:
                outer.end_line(kept=self.depth["pre"] > 0)
                outer.put(shown)
            else:
                outer.line += [f" {text} " for text in shown]
            return
        if tag != "table":
            outer.layout |= box.layout
        if tag in ("td", "th"):
            outer.cells.append(_Cell(box.lines, *element.span))
        elif tag == "tr":
            if box.lines:  # text between cells
                outer.put(box.lines)
            if outer.is_table:
                outer.rows.append(box.cells)
            elif any(cell.lines for cell in box.cells):
                outer.put(_table_lines([box.cells], box.layout))
        elif tag == "li":
            mark = element.items.mark()
            if box.lines:
                outer.put(_indented(box.lines, mark, self._is_deep()))
        elif tag == "table":
            lines = box.lines + _table_lines(box.rows, box.layout)
            if lines:
                outer.put(lines)
        elif box.lines:
            outer.put(box.lines if tag == "caption" or self._is_deep() else _indented(box.lines, "  "))
        outer.apart |= tag in APART

    def _is_deep(self) -> bool:
        return self.depth["li"] + self.depth["dd"] + self.depth["blockquote"] >= DEEPEST_INDENT

    def text(self, page: str) -> str:
        self.feed(page)
        self.close()
        while len(self.open) > 1:
            self._close()
        box = self.open[0].box
        box.end_line()
        return "\n".join(box.lines)


def _number(value: str | None) -> int:
    """Columns or rows that a cell spans."""
    return min(max(int(value), 1), WIDEST_TABLE) if re.fullmatch(r"[0-9]{1,9}", value or "") else 1


def _indented(lines: list[str], mark: str, deep: bool = False) -> list[str]:
    if deep:
        return [mark + lines[0], *lines[1:]]
    room = " " * len(mark)
    return [(room if k else mark) + line if line else "" for k, line in enumerate(lines)]


def _placed(rows: list[list[_Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """The cells of each row with the columns they begin in and end before: cells from
    rows above that reach down move later ones on."""
    taken: dict[int, int] = {}  # column -> last row taken by a cell that began above
    placed = []
    for k, row in enumerate(rows):
        column, cells = 0, []
        for lines, across, down in row:
            while taken.get(column, -1) >= k:
                column += 1
            after = column + across
            if down > 1 and after <= WIDEST_TABLE:
                taken.update(dict.fromkeys(range(column, after), k + down - 1))
            cells.append((column, after, lines))
            column = after
        placed.append(cells)
    return placed


def _table_lines(rows: list[list[_Cell]], layout: bool) -> list[str]:
    """Rows of cells in aligned columns; tables that lay out a page go cell by cell."""
    placed = [row for row in _placed(rows) if any(lines for _, _, lines in row)]
    one_row = len(placed) == 1 and any(len(cell) > 1 or cell and len(cell[0]) > WIDEST_CELL for _, _, cell in placed[0])
    columns = sorted({column for row in placed for column, _, _ in row})
    if layout or one_row or len(columns) < 2:
        return [line for row in placed for _, _, cell in row for line in cell]
    # Columns in which no cell begins take no room: cells are known by their first and last column.
    cells = [
        [(bisect_left(columns, a), bisect_left(columns, b) - 1, [part for line in lines for part in _folded(line)]) for a, b, lines in row]
        for row in placed
    ]
    # A longer word does not widen its column, which would fill up every other row.
    widths = [0] * len(columns)
    for first, last, lines in sorted((cell for row in cells for cell in row), key=lambda cell: cell[1] - cell[0]):
        room = sum(widths[first:last]) + 2 * (last - first)
        widths[last] = max(widths[last], min(max(map(len, lines), default=0), WIDEST_CELL) - room)
    begins = list(accumulate((width + 2 for width in widths), initial=0))
    out = []
    for row in cells:
        for texts in zip_longest(*(lines for _, _, lines in row), fillvalue=""):
            line = ""
            for (first, _, _), text in zip(row, texts, strict=True):
                if text:
                    line = (line and line + "  ").ljust(begins[first]) + text
            out.append(line.rstrip())
    return out


def _folded(line: str) -> list[str]:
    """The line in pieces of at most WIDEST_CELL characters; words stay whole."""
    if len(line) <= WIDEST_CELL:
        return [line]
    return wrap(line, WIDEST_CELL, expand_tabs=False, replace_whitespace=False, break_long_words=False, break_on_hyphens=False)


def page_text(page: str | None) -> str:
    return PageText().text(page or "")


def render_pages(pages: DataFrame) -> DataFrame:
    """``row`` (the other columns, whatever their names) and the visible text of each page.

    A null html gives an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                texts = [page_text(page) for page in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != "html")).alias("row"), "html")
    return rows.mapInArrow(run, tables.schema_with_row(rows, "text string"))


def visible_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return render_pages(read_table(spark, root, "pages")).select("row.page_id", "row.url", "text", F.length("text").alias("n_chars"))
