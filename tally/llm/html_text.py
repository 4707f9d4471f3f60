"""The visible text of web pages, laid out as a browser without style sheets would.

The page is first built into a tree: tags that HTML lets authors leave out are implied,
so a list item ends where the next begins.  The tree is then rendered: blocks start on new
lines, paragraphs and headings stand apart, list items have bullets or numbers and are
indented by depth, and the cells of a table line up in columns.  A table row in which a
cell has several lines, as where tables arrange the page, is laid out cell by cell.  What
a browser does not show is left out: the head, scripts, styles, templates, and elements
hidden by attribute or inline style.

A null or empty page has an empty text.  Any string is accepted as HTML.  However tags are
nested, the time and the length of the text stay in proportion to the page: indentation
ends at a depth of 20, and cells of more than 40 characters do not widen their column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from tally.llm.batches import text_function

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("audio canvas datalist head iframe noscript object script style svg template title video".split())
#: Elements that may stand in a head; any other ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements on lines of their own, and those among them with an empty line around them.
BLOCK = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section summary table tr ul".split()
)
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: Open elements that a start tag ends, and those beyond which it does not look for them.
ENDED_BY = {
    "li": ({"li"}, {"ol", "ul", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"})),
}
#: Elements whose content is not HTML, and those inside them whose content is HTML again.
FOREIGN = {"svg", "math"}
HTML_IN_FOREIGN = set("annotation-xml desc foreignobject mi mn mo ms mtext title".split())
_CLOSE_PARAGRAPH = BLOCK - {"body", "html", "legend", "option", "summary", "tr"}
_PARAGRAPH_SCOPE = {"table", "td", "th", "button", "caption", "object", "template"}
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
#: Limits of what a page may ask for; that of column spans is HTML's own.
DEEPEST_INDENT, WIDEST_COLUMN, WIDEST_GAP, MOST_COLUMNS = 20, 40, 100, 1000
_NUMBER = re.compile(r"\s*([0-9]{1,9})")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_BEGUN_TAG = re.compile(r"</?[a-zA-Z]")


def number(text: str | None) -> int:
    """The number that an attribute starts with, up to nine digits of it; 1 if there is none."""
    found = _NUMBER.match(text or "")
    return int(found[1]) if found else 1


class Element:
    """A tag with its attributes and, in order, its texts and elements."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.tag, self.attributes, self.children = tag, attributes, []

    def is_hidden(self) -> bool:
        a = self.attributes
        return (
            self.tag in UNSEEN
            or "hidden" in a
            or (self.tag == "dialog" and "open" not in a)
            or bool(a.get("style") and _INVISIBLE_STYLE.search(a["style"]))
        )


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, with the tags that the page leaves out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}  # where in ``open`` each tag stands

    def _last(self, tags: set[str]) -> int:
        """The place of the innermost open element with one of these tags; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def _close(self, place: int) -> None:
        """Close the open element at this place and all inside it."""
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def _end(self, tags: set[str], scope: set[str]) -> None:
        place = self._last(tags)
        if place and place >= self._last(scope):
            self._close(place)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in _CLOSE_PARAGRAPH:
            self._end({"p"}, _PARAGRAPH_SCOPE)
        if tag in ENDED_BY:
            self._end(*ENDED_BY[tag])
        if tag == "body" or (self.open[-1].tag == "head" and tag not in IN_HEAD):
            self._end({"head"}, set())
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """The slash closes an element of SVG or MathML; on one of HTML it means nothing."""
        foreign = tag in FOREIGN or self._last(FOREIGN) > self._last(HTML_IN_FOREIGN)
        self.handle_starttag(tag, attrs)
        if foreign and tag not in VOID:
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._end({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and _SPACE.sub("", data):
            self._close(len(self.open) - 1)
        self.open[-1].children.append(data)


def walk(root: Element) -> Iterator[tuple[str, Element | str]]:
    """The visible tree as a row of events: ``open`` and ``close`` of elements, and ``text``."""
    stack: list[tuple[Element, Iterator]] = [(root, iter(root.children))]
    yield "open", root
    while stack:
        element, children = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            yield "close", element
        elif isinstance(child, str):
            yield "text", child
        elif not child.is_hidden():
            stack.append((child, iter(child.children)))
            yield "open", child


class Lines:
    """Collects text in lines; white space runs together, and empty lines never do."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.prefix = 0, False, ""

    def end_line(self, breaks: int = 1) -> None:
        if self.parts:
            self.breaks = max(self.breaks, breaks)
        self.space = False

    def add(self, text: str) -> None:
        """Add text to the line as it is."""
        if not text:
            return
        if self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.space and self.parts:
            self.parts.append(" ")
        self.parts += [self.prefix, text]
        self.breaks, self.space, self.prefix = 0, False, ""

    def flow(self, text: str) -> None:
        """Add text whose white space only separates words."""
        words = _SPACE.sub(" ", text)
        self.space |= words.startswith(" ")
        if stripped := words.strip(" "):
            self.add(stripped)
            self.space = words.endswith(" ")

    def __str__(self) -> str:
        return "".join(self.parts)


Row = list[tuple[int, str]]  # the column and the text of each cell


def align(rows: list[Row]) -> list[str]:
    """Rows of cells as lines in which the cells of a column start at the same place."""
    widths: dict[int, int] = {}
    for row in rows:
        for column, cell in row:
            width = len(cell) if (column, cell) != row[-1] and len(cell) <= WIDEST_COLUMN else 0
            widths[column] = max(widths.get(column, 0), width)
    starts, start = {}, 0
    for column in sorted(widths):
        starts[column] = start
        start += widths[column] + 2 * (widths[column] > 0)
    lines = []
    for row in rows:
        parts, length = [], 0
        for column, cell in row:
            gap = starts[column] - length
            gap = gap if 2 <= gap <= WIDEST_GAP or not length else 2
            parts += [" " * min(gap, WIDEST_GAP), cell]
            length += min(gap, WIDEST_GAP) + len(cell)
        lines.append("".join(parts))
    return lines


def table_lines(rows: list[Row]) -> Iterator[tuple[str, int]]:
    """The lines of a table, each with the number of line breaks ahead of it."""
    aligned = iter(align([row for row in rows if not any("\n" in cell for _, cell in row)]))
    for row in rows:
        if not any("\n" in cell for _, cell in row):
            yield next(aligned), 1
            continue
        for _, cell in row:
            breaks = 1
            for line in cell.split("\n"):
                if line:
                    yield line, breaks
                breaks = 1 if line else breaks + 1


def render(root: Element) -> str:
    """The text of a tree from ``TreeBuilder``."""
    out, outer = Lines(), []  # outer: the lines around the open table cells
    tables: list[list[tuple[Row, list[int]]]] = []  # with the columns that each row has filled
    lists: list[int | None] = []  # the last number of each open list; None for bullets
    verbatim = 0
    for event, item in walk(root):
        if event == "text":
            if verbatim:
                for i, line in enumerate(item.split("\n")):
                    if i:
                        out.breaks += bool(out.parts)
                    out.add(line)
            else:
                out.flow(item)
            continue
        tag, opens = item.tag, event == "open"
        if tag == "br" and opens:
            out.breaks += bool(out.parts)
            out.space = False
        elif tag in ("td", "th") and tables:
            if opens:
                outer.append(out)
                out = Lines()
            else:
                cell, out = str(out), outer.pop()
                tables[-1] = tables[-1] or [([], [0])]
                row, filled = tables[-1][-1]
                if cell:
                    row.append((filled[0], cell))
                filled[0] += max(1, min(number(item.attributes.get("colspan")), MOST_COLUMNS))
        elif tag == "tr" and tables:
            if opens:
                tables[-1].append(([], [0]))
        elif tag == "table":
            out.end_line(2)
            if opens:
                tables.append([])
            else:
                for line, breaks in table_lines([row for row, _ in tables.pop() if row]):
                    out.end_line(breaks)
                    out.add(line)
                out.end_line(2)
        elif tag in BLOCK:
            out.end_line(2 if tag in SPACED and not (tag in ("ol", "ul") and len(lists) > (not opens)) else 1)
            if tag == "pre":
                verbatim += 1 if opens else -1
            elif tag in ("ol", "ul", "menu"):
                if opens:
                    lists.append(number(item.attributes.get("start")) - 1 if tag == "ol" else None)
                else:
                    lists.pop()
            elif tag == "li" and opens:
                if lists and lists[-1] is not None:
                    lists[-1] += 1
                mark = f"{lists[-1]}. " if lists and lists[-1] is not None else "- "
                out.prefix = "  " * min(max(0, len(lists) - 1), DEEPEST_INDENT) + mark
            elif tag == "li":
                out.prefix = ""
    return str(out)


def page_text(html: str | None) -> str:
    """The visible text of one page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    if _BEGUN_TAG.match(builder.rawdata):
        builder.rawdata = ""  # the page ends inside a tag, which is not text
    builder.close()
    return render(builder.root)


def extract_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the column ``text`` with the visible text of every page; one of that name is replaced."""
    pages = text_function(lambda: lambda batch: pa.array(map(page_text, batch.to_pylist()), pa.string()), "string")
    return df.withColumn(text, pages(df[html]))
