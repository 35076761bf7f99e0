"""Text of web pages as a reader sees it.

Pages are built into a tree with the end tags that HTML lets authors leave out,
invisible parts are skipped, and the rest is laid out: blocks on lines of their
own, paragraphs apart, lists with their marks, table cells in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.common import column, map_batches
from matchday.sources import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object audio video canvas svg title "
                   "datalist".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCK = APART | frozenset("address article aside body dd details dialog div dt fieldset figcaption "
                          "footer form header html legend li main nav section summary tr caption "
                          "thead tbody tfoot td th".split())
# A start tag ends an open element of these names, looked for up to the given ancestors.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
# Other elements and text end a head that is still open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
CLOSES_P = BLOCK - frozenset("html body td th tr thead tbody tfoot caption li dt dd".split())
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
SPACE = re.compile(r"[ \t\n\r\f]+")
DEEPEST = 150  # deeper elements become siblings, as browsers do at some depth
WIDEST = 40  # columns are aligned up to this width
MOST_SPANNED = 50


@dataclass(slots=True)
class Element:
    """An element with its attributes and its children, elements or texts."""

    tag: str
    attrs: dict[str, str | None] = field(default_factory=dict)
    children: list = field(default_factory=list)

    def hidden(self) -> bool:
        """Whether readers never see this element."""
        return (self.tag in UNSEEN or "hidden" in self.attrs
                or bool(HIDING.search(self.attrs.get("style") or "")))


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, with implied end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def close_through(self, names: set[str] | frozenset[str], limits: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of ``names`` unless one of ``limits`` is nearer."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in names:
                del self.open[at:]
                return
            if self.open[at].tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in ENDS:
            self.close_through(*ENDS[tag])
        if tag in CLOSES_P:
            self.close_through({"p"}, {"td", "th", "li", "table", "div", "section", "article", "button"})
        if len(self.open) > DEEPEST:
            self.open.pop()
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":  # HTML's own elements stay open in spite of the slash
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.open[-1].children.append(Element("br"))
        elif tag not in ("html", "body"):
            inner = frozenset() if tag in ("table", "ul", "ol", "dl") else frozenset({"table"})
            self.close_through({tag}, inner)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and SPACE.sub("", data):
            self.open.pop()
        self.open[-1].children.append(data)


class Layout:
    """Lines of text that grow block by block."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []  # of the line being written
        self.spaced = True  # no further space is wanted here
        self.gap = 0  # empty lines due before the next text

    def text(self, data: str) -> None:
        """Running text, in which white space is one space."""
        data = SPACE.sub(" ", data)
        if self.spaced:
            data = data.lstrip(" ")
        if data:
            self.parts.append(data)
            self.spaced = data[-1] == " "

    def end_line(self, even_empty: bool = False) -> None:
        """Finish the line being written."""
        line = "".join(self.parts).rstrip(" ")
        self.parts, self.spaced = [], True
        if line or even_empty:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        """Add finished lines after the gap that is due."""
        if self.lines:
            self.lines.extend([""] * self.gap)
        self.gap = 0
        self.lines.extend(lines)

    def space(self, lines: int) -> None:
        """End the line and ask for at least so many empty lines before the next."""
        self.end_line()
        self.gap = max(self.gap, lines)


def laid_out(element: Element) -> list[str]:
    """The lines of an element's visible content."""
    layout = Layout()
    write_children(element, layout)
    layout.end_line()
    return layout.lines


def write_children(element: Element, layout: Layout) -> None:
    """Write an element's children to a layout."""
    for child in element.children:
        if isinstance(child, str):
            layout.text(child)
        elif not child.hidden():
            write_element(child, layout)


def write_element(element: Element, layout: Layout) -> None:
    """Write one visible element with the spacing and marks of its kind."""
    tag = element.tag
    if tag == "br":
        layout.end_line(even_empty=True)
        return
    if tag not in BLOCK:
        write_children(element, layout)
        return
    gap = 1 if tag in APART else 0
    layout.space(gap)
    if tag == "pre":
        layout.add("".join(raw_text(element)).strip("\n").split("\n"))
    elif tag == "table":
        layout.add(table_lines(element))
    elif tag in ("ul", "ol"):
        layout.add(list_lines(element))
    else:
        write_children(element, layout)
    layout.space(gap)


def raw_text(element: Element) -> Iterator[str]:
    """All visible text of an element, white space kept."""
    for child in element.children:
        if isinstance(child, str):
            yield child
        elif not child.hidden():
            yield "\n" if child.tag == "br" else "".join(raw_text(child))


def list_lines(element: Element) -> list[str]:
    """Items of a list, marked or numbered, further lines indented below the first."""
    lines, number = [], 1
    for child in element.children:
        if isinstance(child, str):
            child = Element("div", {}, [child])
        if child.hidden():
            continue
        if child.tag != "li":  # a list or text that stands between the items
            lines += ["  " + line if line else "" for line in laid_out(Element("div", {}, [child]))]
            continue
        mark = f"{number}. " if element.tag == "ol" else "- "
        number += 1
        for i, line in enumerate(laid_out(child) or [""]):
            lines.append(((mark if i == 0 else " " * len(mark)) + line).rstrip(" "))
    return lines


def table_lines(table: Element) -> list[str]:
    """Rows of a table with their cells in columns; other content comes before them."""
    before, rows = [], []
    parts = [table]
    while parts:
        part = parts.pop()
        inner = []
        for child in part.children:
            if isinstance(child, str):
                before += [child.strip()] if child.strip() else []
            elif child.hidden():
                continue
            elif child.tag == "tr":
                rows.append(child)
            elif child.tag in ("thead", "tbody", "tfoot"):
                inner.append(child)
                rows.append(None)  # its rows go here
            else:
                before += laid_out(Element("div", {}, [child]))
        if part is table and inner:
            sections = iter(inner)
            placed = []
            for row in rows:
                if row is None:
                    section = next(sections)
                    placed += [c for c in section.children
                               if isinstance(c, Element) and c.tag == "tr" and not c.hidden()]
                    others = [c for c in section.children if not (isinstance(c, Element) and c.tag == "tr")]
                    before += laid_out(Element("div", {}, others))
                else:
                    placed.append(row)
            rows = placed
    cells = [[cell for child in row.children for cell in row_cells(child)] for row in rows]
    widths: list[int] = []
    for row in cells:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], min(WIDEST, max(map(len, cell), default=0)))
    lines = before
    for row in cells:
        for level in range(max(map(len, row), default=0)):
            line = [(cell[level] if level < len(cell) else "").ljust(width)
                    for cell, width in zip(row, widths)]
            lines.append("  ".join(line).rstrip(" "))
    return lines


def row_cells(child: Element | str) -> Iterator[list[str]]:
    """The lines of a table cell, and an empty cell for each further column it spans."""
    if isinstance(child, str):
        if child.strip():
            yield [SPACE.sub(" ", child).strip(" ")]
    elif not child.hidden():
        yield laid_out(child)
        span = child.attrs.get("colspan") or "1"
        for _ in range(min(int(span), MOST_SPANNED) - 1 if span.isascii() and span.isdigit() else 0):
            yield []


def page_text(html: str) -> str:
    """The visible text of a page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(laid_out(builder.root))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Per row its id and ``text``, the visible text of the page.

    Scripts, styles, the head and elements hidden by attribute or inline style
    give no text. Broken markup is read as far as it goes. A null page has a null
    text and an empty one an empty text. Every row gives one row, repeated rows
    included; other columns are ignored.
    """
    rows = pages.select(column(id_col).alias(id_col), column(html_col).alias("html"))
    schema = T.StructType([T.StructField(id_col, rows.schema[id_col].dataType),
                           T.StructField("text", T.StringType())])

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            yield {id_col: batch[id_col],
                   "text": [None if html is None else page_text(html) for html in batch["html"]]}

    return map_batches(rows, run, schema)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page with its address and visible text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", F.struct("page_id", "url").alias("key"),
                                                        "html")
    return extract_text(pages, "key").select("key.page_id", "key.url", "text")
