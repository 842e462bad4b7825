"""Visible text of web pages, laid out as a reader sees it.

Pages are parsed into a tree with the end tags that HTML lets authors leave out, hidden
parts are skipped, and the rest is rendered: blocks on lines of their own, list items
with their markers, and table cells padded into columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from unicodedata import east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import bounded_batches, slices, texts_of

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object datalist audio video canvas rp".split())
# Inputs that show their value on a button, and what those without one show.
BUTTONS = {"submit": "Submit", "reset": "Reset", "button": ""}
# Parts of drawings and formulas that are not shown, or only where others refer to them.
HIDDEN_SVG = frozenset("title desc defs metadata symbol clippath mask pattern marker style script".split())
HIDDEN_MATH = frozenset("annotation annotation-xml mphantom".split())
MATH_TOKENS = frozenset("mi mn mo ms mtext".split())
# Formula parts whose own parts stand apart: fractions and matrices.
MATH_APART = frozenset("mfrac mtable mtr mlabeledtr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table ul".split()
)
# Blocks with an empty line around them.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
# A start tag on the left ends open elements on the right, up to the nearest container.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
# Elements that leave the head open; any other start tag ends it.
IN_HEAD = frozenset("base link meta title style script noscript noframes template".split())
# Elements of drawings and formulas that may hold HTML.
HOLD_HTML = frozenset("foreignobject desc title annotation-xml mi mn mo ms mtext".split())
# HTML elements whose start tag ends an open drawing or formula.
END_EMBEDDED = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li menu meta nobr ol p pre "
    "ruby s small span strong strike sub sup table tt u ul var".split()
)
SCOPES = frozenset("table td th caption button object html".split())
NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
SPACE = re.compile(r"[ \t\n\r\f]+")
# The layout follows elements down to this depth; the content of deeper ones is shown in place.
DEEPEST = 200
# Table cells are padded to the width of their column, up to this one.
COLUMN_WIDTH = 40
# Blanks beside long cells and below spanning ones fill a row up to this width, or to so many times its own text.
ROW_WIDTH, ROW_GROWTH = 80, 3


class Node:
    __slots__ = ("tag", "attributes", "children", "invisible")

    def __init__(self, tag: str, attributes: dict[str, str | None], *, invisible: bool = False):
        self.tag, self.attributes, self.children = tag, attributes, []
        # Text in an invisible element is not shown, but elements in it may be visible again.
        stated = VISIBILITY.findall(attributes.get("style") or "")
        self.invisible = stated[-1].lower() != "visible" if stated else invisible

    def hidden(self) -> bool:
        """Whether nothing in the element is shown."""
        a = self.attributes
        return (
            self.tag in HIDDEN
            or "hidden" in a
            or self.tag == "dialog" and "open" not in a
            or self.invisible and not self.children
            or bool(a.get("style") and NOT_DISPLAYED.search(a["style"]))
        )

    def shown(self) -> list[Node | str]:
        """The children to lay out: of closed details only the summary."""
        if self.tag == "details" and "open" not in self.attributes:
            return [c for c in self.children if isinstance(c, Node) and c.tag == "summary"][:1]
        return self.children


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, whatever its errors."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Node("html", {})]
        # How many elements of each tag are open, so that deep pages need no search for others.
        self.tags = Counter(["html"])

    def _close(self, upto: int) -> None:
        self.tags.subtract(node.tag for node in self.open[upto:])
        del self.open[upto:]

    def _embedded(self) -> int:
        """Where the drawing or formula begins whose own elements come next; 0 if HTML does."""
        found = 0
        for at in range(len(self.open) - 1, 0, -1) if self.tags["svg"] or self.tags["math"] else ():
            tag = self.open[at].tag
            if tag in ("svg", "math"):
                found = at
            elif tag in HOLD_HTML or tag in END_EMBEDDED:
                break
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]], *, slash: bool = False) -> None:
        if tag in ("html", "body") and self.tags[tag] or tag == "head" and len(self.open) > 1:
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in END_EMBEDDED and (at := self._embedded()):
            self._close(at)
        ended, scope = ENDS.get(tag, (None, None))
        if tag in BLOCKS and tag not in ENDS:
            ended, scope = {"p"}, SCOPES
        if ended and any(self.tags[t] for t in ended):
            lowest = None
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag in scope:
                    break
                if self.open[at].tag in ended:
                    lowest = at
            if lowest is not None:
                self._close(lowest)
        parent = self.open[-1]
        node = Node(tag, dict(attrs), invisible=parent.invisible)
        parent.children.append(node)
        # Only drawings, formulas and their parts can close themselves; HTML ignores the slash.
        closed = tag in VOID or slash and (tag in ("svg", "math") or self._embedded())
        if not closed:
            if len(self.open) >= DEEPEST and not node.hidden():
                node.children = parent.children  # what comes next stands beside the element, not in it
                parent.children[-1] = Node(tag, {})
            self.open.append(node)
            self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs, slash=True)

    def handle_endtag(self, tag: str) -> None:
        if not self.tags[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._close(at)
                return
            if self.open[at].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close(len(self.open) - 1)
        if not self.open[-1].invisible:
            self.open[-1].children.append(data)


class Layout:
    """Collects lines; white space collapses and blocks are set apart."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def text(self, data: str) -> None:
        data = SPACE.sub(" ", data)
        if data.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            data = data[1:]
        if data:
            self.line.append(data)

    def end_line(self, *, keep_empty: bool = False) -> None:
        line = "".join(self.line).rstrip(" ")
        self.line = []
        if line or keep_empty:
            self.put([line])

    def put(self, lines: list[str]) -> None:
        if self.gap and self.lines and lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines

    def space(self) -> None:
        self.end_line()
        self.gap = True


def width(text: str) -> int:
    """Columns a text takes; wide characters take two."""
    return len(text) if text.isascii() else sum(1 + (east_asian_width(c) in "WF") for c in text)


def spans(cell: Node | str, name: str) -> int:
    """How many columns or rows a cell covers."""
    value = "" if isinstance(cell, str) else (cell.attributes.get(name) or "").strip()
    return max(1, min(int(value), 1000)) if value.isascii() and value.isdecimal() and len(value) < 5 else 1


def placed_rows(rows: list[list[Node | str]]) -> list[dict[int, list[str]]]:
    """The lines of each row's cells by column, past the columns that cells from above cover."""
    most = max(map(len, rows), default=0)
    placed, covered = [], dict[int, int]()
    for row in rows:
        cells, column, below = {}, 0, {}
        for cell in row:
            while covered.get(column, 0):
                column += 1
            cells[column] = [SPACE.sub(" ", cell).strip()] if isinstance(cell, str) else render(cell)
            # A cell across more columns than any row has cells covers nothing of its own there.
            for _ in range(min(spans(cell, "colspan"), most)):
                if spans(cell, "rowspan") > 1:
                    below[column] = spans(cell, "rowspan") - 1
                column += 1
                if column >= most:
                    break
        covered = {c: n - 1 for c, n in covered.items() if n > 1} | below
        placed.append(cells)
    return placed


def row_lines(cells: dict[int, list[str]], widths: dict[int, int]) -> list[str]:
    """A row's cells side by side in columns.

    Where cells of several lines or spanning ones would leave far more blanks than text, the
    cells follow one another.
    """
    text = sum(width(line) for lines in cells.values() for line in lines)
    height, last = max(map(len, cells.values()), default=0), max(cells, default=-1)
    # A single line with a cell of its own in at least every second column is in proportion to its cells.
    aligned = height == 1 and last < 2 * len(cells)
    if not aligned and last < ROW_WIDTH * ROW_GROWTH + text:
        size = sum(widths.get(c, 0) + 3 for c in range(last + 1)) * height
        aligned = size <= max(ROW_WIDTH * min(height, 5), ROW_GROWTH * text)
    if aligned:
        padded, lines = [min(widths.get(c, 0), COLUMN_WIDTH) for c in range(last + 1)], []
        for at in range(height):
            parts = [(cells[c][at] if c in cells and at < len(cells[c]) else "", most) for c, most in enumerate(padded)]
            lines.append(" | ".join(part + " " * (most - width(part)) for part, most in parts).rstrip())
        return lines
    filled = [lines for _, lines in sorted(cells.items()) if any(lines)]
    return [" | ".join(lines[0] for lines in filled)] if height == 1 else [line for lines in filled for line in lines]


def table_lines(table: Node) -> list[str]:
    """A table's rows with cells padded to common column widths; captions first."""
    captions, rows, waiting = [], [], list(reversed(table.children))
    while waiting:
        node = waiting.pop()
        if isinstance(node, str) or node.hidden():
            if isinstance(node, str) and node.strip():
                captions.append(SPACE.sub(" ", node).strip())
        elif node.tag == "tr":
            rows.append([c for c in node.children if isinstance(c, str) and c.strip() or isinstance(c, Node) and not c.hidden()])
        elif node.tag in ("thead", "tbody", "tfoot", "colgroup"):
            waiting += reversed(node.children)
        else:
            captions += render(node)
    placed, widths = placed_rows(rows), dict[int, int]()
    for cells in placed:
        for column, lines in cells.items():
            widths[column] = max(widths.get(column, 0), *map(width, lines), 0)
    return [*captions, *(line for cells in placed for line in row_lines(cells, widths))]


def render(node: Node) -> list[str]:
    """The lines of an element's visible content, laid out on its own."""
    layout = Layout()
    fill(layout, node)
    layout.end_line()
    return layout.lines


def fill(layout: Layout, node: Node) -> None:
    """Add an element's visible content to a layout."""
    if node.tag in EMBEDDED:
        EMBEDDED[node.tag](layout, node)
        return
    start = (node.attributes.get("start") or "").strip()
    number = int(start) if start.isascii() and start.isdecimal() and len(start) < 10 else 1
    for child in node.shown():
        if isinstance(child, str):
            layout.text(child)
        elif child.hidden():
            continue
        elif child.tag == "img":
            layout.text(child.attributes.get("alt") or "")
        elif child.tag == "input":
            kind = (child.attributes.get("type") or "").lower()
            if kind in BUTTONS:
                layout.text(f" {child.attributes.get('value') or BUTTONS[kind]} ")
        elif child.tag == "br":
            layout.end_line(keep_empty=True)
        elif child.tag in ("pre", "table"):
            layout.space()
            layout.put(table_lines(child) if child.tag == "table" else plain(child).strip("\n").split("\n"))
            layout.gap = True
        elif child.tag == "li":
            layout.end_line()
            marker = f"{number}. " if node.tag == "ol" else "- "
            number += 1
            first, *more = render(child) or [""]
            layout.put([marker + first, *(" " * len(marker) + line if line else "" for line in more)])
        elif child.tag in SPACED and not (child.tag in ("ul", "ol", "menu") and node.tag == "li"):
            layout.space()
            fill(layout, child)
            layout.space()
        elif child.tag in BLOCKS:
            layout.end_line()
            fill(layout, child)
            layout.end_line()
        else:
            fill(layout, child)


def fill_drawing(layout: Layout, node: Node, *, in_text: bool = False) -> None:
    """Add the labels of an SVG drawing; those at a position of their own are set apart."""
    for child in node.children:
        if isinstance(child, str):
            if in_text:
                layout.text(child)
        elif child.hidden() or child.tag in HIDDEN_SVG or child.attributes.get("display") == "none":
            continue
        elif child.tag == "foreignobject":
            layout.text(" ")
            fill(layout, child)
            layout.text(" ")
        else:
            label = child.tag == "text"
            if label or in_text and ("x" in child.attributes or "y" in child.attributes):
                layout.text(" ")
            fill_drawing(layout, child, in_text=in_text or label)
            if label:
                layout.text(" ")


def fill_formula(layout: Layout, node: Node) -> None:
    """Add the text of a MathML formula, on a line of its own if it is displayed as a block."""
    block = (node.attributes.get("display") or "").lower() == "block"
    if block:
        layout.end_line()
    layout.text(formula(node))
    if block:
        layout.end_line()


def formula(node: Node) -> str:
    """The text of a part of a formula; white space between parts has no meaning."""
    if node.tag in MATH_TOKENS:
        return " ".join(render(node))
    shown = (c for c in node.children if isinstance(c, str) or not c.hidden() and c.tag not in HIDDEN_MATH)
    parts = (c.strip(" \t\n\r\f") if isinstance(c, str) else formula(c) for c in shown)
    return (" " if node.tag in MATH_APART else "").join(filter(None, parts))


def fill_choice(layout: Layout, node: Node) -> None:
    """Add what a select element shows: a menu its chosen option, a list box every line."""
    size = (node.attributes.get("size") or "").strip()
    listed = "multiple" in node.attributes or size.isdecimal() and int(size[:9]) > 1
    lines, options, waiting = [], [], list(reversed(node.children))
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            continue
        if child.tag == "option":
            options.append(child)
        else:
            waiting += reversed(child.children)
        if child.tag in ("option", "optgroup") and not child.hidden():
            lines.append(option_text(child))
    if listed:
        for line in lines:
            layout.end_line()
            layout.text(line)
        layout.end_line()
        return
    chosen = [o for o in options if "selected" in o.attributes][-1:] or [o for o in options if "disabled" not in o.attributes][:1]
    for option in chosen:
        layout.text(" ")
        layout.text(option_text(option))
        layout.text(" ")


def option_text(node: Node) -> str:
    """The label of an option or group, or else an option's text."""
    return node.attributes.get("label") or (plain(node) if node.tag == "option" else "")


EMBEDDED = {"svg": fill_drawing, "math": fill_formula, "select": fill_choice}


def plain(node: Node) -> str:
    """Preformatted content as it stands."""
    parts = []
    for child in node.children:
        if isinstance(child, str):
            parts.append(child)
        elif child.tag == "br":
            parts.append("\n")
        elif not child.hidden():
            parts.append("\n".join(render(child)) if child.tag in EMBEDDED else plain(child))
    return "".join(parts)


def page_text(html: str) -> str:
    """All visible text of one page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(render(builder.open[0]))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every one of ``pages`` (``page_id, url, html``).

    Null and empty pages have an empty text; repeated rows are rendered each time.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            texts = pa.array([page_text(html) for html in texts_of(batch, "html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return bounded_batches(columns).mapInArrow(extract, "page_id long, url string, text string")
