"""Extract the visible text of web pages as formatted plain text.

There is no boilerplate removal: all visible text is kept, in reading order. Paragraphs and headings are
separated by a blank line and other blocks by a line break. List items get markers and a hanging indent,
preformatted text keeps its whitespace, and table cells are padded to align the columns.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlens.llm.batches import map_texts
from sensorlens.llm.html_styles import StyleSheet
from sensorlens.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)

# Maximum table column width. A wider cell shifts the rest of its own row and is never truncated.
MAX_COLUMN_WIDTH = 80
# Maximum cell indent, which limits the padding generated for sparse tables.
MAX_INDENT = 1000
COLUMN_GAP = 2

_PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENT_BY_TAG = {"blockquote": "  ", "dd": "  "}
_BLOCK_DISPLAYS = frozenset(
    ("block", "flex", "flow-root", "grid", "list-item", "table", "table-row")
)
_LABELLED_INPUTS = frozenset(
    ("text", "button", "email", "number", "reset", "search", "submit", "tel", "url")
)
_SPACES = re.compile(r"[\t\n\f\r ]+")
_ZERO = re.compile(r"0*+\.?0*+(?<=0)(?:[a-z]+|%)?")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns of each page plus ``text``, the visible text of its ``html``.

    Null or empty HTML gives an empty string. Malformed markup is repaired as in browsers, and pages are never
    truncated, whatever their length or depth. All rows are preserved, including duplicates and rows with nulls.
    A ``keep`` column named ``text`` is overwritten. Rendering does not require a shuffle.
    """

    def render_batch(batch: pa.Array) -> list[list[str]]:
        return [[extract_visible_text(html or "") for html in batch.to_pylist()]]

    return map_texts(pages, "html", keep, render_batch, "text string")


def extract_visible_text(html: str) -> str:
    body, css = parse_html(html)
    buffer = _TextBuffer()
    _Layout(StyleSheet(css)).element(body, buffer, _Context())
    return buffer.text()


class _TextBuffer:
    """An output buffer that collapses spaces and line breaks by deferring them until more text is written."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks, self._space = 0, False

    def gap(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def flow(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped)
            self._space = text.endswith(" ")

    def put(self, text: str) -> None:
        if stripped := text.rstrip("\n"):
            if self._parts:
                self._parts.append("\n" * self._breaks or " " * self._space)
            self._parts.append(stripped)
            self._breaks, self._space = 0, False
        self._breaks += len(text) - len(stripped)

    def text(self) -> str:
        return "".join(self._parts).lstrip("\n")


class _ListNumbering:
    """Generates the bullet or number marker for each item of a list."""

    def __init__(self, element: Element):
        self._ordered = element.tag == "ol"
        self._step = -1 if "reversed" in element.attributes else 1
        n_items = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
        self._next = _get_int_attribute(
            element, "start", 1 if self._step > 0 else n_items
        )

    def marker(self, item: Element) -> str:
        if not self._ordered:
            return "- "
        number = _get_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{number}. "


class _Context(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    visible: bool = True
    legible: bool = True
    preformatted: bool = False
    numbering: _ListNumbering | None = None

    def styled(self, style: dict[str, str]) -> "_Context | None":
        """Return the context with ``style`` applied, or None if the style hides the entire subtree."""
        if style.get("display") == "none" or (
            "opacity" in style and _ZERO.fullmatch(style["opacity"])
        ):
            return None
        context = self
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            context = context._replace(visible=style["visibility"] == "visible")
        if "font-size" in style:
            context = context._replace(legible=not _ZERO.fullmatch(style["font-size"]))
        if "white-space" in style:
            context = context._replace(
                preformatted=style["white-space"].startswith(("pre", "break"))
            )
        return context


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


class _Layout:
    def __init__(self, styles: StyleSheet):
        self._styles = styles

    def element(
        self, element: Element, buffer: _TextBuffer, parent_context: _Context
    ) -> None:
        tag, style = element.tag, self._styles.of(element)
        context = parent_context.styled(style) if style else parent_context
        if context is None:
            return
        if style.get("display") not in _BLOCK_DISPLAYS and tag != "table":
            self._inline(element, buffer, context)
            return
        breaks = (
            2
            if tag in _PARAGRAPH_TAGS and not (tag in LIST_TAGS and context.numbering)
            else 1
        )
        buffer.gap(breaks)
        if tag == "table":
            rows = list(self._rows(element, buffer, context))
            buffer.gap(1)
            buffer.put(_align_table_cells(rows))
        elif tag == "li" or tag in _INDENT_BY_TAG:
            marker = _INDENT_BY_TAG.get(tag) or (
                context.numbering.marker(element) if context.numbering else "- "
            )
            buffer.put(_apply_hanging_indent(marker, self._text(element, context)))
        elif tag in LIST_TAGS:
            self._children(
                element, buffer, context._replace(numbering=_ListNumbering(element))
            )
        else:
            self._children(element, buffer, context)
        buffer.gap(breaks)

    def _inline(self, element: Element, buffer: _TextBuffer, context: _Context) -> None:
        if element.tag == "br":
            buffer.line_break()
        elif (
            element.tag == "input"
            and element.attributes.get("type", "text").lower() in _LABELLED_INPUTS
        ):
            self._child(f" {element.attributes.get('value', '')} ", buffer, context)
        else:
            self._children(element, buffer, context)

    def _children(
        self, element: Element, buffer: _TextBuffer, context: _Context
    ) -> None:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1]
        elif (
            element.tag in ("pre", "listing", "textarea")
            and children
            and isinstance(children[0], str)
        ):
            children = [children[0].removeprefix("\n"), *children[1:]]
        for child in children:
            self._child(child, buffer, context)

    def _child(
        self, child: Element | str, buffer: _TextBuffer, context: _Context
    ) -> None:
        if not isinstance(child, str):
            self.element(child, buffer, context)
        elif context.visible and context.legible:
            (buffer.put if context.preformatted else buffer.flow)(child)

    def _text(self, element: Element, context: _Context) -> str:
        buffer = _TextBuffer()
        self._children(element, buffer, context)
        return buffer.text()

    def _rows(
        self, element: Element, buffer: _TextBuffer, context: _Context
    ) -> Iterator[list[_Cell]]:
        """Yield the rows of a table or row group, with ``thead`` first and ``tfoot`` last."""
        parts = self._parts(element, ROW_GROUP_TAGS | {"tr"}, buffer, context)
        for part, part_context in sorted(
            parts, key=lambda entry: {"thead": -1, "tfoot": 1}.get(entry[0].tag, 0)
        ):
            if part.tag != "tr":
                yield from self._rows(part, buffer, part_context)
                continue
            yield [
                _Cell(
                    self._text(cell, cell_context).split("\n"),
                    _get_cell_span(cell, "colspan", 100),
                    _get_cell_span(cell, "rowspan", 65534),
                )
                for cell, cell_context in self._parts(
                    part, CELL_TAGS, buffer, part_context._replace(numbering=None)
                )
            ]

    def _parts(
        self, element: Element, tags: frozenset, buffer: _TextBuffer, context: _Context
    ) -> Iterator[tuple]:
        """Yield each displayed child that matches ``tags``, with its context.

        Captions and misplaced content are rendered before the table, as in browsers.
        """
        for child in element.children:
            if isinstance(child, str) or child.tag not in tags:
                self._child(child, buffer, context)
            elif (child_context := context.styled(self._styles.of(child))) is not None:
                yield child, child_context


def _apply_hanging_indent(marker: str, text: str) -> str:
    first, *rest = text.split("\n")
    return text and "\n".join(
        [marker + first, *(line and " " * len(marker) + line for line in rest)]
    )


def _align_table_cells(rows: list[list[_Cell]]) -> str:
    """Lay out cells on a grid, left-aligning each with the first column it spans."""
    grid, occupied_until = [], {}
    for row_index, cells in enumerate(rows):
        grid.append([])
        column = 0
        for cell in cells:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            grid[-1].append((column, cell))
            if cell.rows > 1:
                spanned = range(column, min(column + cell.columns, MAX_INDENT))
                occupied_until |= dict.fromkeys(spanned, row_index + cell.rows)
            column += cell.columns

    widths: defaultdict[int, int] = defaultdict(int)
    for column, cell in sorted(
        (entry for row in grid for entry in row), key=lambda entry: entry[1].columns
    ):
        cell_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
            if any(cell.lines)
            else 0
        )
        spanned = range(column, column + cell.columns)
        widths[spanned[-1]] += max(0, cell_width - sum(widths[i] for i in spanned))
    offsets = [
        0,
        *accumulate(widths[column] for column in range(max(widths, default=0))),
    ]

    lines = []
    for row in grid:
        for texts in zip_longest(*(cell.lines for _, cell in row)):
            parts, line_width = [], 0
            for (column, _), text in zip(row, texts):
                if text:
                    padding = max(
                        min(offsets[column], MAX_INDENT) - line_width,
                        COLUMN_GAP if parts else 0,
                    )
                    parts.append(" " * padding + text)
                    line_width += padding + _display_width(text)
            lines.append("".join(parts))
    return "\n".join(lines).strip("\n")


def _display_width(text: str) -> int:
    """Return the number of columns that ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _get_cell_span(cell: Element, name: str, max_span: int) -> int:
    return min(max(_get_int_attribute(cell, name, 1), 1), max_span)
