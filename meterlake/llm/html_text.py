"""Extract the visible text from HTML pages, laid out as in a text-mode browser."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from meterlake.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    Page,
)

CELL_GAP = 2
# Wider cells are not truncated, but the rest of the column is not padded to match them.
MAX_COLUMN_WIDTH = 80
MAX_COLUMN_SPAN = 100
INDENT = "  "

_NEW_LINE, _BLANK_LINE = 1, 2
_WHITE_SPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(html: Column | str) -> Column:
    """Return a struct column with the `title` and visible `text` of each page. Requires no shuffle.

    Block elements start new lines, paragraphs and headings are surrounded by blank lines, list items get
    markers and indentation, table cells are aligned in columns, and preformatted text keeps its whitespace.

    Pages are parsed in full, regardless of length, nesting depth or malformed markup. Both fields are null
    for null input. A page without a title has a null `title`, and one without visible content has an empty
    `text`. Rows are processed independently and are not deduplicated.
    """
    result_type = pa.struct([("title", pa.string()), ("text", pa.string())])

    @arrow_udf("title string, text string")
    def render_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [render(page.as_py()) if page.is_valid else (None, None) for page in pages],
            result_type,
        )

    return render_pages(html)


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    page = Page(html)
    return page.title, "\n".join(_LineBuilder().of(page.body.children))


class _LineBuilder:
    """Builds output lines. Breaks between blocks are deferred until text follows, so adjacent breaks collapse."""

    def __init__(self, preformatted: bool = False, in_list_item: bool = False):
        self._preformatted = preformatted
        self._in_item = in_list_item
        self._lines: list[list[str]] = [[]]
        self._owed = 0
        self._number: int | None = None

    def of(self, nodes: list[Element | str]) -> list[str]:
        """Render the nodes and return the resulting lines."""
        for node in nodes:
            self._add(node)
        text = "\n".join(
            "".join(line).replace("\xa0", " ").rstrip() for line in self._lines
        ).strip("\n")
        return text.split("\n") if text else []

    def _add(self, node: Element | str) -> None:
        if isinstance(node, str):
            self._write(node)
            return
        if node.tag == "br":
            self._put(["", ""])
            return
        spacing = self._spacing(node)
        self._owed = max(self._owed, spacing)
        if node.tag == "table":
            self._put(_render_table(node))
        elif node.tag == "li":
            self._indent(node, self._marker(node))
        elif node.tag in ("blockquote", "dd"):
            self._indent(node, INDENT)
        else:
            self._add_children(node)
        self._owed = max(self._owed, spacing)

    def _add_children(self, node: Element) -> None:
        outer_preformatted = self._preformatted
        outer_number = self._number
        self._preformatted |= (
            node.tag in ("pre", "textarea", "xmp")
            or node.style.get("white-space", "")[:3] == "pre"
        )
        if node.tag in LIST_TAGS:
            self._number = _number(node, "start", 1) if node.tag == "ol" else None
        for child in node.children:
            self._add(child)
        self._preformatted = outer_preformatted
        if node.tag in LIST_TAGS:
            self._number = outer_number

    def _spacing(self, node: Element) -> int:
        display = node.style.get("display", "")
        if display.startswith("inline") and node.tag not in ("li", "table"):
            return 0
        if node.tag in PARAGRAPH_TAGS and not (self._in_item and node.tag in LIST_TAGS):
            return _BLANK_LINE
        is_block = (
            node.tag in BLOCK_TAGS
            or node.tag in TABLE_PART_TAGS
            or node.tag == "option"
        )
        return _NEW_LINE if is_block or display in ("block", "flex", "grid") else 0

    def _marker(self, item: Element) -> str:
        if self._number is None:
            return "- "
        self._number = _number(item, "value", self._number) + 1
        return f"{self._number - 1}. "

    def _indent(self, node: Element, marker: str) -> None:
        if lines := _LineBuilder(self._preformatted, node.tag == "li").of(
            node.children
        ):
            self._put(
                [marker + lines[0], *(" " * len(marker) + line for line in lines[1:])]
            )

    def _write(self, text: str) -> None:
        if self._preformatted:
            self._put((text.removeprefix("\n") if self._owed else text).split("\n"))
            return
        text = _WHITE_SPACE.sub(" ", text)
        line = self._lines[-1]
        if self._owed or not line or line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._put([text])

    def _put(self, lines: list[str]) -> None:
        """Flush pending line breaks, append `lines[0]` to the current line, and add the rest as new lines."""
        if not lines:
            return
        while self._owed and any(self._lines[-self._owed :]):
            self._lines.append([])
        self._owed = 0
        if lines[0]:
            self._lines[-1].append(lines[0])
        self._lines.extend([line] if line else [] for line in lines[1:])


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    align: str


def _render_table(table: Element) -> list[str]:
    """Render the caption and any other content outside the cells, followed by the rows in aligned columns."""
    non_cell_nodes: list[Element | str] = []
    grid = _build_cell_grid(list(_iter_table_rows(table, non_cell_nodes)))
    widths: defaultdict[int, int] = defaultdict(int)
    for cell in sorted(
        (cell for row in grid for cell in row), key=lambda cell: cell.span
    ):
        required_width = (
            min(
                max(map(_display_width, cell.lines), default=-CELL_GAP),
                MAX_COLUMN_WIDTH,
            )
            + CELL_GAP
        )
        columns = range(cell.column, cell.column + cell.span)
        widths[columns[-1]] += max(
            0, required_width - sum(widths[column] for column in columns)
        )
    column_offsets = list(
        accumulate(
            (widths[column] for column in range(max(widths, default=0) + 1)), initial=0
        )
    )
    return _LineBuilder().of(non_cell_nodes) + [
        line for row in grid for line in _render_row(row, column_offsets)
    ]


def _iter_table_rows(
    parent: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    """Yield the cells of each row, appending all other table content to `non_cell_nodes`."""
    cells = []
    for node in parent.children:
        tag = None if isinstance(node, str) else node.tag
        if tag in CELL_TAGS:
            cells.append(node)
        elif tag in ("tr", "form") or tag in ROW_GROUP_TAGS and tag != "caption":
            yield from _iter_table_rows(node, non_cell_nodes)
        else:
            non_cell_nodes.append(node)
    if cells:
        yield cells


def _build_cell_grid(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell to the next column not occupied by a rowspan from an earlier row."""
    grid, next_free_row = [], {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell in row:
            while next_free_row.get(column, 0) > row_index:
                column += 1
            span = min(max(_number(cell, "colspan", 1), 1), MAX_COLUMN_SPAN)
            next_free_row.update(
                dict.fromkeys(
                    range(column, column + span),
                    row_index + _number(cell, "rowspan", 1),
                )
            )
            align = (
                cell.style.get("text-align") or cell.attributes.get("align", "").lower()
            )
            cells.append(_Cell(column, span, _LineBuilder().of(cell.children), align))
            column += span
        grid.append(cells)
    return grid


def _render_row(row: list[_Cell], column_offsets: list[int]) -> list[str]:
    lines: defaultdict[int, list[str]] = defaultdict(list)
    line_widths: dict[int, int] = {}
    for cell in row:
        cell_width = (
            column_offsets[cell.column + cell.span]
            - column_offsets[cell.column]
            - CELL_GAP
        )
        for line_index, text in enumerate(cell.lines):
            free_width = max(0, cell_width - _display_width(text))
            start = column_offsets[cell.column] + {
                "right": free_width,
                "center": free_width // 2,
            }.get(cell.align, 0)
            padding = (
                max(CELL_GAP, start - line_widths[line_index])
                if line_index in line_widths
                else start
            )
            lines[line_index].append(" " * padding + text)
            line_widths[line_index] = (
                line_widths.get(line_index, 0) + padding + _display_width(text)
            )
    return ["".join(parts) for parts in lines.values()]


def _display_width(text: str) -> int:
    """Return the width in terminal columns, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _number(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
