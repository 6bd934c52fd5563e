"""Render an element tree as plain text, with blank lines between blocks, list markers and aligned tables."""

import re
import unicodedata
from itertools import accumulate
from string import ascii_lowercase
from typing import NamedTuple

from patronlens.llm.html_text.tree import CELLS, LISTS, SPACED_BLOCKS, Element

# Alignment limits that prevent excessive padding. Cells exceeding them are rendered in full and shift later cells.
MAX_ALIGNED_COLUMNS = 32
MAX_ALIGNED_WIDTH = 60

_COLUMN_GAP = 2
_INDENTS = {"blockquote": "    ", "dd": "    "}
_WHITE_SPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
# Roman numerals for 0 to 9, and tables that translate them to the thousands, hundreds, tens and ones places.
_ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_ROMAN_PLACES = [
    str.maketrans("ivx", letters) for letters in ("mmm", "cdm", "xlc", "ivx")
]


def render(root: Element) -> str:
    return (
        "\n".join(_lines(root))
        .replace("\N{NO-BREAK SPACE}", " ")
        .replace("\N{SOFT HYPHEN}", "")
    )


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def _lines(block: Element) -> list[str]:
    return _strip_blank_lines(_BlockLayout(block).lay_out())


def _strip_blank_lines(lines: list[str]) -> list[str]:
    non_blank_idx = [i for i, line in enumerate(lines) if line]
    return lines[non_blank_idx[0] : non_blank_idx[-1] + 1] if non_blank_idx else []


class _BlockLayout:
    """Layout state for one block element: completed lines, followed by either buffered text or buffered table rows."""

    def __init__(self, block: Element):
        self._block = block
        self._lines: list[str] = []
        self._text: list[str] = []
        self._rows: list[list[_Cell]] = []
        self._step = -1 if "reversed" in block.attributes else 1
        self._item_number = None

    def lay_out(self) -> list[str]:
        """Return the block's lines. A leading or trailing blank line is a margin that propagates to parent blocks."""
        self._add_children(self._block)
        self._end_line()
        self._end_table()
        return self._lines

    def _add_children(self, parent: Element) -> None:
        for child in parent.children:
            if isinstance(child, str):
                self._add_text(child, parent.preformatted)
            elif child.tag == "br":
                self._break_line()
            elif child.tag == "tr":
                self._end_line()
                self._rows.append(_extract_cells(child))
            elif child.is_block:
                self._add_block(child)
            else:
                self._add_children(child)

    def _add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._text.append(line)
                self._break_line()
        else:
            text = _WHITE_SPACE.sub(" ", text)
            if not self._text or self._text[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._text.append(text)

    def _add_block(self, block: Element) -> None:
        self._end_line()
        self._end_table()
        raw_lines = _BlockLayout(block).lay_out()
        lines = _strip_blank_lines(raw_lines)
        if prefix := (
            self._marker(block) if block.tag == "li" else _INDENTS.get(block.tag)
        ):
            lines = [
                line and (" " * len(prefix) if i else prefix) + line
                for i, line in enumerate(lines)
            ]
        has_margin = block.tag in SPACED_BLOCKS and not (
            block.tag in LISTS and self._block.tag in ("li", *LISTS)
        )
        if has_margin or raw_lines[:1] == [""]:
            self._leave_gap()
        self._lines += lines
        if has_margin or raw_lines[-1:] == [""]:
            self._leave_gap()

    def _marker(self, item: Element) -> str:
        if self._block.tag != "ol":
            return "- "
        if self._item_number is None:
            num_items = sum(
                isinstance(child, Element) and child.tag == "li"
                for child in self._block.children
            )
            self._item_number = (
                _parse_int_attribute(
                    self._block, "start", 1 if self._step > 0 else num_items
                )
                - self._step
            )
        self._item_number = _parse_int_attribute(
            item, "value", self._item_number + self._step
        )
        return (
            _format_list_number(
                self._item_number,
                item.attributes.get("type") or self._block.attributes.get("type"),
            )
            + ". "
        )

    def _leave_gap(self) -> None:
        if self._lines[-1:] != [""]:
            self._lines.append("")

    def _end_line(self) -> None:
        if self._text:
            self._break_line()

    def _break_line(self) -> None:
        self._end_table()
        self._lines.append("".join(self._text).rstrip())
        self._text = []

    def _end_table(self) -> None:
        if self._rows:
            self._lines += _render_table(self._rows)
            self._rows = []


def _format_list_number(number: int, list_type: str | None) -> str:
    """Format a number as letters or Roman numerals per ``list_type``. Use decimal otherwise or when out of range."""
    if list_type in ("a", "A") and number > 0:
        quotient, remainder = divmod(number - 1, len(ascii_lowercase))
        numeral = (
            _format_list_number(quotient, "a") if quotient else ""
        ) + ascii_lowercase[remainder]
    elif list_type in ("i", "I") and 0 < number < 4000:
        digits = (_ROMAN_DIGITS[int(digit)] for digit in f"{number:04}")
        numeral = "".join(map(str.translate, digits, _ROMAN_PLACES))
    else:
        return str(number)
    return numeral.upper() if list_type.isupper() else numeral


def _extract_cells(row: Element) -> list[_Cell]:
    """Return the row's cells, wrapping any visible content between them in a separate cell."""
    cells = []
    for child in row.children:
        if isinstance(child, Element) and child.tag in CELLS:
            cells.append(
                _Cell(
                    _lines(child),
                    max(1, _parse_int_attribute(child, "colspan", 1)),
                    _parse_int_attribute(child, "rowspan", 1),
                )
            )
        elif non_cell_lines := _lines(Element("td", children=[child])):
            cells.append(_Cell(non_cell_lines, 1, 1))
    return cells


def _render_table(rows: list[list[_Cell]]) -> list[str]:
    grid = _assign_cell_columns(rows)
    column_widths = [0] * (MAX_ALIGNED_COLUMNS + 1)
    for start, end, lines in sorted(
        (cell for row in grid for cell in row), key=lambda cell: cell[1] - cell[0]
    ):
        if lines:
            required_width = (
                min(MAX_ALIGNED_WIDTH, max(map(_width, lines))) + _COLUMN_GAP
            )
            column_widths[end - 1] += max(
                0, required_width - sum(column_widths[start:end])
            )
    column_offsets = list(accumulate(column_widths, initial=0))

    table_lines = []
    for row in grid:
        height = max((len(lines) for *_, lines in row), default=0)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for start, _, lines in row:
            for i, line in enumerate(lines):
                if line:
                    padding = max(
                        column_offsets[start] - line_widths[i],
                        _COLUMN_GAP if line_parts[i] else 0,
                    )
                    line_parts[i] += " " * padding, line
                    line_widths[i] += padding + _width(line)
        table_lines += map("".join, line_parts)
    return table_lines


def _assign_cell_columns(
    rows: list[list[_Cell]],
) -> list[list[tuple[int, int, list[str]]]]:
    """Return each cell's column range ``start:end`` and lines, skipping columns occupied by an earlier rowspan."""
    occupied_until = [0] * (MAX_ALIGNED_COLUMNS + 1)
    grid = []
    for row_idx, row in enumerate(rows):
        grid.append([])
        start = 0
        for cell in row:
            while start < MAX_ALIGNED_COLUMNS and occupied_until[start] > row_idx:
                start += 1
            end = min(start + cell.columns, MAX_ALIGNED_COLUMNS + 1)
            occupied_until[start:end] = [row_idx + cell.rows] * (end - start)
            grid[-1].append((start, end, cell.lines))
            start = min(end, MAX_ALIGNED_COLUMNS)
    return grid


def _width(line: str) -> int:
    """Return the terminal display width, counting wide East Asian characters as two and combining marks as zero."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
