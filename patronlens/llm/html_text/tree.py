"""Parse HTML, including malformed markup, into a tree of visible content in linear time."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

from patronlens.llm.html_text.styles import StyleSheet


def _tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard's parsing and rendering rules.
HEADINGS = _tags("h1 h2 h3 h4 h5 h6")
LISTS = _tags("dir menu ol ul")
CELLS = _tags("td th")
ROW_GROUPS = _tags("tbody tfoot thead")
SPACED_BLOCKS = (
    HEADINGS | LISTS | _tags("blockquote dl figure hr listing p pre table xmp")
)
_TABLE_PARTS = CELLS | ROW_GROUPS | _tags("caption tr")
_SECTIONS = SPACED_BLOCKS | _tags(
    """address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li
    main nav search section summary"""
)
BLOCKS = _SECTIONS | _TABLE_PARTS | _tags("optgroup option textarea")
_VOID = _tags(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_PREFORMATTED = _tags("listing pre textarea xmp")
_NON_RENDERED = _tags(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
_RAW_TEXT = _tags("iframe noembed noframes noscript script style textarea title xmp")
_BLOCK_DISPLAYS = ("block", "flex", "flow-root", "grid", "list-item", "table")
# Head content is never rendered regardless of where it appears, so these tags need no tree nodes.
_IMPLIED = _tags("body head html")

# Scope boundaries: the search for an open element stops at these tags.
_TABLE_SCOPE = _tags("table template")
_SCOPE = _TABLE_SCOPE | CELLS | _tags("caption object")
# Start tag -> (open elements it implicitly closes, scope boundary).
_IMPLIED_END_TAGS = {
    "li": (_tags("li"), _SCOPE | LISTS),
    "option": (_tags("option"), _SCOPE),
    "optgroup": (_tags("optgroup option"), _SCOPE),
    "a": (_tags("a"), BLOCKS),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tags("dd dt"), _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), (_tags("rp rt"), BLOCKS | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, BLOCKS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys((*ROW_GROUPS, "caption"), (_TABLE_PARTS, _TABLE_SCOPE)),
}

# As in browsers, elements beyond this depth become siblings. Plain inline elements are limited to half of it.
MAX_DEPTH = 128

# Matches a comment, tag or declaration. An unclosed one consumes the rest of the page, so nothing is rescanned.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT
}
_STYLE_START = re.compile("<style", re.ASCII | re.IGNORECASE)
# Truncate long references: int() rejects thousands of digits, and eight digits already exceed the Unicode range.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    """An HTML tree node. Descendants can override ``visible=False``, but not ``displayed=False``."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    displayed: bool = True
    visible: bool = True
    preformatted: bool = False
    is_block: bool = False
    children: list["Element | str"] = field(default_factory=list)


def parse(markup: str) -> tuple[str | None, Element]:
    """Return the page's first title and the root element of its visible content."""
    markup = (
        markup.replace("\r\n", "\n")
        .replace("\0", "")
        .removeprefix("\N{BYTE ORDER MARK}")
    )
    builder = _TreeBuilder(_extract_style_sheet(markup))
    for text, tag in _tokenise(markup):
        if text:
            builder.add_text(text)
        if tag and tag["slash"]:
            builder.end(tag["tag"].lower())
        elif tag:
            builder.start(tag["tag"].lower(), tag["attributes"])
    return builder.title, builder.open[0]


def _extract_style_sheet(markup: str) -> StyleSheet:
    """Merge all ``style`` elements into one style sheet up front, since rules also apply to earlier elements."""
    sheet = StyleSheet()
    last_style_start = max(
        (match.start() for match in _STYLE_START.finditer(markup)), default=0
    )
    for (_, tag), (text, _) in pairwise(_tokenise(markup)):
        if tag and not tag["slash"] and tag["tag"].lower() == "style":
            sheet.add(
                text,
                conditional=_parse_attributes(tag["attributes"]).get("media", "")
                not in ("", "all", "screen"),
            )
        if tag and tag.start() >= last_style_start:
            break
    return sheet


def _tokenise(markup: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield each text segment with the tag that follows it, if any."""
    text_start = search_start = 0
    while match := _MARKUP.search(markup, search_start):
        yield markup[text_start : match.start()], match if match["tag"] else None
        text_start = search_start = match.end()
        raw_end_pattern = match["slash"] == "" and _RAW_TEXT_END.get(
            match["tag"].lower()
        )
        if raw_end_pattern and not _is_self_closing(match["attributes"]):
            search_start = raw_end_pattern.search(markup, text_start).start()
    yield markup[text_start:], None


def _is_self_closing(attributes: str) -> bool:
    """Return whether the attributes end with a slash that is not part of an unquoted value."""
    return attributes.endswith("/") and attributes[-2:-1] in ("", " ", "\n", '"', "'")


class _TreeBuilder:
    def __init__(self, sheet: StyleSheet):
        self._sheet = sheet
        self.title: str | None = None
        self.open = [Element("body")]

    def add_text(self, text: str) -> None:
        parent = self.open[-1]
        if "&" in text and parent.tag != "xmp":
            text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        if parent.displayed and parent.visible:
            parent.children.append(text)
        elif parent.tag == "title" and self.title is None and len(self.open) == 2:
            self.title = " ".join(text.split())

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in _IMPLIED:
            return
        if tag in _SECTIONS:
            self._end_all({"p"}, _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            self._end_all(*_IMPLIED_END_TAGS[tag])
        if tag in CELLS and not self._find({"tr"}, _TABLE_SCOPE):
            self.start("tr")
        element = _build_styled_element(
            tag, _parse_attributes(attributes), self.open[-1], self._sheet
        )
        if tag in _VOID or _is_self_closing(attributes):
            self._attach(element)
        elif self._make_room(element):
            self._attach(element)
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag in _TABLE_PARTS or tag == "table":
            scope = _TABLE_SCOPE
        elif tag in BLOCKS:
            scope = _SCOPE | LISTS if tag == "li" else _SCOPE
        else:
            scope = () if tag in _NON_RENDERED else _SCOPE
        depth = self._find(HEADINGS if tag in HEADINGS else {tag}, scope)
        if not depth:
            if tag in ("p", "br"):
                self._attach(_build_styled_element(tag, {}, self.open[-1], self._sheet))
        elif (
            tag in BLOCKS
            or not self.open[depth].displayed
            or not self._find(_SECTIONS, {tag})
        ):
            del self.open[depth:]
        else:
            # Misnested tags: in <b>one<p>two</b>three, the paragraph stays open.
            del self.open[depth]

    def _make_room(self, element: Element) -> bool:
        """Return whether the element can be opened within the depth limit, closing the current one if needed."""
        parent = self.open[-1]
        if (
            len(self.open) >= MAX_DEPTH // 2
            and element.tag not in BLOCKS
            and element.displayed
            and element.visible
        ):
            return False
        if len(self.open) >= MAX_DEPTH and parent.displayed:
            self.open.pop()
        return len(self.open) < MAX_DEPTH

    def _attach(self, element: Element) -> None:
        if element.displayed:
            self.open[-1].children.append(element)

    def _end_all(self, tags: frozenset[str], scope: frozenset[str]) -> None:
        while depth := self._find(tags, scope):
            del self.open[depth:]

    def _find(self, tags: frozenset[str], scope: frozenset[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope:
                break
        return 0


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }


def _build_styled_element(
    tag: str, attributes: dict[str, str], parent: Element, sheet: StyleSheet
) -> Element:
    style = sheet.style_of(tag, attributes)
    hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    display = style.get("display", "none" if hidden else "")
    visibility = style.get("visibility")
    return Element(
        tag,
        attributes,
        displayed=parent.displayed and tag not in _NON_RENDERED and display != "none",
        visible=visibility == "visible"
        or (parent.visible and visibility not in ("hidden", "collapse")),
        preformatted=parent.preformatted
        or tag in _PREFORMATTED
        or style.get("white-space") in ("pre", "pre-wrap"),
        is_block=tag not in ROW_GROUPS
        and (tag in BLOCKS or display in _BLOCK_DISPLAYS),
    )
