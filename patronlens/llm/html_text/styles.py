"""Resolve an element's display properties from embedded style sheets and its inline style.

Selectors with one or two simple selectors, such as ``.hidden`` or ``div#banner``, cascade by importance, specificity
and source order. A rule with further conditions, such as an ancestor or a media query, can unhide an element but
never hides one.
"""

import re
from collections.abc import Iterator
from itertools import count
from math import inf

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)(\s*+!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]?)")
_COMBINATOR = re.compile(r"[\s>+~]+")
_COMPOUND_SELECTOR = re.compile(r"[.#\w-]*")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")
# Matches pseudo-elements, and pseudo-classes for states that are inactive on page load.
_STATE_OR_PSEUDO_ELEMENT = re.compile(r":(?::|before|after|hover|focus|active)")


class StyleSheet:
    def __init__(self):
        # First simple selector -> last simple selector -> property -> (priority, value) of the winning declaration.
        self._rules: dict[str, dict[str, dict[str, tuple]]] = {}
        self._order = count()

    def add(self, css: str, *, conditional: bool) -> None:
        for selectors, block, is_nested in _rules(css):
            if declarations := _parse_declarations(block):
                for selector in selectors.split(","):
                    self._add_rule(
                        selector.strip(), declarations, conditional or is_nested
                    )

    def style_of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return the cascaded value of each property set on the element, excluding inherited values."""
        if not self._rules and "style" not in attributes:
            return {}
        inline_style = _parse_declarations(attributes.get("style", ""))
        candidates = [
            ((important, inf), value, prop)
            for prop, (important, value) in inline_style.items()
        ]
        selectors = {
            tag,
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        }
        for first_selector in selectors:
            rules_by_last = self._rules.get(first_selector, {})
            for last_selector in rules_by_last.keys() & selectors:
                candidates += (
                    (*declaration, prop)
                    for prop, declaration in rules_by_last[last_selector].items()
                )
        return {prop: value for _, value, prop in sorted(candidates)}

    def _add_rule(
        self,
        selector: str,
        declarations: dict[str, tuple[bool, str]],
        conditional: bool,
    ) -> None:
        subject = _COMPOUND_SELECTOR.match(_COMBINATOR.split(selector)[-1])[0]
        simple_selectors = [
            name if name[0] in ".#" else name.lower()
            for name in _SIMPLE_SELECTOR.findall(subject)
        ]
        if not simple_selectors or _STATE_OR_PSEUDO_ELEMENT.search(selector):
            return
        if conditional or subject != selector or len(simple_selectors) > 2:
            declarations = _filter_unhiding_declarations(declarations)
        priority = (
            selector.count("#"),
            selector.count("."),
            len(_SIMPLE_SELECTOR.findall(selector)),
            next(self._order),
        )
        properties = self._rules.setdefault(simple_selectors[0], {}).setdefault(
            simple_selectors[-1], {}
        )
        for prop, (important, value) in declarations.items():
            properties[prop] = max(
                properties.get(prop, ()), ((important, *priority), value)
            )


def _rules(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its declaration block and whether it is nested, for example in ``@media``."""
    rule_stack = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", css)):
        if brace == "{":
            rule_stack.append(text.rpartition(";")[2])
        elif rule_stack:
            yield rule_stack.pop(), text, bool(rule_stack)


def _parse_declarations(block: str) -> dict[str, tuple[bool, str]]:
    """Map each property to the ``(important, value)`` of its highest-priority declaration."""
    declarations = sorted(
        _DECLARATION.findall(block.lower()),
        key=lambda declaration: bool(declaration[2]),
    )
    return {prop: (bool(important), value) for prop, value, important in declarations}


def _filter_unhiding_declarations(
    declarations: dict[str, tuple[bool, str]],
) -> dict[str, tuple[bool, str]]:
    """Keep only declarations that unhide an element, setting their values to ``revert`` to avoid other effects."""
    return {
        prop: (important, "revert")
        for prop, (important, value) in declarations.items()
        if prop != "white-space" and value not in ("none", "hidden", "collapse")
    }
