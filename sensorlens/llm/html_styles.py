"""Resolve the visibility and display style of HTML elements from tag defaults, attributes and simple CSS rules."""

import re
from collections import defaultdict
from collections.abc import Iterator

from sensorlens.llm.html_tree import BLOCK_TAGS, TABLE_PART_TAGS, Element

# Elements whose content is not rendered by a browser with scripting and media support.
_HIDDEN_TAGS = """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video"""
_DEFAULT_STYLES = {
    **{tag: {"display": "block"} for tag in (*BLOCK_TAGS, *TABLE_PART_TAGS, "option")},
    **{
        tag: {"display": "block", "white-space": "pre"}
        for tag in ("listing", "pre", "textarea", "xmp")
    },
    **{tag: {"display": "none"} for tag in _HIDDEN_TAGS.split()},
}
_DECLARATION = re.compile(
    r"(?:\A|;)\s*+(display|visibility|opacity|font-size|white-space)\s*+:\s*+([^;!\s]++)[^;!]*+(!\s*+important)?"
)
_COMMENT_OR_IMPORT = re.compile(
    r"/\*.*?(?:\*/|\Z)|@(?:import|charset)[^;{]*+;?", re.DOTALL
)
_SIMPLE_SELECTOR = re.compile(r"([a-zA-Z][a-zA-Z0-9]*+)?([.#][\w-]++)?")
_INLINE_SPECIFICITY = 1000


class StyleSheet:
    """CSS rules that select by tag, a single class or a single id. Conditional rules are ignored."""

    def __init__(self, css: str):
        self._rules = defaultdict(list)
        for order, (selectors, body) in enumerate(
            _iter_top_level_rules(_COMMENT_OR_IMPORT.sub("", css))
        ):
            for selector in selectors.split(","):
                if match := _SIMPLE_SELECTOR.fullmatch(selector.strip()):
                    tag, suffix = match.groups("")
                    specificity = bool(tag) + {"#": 100, ".": 10, "": 0}[suffix[:1]]
                    if declarations := _parse_declarations(body, specificity, order):
                        self._rules[tag.lower() + suffix] += declarations

    def of(self, element: Element) -> dict[str, str]:
        """Return the CSS properties that affect the element's text, after applying the cascade."""
        tag, attributes = element.tag, element.attributes
        style = _DEFAULT_STYLES.get(tag, {})
        if (
            "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
            or style.get("display") == "none"
        ):
            return {"display": "none"}
        declarations = (
            _parse_declarations(attributes["style"], _INLINE_SPECIFICITY, 0)
            if "style" in attributes
            else []
        )
        if self._rules:
            suffixes = [
                "#" + attributes.get("id", ""),
                *("." + name for name in attributes.get("class", "").split()),
            ]
            for selector in (tag, *suffixes, *(tag + suffix for suffix in suffixes)):
                declarations += self._rules.get(selector, ())
        return (
            style | {name: value for _, name, value in sorted(declarations)}
            if declarations
            else style
        )


def _parse_declarations(
    body: str, specificity: int, order: int
) -> list[tuple[tuple, str, str]]:
    matches = enumerate(_DECLARATION.findall(body.lower()))
    return [
        ((bool(important), specificity, order, i), name, value)
        for i, (name, value, important) in matches
    ]


def _iter_top_level_rules(css: str) -> Iterator[tuple[str, str]]:
    depth = 0
    selectors = ""
    parts = re.split("([{}])", css)
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            selectors = text if depth == 0 else "@"
            depth = depth + 1
        elif depth:
            depth -= 1
            if depth == 0 and "@" not in selectors:
                yield selectors, text
