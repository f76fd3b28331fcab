"""Parse an HTML page into an element tree, inferring omitted optional tags."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# Maximum nesting depth. Deeper elements become siblings, much as in browsers, and their text is preserved.
MAX_DEPTH = 128

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
FOREIGN_TAGS = frozenset(("math", "svg"))
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(("td", "th"))
ROW_GROUP_TAGS = frozenset(("thead", "tbody", "tfoot"))
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
)

# Scope boundaries: a tag inside one of these elements cannot close an element outside it.
_SCOPE = CELL_TAGS | {"caption", "table", "object", "template"}
_TABLE_SCOPE = frozenset(("table", "template"))
_INLINE_SCOPE = BLOCK_TAGS | _SCOPE
_ITEM_SCOPE = _INLINE_SCOPE - {"address", "div", "p"}
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE),
    "a": ({"a"}, _INLINE_SCOPE),
    "button": ({"button"}, _SCOPE),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "rt": ({"rt", "rp"}, {"ruby"}),
    "rp": ({"rt", "rp"}, {"ruby"}),
    "table": ({"table"}, _SCOPE),
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse_html(html: str) -> tuple[Element, str]:
    """Parse a page and return its body element and concatenated style sheets. Accepts any string.

    ``html``, ``head`` and ``body`` are implied: all content goes under a single root element, which gets the
    attributes of ``html`` and ``body``.
    """
    builder, style_sheets, pos = _TreeBuilder(), [], 0
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            builder.add(_decode_char_references(html[pos : match.start()]))
        (closing, tag, attributes), pos = match.groups(), match.end()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif builder.start(tag, attributes) and tag in RAW_TEXT_TAGS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            content = html[pos : end_match.start()]
            pos = end_match.end()
            if tag == "style" and "print" not in attributes:
                style_sheets.append(content)
            builder.add(
                _decode_char_references(content) if tag == "textarea" else content
            )
            builder.end(tag)
    builder.add(_decode_char_references(html[pos:]))
    return builder.stack[0], "\n".join(style_sheets)


def _decode_char_references(text: str) -> str:
    """Decode character references, first truncating overlong numbers to avoid Python's int conversion limit."""
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    pairs = (
        (name.lower(), double or single or bare)
        for name, double, single, bare in _ATTRIBUTE.findall(source)
    )
    return dict(
        reversed([(name, _decode_char_references(value)) for name, value in pairs])
    )


class _TreeBuilder:
    """Builds the element tree using a stack of open elements."""

    def __init__(self) -> None:
        self.stack = [Element("body")]
        self._open: Counter[str] = Counter()

    def add(self, child: Element | str) -> None:
        self.stack[-1].children.append(child)

    def start(self, tag: str, source: str) -> bool:
        """Handle a start tag and return whether it left an element open."""
        attributes = _parse_attributes(source) if source else {}
        if tag in ("html", "body"):
            self.stack[0].attributes |= attributes
        if tag in ("html", "head", "body") or (
            tag in TABLE_PART_TAGS and not self._open["table"]
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE)
        if tag in HEADING_TAGS and self.stack[-1].tag in HEADING_TAGS:
            self._pop()
        if tag in TABLE_PART_TAGS:
            self._enter_table(tag)
        if tag in VOID_TAGS or (
            source.endswith("/")
            and (tag in FOREIGN_TAGS or any(map(self._open.get, FOREIGN_TAGS)))
        ):
            self.add(Element(tag, attributes))
            return False
        self._push(Element(tag, attributes))
        return True

    def end(self, tag: str) -> None:
        if tag in TABLE_PART_TAGS or tag == "table":
            self._close((tag,), _TABLE_SCOPE)
        elif tag in BLOCK_TAGS or tag in ("button", "object"):
            closed = self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                _SCOPE | LIST_TAGS if tag == "li" else _SCOPE,
            )
            if tag == "p" and not closed:
                self.add(Element(tag))
        elif tag == "br":
            self.add(Element(tag))
        else:
            self._close((tag,), () if tag == "template" else _INLINE_SCOPE)

    def _enter_table(self, tag: str) -> None:
        """Close open elements that cannot contain this table part, and open an implied row if a cell needs one."""
        parent_tags = _TABLE_SCOPE | (
            ROW_GROUP_TAGS | {"tr"}
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS if tag == "tr" else set()
        )
        while self.stack[-1].tag not in parent_tags:
            self._pop()
        if tag in CELL_TAGS and self.stack[-1].tag != "tr":
            self._push(Element("tr"))

    def _close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        """Close the innermost open element that matches ``tags``, unless a ``scope`` boundary is reached first."""
        if any(map(self._open.get, tags)):
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth].tag in tags:
                    while len(self.stack) > depth:
                        self._pop()
                    return True
                if self.stack[depth].tag in scope:
                    break
        return False

    def _push(self, element: Element) -> None:
        if len(self.stack) > MAX_DEPTH:
            self._pop()
        self.add(element)
        self.stack.append(element)
        self._open[element.tag] += 1

    def _pop(self) -> None:
        self._open[self.stack.pop().tag] -= 1
