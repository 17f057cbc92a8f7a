"""Split raw, possibly malformed HTML into leaf text blocks, each with its position in the element tree."""

import re
from collections import defaultdict
from collections.abc import Set
from dataclasses import dataclass
from html import unescape

# Elements that start a new text block. All others are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)

# Elements whose content is never body text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+>?
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``names`` holds its tag and its class, id and role tokens, each written as ``.token``.

    ``path`` adds its ancestors' names. ``prose`` and ``blocks`` count non-link characters and blocks in its subtree.
    """

    tag: str
    names: Set[str]
    path: frozenset[str]
    parent: "Element | None" = None
    depth: int = 0
    block_depth: int = 0
    silent: bool = False
    prose: int = 0
    blocks: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block boundaries in ``element``. ``holder`` is the deepest element containing all of it.

    ``closed`` is the number of elements closed since the previous block.
    """

    text: str
    element: Element
    holder: Element
    link_share: float
    closed: int

    @property
    def path(self) -> frozenset[str]:
        """The names of all elements enclosing the text."""
        return self.holder.path


def split_blocks(html: str | None) -> list[Block]:
    """Return the page's blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _ParserState()
    tokens = _MARKUP.split(html or "")
    parser.add_text(tokens[0])
    for closing_slash, tag, attributes, text in zip(
        *(tokens[offset::5] for offset in range(2, 6)), strict=True
    ):
        if closing_slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    parser.leave(1)
    return parser.blocks


class _ParserState:
    """Tracks the stack of open elements and the current block while parsing a page."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.open = [Element("", frozenset(), frozenset())]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.leaves: list[str] = []
        self.holder: Element | None = None
        self.link_characters = self.lowest = self.closed = 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                innermost := self.open[self.open[-1].block_depth]
            ).tag == "p" or innermost.tag in IMPLIED_END_TAGS.get(tag, ()):
                self.leave(innermost.depth)
        elif tag in VOID_TAGS or (tag in NON_TEXT_TAGS and attributes.endswith("/")):
            if tag in ("br", "hr"):
                self.end_block()
            return
        parent, depth = self.open[-1], len(self.open)
        names = {tag}
        skip_text = parent.silent or tag in NON_TEXT_TAGS
        if attributes:
            skip_text = (
                skip_text
                or "hidden" in _QUOTED.sub("", attributes).replace("=", " ").split()
                or bool(_HIDDEN_STYLE.search(attributes))
            )
            # Classes on <html> and <body> describe the overall page layout rather than a specific section.
            if tag not in ("html", "body"):
                names.update(
                    f".{token.lower()}"
                    for value in _NAMING_ATTRIBUTE.findall(attributes)
                    for token in _NAME_PART.findall(value)
                )
        path = parent.path if names <= parent.path else parent.path | names
        block_depth = depth if tag in BLOCK_TAGS else parent.block_depth
        self.open.append(
            Element(tag, names, path, parent, depth, block_depth, skip_text)
        )
        self.depths[tag].append(depth)

    def end_tag(self, tag: str) -> None:
        depths = self.depths.get(tag)
        if (
            tag in BLOCK_TAGS
            or tag == "br"
            or (depths and depths[-1] < self.open[-1].block_depth)
        ):
            self.end_block()
        if depths:
            self.leave(depths[-1])

    def add_text(self, text: str) -> None:
        element = self.open[-1]
        if element.silent:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
        self.leaves.append(text)
        if text and not text.isspace():
            self.link_characters += len(text.strip()) if "a" in element.path else 0
            if self.holder is None:
                self.closed = (
                    max(self.blocks[-1].element.depth - self.lowest, 0)
                    if self.blocks
                    else 0
                )
            self.holder = (
                element
                if self.holder is None
                else self.open[min(self.holder.depth, self.lowest)]
            )
            self.lowest = element.depth

    def end_block(self) -> None:
        if self.holder is not None:
            text = " ".join("".join(self.leaves).split())
            element = self.open[self.open[-1].block_depth]
            link_chars = min(self.link_characters, len(text))
            self.blocks.append(
                Block(text, element, self.holder, link_chars / len(text), self.closed)
            )
            element.prose += len(text) - link_chars
            element.blocks += 1
        self.leaves, self.holder, self.link_characters = [], None, 0

    def leave(self, depth: int) -> None:
        """Close the element at ``depth`` and all of its open descendants."""
        while len(self.open) > depth:
            element = self.open.pop()
            self.depths[element.tag].pop()
            element.parent.prose += element.prose
            element.parent.blocks += element.blocks
        self.lowest = min(self.lowest, depth - 1)
