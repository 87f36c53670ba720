"""A lenient HTML parser that keeps only the block structure and its text."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Prose elements, followed by the other elements that start a new block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS.union("p blockquote pre ul ol dl li dt dd figure".split())
_CONTAINER_TAGS = frozenset(
    """address article caption center details div fieldset figcaption hgroup legend main section
    summary table tbody td tfoot th thead tr""".split()
)
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related search share sharing sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Void elements and document-level elements, which never become nodes.
_SKIPPED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Elements nested deeper than this become siblings, as they do in browsers.
_MAX_DEPTH = 100

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style|title|textarea|noscript|iframe)(?![^\s/>]){_ATTRIBUTES}
            (?:(?<=/)>|.*?(?:</\1(?![^\s/>])[^>]*+>?|\Z))
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|hidden|style", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as has-sidebar and tag-cookies describe an element's contents, not its purpose.
_MODIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")
_DIGITS = re.compile(r"[0-9]+")


class TextBlock(NamedTuple):
    """Text between two block boundaries, with its document order and link text length."""

    order: int
    text: str
    linked: int


class NodeLabel(NamedTuple):
    """The key used to match nodes."""

    tag: str = ""
    classes: str = ""
    is_furniture: bool = False


@dataclass(slots=True)
class Node:
    """An element, or consecutive leaf elements with the same label, such as paragraphs."""

    label: NodeLabel
    blocks: list[TextBlock] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The tag name, or an empty string for the root node."""
        return self.label.tag


def parse_page(source: str) -> Node:
    """Parse any string into a tree, dropping scripts, styles and comments and decoding entities."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(source)
    builder.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self._open = [Node(NodeLabel())]
        self._n_open = Counter()
        # A stack per inline tag, recording whether each open element became a node.
        self._inline: dict[str, list[bool]] = {}
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._n_blocks = 0

    def add_text(self, text: str) -> None:
        self._pieces.append(html.unescape(text))
        if self._in_link:
            self._linked += len(self._pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag not in _SKIPPED_TAGS and not (
            tag == "svg" and attributes.endswith("/")
        ):
            classes, is_boilerplate = _classify_element(tag, attributes)
            if tag == "a":
                self._in_link = "href" in attributes.lower()
            if tag not in _BLOCK_TAGS:
                is_boilerplate = is_boilerplate and not self._n_open["pre"]
                self._inline.setdefault(tag, []).append(is_boilerplate)
            if tag in _BLOCK_TAGS or is_boilerplate:
                self._push(tag, classes, is_boilerplate)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in _BLOCK_TAGS or (self._inline.get(tag) and self._inline[tag].pop()):
            self._end_block()
            while self._n_open[tag] and self._pop() != tag:
                pass

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        return self._open[0]

    def _push(self, tag: str, classes: str, is_boilerplate: bool) -> None:
        self._end_block()
        tags_to_close = (
            ("p", *_IMPLIED_END_TAGS.get(tag, ())) if tag in _BLOCK_TAGS else ()
        )
        while self._open[-1].tag in tags_to_close:
            self._pop()
        is_article_header = tag == "header" and self._n_open["article"]
        is_boilerplate = is_boilerplate or (
            tag in _BOILERPLATE_TAGS and not is_article_header
        )
        node = Node(NodeLabel(tag, classes, is_boilerplate))
        self._parent().children.append(node)
        self._open.append(node)
        self._n_open[tag] += 1

    def _pop(self) -> str:
        node = self._open.pop()
        self._n_open[node.tag] -= 1
        siblings = self._parent().children
        if len(siblings) > 1 and siblings[-1] is node and len(self._open) < _MAX_DEPTH:
            previous = siblings[-2]
            if (
                not node.children
                and not previous.children
                and previous.label == node.label
            ):
                previous.blocks += siblings.pop().blocks
        return node.tag

    def _parent(self) -> Node:
        return self._open[min(len(self._open), _MAX_DEPTH) - 1]

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._open[-1].blocks.append(
                    TextBlock(self._n_blocks, text, self._linked)
                )
                self._n_blocks += 1
                # Stop an unclosed <a> from marking the rest of the page as link text.
                self._in_link = False
            self._pieces, self._linked = [], 0


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's classes with digits removed, and whether it is hidden or boilerplate."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return "", False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids, which are usually generated from the heading text.
    name_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    )
    names = _MODIFIER.sub(
        "", " ".join(values.get(name, "") for name in name_attributes)
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    has_keyword = any(
        part.lower() in _BOILERPLATE_KEYWORDS for part in _NAME_PART.findall(names)
    )
    return _DIGITS.sub("", values.get("class", "")), is_hidden or has_keyword
