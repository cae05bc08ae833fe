"""Parse an HTML page into text blocks and a tree of scored containers."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML elements grouped by their role in splitting text into blocks.
_CONTAINERS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header"
    " hgroup main menu nav ol section table td ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS.union(
    "address caption dd dt figcaption legend li p pre summary th tr".split()
)
_PROSE_CONTAINERS = frozenset(
    "blockquote details dl figure header hgroup ol table ul".split()
)
_BREAKS = frozenset("body br hr html".split())
_IGNORED = frozenset(
    "area base col embed head img input link meta source track wbr".split()
)

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate is identified by an element's tag or by a keyword in its class, id or role.
# Classes that only describe a layout or a topic, such as `has-sidebar`, are ignored.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template"
    " video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog discussion foot"
    " footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo recommended related replies reply share sharing side sidebar signup"
    " social sponsor sponsored subscribe toolbar topbar widget".split()
)
_DESCRIPTIVE_CLASS = re.compile(r"(has|no|with|without|tag|category)[-_]")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_OVERSIZED_CHAR_REFERENCE = re.compile("&#[0-9]{1000,}")
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_SERIAL_NUMBER = re.compile(r"(?<=[-_])[0-9a-f]*\d[0-9a-f]*\b|\d{3,}")
_LABEL = re.compile(r"[\w ]{1,20}")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A container's score is the length of its own non-link text (doubled if it has a title) plus this
# fraction of its children's scores. Lists, quotations and similar elements are not standalone
# articles, so they propagate their full score to the parent.
_INHERITANCE = 0.4
# Containers whose link density exceeds this threshold are treated as menus.
_MENU_LINK_SHARE = 0.7
# Elements beyond this depth are flattened into the innermost open element, much as in browsers.
_MAX_DEPTH = 256


@dataclass(eq=False, slots=True)
class Container:
    """A candidate article element or a boilerplate element, spanning `blocks[first:end]`."""

    parent: "Container | None"
    tag: str
    label: str
    path: str
    is_furniture: bool
    first: int
    end: int = 0
    prose: int = 0
    linked: int = 0
    score: float = 0
    has_landmark: bool = False
    is_excluded: bool = False


class Block(NamedTuple):
    text: str
    owner: Container
    is_heading: bool
    is_loose: bool


class Page:
    """A parsed page, with its `blocks` and `containers` in document order."""

    def __init__(self, html: str):
        parser = _PageParser()
        parser.read(html)
        self.blocks = parser.blocks
        self.containers = parser.containers
        self._score()

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container, or None if there is no prose.

        The selection expands to an enclosing article element or an ancestor that adds only headings.
        """
        best = max(
            self.containers, key=lambda node: 0 if node.is_excluded else node.score
        )
        if not best.score:
            return None
        ancestors = [best]
        while ancestors[-1].parent and ancestors[-1].tag != "article":
            ancestors.append(ancestors[-1].parent)
        if ancestors[-1].tag == "article":
            return ancestors[-1].path
        inner = self.blocks_at(best.path)
        for node in ancestors[1:]:
            if len(outer := self._kept([node])) > len(inner):
                return (
                    node.path
                    if _count_paragraphs(outer) == _count_paragraphs(inner)
                    else best.path
                )
        return best.path

    def blocks_at(self, path: str, excluded_paths: Collection[str] = ()) -> list[Block]:
        """Return the blocks of all containers matching `path`, in document order.

        Boilerplate, menus and containers in `excluded_paths` are skipped. When prose is present,
        short labels in elements without a class or id are also treated as boilerplate.
        """
        matches = [
            node
            for node in self.containers
            if node.path == path and not node.is_excluded
        ]
        if not matches:
            return []
        best = max(matches, key=lambda node: node.score)
        if not self._is_mere_label(best):
            matches = [node for node in matches if not self._is_mere_label(node)]
        return [
            block
            for block in self._kept(matches)
            if block.owner.path not in excluded_paths
        ]

    def _is_mere_label(self, node: Container) -> bool:
        """Check if a container has no class or id and holds only a short, non-paragraph label."""
        if (
            node.label
            or node.tag == "section"
            or len(blocks := self._kept([node])) != 1
        ):
            return False
        return blocks[0].is_loose and bool(_LABEL.fullmatch(blocks[0].text))

    def _kept(self, nodes: list[Container]) -> list[Block]:
        blocks = (
            block for node in nodes for block in self.blocks[node.first : node.end]
        )
        return [block for block in blocks if not block.owner.is_excluded]

    def _score(self) -> None:
        root, *descendants = self.containers
        for node in descendants:
            node.score *= 1 + node.has_landmark
        for node in reversed(descendants):
            node.parent.prose += node.prose
            node.parent.linked += node.linked
            node.parent.has_landmark |= node.has_landmark
        for node in descendants:
            wraps_page = (
                node.has_landmark
                and 2 * node.prose > root.prose
                and node.tag != "header"
            )
            is_menu = node.linked > _MENU_LINK_SHARE * (node.linked + node.prose)
            node.is_excluded = (
                node.parent.is_excluded
                or (is_menu and not node.has_landmark)
                or (node.is_furniture and not wraps_page)
            )
        for node in reversed(descendants):
            if not node.is_excluded:
                node.parent.score += node.score * (
                    1 if node.tag in _PROSE_CONTAINERS else _INHERITANCE
                )


def _count_paragraphs(blocks: list[Block]) -> int:
    return sum(not block.is_heading for block in blocks)


class _PageParser:
    """A single-page HTML parser that tolerates unclosed and unmatched tags."""

    def __init__(self):
        self.box = Container(None, "body", "", "body", False, 0)
        self.containers, self.blocks = [self.box], []
        self.open_tags, self.outer_boxes = [], []
        self.pieces, self.linked = [], 0

    def read(self, html: str) -> None:
        parts = _MARKUP.split(_OVERSIZED_CHAR_REFERENCE.sub("&#xFFFD", html))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and slash:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._unwind(0)
        self._end_block()
        self.box.end = len(self.blocks)

    def _add_text(self, text: str) -> None:
        self.pieces.append(text := unescape(text))
        if "a" in self.open_tags:
            self.linked += len(text.strip())

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BREAKS:
            return self._end_block()
        if is_block := tag in _CONTAINERS or tag in _PARAGRAPHS:
            self._end_block()
            self._close_implied(tag)
        elif tag in _IGNORED or tag != "a" and attributes.endswith("/"):
            return
        elif tag == "a":
            self._close("a")
        if len(self.open_tags) >= _MAX_DEPTH:
            return
        label, segment, is_boilerplate = _describe_element(
            tag, attributes, "article" in self.open_tags
        )
        self.open_tags.append(tag)
        self.outer_boxes.append(self.box)
        if is_boilerplate or is_block and tag in _CONTAINERS:
            self._end_block()
            path = f"{self.box.path}/{segment}"
            self.box = Container(
                self.box, tag, label, path, is_boilerplate, len(self.blocks)
            )
            self.containers.append(self.box)
        self.box.has_landmark |= tag in ("h1", "main")

    def _close_implied(self, tag: str) -> None:
        if "p" in self.open_tags:
            self._close("p")
        tags_to_close, scope_boundaries = _IMPLIED_ENDS.get(tag, ((), ()))
        for depth in range(len(self.open_tags) - 1, -1, -1) if tags_to_close else ():
            if self.open_tags[depth] in tags_to_close:
                return self._unwind(depth)
            if self.open_tags[depth] in scope_boundaries:
                return

    def _close(self, tag: str) -> None:
        if is_block := tag in _CONTAINERS or tag in _PARAGRAPHS or tag in _BREAKS:
            self._end_block()
        if tag in self.open_tags:
            depth = len(self.open_tags) - 1 - self.open_tags[::-1].index(tag)
            if is_block or self.box.is_furniture or self.outer_boxes[depth] is self.box:
                self._unwind(depth)
            else:
                self._close_around_containers(depth)

    def _close_around_containers(self, depth: int) -> None:
        """Close an inline element, leaving nested containers open unless it is a container itself."""
        if self.outer_boxes[depth + 1] is self.outer_boxes[depth]:
            del self.open_tags[depth], self.outer_boxes[depth]
        else:
            self._unwind(depth)

    def _unwind(self, depth: int) -> None:
        while depth < len(self.open_tags) and self.box is not self.outer_boxes[depth]:
            self._end_block()
            self.box.end = len(self.blocks)
            self.box = self.box.parent
        del self.open_tags[depth:], self.outer_boxes[depth:]

    def _end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            link_chars = min(self.linked, len(text))
            is_heading = not _HEADINGS.isdisjoint(self.open_tags)
            is_bare_text = _PARAGRAPHS.isdisjoint(self.open_tags)
            self.blocks.append(Block(text, self.box, is_heading, is_bare_text))
            self.box.linked += link_chars
            self.box.prose += len(text) - link_chars
            self.box.score += len(text) - link_chars
        self.pieces, self.linked = [], 0


@lru_cache(4096)
def _describe_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, str, bool]:
    """Return an element's class or id selector, normalised path segment and boilerplate flag."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = sorted(attrs.get("class", "").split())
    label = (
        "".join(f".{name}" for name in classes)
        or (attrs.get("id") and f"#{attrs['id']}")
        or ""
    )
    markers = {tag} & _BOILERPLATE_TAGS
    for name in filter(None, [*classes, attrs.get("id"), attrs.get("role")]):
        if not _DESCRIPTIVE_CLASS.match(name):
            markers |= _BOILERPLATE_WORDS & set(
                map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", name))
            )
    # A header inside an article contains its title, so it is not boilerplate.
    markers -= {"header"} if in_article else set()
    is_hidden = "hidden" in attrs or bool(
        _INVISIBLE_STYLE.search(attrs.get("style", ""))
    )
    return (
        label,
        tag + _SERIAL_NUMBER.sub("*", label.lower()),
        is_hidden or bool(markers),
    )
