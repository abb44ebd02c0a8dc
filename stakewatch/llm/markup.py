"""Parse malformed HTML into a balanced tree of block elements and text nodes, with no depth limit.

Inline tags are flattened into the surrounding text, missing end tags are inferred, and scripts, styles
and comments are skipped.
"""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from functools import cache, lru_cache

from xxhash import xxh64_intdigest

# Pseudo-tags for a text node and for the placeholder child of an empty element.
TEXT, NOTHING = "#text", ""
# Boilerplate levels, from weakest to strongest evidence: none, an ambiguous name that could also be a topic,
# an unambiguous name, a comment section name (such sections can be long), or the tag, role or hidden state.
UNMARKED, HINTED, NAMED, COMMENTS, DECLARED = range(5)
# Bit flags for the content an element contains. A field is short metadata text such as an author or a date.
HEADLINE, HEADING, LINKED_HEADING, PARAGRAPH, LISTING, FIELD, ARTICLE, MAIN, NAV = (
    1 << bit for bit in range(9)
)

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Layout containers and prose elements.
CONTAINER_TAGS = {
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "table",
    "tbody",
    "td",
    "tr",
}
_PROSE_TAGS = HEADING_TAGS | {
    "address",
    "blockquote",
    "caption",
    "dd",
    "details",
    "dl",
    "dt",
    "figcaption",
    "figure",
    "hgroup",
    "li",
    "ol",
    "p",
    "pre",
    "summary",
    "tfoot",
    "th",
    "thead",
    "ul",
}
# Tags and ARIA roles that explicitly mark boilerplate around an article.
_BOILERPLATE_TAGS = {"aside", "dialog", "fieldset", "footer", "form", "menu", "nav"}
_BOILERPLATE_ROLES = {
    "alert",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "menu",
    "navigation",
    "search",
}
# Class and id keywords: boilerplate, comment sections, possible boilerplate, and generic layout terms.
_BOILERPLATE_WORDS = {
    "ad",
    "ads",
    "adsbygoogle",
    "advert",
    "advertisement",
    "adverts",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "consent",
    "cookie",
    "cookies",
    "footer",
    "header",
    "masthead",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "pagination",
    "popup",
    "promo",
    "sidebar",
    "sponsored",
}
_COMMENT_WORDS = {"comment", "commentlist", "comments", "disqus", "replies"}
_HINT_WORDS = {
    "alert",
    "menu",
    "notice",
    "related",
    "share",
    "social",
    "sponsor",
    "subscribe",
    "widget",
}
_LAYOUT_WORDS = {
    "area",
    "articles",
    "bar",
    "block",
    "body",
    "bottom",
    "box",
    "buttons",
    "column",
    "container",
    "content",
    "form",
    "icons",
    "inline",
    "inner",
    "item",
    "left",
    "links",
    "list",
    "main",
    "media",
    "outer",
    "page",
    "panel",
    "posts",
    "right",
    "section",
    "signup",
    "slot",
    "stories",
    "text",
    "thread",
    "top",
    "unit",
    "wrap",
    "wrapper",
}
# Class keywords that describe an element's state or topic rather than its purpose.
_STATE_WORDS = {
    "active",
    "alt",
    "category",
    "current",
    "disabled",
    "enabled",
    "even",
    "first",
    "has",
    "is",
    "last",
    "no",
    "odd",
    "tag",
    "with",
    "without",
}
# Elements whose content is not page text. Only script and style consume the rest of the page if left unclosed.
_CODE_TAGS = {"script", "style"}
_SKIPPED_TAGS = _CODE_TAGS | {
    "audio",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "template",
    "textarea",
    "title",
    "video",
}
# Inline elements whose text is ignored, void elements, and document-level elements.
_IGNORED_TEXT_TAGS = {
    "annotation",
    "annotation-xml",
    "button",
    "label",
    "select",
    "svg",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_ROOT_TAGS = {"body", "head", "html"}
_BLOCK_TAGS = CONTAINER_TAGS | _PROSE_TAGS | _BOILERPLATE_TAGS | {"header"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)
# Elements that count as content directly under these parents: collapsible sections, checklists, quote attributions.
_TEXT_ALLOWED_INSIDE = {
    "button": HEADING_TAGS | {"dt", "summary", "th"},
    "label": {"li"},
    "footer": {"blockquote", "figure"},
}
_LANDMARK_FLAGS = {"article": ARTICLE, "main": MAIN, "nav": NAV, "pre": LISTING}
_FIELD_CHARS, _TEASER_CHARS = 40, 400

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Page-specific parts of a class or id: numbers and hashes, but not the 2 in "box2".
_GENERATED_ID_PATTERN = re.compile(
    r"(?<![a-z\d])(?:[a-z]*+\d++[a-z][a-z\d]*+|\d++)|\d{2,}+"
)
_ARTICLE_HEADER_PATTERN = re.compile(
    r"(?:article|chapter|entry|post|section|story)[-_]*header"
)
_FRAGMENT_LINK_PATTERN = re.compile(r"""href\s*=\s*["']?#\w""", re.I)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHARREF_PATTERN = re.compile(r"&#0*+(\d{8})\d*+")


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a text node with collapsed whitespace.

    Pages are aligned on ``path``, a hash of the ``label`` of the node and of all its ancestors. The counts, the
    text checksum ``digest`` and the content flags ``holds`` are aggregated over the node's subtree.
    """

    tag: str
    label: str
    mark: int = UNMARKED
    text: str = ""
    chars: int = 0
    linked: int = 0
    blocks: int = 0
    digest: int = 0
    holds: int = 0
    path: int = 0
    children: list["Node"] = field(default_factory=list)

    @property
    def has_fields(self) -> bool:
        """Whether the node is structured like a comment or teaser rather than an article section."""
        is_container = self.tag in ("article", "div", "li", "section")
        is_titled_section = (
            self.tag == "section" and self.children[0].tag in HEADING_TAGS
        )
        mask = FIELD * (not is_titled_section) | LINKED_HEADING * (
            self.chars - self.linked <= _TEASER_CHARS
        )
        return (
            is_container
            and self.blocks > 1
            and bool(self.holds & mask)
            and not self.holds & (HEADING | HEADLINE)
        )


@cache
def _compile_tag_pattern(tag: str, ends_only: bool) -> re.Pattern:
    return re.compile(rf"<({'/' if ends_only else '/?'}){tag}\b[^>]*+>?", re.I)


def _skip_element(page: str, pos: int, tag: str, attributes: str) -> int:
    """Return the position after a skipped element. A self-closing element may still have an end tag."""
    is_self_closing = attributes.endswith("/")
    next_tag = _compile_tag_pattern(tag, not is_self_closing).search(page, pos)
    if next_tag and next_tag[1]:
        return next_tag.end()
    return len(page) if tag in _CODE_TAGS and not is_self_closing else pos


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]


def _classify_name(name: str) -> int:
    """Return the boilerplate level of a class or id, based on its last non-layout word.

    "reader-comments" and "ad-slot" may be boilerplate, while "share-price" is not. A leading boilerplate word,
    as in "ad-leaderboard" or "cookie-notice", counts as an additional hint.
    """
    words = [word for word in _split_name(name) if word not in _LAYOUT_WORDS]
    if not words or words[-1] in _COMMENT_WORDS:
        return COMMENTS if words else UNMARKED
    if words[-1] in _BOILERPLATE_WORDS:
        return NAMED
    hints = (
        words[-1] in _HINT_WORDS,
        words[0] in _BOILERPLATE_WORDS or words[0] in _COMMENT_WORDS,
    )
    return NAMED if all(hints) else HINTED if any(hints) else UNMARKED


@lru_cache(maxsize=4_096)
def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's label, with page-specific parts removed, and its boilerplate level."""
    attrs = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes, ids, roles = (
        attrs.get(name, "").split() for name in ("class", "id", "role")
    )
    classes = [name for name in classes if _STATE_WORDS.isdisjoint(_split_name(name))]
    is_hidden = attrs.get("hidden") not in (
        None,
        "until-found",
    ) or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    is_declared = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_ROLES.isdisjoint(roles)
    )
    mark = (
        DECLARED
        if is_declared
        else max(map(_classify_name, classes + ids), default=UNMARKED)
    )
    if mark == NAMED and tag in ("article", "main"):
        mark = HINTED
    # Most ids are page-specific anchors. Keep only layout ids, which are single words or known keywords.
    ids = [
        id_
        for id_ in ids
        if _classify_name(id_)
        or (tag == "div" and id_.isalpha())
        or _LAYOUT_WORDS >= {*_split_name(id_)}
    ]
    names = (
        name if name.startswith("col-") else _GENERATED_ID_PATTERN.sub("", name.lower())
        for name in classes + ids + roles
    )
    return ".".join([tag, *filter(None, names)]), mark


def _wraps_article(node: Node, body: Node) -> bool:
    """Check whether an element marked as boilerplate contains the main article.

    Some sites wrap the whole page in a form, and others leave a menu unclosed.
    """
    mask = (
        MAIN
        | HEADLINE
        | ARTICLE * (node.tag in ("form", "header", "nav"))
        | NAV * (node.tag == "form")
    )
    can_wrap = node.tag in CONTAINER_TAGS or node.holds & (ARTICLE | MAIN)
    return (
        bool(can_wrap and node.holds & mask)
        and 2 * (node.chars - node.linked) > body.chars - body.linked
    )


def _get_hint_names(node: Node) -> set[str]:
    return (
        {name for name in node.label.split(".")[1:] if _classify_name(name)}
        if node.mark == HINTED
        else set()
    )


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", "body")]
        self.open = self.nodes[:]
        self.open_tags = Counter()
        self.pieces = []
        self.linked = 0
        self.in_link = False
        # The inline tag whose text is being ignored, its nesting count, and the block depth at which it opened.
        self.muted = None
        self.muted_times = 0
        self.muted_depth = 0
        self.article_has_prose = False

    def text(self, raw: str) -> None:
        if self.muted:
            return
        if "&" in raw:
            raw = html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", raw))
        self.pieces.append(raw)
        self.linked += len(raw) if self.in_link else 0

    def flush(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                link_chars = min(self.linked, len(text))
                flags = self._kind_of_text(len(text), link_chars)
                self._add(
                    Node(
                        TEXT,
                        TEXT,
                        UNMARKED,
                        text,
                        len(text),
                        link_chars,
                        1,
                        zlib.crc32(text.encode()),
                        flags,
                    )
                )
                if self.open[-1].label == "p" and self.open_tags["article"]:
                    self.article_has_prose |= not any(
                        map(self.open_tags.get, ("aside", "header", "hgroup", "nav"))
                    )
            self.pieces, self.linked = [], 0

    def _kind_of_text(self, chars: int, link_chars: int) -> int:
        tag = self.open[-1].tag
        label = self.open[-1].label
        if tag == "h1":
            return HEADLINE
        if tag in HEADING_TAGS:
            is_field = tag > "h3" and chars <= _FIELD_CHARS // 2
            return (
                FIELD
                if is_field
                else LINKED_HEADING if link_chars == chars else HEADING
            )
        if chars <= _FIELD_CHARS and (
            tag in ("article", "div", "footer", "header")
            or label.startswith(("p.", "li."))
        ):
            return FIELD | PARAGRAPH * (tag == "p")
        return PARAGRAPH * (tag in _PROSE_TAGS)

    def _add(self, node: Node) -> None:
        self.open[-1].children.append(node)
        self.nodes.append(node)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _ROOT_TAGS:
            self.text(" " if tag in ("br", "hr") else "")
            return
        if tag == "a" and "href" in attributes.lower():
            self.in_link = not (
                self.open[-1].tag in HEADING_TAGS
                and _FRAGMENT_LINK_PATTERN.search(attributes)
            )
        is_text = self.open[-1].tag in _TEXT_ALLOWED_INSIDE.get(tag, ())
        label, mark = _classify_element(
            "p" if is_text else tag, "" if tag == "a" else attributes
        )
        # Class and id names are not a boilerplate signal for inline text, only for script-populated containers.
        if tag in _BLOCK_TAGS or (
            mark
            and (tag == "ins" or "-" in tag)
            and self.open[-1].tag not in _PROSE_TAGS
        ):
            self._open_block(tag, label, mark)
        elif attributes.endswith("/"):
            return
        elif self.muted:
            self.muted_times += tag == self.muted
        elif (tag in _IGNORED_TEXT_TAGS and not is_text) or mark == DECLARED:
            self.muted, self.muted_times, self.muted_depth = tag, 1, len(self.open)

    def _open_block(self, tag: str, label: str, mark: int) -> None:
        self.flush()
        # A block implicitly closes an unclosed SVG or form control, except that buttons often contain divs.
        if self.muted in _IGNORED_TEXT_TAGS and (self.muted, tag) != ("button", "div"):
            self.muted = None
        while self.open[-1].tag == "p" or self.open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.close()
        # Unlike the page header, an article header holds the headline. Classes in <pre> are for syntax highlighting.
        in_content = (
            self.open_tags.get("article")
            or self.open_tags.get("main")
            or self.open[-1].tag == "section"
        )
        is_article_header = label.endswith("header") and (
            in_content or _ARTICLE_HEADER_PATTERN.search(label)
        )
        if mark != DECLARED:
            mark = (
                UNMARKED
                if is_article_header or self.open_tags["pre"]
                else NAMED if tag == "header" else mark
            )
        # An article nested in another article's prose is a user comment or a teaser.
        node = Node(
            tag,
            label,
            DECLARED if tag == "article" and self.article_has_prose else mark,
        )
        self._add(node)
        self.open.append(node)
        self.open_tags[tag] += 1

    def close(self) -> str:
        """Close the innermost open element, aggregate its children's statistics, and return its tag."""
        node = self.open[-1]
        if not node.children:
            self._add(Node(NOTHING, NOTHING))
        elif node.label in CONTAINER_TAGS and node.tag not in _LANDMARK_FLAGS:
            node.label += ":" + node.children[0].tag
        node.holds = _LANDMARK_FLAGS.get(node.tag, 0)
        for child in node.children:
            node.chars += child.chars
            node.linked += child.linked
            node.blocks += child.blocks
            node.digest += child.digest
            node.holds |= child.holds
        self.open_tags[self.open.pop().tag] -= 1
        self.article_has_prose &= self.open_tags["article"] > 0
        if len(self.open) < self.muted_depth:
            self.muted = None
        return node.tag

    def end(self, tag: str) -> None:
        self.in_link &= tag != "a" and tag not in _BLOCK_TAGS
        if tag == self.muted:
            self.muted_times -= 1
            self.muted = tag if self.muted_times else None
        elif self.open_tags.get(tag):
            self.flush()
            while self.close() != tag:
                pass
        elif tag == "p":
            self.text(" ")

    def finish(self) -> list[Node]:
        self.flush()
        while self.open:
            self.close()
        # A hint that also appears on a container of the headline, such as a page builder's "widget", is generic.
        generic_names = {
            name
            for node in self.nodes
            if node.holds & HEADLINE
            for name in _get_hint_names(node)
        }
        for node in self.nodes:
            for child in node.children:
                if (
                    generic_names
                    and (hints := _get_hint_names(child))
                    and hints <= generic_names
                ):
                    child.mark = UNMARKED
                elif child.mark and _wraps_article(child, self.nodes[0]):
                    child.tag, child.mark = (
                        child.tag if child.tag in CONTAINER_TAGS else "div"
                    ), UNMARKED
                child.label += "!" * (child.mark == DECLARED)
                child.path = xxh64_intdigest(child.label.encode(), node.path) >> 1
        return self.nodes


def parse(page: str) -> list[Node]:
    """Parse ``page`` into nodes in document order, starting with the body. Accepts any string."""
    builder = _TreeBuilder()
    pos = 0
    unclosed_tags = set()
    while match := _MARKUP_PATTERN.search(page, pos):
        if match.start() > pos:
            builder.text(page[pos : match.start()])
        pos = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in _SKIPPED_TAGS:
            builder.start(tag, attributes)
        elif tag not in unclosed_tags:
            next_pos = _skip_element(page, pos, tag, attributes)
            # Remember failed end tag searches, since repeating them would take quadratic time.
            if next_pos == pos and not attributes.endswith("/"):
                unclosed_tags.add(tag)
            pos = next_pos
    builder.text(page[pos:])
    return builder.finish()
