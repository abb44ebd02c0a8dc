"""Extract the main content of a page that has been matched against its site's wrapper (the induced template).

The *core* is the region with most of the prose that varies between pages. The article consists of the core, its
headline and the siblings that continue it. Its *flow* is the range of wrapper positions from its first
paragraphs to its last. Within the article, a box is removed as boilerplate only because of its content or its
position in the wrapper; its name can influence that decision, but is never sufficient on its own.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from stakewatch.llm.markup import (
    ARTICLE,
    COMMENTS,
    CONTAINER_TAGS,
    DECLARED,
    HEADING,
    HEADING_TAGS,
    HEADLINE,
    HINTED,
    LISTING,
    MAIN,
    NAMED,
    PARAGRAPH,
    TEXT,
    Node,
)
from stakewatch.llm.wrappers import Term

# Prose score multipliers for a box that contains the headline, or an <article> or <main> element.
_HEADLINE_WEIGHT, _LANDMARK_WEIGHT = 3, 2
# Boilerplate is assumed not to outweigh the rest of the page by more than this factor.
_WRAPPER_WEIGHT_RATIO = 3
_LINK_SHARE, _LAYOUT_CELL_SHARE = 0.6, 0.6
_HEADER_PATTERN = re.compile("banner|header|masthead")
_TABLE_STRUCTURE_TAGS = {"table", "tbody", "tr"}
# Elements whose children can be boilerplate. Children of other elements are cells or items of a larger structure.
_CONTENT_CONTAINER_TAGS = CONTAINER_TAGS - _TABLE_STRUCTURE_TAGS | {"body", "header"}
_BODY_TERM = Term(0, 0, False, False, 1, True, False, False, 1, 0)


@dataclass(slots=True, eq=False)
class _Box:
    """A node with its wrapper term and subtree content features. Suspected boilerplate children add no content.

    ``prose`` is the character count on this page plus the per-page average for the same slots. ``has_loose`` marks
    paragraphs that are not each wrapped in their own box, and ``runs_on`` means they form a repeated group.
    ``is_widget`` marks a box that starts with a heading that is identical on every page.
    """

    node: Node
    term: Term
    children: list["_Box"]
    prose: float = 0.0
    has_paragraphs: bool = False
    has_loose: bool = False
    runs_on: bool = False
    headline: Term | None = None
    has_article: bool = False
    has_records: bool = False
    is_widget: bool = False
    is_suspect: bool = False

    @property
    def is_links(self) -> bool:
        return self.node.linked > _LINK_SHARE * self.node.chars and not self.headline

    @property
    def is_passage(self) -> bool:
        """Whether the box looks like article content: multiple blocks, with paragraphs that vary between pages."""
        return (
            self.has_paragraphs
            and self.node.blocks > 1
            and not (self.has_records or self.is_links)
        )

    @property
    def weight(self) -> float:
        is_landmark = self.node.holds & (ARTICLE | MAIN)
        return self.prose * (
            _HEADLINE_WEIGHT
            if self.headline
            else _LANDMARK_WEIGHT if is_landmark else 1
        )

    def sum_up(self) -> None:
        node, term = self.node, self.term
        self.headline = term if node.tag == "h1" and not term.is_template else None
        self.has_article, self.has_records = node.tag == "article", term.is_record
        for child in self.children:
            self.has_records |= child.has_records and child.node.mark != DECLARED
            if not child.is_suspect:
                self.prose += child.prose
                self.has_paragraphs |= child.has_paragraphs
                self.has_article |= child.has_article
                self.headline = self.headline or child.headline
                if child.node.tag == "p" or not child.term.repeated:
                    self.has_loose |= child.has_loose
                    self.runs_on |= child.runs_on
        if node.tag == "p" and self.prose:
            self.has_loose, self.runs_on = True, term.repeated
        self.is_widget = (
            term.is_template
            if node.tag in HEADING_TAGS
            else any(child.is_widget for child in self.children[:1])
        )
        if node.mark == HINTED:
            self.is_suspect = not (
                node.tag == "p"
                or node.tag in HEADING_TAGS
                or (self.is_passage and not self.is_widget)
            )
        elif node.mark == NAMED:
            is_title = (
                node.holds == HEADING
                and term.varies
                and not term.is_template
                and "header" in node.label
            )
            self.is_suspect = not (
                is_title
                or (
                    self.headline
                    and self.headline.varies
                    and _HEADER_PATTERN.search(node.label)
                )
            )
        else:
            self.is_suspect = bool(node.mark or term.is_record)


def _compute_reference_boxes(body: _Box) -> dict[Node, _Box]:
    """Map each node to the box it is compared against: the page body, or a suspect ancestor with a higher weight."""
    references, stack = {}, [(body, body)]
    while stack:
        box, reference = stack.pop()
        references[box.node] = reference
        stack += [
            (
                child,
                box if box.is_suspect and box.weight > reference.weight else reference,
            )
            for child in box.children
        ]
    return references


def _build_box_tree(
    page: list[Node],
    terms: Mapping[int, Term],
    references: Mapping[Node, _Box] | None = None,
) -> _Box:
    """Build the page body's box tree. A suspect box that far outweighs its reference box is reclassified as content."""
    path_counts = Counter(node.path for node in page)
    pending_boxes = {}
    max_suspect_weight = 0
    for node in reversed(page):
        term = terms[node.path] if node.path else _BODY_TERM
        if node.tag == TEXT:
            prose = (
                0
                if term.is_template
                else node.chars - node.linked + term.prose / path_counts[node.path]
            )
            pending_boxes[node] = _Box(
                node,
                term,
                [],
                prose,
                has_paragraphs=bool(prose and node.holds & PARAGRAPH),
            )
        elif node.chars or not node.path:
            box = pending_boxes[node] = _Box(
                node,
                term,
                [pending_boxes.pop(child) for child in node.children if child.chars],
            )
            box.sum_up()
            if (
                box.is_suspect
                and node.mark != DECLARED
                and (box.has_paragraphs or node.blocks > 1)
            ):
                max_suspect_weight = max(
                    max_suspect_weight, weight := box.prose * path_counts[node.path]
                )
                if (
                    references
                    and weight
                    > _WRAPPER_WEIGHT_RATIO * (reference := references[node]).weight
                ):
                    is_comments_or_record = node.mark == COMMENTS or term.is_record
                    box.is_suspect = is_comments_or_record and bool(
                        reference.has_paragraphs or (node.mark and reference.prose)
                    )
    body = pending_boxes[page[0]]
    is_final_pass = (
        references
        or body.has_article
        or max_suspect_weight <= _WRAPPER_WEIGHT_RATIO * body.weight
    )
    return (
        body
        if is_final_pass
        else _build_box_tree(page, terms, _compute_reference_boxes(body))
    )


def _find_dominant_children(box: _Box) -> list[_Box]:
    """Return the children of the term with most of the prose in ``box``, unless ``box`` has its own paragraphs."""
    children_by_path = {}
    for child in box.children:
        if child.prose and not child.is_suspect:
            children_by_path.setdefault(child.node.path, []).append(child)
    best_group = max(
        children_by_path.values(),
        key=lambda group: sum(child.weight for child in group),
        default=None,
    )
    if (
        not best_group
        or best_group[0].node.tag not in CONTAINER_TAGS
        or box.node.tag == "article"
    ):
        return []
    best_child = max(best_group, key=lambda child: child.weight)
    if best_child.node.holds & (ARTICLE | MAIN):
        return [child for child in best_group if 2 * child.weight > best_child.weight]
    if any(group[0].node.label == "p" for group in children_by_path.values()):
        return []
    if box.node.tag in _TABLE_STRUCTURE_TAGS:
        return (
            [best_child] if best_child.prose >= _LAYOUT_CELL_SHARE * box.prose else []
        )
    return best_group


def _is_continuation(
    box: _Box,
    core: _Box,
    is_next_sibling: bool = False,
    is_under_headline: bool = False,
) -> bool:
    """Check whether ``box``, a sibling of ``core``, continues the same text."""
    node = box.node
    if (
        box.is_suspect
        or not box.prose
        or box.is_links
        or box.has_article
        or (box.is_widget and not is_under_headline)
    ):
        return False
    if (
        box.has_loose
        or node.label == node.tag
        or node.tag in HEADING_TAGS
        or node.tag in ("figure", "pre", "table")
    ):
        return True
    if node.holds & HEADING:
        return node.blocks == 1 or box.is_passage
    always_follows = is_next_sibling and (
        not box.term.optional or box.term.pages == core.term.pages
    )
    return always_follows and not (core.runs_on or box.has_paragraphs)


def _find_article_boxes(body: _Box) -> list[_Box]:
    """Return the boxes that make up the article, in document order."""
    levels, article_boxes = [], [body]
    while len(article_boxes) == 1 and (
        dominant := _find_dominant_children(article_boxes[0])
    ):
        levels.append((article_boxes[0].children, dominant))
        article_boxes = dominant

    can_expand = True
    has_headline = any(box.headline for box in article_boxes)
    for siblings, dominant in reversed(levels):
        first, last = siblings.index(dominant[0]), siblings.index(dominant[-1])
        article_boxes = (
            siblings[first : last + 1] if len(dominant) > 1 else article_boxes
        )
        can_expand &= dominant[0].node.tag not in ("article", "main")
        before, after = [], []
        if not has_headline:
            headline_indices = [
                i
                for i, box in enumerate(siblings[:first])
                if box.headline and not box.is_suspect
            ]
            if (
                headline_indices
                and not siblings[headline_indices[-1]].node.holds & ARTICLE
            ):
                before = siblings[headline_indices[-1] : first]
            elif can_expand:
                before = [
                    box
                    for box in siblings[:first]
                    if _is_continuation(box, dominant[0])
                ]
        for i, box in enumerate(siblings[last + 1 :] if can_expand else ()):
            if box.has_records and not box.has_loose:
                break
            if _is_continuation(
                box,
                dominant[-1],
                i == 0,
                any(leading_box.node.tag == "h1" for leading_box in before[:1]),
            ):
                after.append(box)
        # Stop at the siblings of the box that contains both core and headline; content further out is unrelated.
        can_expand &= not (has_headline and len(siblings) > len(dominant))
        article_boxes, has_headline = [
            *before,
            *article_boxes,
            *after,
        ], has_headline or any(box.headline for box in before)
    return article_boxes


class _BoxContext(NamedTuple):
    """A box's position in the article: whether the flow starts before it (``began``) and continues after it (``goes_on``)."""

    box: _Box
    began: bool = False
    goes_on: bool = False
    in_article: bool = False
    is_followed: bool = True


def _is_boilerplate(
    box: _Box, label_counts: Counter, in_flow: bool, in_article: bool
) -> bool:
    """Check whether to exclude a box from the article. ``label_counts`` covers the box and its siblings."""
    node = box.node
    if node.tag in HEADING_TAGS:
        return box.term.is_template and (
            node.mark > 0 or (node.tag == "h1" and not in_article)
        )
    contains_article = node.holds & (ARTICLE | MAIN) and (
        box.prose or node.holds & HEADLINE
    )
    is_listing = in_flow and node.holds & LISTING and node.blocks == 1
    if node.label == "p" or ((contains_article or is_listing) and not box.is_suspect):
        return False
    if box.term.is_template:
        # A blockquote or code block without a class is authored content, however many pages it appears on.
        return node.label != node.tag or not (
            in_article or node.tag in ("blockquote", "pre")
        )
    if box.is_links and (
        node.mark or node.tag in ("div", "section") or not (in_flow or in_article)
    ):
        return (
            len(label_counts) > 1 or label_counts[node.label] > 1
        ) and not box.runs_on
    if not box.is_suspect:
        return False
    if not node.mark:
        return not (in_flow or in_article)
    if node.tag == "section" and box.is_passage and node.mark != COMMENTS:
        return not (in_flow or f"section:{node.children[0].tag}" in label_counts)
    is_prose = box.is_passage or (
        box.has_paragraphs and (node.mark == HINTED or node.tag == "p")
    )
    return not (in_flow and is_prose)


def _filter_boilerplate(
    boxes: list[_Box],
    positions: Sequence[int],
    parent_context: _BoxContext,
    are_judged: bool,
) -> Iterator[_BoxContext]:
    """Yield a context for each non-boilerplate sibling, in reverse order. The flow may extend beyond ``boxes``."""
    flow_indices = [
        i
        for i, box in enumerate(boxes)
        if box.prose
        and not (box.is_suspect or box.is_links or box.node.tag in HEADING_TAGS)
    ]
    label_counts = Counter(box.node.label for box in boxes)
    is_followed = True
    for i, box in reversed(list(enumerate(boxes))):
        flow_started = parent_context.began or (
            bool(flow_indices)
            and i != flow_indices[0]
            and positions[flow_indices[0]] <= positions[i]
        )
        flow_continues = parent_context.goes_on or (
            bool(flow_indices)
            and i != flow_indices[-1]
            and positions[i] <= positions[flow_indices[-1]]
        )
        is_boilerplate = are_judged and _is_boilerplate(
            box,
            label_counts,
            flow_started and flow_continues,
            parent_context.in_article,
        )
        if is_kept := box.node.mark != DECLARED and not is_boilerplate:
            yield _BoxContext(
                box,
                flow_started,
                flow_continues,
                parent_context.in_article or box.node.tag == "article",
                is_followed,
            )
        is_followed = is_kept


def extract_main_blocks(page: list[Node], terms: Mapping[int, Term]) -> list[str]:
    """Return the text blocks of the article in ``page``. ``terms`` maps each node path to its wrapper term."""
    body = _build_box_tree(page, terms)
    article_boxes = _find_article_boxes(body)
    texts = []
    keep_count = 0
    stack = list(
        _filter_boilerplate(
            article_boxes,
            range(len(article_boxes)),
            _BoxContext(body),
            are_judged=len(article_boxes) > 1,
        )
    )
    while stack:
        context = stack.pop()
        node, children = context.box.node, context.box.children
        if node.tag == TEXT or (len(children) == 1 and children[0].node.tag == TEXT):
            texts.append(node.text or children[0].node.text)
            # Trim trailing headings that introduce removed boilerplate.
            introduces_boilerplate = (
                context.box.term.is_template or not context.is_followed
            )
            keep_count = (
                keep_count
                if node.tag in HEADING_TAGS
                and node.tag != "h1"
                and introduces_boilerplate
                else len(texts)
            )
        else:
            stack += _filter_boilerplate(
                children,
                [child.term.place for child in children],
                context,
                node.tag in _CONTENT_CONTAINER_TAGS,
            )
    return texts[:keep_count]
