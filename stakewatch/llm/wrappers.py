"""Wrapper induction: infer a union-free regular expression matching all pages of a site (Crescenzi et al., 2001).

Pages are aligned incrementally: each token is matched to the term with the same label under its parent's term.
Differing text becomes a data slot, a token missing from one side becomes an optional term, and recurring or
out-of-order tokens become a repeated group. Alignment only records these mismatches, as commutative and
associative aggregates, so the wrapper does not depend on how the pages are partitioned across tasks. Mismatches
are resolved at the end, for the children of one term at a time.
"""

import itertools
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from stakewatch.llm.markup import COMMENTS, HEADING, HEADLINE, NOTHING, TEXT, Node

_START_SENTINEL = -1
# Text counts as template if it is identical on enough distinct pages, or has only a few variants across many more.
_PAGES_FOR_ONE_TEXT = 3
_PAGES_FOR_FEW_TEXTS = 16
_FEW_TEXTS = 4
_RECORD_SHARE, _FIELD_CHARS = 0.8, 40


@dataclass(slots=True)
class Step:
    """Aggregated statistics for the tokens at ``path`` that directly follow a sibling at ``before``.

    ``holders`` counts the parents containing such a token, and ``prose`` counts non-link characters. The two bitsets
    hash each distinct text or page to one of 63 bits, which is enough to distinguish low from high cardinality.
    """

    parent: int
    path: int
    before: int
    label: str
    least_digest: int
    greatest_digest: int
    text_bits: int = 0
    page_bits: int = 0
    pages: int = 0
    holders: int = 0
    occurrences: int = 0
    with_fields: int = 0
    with_headings: int = 0
    prose: int = 0

    def absorb(self, other: "Step") -> None:
        self.least_digest = min(self.least_digest, other.least_digest)
        self.greatest_digest = max(self.greatest_digest, other.greatest_digest)
        self.text_bits |= other.text_bits
        self.page_bits |= other.page_bits
        for name in STEP_COUNT_FIELDS:
            setattr(self, name, getattr(self, name) + getattr(other, name))


STEP_COUNT_FIELDS = (
    "pages",
    "holders",
    "occurrences",
    "with_fields",
    "with_headings",
    "prose",
)


class Term(NamedTuple):
    """An element or text node in a wrapper.

    Siblings are ordered by ``place``, and those with the same value form a ``repeated`` group. ``required`` is the
    number of siblings that are not ``optional``. ``varies`` marks a data slot, and ``is_record`` marks a member of a
    list of comments or teasers. The term occurs on ``pages`` pages, averaging ``prose`` non-link characters per page.
    """

    path: int
    place: int
    optional: bool
    repeated: bool
    required: int
    varies: bool
    is_template: bool
    is_record: bool
    pages: int
    prose: int
    parent: int = 0
    label: str = ""


def _content_digest(body: Node) -> int:
    """Hash page content, ignoring boilerplate and comments, so duplicate articles are not mistaken for template text.

    A container with most of the page's non-link text is included even if marked as boilerplate. Otherwise all pages
    of its site would look like duplicates.
    """
    digest = 0
    stack = [body]
    half_text_chars = (body.chars - body.linked) / 2
    while stack:
        node = stack.pop()
        digest += node.digest if node.tag == TEXT and node.linked < node.chars else 0
        stack += [
            child
            for child in node.children
            if not child.mark
            or (child.mark < COMMENTS and child.chars - child.linked > half_text_chars)
        ]
    return digest


def align_page(steps: dict[tuple[int, int], Step], page: list[Node]) -> None:
    """Align ``page`` with its site's ``steps``, updating their statistics in place and adding any missing steps."""
    page_bit = 1 << _content_digest(page[0]) % 63
    last_parent_by_path = {}
    for parent in page:
        prev_path = _START_SENTINEL
        for node in parent.children:
            path, digest = node.path, node.digest
            if (step := steps.get((path, prev_path))) is None:
                step = steps[path, prev_path] = Step(
                    parent.path, path, prev_path, node.label, digest, digest
                )
            elif not step.least_digest <= digest <= step.greatest_digest:
                step.least_digest = min(step.least_digest, digest)
                step.greatest_digest = max(step.greatest_digest, digest)
            step.text_bits |= 1 << digest % 63
            step.page_bits |= page_bit
            step.pages += path not in last_parent_by_path
            step.holders += last_parent_by_path.get(path) is not parent
            step.occurrences += 1
            step.with_fields += node.blocks > 1 and node.has_fields
            step.with_headings += node.holds & (HEADING | HEADLINE) > 0
            step.prose += node.chars - node.linked
            last_parent_by_path[path], prev_path = parent, path


def _dfs_postorder(
    adjacency: Mapping[int, Sequence[int]], root: int, visited: set[int]
) -> Iterator[int]:
    """Yield the unvisited nodes reachable from ``root`` in depth-first postorder, adding them to ``visited``."""
    visited.add(root)
    stack = [(root, iter(adjacency[root]))]
    while stack:
        if (
            path := next(
                (neighbour for neighbour in stack[-1][1] if neighbour not in visited),
                None,
            )
        ) is None:
            yield stack.pop()[0]
        else:
            visited.add(path)
            stack.append((path, iter(adjacency[path])))


def _order_sibling_groups(predecessors: Mapping[int, Sequence[int]]) -> list[list[int]]:
    """Group siblings into strongly connected components (Kosaraju), in a topological order valid for every page."""
    successors = {path: array("q") for path in (_START_SENTINEL, *predecessors)}
    for path, prev_paths in predecessors.items():
        for prev_path in prev_paths:
            successors[prev_path].append(path)
    postorder = list(_dfs_postorder(successors, _START_SENTINEL, set()))
    assigned = {_START_SENTINEL}
    return [
        list(_dfs_postorder(predecessors, path, assigned))
        for path in reversed(postorder)
        if path not in assigned
    ]


def _build_term(
    stats: Step,
    position: int,
    optional: bool,
    repeated: bool,
    required_count: int,
    in_record: bool = False,
) -> Term:
    varies = stats.least_digest < stats.greatest_digest
    distinct_pages = stats.page_bits.bit_count()
    has_few_variants = (
        stats.text_bits.bit_count() <= _FEW_TEXTS
        and distinct_pages >= _PAGES_FOR_FEW_TEXTS
    )
    is_template = has_few_variants or (
        not varies and distinct_pages >= _PAGES_FOR_ONE_TEXT
    )
    is_record = in_record or (
        repeated and stats.with_fields >= _RECORD_SHARE * stats.occurrences
    )
    attributes = varies, is_template, is_record, stats.pages, stats.prose // stats.pages
    return Term(
        stats.path,
        position,
        optional,
        repeated,
        required_count,
        *attributes,
        stats.parent,
        stats.label,
    )


def _is_flat_record_group(group: list[Step]) -> bool:
    """Detect records that lack their own container: members occur equally often and one is a short text field."""
    divs = (
        step
        for step in group
        if step.label.startswith("div") and not step.with_headings
    )
    has_short_field = any(
        step.prose <= _FIELD_CHARS * step.occurrences for step in divs
    )
    return (
        len(group) > 1
        and has_short_field
        and len({step.occurrences for step in group}) == 1
    )


def resolve_terms(steps: Iterator[Step]) -> Iterator[Term]:
    """Yield the terms for one parent's children from ``steps``, which must be sorted by ``path`` and ``before``.

    Steps are merged incrementally, so only one aggregate per term and each step's predecessor path stay in memory.
    """
    stats_by_path, predecessors, parent_count = {}, {}, 0
    for step in steps:
        if step.path in stats_by_path:
            stats_by_path[step.path].absorb(step)
        else:
            stats_by_path[step.path], predecessors[step.path] = replace(step), array(
                "q"
            )
        predecessors[step.path].append(step.before)
        parent_count += step.occurrences if step.before == _START_SENTINEL else 0
    groups = [
        [stats_by_path[path] for path in paths]
        for paths in _order_sibling_groups(predecessors)
    ]
    required_paths = {
        first.path
        for first, *rest in groups
        if not rest and first.holders == parent_count
    }
    for position, group in enumerate(groups):
        repeated = len(group) > 1 or group[0].occurrences > group[0].holders
        in_record = _is_flat_record_group(group)
        for stats in group:
            yield _build_term(
                stats,
                position,
                stats.path not in required_paths,
                repeated,
                len(required_paths),
                in_record,
            )


class Wrapper:
    """A site's terms, or the subset needed for one page, indexed by path."""

    def __init__(self, terms: Iterable[Term]):
        self.terms = {term.path: term for term in terms}

    @classmethod
    def of(cls, *pages: list[Node]) -> "Wrapper":
        """Infer a wrapper from a small number of pages in the local process."""
        steps = {}
        for page in pages:
            align_page(steps, page)
        sorted_steps = sorted(
            steps.values(), key=lambda step: (step.parent, step.path, step.before)
        )
        return cls(
            term
            for _, group in itertools.groupby(sorted_steps, lambda step: step.parent)
            for term in resolve_terms(group)
        )

    def accepts(self, siblings: list[Node]) -> bool:
        """Check that ``siblings`` follow the term order, recur only in repeated groups and omit no required term."""
        position, seen_required = -1, set()
        for node in siblings:
            term = self.terms.get(node.path)
            if (
                term is None
                or term.place < position
                or (term.place == position and not term.repeated)
            ):
                return False
            position = term.place
            if not term.optional:
                seen_required.add(node.path)
        return len(seen_required) == term.required

    def match(self, page: list[Node]) -> Mapping[int, Term]:
        """Map each path in ``page`` to its term, generalising mismatched terms with the page's own sibling order."""
        mismatched_parents = {
            node.path
            for node in page
            if node.children and not self.accepts(node.children)
        }
        if not mismatched_parents:
            return self.terms
        matched = Wrapper.of(page).terms
        for path, page_term in matched.items():
            if (
                site_term := self.terms.get(path)
            ) and page_term.parent in mismatched_parents:
                merged_flags = {
                    name: getattr(site_term, name) or getattr(page_term, name)
                    for name in ("repeated", "is_record")
                }
                matched[path] = site_term._replace(
                    place=page_term.place, **merged_flags
                )
            elif site_term:
                matched[path] = site_term
        return matched

    def expression(self) -> str:
        """Render the wrapper as a regular expression, with ``#text`` for a data slot and ``#same`` for constant text."""
        children, bfs_order, rendered = {}, [0], {}
        for term in sorted(
            self.terms.values(), key=lambda term: (term.place, term.label)
        ):
            children.setdefault(term.parent, []).append(term)
        for path in bfs_order:
            bfs_order += [term.path for term in children.get(path, ())]

        def render_term(term: Term) -> str:
            if term.label == TEXT:
                return TEXT if term.varies else "#same"
            return f"<{term.label}>{rendered.pop(term.path)}</{term.label}>"

        def render_group(group: list[Term]) -> str:
            if len(group) > 1:
                return "(" + "".join(f"({render_term(term)})?" for term in group) + ")+"
            quantifier = (
                ("*" if group[0].optional else "+")
                if group[0].repeated
                else "?" * group[0].optional
            )
            return (
                f"({render_term(group[0])}){quantifier}"
                if quantifier
                else render_term(group[0])
            )

        for path in reversed(bfs_order):
            visible_terms = (
                term for term in children.get(path, ()) if term.label != NOTHING
            )
            rendered[path] = "".join(
                render_group(list(group))
                for _, group in itertools.groupby(visible_terms, lambda t: t.place)
            )
        return f"<body>{rendered[0]}</body>"
