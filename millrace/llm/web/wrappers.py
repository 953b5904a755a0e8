"""Wrappers: union-free regular expressions over page tokens (Crescenzi, Mecca and Merialdo, 2001).

Each page is converted to a page-specific expression. Aligning two expressions generalizes them to
match both: differing texts become a *slot*, a term missing from one side becomes *optional*, and a
run that is longer on one side becomes *repeated*. Since the result is also an expression, each task
can aggregate its own pages before the partial results are merged.
"""

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import reduce
from itertools import chain, groupby
from typing import Self

from millrace.llm.web.markup import FLOW_TAGS, TEXT_TAG, Element

GROUP = "("
FLOW_GROUP = "(flow)"

# Single-page list detection: this many same-label siblings, or a tandem repeat of these widths.
MIN_LIST_LENGTH = 4
TANDEM_REPEAT_WIDTHS = (2, 3)

# Minimum number of distinct articles needed to identify template content.
MIN_TEMPLATE_ARTICLES = 3
# Link density threshold for classifying a slot as a menu.
MENU_LINK_SHARE = 0.7


@dataclass(eq=False)
class Term:
    """An expression node (element with a ``body``, group or text) and its observed statistics.

    ``constant`` is the text's checksum if it has never varied. ``elements`` holds the source page
    elements and is not retained after merging. ``articles`` has one entry per distinct article the
    term occurred with, capped at ``MIN_TEMPLATE_ARTICLES``.
    """

    label: str
    body: list[Self]
    is_furniture: bool = False
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    articles: Sequence[int] = ()
    elements: list[Element] = field(default_factory=list)

    def walk(self) -> Iterator[Self]:
        """Yield this term and its descendants in breadth-first order."""
        queue = [self]
        for term in queue:
            yield term
            queue += term.body

    def to_json(self) -> str:
        """Serialize the expression as nested JSON arrays."""

        def to_list(term: Term) -> list:
            flags = map(int, (term.is_furniture, term.optional, term.repeated))
            stats = (
                term.pages,
                term.chars,
                term.link_chars,
                term.constant,
                term.articles,
            )
            return [term.label, [to_list(child) for child in term.body], *flags, *stats]

        return json.dumps(to_list(self), separators=(",", ":"))

    @classmethod
    def from_json(cls, json_str: str) -> Self:
        """Deserialize an expression produced by ``to_json``."""

        def build_term(label: str, body: list, *field_values) -> Term:
            return cls(label, [build_term(*child) for child in body], *field_values)

        return build_term(*json.loads(json_str))

    def __str__(self) -> str:
        pattern = " ".join(map(str, self.body))
        if self.label == TEXT_TAG:
            pattern = "#slot" if self.constant is None else "#constant"
        elif self.label.startswith(GROUP):
            pattern = f"({pattern})" if self.optional or self.repeated else pattern
        else:
            pattern = f"{self.label}[{pattern}]"
        return pattern + ("", "?", "+", "*")[self.optional + 2 * self.repeated]


def build_page_expression(element: Element, article_hashes: Sequence[int] = ()) -> Term:
    """Build a page's expression. Only unambiguous lists repeat, and boilerplate is a wildcard."""
    article_hashes = article_hashes or (
        zlib.crc32(_extract_article_text(element).encode()),
    )
    term = Term(
        element.label,
        [],
        element.is_furniture,
        articles=article_hashes,
        elements=[element],
    )
    if element.tag == TEXT_TAG:
        term.chars, term.link_chars = len(element.text), element.link_chars
        term.constant = zlib.crc32(element.text.encode())
    elif not element.is_furniture:
        for is_flow, children in groupby(
            element.children, lambda child: child.tag in FLOW_TAGS
        ):
            terms = [build_page_expression(child, article_hashes) for child in children]
            term.body += (
                [_make_flow_group(terms)] if is_flow else _collapse_repeats(terms)
            )
    return term


def merge(wrapper: Term, other: Term, same_page: bool = False) -> Term:
    """Generalize ``wrapper`` in place to also cover ``other``, which must not be reused."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.pages = (
        max(wrapper.pages, other.pages) if same_page else wrapper.pages + other.pages
    )
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.constant = wrapper.constant if wrapper.constant == other.constant else None
    if len(wrapper.articles) < MIN_TEMPLATE_ARTICLES:
        hashes = sorted({*wrapper.articles, *other.articles})
        # At the threshold only the count matters, so store compact placeholders instead of hashes.
        wrapper.articles = (
            hashes
            if len(hashes) < MIN_TEMPLATE_ARTICLES
            else [*range(MIN_TEMPLATE_ARTICLES)]
        )
    if same_page:
        wrapper.elements += other.elements
    label_orders = _labels(wrapper.body), _labels(other.body)
    if label_orders[0] == label_orders[1]:
        for left, right in zip(wrapper.body, other.body):
            merge(left, right, same_page)
        return wrapper

    merged_body = []
    for left, right in align(wrapper, other):
        if left and right:
            merged_body.append(
                merge(_collapse_run(left), _collapse_run(right), same_page)
            )
        else:
            merged_body += [_mark_optional(term) for term in left + right]
    wrapper.body = merged_body
    return (
        _reconcile_order(wrapper, label_orders)
        if wrapper.label == FLOW_GROUP
        else wrapper
    )


def align(left: Term, right: Term) -> Iterator[tuple[list[Term], list[Term]]]:
    """Align two term bodies, yielding matched terms, unequal-length runs and unmatched terms."""
    if _labels(left.body) == _labels(right.body):
        yield from (
            ([left_term], [right_term])
            for left_term, right_term in zip(left.body, right.body)
        )
        return
    sides = [
        _group_label_runs(_group_known_repeats(a.body, b.body))
        for a, b in ((right, left), (left, right))
    ]
    if left.label == FLOW_GROUP:
        sides = [sorted(runs, key=_labels) for runs in sides]
    matcher = SequenceMatcher(None, *([run[0].label for run in runs] for runs in sides))
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_runs, right_runs = (
            sides[0][left_start:left_end],
            sides[1][right_start:right_end],
        )
        if opcode != "equal":
            yield from [
                *((run, []) for run in left_runs),
                *(([], run) for run in right_runs),
            ]
            continue
        for left_run, right_run in zip(left_runs, right_runs):
            if len(left_run) == len(right_run):
                yield from (
                    ([left_term], [right_term])
                    for left_term, right_term in zip(left_run, right_run)
                )
            else:
                yield left_run, right_run


def trim_wrapper(wrapper: Term, max_terms: int) -> Term:
    """Prune the wrapper in place to its ``max_terms`` most frequent terms."""
    terms = list(wrapper.walk())
    top_terms = set(sorted(terms, key=lambda term: -term.pages)[:max_terms])
    for term in terms:
        term.body, term.elements = [
            child for child in term.body if child in top_terms
        ], []
    return wrapper


def _extract_article_text(element: Element) -> str:
    """Return the text that fingerprints an article: its container's if found, otherwise all text."""
    text = _extract_plain_text(element)
    for child in () if element.tag == "article" else element.children:
        is_candidate = child.has_landmark or (child.has_headline and child.paragraphs)
        if is_candidate and not child.is_furniture:
            if (child.has_landmark and child.has_headline) or 2 * len(
                _extract_plain_text(child)
            ) > len(text):
                return _extract_article_text(child)
    return text


def _extract_plain_text(element: Element) -> str:
    if element.is_furniture or element.link_chars > MENU_LINK_SHARE * len(element.text):
        return ""
    return element.text or "\n".join(
        filter(None, map(_extract_plain_text, element.children))
    )


def _labels(terms: Sequence[Term]) -> list[str]:
    return [term.label for term in terms]


def _group_label_runs(terms: list[Term]) -> list[list[Term]]:
    return [list(run) for _, run in groupby(terms, lambda term: term.label)]


def _mark_optional(term: Term) -> Term:
    term.optional = True
    return term


def _collapse_run(run: list[Term]) -> Term:
    """Merge consecutive same-label terms into one, marking it repeated if there are several."""
    term = reduce(lambda acc, other: merge(acc, other, same_page=True), run)
    term.repeated |= len(run) > 1
    return term


def _make_repeat_group(terms: list[Term]) -> Term:
    label = f"{GROUP}{' '.join(_labels(terms))})"
    return Term(label, terms, pages=terms[0].pages, articles=terms[0].articles)


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse long same-label runs and multi-label tandem repeats into repeated terms."""
    if len(terms) < MIN_LIST_LENGTH:
        return terms
    labels = _labels(terms)
    tandem_repeats = [
        _make_repeat_group(terms[i : i + width])
        for width in TANDEM_REPEAT_WIDTHS
        for i in range(len(terms) - 2 * width + 1)
        if labels[i : i + width] == labels[i + width : i + 2 * width]
        and len(set(labels[i : i + width])) > 1
    ]
    return [
        term
        for run in _group_label_runs(_group_known_repeats(tandem_repeats, terms))
        for term in (
            [_collapse_run(run)]
            if len(run) >= MIN_LIST_LENGTH or not run[0].elements
            else run
        )
    ]


def _group_known_repeats(known_terms: list[Term], terms: list[Term]) -> list[Term]:
    """Group consecutive ``terms`` that match a repeat group in ``known_terms``."""
    repeat_labels = {
        term.label for term in known_terms if term.label.startswith(GROUP)
    } - {FLOW_GROUP}
    result, pos = [], 0
    while repeat_labels and pos < len(terms):
        candidates = (
            _make_repeat_group(terms[pos : pos + width])
            for width in TANDEM_REPEAT_WIDTHS
        )
        matched_group = next(
            (candidate for candidate in candidates if candidate.label in repeat_labels),
            None,
        )
        result.append(matched_group or terms[pos])
        pos += len(matched_group.body) if matched_group else 1
    return result or terms


def _make_flow_group(terms: list[Term]) -> Term:
    """Build a group with one term per label, unordered if a label recurs non-consecutively."""
    if len(terms) == 1:
        return Term(FLOW_GROUP, terms)
    terms_by_label = {}
    runs = [_collapse_run(run) for run in _group_label_runs(terms)]
    for term in runs:
        if terms_by_label.setdefault(term.label, term) is not term:
            merge(terms_by_label[term.label], term, same_page=True)
    if len(terms_by_label) == len(runs):
        return Term(FLOW_GROUP, runs)
    return Term(
        FLOW_GROUP,
        [_mark_optional(term) for term in terms_by_label.values()],
        repeated=True,
    )


def _reconcile_order(group: Term, label_orders: Sequence[list[str]]) -> Term:
    """Sort a flow group to match both input orders, or allow any order if they conflict."""
    merged_order = list(
        dict.fromkeys(chain(*sorted(label_orders, key=len, reverse=True)))
    )
    positions = {label: i for i, label in enumerate(merged_order)}
    group.body.sort(key=lambda term: positions[term.label])
    if any(labels != sorted(labels, key=positions.get) for labels in label_orders):
        group.repeated, group.body = True, [_mark_optional(term) for term in group.body]
    return group
