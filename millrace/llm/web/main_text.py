"""Select a page's article blocks using the per-slot statistics in its host's wrapper."""

from collections.abc import Iterator

from millrace.llm.web.markup import FLOW_TAGS, TEXT_TAG, Element, parse
from millrace.llm.web.wrappers import (
    MENU_LINK_SHARE,
    MIN_TEMPLATE_ARTICLES,
    Term,
    align,
    build_page_expression,
)

# Elements with less than this fraction of their parent's content are too small to be the article.
MINOR_SHARE = 0.2

SUBHEADINGS = ("h2", "h3")


class Extractor:
    """Applies a wrapper to pages, falling back to per-page statistics for unmatched elements."""

    def __init__(self, wrapper: Term | None):
        self._wrapper = wrapper
        self._articles = len(wrapper.articles) if wrapper else 0
        self._host_prose = _count_content_chars(wrapper) if wrapper else {}

    def main_text(self, page_html: str) -> str:
        """Return the article's text blocks in document order, one per line."""
        root = parse(page_html)
        expression = build_page_expression(root)
        self._page_prose = _count_content_chars(expression)
        # Fall back to single-page extraction if the wrapper finds only template text.
        for wrapper in (self._wrapper, None):
            self._slots = {}
            self._match(expression, wrapper)
            blocks = [
                block for node in self._article(root) for block in self._blocks(node)
            ]
            if any(map(self._weight, blocks)):
                return "\n".join(block.text for block in blocks)
        return ""

    def _match(self, page_term: Term, wrapper_term: Term | None) -> None:
        self._slots.update(dict.fromkeys(page_term.elements, wrapper_term or page_term))
        for wrapper_run, page_run in (
            align(wrapper_term, page_term) if wrapper_term else [([], page_term.body)]
        ):
            for term in page_run:
                self._match(term, wrapper_run[0] if len(wrapper_run) == 1 else None)

    def _weight(self, element: Element) -> float:
        """Return the average number of content characters per page in this element's slot."""
        slot = self._slots[element]
        return (
            self._host_prose.get(slot) or self._page_prose.get(slot, 0)
        ) / slot.pages

    def _article(self, element: Element) -> list[Element]:
        """Recurse to the main content and return its elements, from headline to end of body."""
        nodes = [child for child in element.children if not child.is_furniture]
        if element.tag == "article" or not nodes:
            return self._without_responses(nodes)
        weights = {self._slots[node]: self._weight(node) for node in nodes}
        min_weight = MINOR_SHARE * sum(weights.values())

        def score_candidate(node: Element) -> tuple:
            meets_threshold = self._weight(node) >= min_weight
            is_landmark_match = node.has_landmark and (
                node.has_headline or meets_threshold
            )
            is_headline_match = (
                node.has_headline and node.paragraphs > 0 and meets_threshold
            )
            return is_landmark_match, is_headline_match, self._weight(node)

        best = max(nodes, key=score_candidate)
        if any(score_candidate(best)[:2]):
            same_slot_nodes = [
                node for node in nodes if self._slots[node] is self._slots[best]
            ]
            return [
                descendant
                for node in same_slot_nodes
                for descendant in self._article(node)
            ]

        body_indices = self._body(nodes, best, min_weight)
        preceding_indices = [
            i for i in range(body_indices[0]) if self._weight(nodes[i])
        ]
        heading_indices = [i for i in preceding_indices if nodes[i].has_headline]
        heading_indices = heading_indices or [
            i for i in range(body_indices[0]) if _is_headline_of(best, nodes[i])
        ]
        heading_indices = heading_indices or [
            i for i in preceding_indices[-1:] if nodes[i].tag in SUBHEADINGS
        ]
        lead_nodes = nodes[
            max(heading_indices, default=body_indices[0]) : body_indices[0]
        ]
        if len(body_indices) == 1 and best.tag not in FLOW_TAGS:
            return lead_nodes + self._article(best)
        return lead_nodes + nodes[body_indices[0] : body_indices[-1] + 1]

    def _body(
        self, nodes: list[Element], best: Element, min_weight: float
    ) -> list[int]:
        """Return the indices of the best candidate and the siblings that continue its text."""
        flow_nodes = [
            node
            for node in nodes
            if node.tag in FLOW_TAGS and node.tag not in SUBHEADINGS
        ]
        has_direct_text = any(
            node is best or self._weight(node) >= min_weight for node in flow_nodes
        )

        def is_continuation(node: Element) -> bool:
            if node.tag in FLOW_TAGS:
                return has_direct_text
            slot = self._slots[node]
            if slot is self._slots[best] or node.tag == best.tag == "section":
                return True
            # A slot that occurs exactly once in every article is a separate template field.
            if len(slot.articles) >= MIN_TEMPLATE_ARTICLES and not (
                slot.optional or slot.repeated
            ):
                return False
            return node.label == best.label or self._shape(node) == self._shape(best)

        body_mask = (
            node is best or (self._weight(node) and is_continuation(node))
            for node in nodes
        )
        return [i for i, is_body in enumerate(body_mask) if is_body]

    def _shape(self, element: Element) -> tuple:
        """Return a comparison key: the label, or the tag structure if the host never reuses it."""
        if (
            len(self._slots[element].articles) > 1
            or self._articles < MIN_TEMPLATE_ARTICLES
        ):
            return (element.label,)
        return element.tag, *(child.tag for child in element.children[:1])

    def _without_responses(self, nodes: list[Element]) -> list[Element]:
        """Drop record lists, such as comments, that follow the article's last paragraph."""
        last_paragraph_idx = max(
            (i for i, node in enumerate(nodes) if node.tag == "p"), default=len(nodes)
        )
        return [
            node
            for i, node in enumerate(nodes)
            if i <= last_paragraph_idx or not self._is_records(node)
        ]

    def _is_records(self, element: Element) -> bool:
        return any(
            child.tag in ("div", "article")
            and self._slots[child].repeated
            and child.children[1:]
            for child in element.children
        )

    def _blocks(self, element: Element, in_headline: bool = False) -> Iterator[Element]:
        """Yield an element's content blocks, keeping the headline even if all articles share it."""
        in_headline = in_headline or element.tag == "h1"
        should_keep = in_headline or element.has_headline or self._weight(element)
        if element.is_furniture or not should_keep:
            return
        if element.tag == TEXT_TAG:
            yield element
        for child in element.children:
            yield from self._blocks(child, in_headline)


def _is_headline_of(body: Element, candidate: Element) -> bool:
    """Return whether a preceding sibling is the headline of ``body`` rather than a site title."""
    if body.tag in FLOW_TAGS:
        return candidate.has_headline
    body_has_heading = body.has_headline or any(
        child.tag in SUBHEADINGS for child in body.children[:1]
    )
    return candidate.tag == "h1" and not body_has_heading


def _is_boilerplate(term: Term, root: Term) -> bool:
    """Return whether a text is constant across distinct articles and appears on most pages."""
    is_frequent = (
        len(term.articles) >= MIN_TEMPLATE_ARTICLES and 2 * term.pages > root.pages
    )
    return term.constant is not None and is_frequent


def _count_content_chars(root: Term) -> dict[Term, int]:
    """Count characters in each term's subtree, excluding boilerplate, template text and menus."""
    totals = {}

    def count_subtree(term: Term, in_headline: bool) -> int:
        in_headline = in_headline or term.label.partition(".")[0] == "h1"
        is_menu = term.link_chars >= MENU_LINK_SHARE * term.chars and not in_headline
        own_chars = 0 if is_menu or _is_boilerplate(term, root) else term.chars
        counts = (
            ()
            if term.is_furniture
            else (
                own_chars,
                *(count_subtree(child, in_headline) for child in term.body),
            )
        )
        totals[term] = sum(counts)
        return totals[term]

    count_subtree(root, False)
    return totals
