"""Article extraction that uses a host's template to remove boilerplate from a page."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from wardlake.llm.html_tokens import HEADINGS, PROSE_TAGS, Element, Page, TextBlock

# A slot is boilerplate if at least this fraction of its text is links or appears on other pages.
DOMINANT_SHARE = 0.75

# Weight of likely boilerplate. Nonzero so that pages with no other text still yield a result.
_SUSPECT_WEIGHT = 0.05

# Score multiplier for a container whose tag or headline indicates that it is the article.
_TEMPLATE_PRIOR_WEIGHT = 5

# Above this ratio of fixed to variable text, the fixed text is an article duplicated on the host.
_MAX_FIXED = 3


class Slot(NamedTuple):
    """Statistics for a template element, aggregated over the host's pages that contain it.

    `count` is the mean occurrences per page, and `prose` the mean characters per page of variable,
    non-link text directly inside it. It is `repeated` if the count varies, a `record` if it repeats
    with multiple fields, like a comment or a teaser, and `linked` if its text is mostly links.
    """

    count: float = 1
    prose: float = 0
    repeated: bool = False
    record: bool = False
    linked: bool | None = None


class Template(NamedTuple):
    """A host's page template: its `slots`, keyed by token, and the tokens of its `fixed` text."""

    slots: Mapping[int, Slot]
    fixed: frozenset[int]

    def slot(self, element: Element) -> Slot:
        return self.slots.get(element.token) or Slot()


class _ElementContext(NamedTuple):
    """An element's inherited state. `home` is the container that its text is attributed to."""

    home: Element
    mark: str | None
    in_record: bool
    article: Element | None


def extract_article_text(page: Page, template: Template) -> str:
    """Return the article's text blocks in document order, joined by single spaces."""
    contexts = _build_element_contexts(page, template)
    candidates = [
        block
        for block in page.texts
        if _is_content_candidate(block, contexts[block.parent], template)
    ]
    container = _find_article_container(page, candidates, contexts, template)
    subtree = {container}
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)

    body = [block for block in candidates if block.parent in subtree]
    if container.parent is None:
        body = [block for block in body if contexts[block.parent].mark is None]
    if not any(block.parent.tag == "h1" for block in body):
        preceding = (
            block for block in candidates if block.position < container.position
        )
        body[:0] = [
            b for b in preceding if b.parent.tag == "h1" and not contexts[b.parent].mark
        ][-1:]

    content_elements = (
        e for e in subtree if contexts[e].mark is None and not contexts[e].in_record
    )
    expected_length = sum(
        {
            element.token: template.slot(element).prose for element in content_elements
        }.values()
    )
    variable_blocks = [block for block in body if block.token not in template.fixed]
    if _total_text_length(body) - _total_text_length(
        variable_blocks
    ) <= _MAX_FIXED * max(expected_length, _total_text_length(variable_blocks)):
        body = variable_blocks
    while expected_length and body and contexts[body[-1].parent].in_record:
        body.pop()
    return " ".join(block.wording for block in body)


def _total_text_length(blocks: Iterable[TextBlock]) -> int:
    return sum(len(block.wording) for block in blocks)


def _is_content_candidate(
    block: TextBlock, context: _ElementContext, template: Template
) -> bool:
    if block.parent.tag in HEADINGS:
        return context.mark != "furniture"
    is_link_heavy = template.slot(block.parent).linked
    if is_link_heavy is None:
        is_link_heavy = block.link_chars >= DOMINANT_SHARE * len(block.wording)
    return context.mark is None and not is_link_heavy


def _build_element_contexts(
    page: Page, template: Template
) -> dict[Element, _ElementContext]:
    root, *elements = page.elements
    sibling_counts = Counter((element.parent, element.token) for element in elements)
    parents = {element.parent for element in elements}
    h1_ancestors = _with_ancestors(
        element for element in elements if element.tag == "h1"
    )
    wrappers = _find_wrappers(page, h1_ancestors)
    contexts = {root: _ElementContext(root, None, False, None)}
    for element in elements:
        container, mark, in_record, article = contexts[element.parent]
        slot = template.slot(element)
        is_repeated_leaf = (
            sibling_counts[element.parent, element.token] > 1 and element not in parents
        )
        if element.tag == "article":
            container = article = element
        elif not (element.tag in PROSE_TAGS or is_repeated_leaf or slot.repeated):
            container = element
        if mark != "furniture" and element.mark and element not in wrappers:
            mark = "header" if element.mark == "header" else "furniture"
        in_record |= slot.record and element not in h1_ancestors
        contexts[element] = _ElementContext(container, mark, in_record, article)
    return contexts


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _find_wrappers(page: Page, h1_ancestors: set[Element]) -> set[Element]:
    """Find elements that wrap the article regardless of their markup, such as a page-wide form."""
    prose_chars: Counter[Element | None] = Counter()
    for block in page.texts:
        prose_chars[block.parent] += len(block.wording) - block.link_chars
    for element in reversed(page.elements):
        prose_chars[element.parent] += prose_chars[element]
    semantic_containers = (
        e
        for e in page.elements
        if e.tag == "main" or (e.tag == "article" and e in h1_ancestors)
    )
    generic_containers = (
        element for element in h1_ancestors if element.tag in ("div", "form", "section")
    )
    return _with_ancestors(semantic_containers) | {
        e for e in generic_containers if 2 * prose_chars[e] > prose_chars[None]
    }


def _find_article_container(
    page: Page,
    blocks: list[TextBlock],
    contexts: Mapping[Element, _ElementContext],
    template: Template,
) -> Element:
    """Return the best container, scored by its prose on this page and across the host's pages."""
    scores: Counter[Element] = Counter({page.elements[0]: 0})
    slots = {
        (context, element.token): template.slot(element)
        for element, context in contexts.items()
    }
    for (context, _), slot in slots.items():
        if context.mark is None:
            prose_chars = slot.prose / template.slot(context.home).count
            scores[context.home] += prose_chars * (
                _SUSPECT_WEIGHT if context.in_record else 1
            )
    h1_containers = set()
    for block in blocks:
        context = contexts[block.parent]
        if context.mark is None:
            is_likely_boilerplate = context.in_record or block.token in template.fixed
            prose_chars = len(block.wording) - block.link_chars
            scores[context.home] += prose_chars * (
                _SUSPECT_WEIGHT if is_likely_boilerplate else 1
            )
            if block.parent.tag == "h1" and not is_likely_boilerplate:
                h1_containers.add(context.home)

    def score_container(container: Element) -> float:
        has_semantic_tag = (
            container.tag == "main" or contexts[container].article is not None
        )
        return scores[container] * _TEMPLATE_PRIOR_WEIGHT ** (
            has_semantic_tag + (container in h1_containers)
        )

    best_container = max(scores, key=score_container)
    return contexts[best_container].article or best_container
