"""Score the containers of an HTML page by how likely each is to hold the main content.

Boilerplate is excluded from its ancestor containers, but a boilerplate class name never discards a nested container:
a wrapper named "sidebar-right" may hold the whole article. Each boilerplate element therefore starts a separate layer.
A container includes only the blocks in its own layer, and containers in nested layers are penalised.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import xxhash

from feelift.llm.html_names import CONTENT_WORDS, WRAPPER_WORDS, ElementCategory
from feelift.llm.html_outline import CONTAINER_TAGS, Block, Element, parse_outline

SCORED_PAGE_SCHEMA = (
    "struct<blocks: array<string>, "
    "containers: array<struct<path_id: bigint, first: int, end: int, doubtful: boolean, depth: int>>, "
    "suspects: array<struct<first: int, end: int, depth: int>>, "
    "paths: array<bigint>, vote: struct<path_id: bigint, path: string>>"
)

_SCORE_PROPAGATION_FACTOR = 0.75
_ARTICLE_FACTOR = 2.0
_HEADLINE_FACTOR = 1.75
_HINT_FACTOR = 1.25
_SUSPECT_FACTOR, _INNER_LAYER_FACTOR = 0.8, 0.3


def score_page(html: str) -> dict:
    """Return a page's ``blocks`` in layer order, the block ranges of its ``containers``, and a ``vote`` for the best one.

    Containers with the same class-based path have the same role. A bare tag does not identify a role, so for such a
    path all but the top-scoring container are flagged ``doubtful``: they may be article content, or boilerplate that
    can only be detected from the host's other pages. The same applies to the ``suspects`` inside a container.
    ``paths`` lists the paths with more non-link text than link text, plus the path that the page votes for.
    """
    page = _LayeredPage(*parse_outline(html))
    scores = page.scores()
    path_ids = {None: 0}
    for container in page.containers:
        path_ids[container] = (
            xxhash.xxh64_intdigest(container.step.encode(), path_ids[container.parent])
            >> 1
        )
    best_by_path = {
        path_ids[container]: container
        for container in sorted(reversed(scores), key=scores.get)
    }
    best = max(
        (container for container in scores if page.prose(container)),
        key=scores.get,
        default=None,
    )

    containers, net_prose_by_path = [], Counter()
    for container in scores:
        is_ambiguous = (
            container.step == container.tag
            and container is not best_by_path[path_ids[container]]
        )
        if not is_ambiguous or page.prose(container):
            containers.append(
                (
                    path_ids[container],
                    *page.ranges[container],
                    is_ambiguous,
                    container.depth,
                )
            )
            net_prose_by_path[path_ids[container]] += page.prose(
                container
            ) - page.links(container)
    return {
        "blocks": [block.text for block in page.blocks],
        "containers": containers,
        "suspects": [
            (*span, elem.depth)
            for elem, span in page.ranges.items()
            if elem.purpose is ElementCategory.SUSPECT
        ],
        "paths": [
            path
            for path, net_prose in net_prose_by_path.items()
            if net_prose > 0 or path == path_ids[best]
        ],
        "vote": (path_ids[best], _path(best)) if best else None,
    }


class _LayeredPage:
    """A page's candidate content blocks, sorted by layer, and the block range of each element."""

    def __init__(self, blocks: list[Block], elements: list[Element]) -> None:
        _refine_categories(blocks, elements)
        self.containers = [
            elem
            for elem in elements
            if elem.tag in CONTAINER_TAGS or elem.parent is None
        ]
        self._layers = _layers(elements)
        block_layers = (self._layers[_get_scoring_element(block)] for block in blocks)
        sort_keys = sorted(
            (layer, index)
            for index, layer in enumerate(block_layers)
            if layer is not None
        )
        self.blocks = [blocks[index] for _, index in sort_keys]
        self.ranges = {
            element: span
            for element, layer in self._layers.items()
            if layer is not None
            for span in [
                (
                    bisect_left(sort_keys, (layer, element.first)),
                    bisect_left(sort_keys, (layer, element.end)),
                )
            ]
            if span[0] < span[1]
        }
        self._chars = [0, *accumulate(len(block.text) for block in self.blocks)]
        self._links = [0, *accumulate(block.link_chars for block in self.blocks)]

    def links(self, element: Element) -> int:
        start, end = self.ranges[element]
        return self._links[end] - self._links[start]

    def prose(self, element: Element) -> int:
        """Return the number of non-link characters in the element."""
        start, end = self.ranges[element]
        return self._chars[end] - self._chars[start] - self.links(element)

    def scores(self) -> dict[Element, float]:
        """Return the score of each non-empty container, in document order.

        A container's weight is the non-link text of its own blocks plus a fraction of each child container's weight,
        so a wrapper scores highest only if the text is spread across its children.
        """
        weights = {
            container: self.prose(container)
            for container in self.containers
            if container in self.ranges
        }
        for child in reversed(weights):
            if child.parent and self._layers[child.parent] == self._layers[child]:
                weights[child.parent] += _SCORE_PROPAGATION_FACTOR * weights[
                    child
                ] - self.prose(child)
        headlines = (
            _get_scoring_element(block)
            for block in self.blocks
            if block.holder.tag == "h1"
        )
        headline_containers = {
            elem if elem in weights else elem.parent for elem in headlines
        }
        return {
            container: weight
            * _markup_factor(container)
            * (_HEADLINE_FACTOR if container in headline_containers else 1)
            * (_SUSPECT_FACTOR if container.purpose is ElementCategory.SUSPECT else 1)
            * (_INNER_LAYER_FACTOR if self._layers[container] else 1)
            for container, weight in weights.items()
        }


def _refine_categories(blocks: list[Block], elements: list[Element]) -> None:
    """Update the categories inferred from tags and class names in place, based on each element's content.

    A link-only list outside an article is excluded as a menu, and a suspect element that is mostly links is boilerplate.
    An element containing an ``h1`` or ``main`` and most of the non-link text is not boilerplate, regardless of its name.
    """
    cum_prose = [
        0,
        *accumulate(
            0 if block.is_heading else len(block.text) - block.link_chars
            for block in blocks
        ),
    ]
    cum_links = [0, *accumulate(block.link_chars for block in blocks)]
    landmarks = [
        elem.first
        for elem in elements
        if elem.tag in ("h1", "main") and elem.end > elem.first
    ]
    for element in elements[1:]:
        start, end = element.first, element.end
        prose_chars = cum_prose[end] - cum_prose[start]
        link_chars = cum_links[end] - cum_links[start]
        if (
            element.tag == "ul"
            and not element.in_article
            and link_chars
            and not prose_chars
        ):
            element.purpose = ElementCategory.EXCLUDED
        elif (
            bisect_left(landmarks, start) < bisect_left(landmarks, end)
            and 2 * prose_chars > cum_prose[-1]
        ):
            element.purpose = ElementCategory.UNKNOWN
        elif element.purpose is ElementCategory.SUSPECT and link_chars > prose_chars:
            element.purpose = ElementCategory.FURNITURE


def _layers(elements: list[Element]) -> dict[Element, int | None]:
    """Map each element to its layer: 0 outside all boilerplate, or None if it cannot contain the article.

    Inside boilerplate, a new layer starts only at a container whose tag or other names indicate content.
    """
    layers, excluded = {elements[0]: 0}, set()
    for index, element in enumerate(elements[1:], 1):
        if element.purpose is ElementCategory.EXCLUDED or element.outer in excluded:
            excluded.add(element)
            layers[element] = None
        elif (
            element.purpose is ElementCategory.FURNITURE
            or layers[element.outer] is None
        ):
            has_content_hint = element.tag in (
                "article",
                "main",
            ) or not WRAPPER_WORDS.isdisjoint(element.words)
            layers[element] = (
                index if has_content_hint and element.tag in CONTAINER_TAGS else None
            )
        else:
            layers[element] = layers[element.outer]
    return layers


def _get_scoring_element(block: Block) -> Element:
    """Return the element a block is attributed to. Headings in an article's header go to the header's enclosing element."""
    header = block.holder.parent
    if (
        block.is_heading
        and header.is_header
        and (header.parent.tag == "section" or _markup_factor(header.parent) > 1)
    ):
        return header.outer
    return block.holder


def _markup_factor(container: Element) -> float:
    if container.tag == "article":
        return _ARTICLE_FACTOR
    return (
        _HINT_FACTOR
        if container.tag == "main" or not CONTENT_WORDS.isdisjoint(container.words)
        else 1
    )


def _path(container: Element | None) -> str:
    segments = []
    while container:
        segments.append(container.step)
        container = container.parent
    return " > ".join(reversed(segments))
