"""Score a page's containers as article candidates and identify them by paths that are stable across a site."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import xxhash

from cohortweave.llm.html_blocks import HEADING_TAGS, Element, extract_content_blocks

CONTAINER_TAGS = frozenset({"article", "div", "main", "section", "td"})

# Text weight is halved for each nesting level below the scored container. The other constants are score multipliers.
DECAY = 0.5
ARTICLE_BONUS = 4.0
NAME_BONUS = 1.5
HEADLINE_BONUS = 3.0
ROOT_PENALTY = 0.5
SUSPECT_PENALTY = 0.15

_SERIAL_NUMBER = re.compile(r"(?<=[-_])[0-9]{2,}\b")


@dataclass(eq=False)
class Container:
    """An element that may contain the article. ``path`` is a hash of the path segments from the page body to it.

    ``own_chars`` counts text outside nested containers, excluding headlines, which count toward ``headline_chars``.
    Text in a fenced container does not contribute to its ancestors; it is scored separately, scaled down by ``trust``.
    """

    element: Element
    parent: Container | None = field(repr=False)
    step: str
    path: int
    trust: float = 1.0
    weight: float = 0.0
    own_chars: int = 0
    n_chars: int = 0
    text_hash: int = 0
    headline_chars: int = 0

    @property
    def score(self) -> float:
        """The depth-weighted text length, boosted by an article-like tag or name and by a headline."""
        if self.parent is None:
            return self.weight * ROOT_PENALTY
        element = self.element
        prior = (
            ARTICLE_BONUS
            if element.tag == "article"
            else NAME_BONUS if element.suggests_article else 1.0
        )
        chars_under_headline = self.own_chars if self.headline_chars else 0
        return (
            (self.weight + (HEADLINE_BONUS - 1) * chars_under_headline)
            * prior
            * self.trust
        )

    def lineage(self, within_fence: bool = False) -> list[Container]:
        """Return this container and its ancestors, innermost first."""
        ancestors = [self]
        while ancestors[-1].parent is not None and not (
            within_fence and ancestors[-1].element.is_fenced
        ):
            ancestors.append(ancestors[-1].parent)
        return ancestors


def _is_container(element: Element, parent: Container) -> bool:
    """Return whether an element is a container. An unnamed single-block ``div`` or cell counts as a paragraph."""
    is_paragraph = (
        element.tag in ("div", "td") and not element.names and element.n_blocks <= 1
    )
    return element.is_fenced or (
        element.tag in CONTAINER_TAGS
        and not (is_paragraph and parent.parent is not None)
    )


class ScoredPage:
    """A page's text blocks and scored containers. ``candidates`` lists the containers that have text."""

    def __init__(self, page: str) -> None:
        (body, *elements), self._blocks = extract_content_blocks(page)
        containers = [Container(body, None, "body", 0)]
        self._homes = {body: containers[0]}
        unnamed_counts: Counter[Container] = Counter()
        for element in elements:
            owner = self._homes[element.parent]
            if _is_container(element, owner):
                step = _SERIAL_NUMBER.sub("#", ".".join([element.tag, *element.names]))
                if step in ("div", "td"):
                    unnamed_counts[owner] += 1
                    step += f"[{unnamed_counts[owner]}]"
                trust = owner.trust * (SUSPECT_PENALTY if element.is_fenced else 1.0)
                owner = Container(
                    element,
                    owner,
                    step,
                    xxhash.xxh3_64_intdigest(step.encode(), owner.path) >> 1,
                    trust,
                )
                containers.append(owner)
            self._homes[element] = owner

        headline_tag = min(
            {"h2", *(block.element.tag for block in self._blocks)} & HEADING_TAGS
        )
        for block in self._blocks:
            owner = self._homes[block.element]
            owner.weight += block.plain_chars
            owner.n_chars += len(block.text)
            if block.element.tag == headline_tag:
                owner.headline_chars += len(block.text)
            else:
                owner.own_chars += len(block.text)
            owner.text_hash += xxhash.xxh32_intdigest(block.text.encode())
        for container in reversed(containers[1:]):
            if container.element.is_fenced:
                continue
            container.parent.weight += DECAY * container.weight
            container.parent.n_chars += container.n_chars
            container.parent.text_hash += container.text_hash
            if container.n_chars == container.headline_chars:
                container.parent.headline_chars += container.headline_chars
        self.candidates = [container for container in containers if container.n_chars]

    def best(self) -> Container | None:
        """Return the highest-scoring container (the first on ties), expanded to cover the whole article.

        The selection expands to an enclosing ``article`` if there is one. Otherwise it moves up as long as the parent
        adds only a headline, its own paragraphs and containers with the same path.
        """
        if not self.candidates:
            return None
        selected = max(self.candidates, key=lambda container: container.score)
        lineage = selected.lineage(within_fence=True)
        if articles := [
            container for container in lineage if container.element.tag == "article"
        ]:
            return articles[0]
        chars_by_path: Counter[tuple[Container | None, int]] = Counter()
        for container in self.candidates:
            chars_by_path[container.parent, container.path] += container.n_chars
        for inner, outer in pairwise(
            container for container in lineage if container.parent
        ):
            article_chars = (
                outer.headline_chars
                + outer.own_chars
                + chars_by_path[outer, inner.path]
            )
            if (
                inner.headline_chars
                and inner.n_chars > inner.headline_chars
                or outer.n_chars > article_chars
            ):
                break
            if outer.n_chars > inner.n_chars:
                selected = outer
        return selected

    def first_of(self, paths: Sequence[int]) -> Container | None:
        """Return the highest-scoring container for the first of ``paths`` that has text on this page."""
        ranks = {path: rank for rank, path in enumerate(paths)}
        matches = [
            container for container in self.candidates if container.path in ranks
        ]
        return min(
            matches,
            key=lambda container: (ranks[container.path], -container.score),
            default=None,
        )

    def text_of(self, selected: Container) -> str:
        """Return the text of a container and of any others with the same path and names, since content may be split.

        An ``article`` is self-contained, so it is never merged with matching containers.
        """
        included = {selected}
        can_merge = selected.element.tag != "article"
        for container in self.candidates:
            is_match = (
                container.path == selected.path
                and container.element.names == selected.element.names
            )
            if (can_merge and is_match) or (
                container.parent in included and not container.element.is_fenced
            ):
                included.add(container)
        return "\n".join(
            block.text
            for block in self._blocks
            if self._homes[block.element] in included
        )
