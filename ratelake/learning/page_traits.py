"""Per-page steps of selector repair: extract element features and evaluate proposed selectors."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

from ratelake.sources.html import ROOT, Page, Part, Selector
from ratelake.workspace import ship_module_with_tasks

ship_module_with_tasks(__name__)

_WORD = re.compile(r"[^\W_]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"[\d.,]+")

# Generated class names end in a hash that changes with every build of a site.
_BEFORE_BUILD_HASH = re.compile(r"(?<!\S)(\S+)-[0-9a-f]{5,}(?!\S)")


def profile_reference_page(page: Page, layout: Part) -> dict:
    """Return features for the `parts` a layout matches, and the page's `misleading` selectors.

    A selector is misleading if it matches any element that the layout does not.
    """
    children = _children_by_parent(page)
    part_matches = list(_locate(page, layout))
    targets = {element for _, matches in part_matches for element in matches}
    parts = [
        {
            "part": part.name,
            "traits": _feature_frequencies(page, children, part.selector, matches),
        }
        for part, matches in part_matches
        if matches and part.selector.attribute
    ]
    misleading = [
        s._asdict()
        for s, matches in _group_by_selector(page).items()
        if set(matches) - targets
    ]
    return {"parts": parts, "misleading": misleading}


def describe_candidates(page: Page) -> list[dict]:
    """Return each candidate selector on a page with the features of its matching elements."""
    children = _children_by_parent(page)
    return [
        {
            "selector": selector._asdict(),
            "traits": _feature_frequencies(page, children, selector, matches),
        }
        for selector, matches in _group_by_selector(page).items()
    ]


def repair_part(
    page: Page, part: Part, proposals: Sequence[dict], roots: Sequence[int] = (ROOT,)
) -> tuple[Part, list[dict]]:
    """Recursively replace each selector that has no matches with the first matching proposal.

    Returns the repaired part and the proposals applied.
    """
    candidates = [(part, [])] + [
        (part._replace(selector=Selector(**proposal["selector"])), [proposal])
        for proposal in proposals
        if proposal["part"] == part.name
    ]
    for candidate, applied in candidates:
        if matches := [
            element for root in roots for element in page.find(candidate, root)
        ]:
            child_repairs = [
                repair_part(page, child, proposals, matches) for child in part.parts
            ]
            repaired = candidate._replace(
                parts=tuple(child for child, _ in child_repairs)
            )
            return repaired, applied + [
                proposal
                for _, child_applied in child_repairs
                for proposal in child_applied
            ]
    return part, []


def _locate(
    page: Page, part: Part, roots: Sequence[int] = (ROOT,)
) -> Iterator[tuple[Part, list[int]]]:
    matches = [element for root in roots for element in page.find(part, root)]
    yield part, matches
    for child in part.parts:
        yield from _locate(page, child, matches)


def _group_by_selector(page: Page) -> Mapping[Selector, list[int]]:
    """Group elements by the candidate selectors derived from their attributes."""
    matches = defaultdict(list)
    for element in page.parents:
        for name, value in page.attributes(element).items():
            predicates = {("equals", value)}
            if name == "class":
                predicates.update(("has_words", word) for word in value.split())
                predicates.update(
                    ("contains", prefix) for prefix in _BEFORE_BUILD_HASH.findall(value)
                )
            else:
                predicates.add(("has_words", ""))
            for predicate in predicates:
                matches[Selector(page.tags[element], name, *predicate)].append(element)
    return matches


def _children_by_parent(page: Page) -> Mapping[int, list[int]]:
    children = defaultdict(list)
    for element, parent in page.parents.items():
        children[parent].append(element)
    return children


def _feature_frequencies(
    page: Page,
    children: Mapping[int, list[int]],
    selector: Selector,
    elements: Sequence[int],
) -> list[tuple[str, float]]:
    """Return the fraction of a selector's matches with each markup, neighbour and text feature."""
    counts = Counter()
    for element in elements:
        text = page.leading_text(element).strip().lower()
        features = {
            f"test:{selector.test}",
            "shape:" + _DIGITS.sub("9", _LETTERS.sub("a", text)),
        }
        features.update(f"text:{word}" for word in _LETTERS.findall(text))
        attribute_value = page.attributes(element)[selector.attribute]
        features.update(f"key:{word}" for word in _WORD.findall(attribute_value))
        features.update(_markup_features(page, element, "own"))
        if page.parents[element] != ROOT:
            features.update(_markup_features(page, page.parents[element], "parent"))
        for child in children[element]:
            features.update(_markup_features(page, child, "child"))
        counts.update(features)
    return sorted((feature, count / len(elements)) for feature, count in counts.items())


def _markup_features(page: Page, element: int, relation: str) -> Iterator[str]:
    yield f"{relation}:<{page.tags[element]}>"
    for name, value in page.attributes(element).items():
        yield from (
            f"{relation}:{word}" for word in (f"[{name}]", *_WORD.findall(value))
        )
