"""HTML element selection, the only extraction step that cannot be expressed in Spark.

Spark's XPath functions reject ordinary HTML, and regular expressions cannot handle nesting. Python
therefore selects the elements in batches and returns their raw text. Cleaning, validation and
reshaping are left to Spark.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence, Sized
from html import unescape
from itertools import islice
from typing import Any, Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from ratelake.workspace import ship_module_with_tasks

ship_module_with_tasks(__name__)

ROOT = -1
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_MARKUP = re.compile(
    r"""<(?:
        ((script|style)(?=[\s/>]) | /?[a-z][^\s/>]*+)       # tag name
        ((?:[^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >   # attributes, which may quote a >
        (?(2) .*?(?=</\2[\s/>]|\Z))                         # the code of a script or style
      | !--.*?(?:-->|\Z)                                    # comment
      | [!?][^>]*+>?                                        # declaration
      | /?[a-z].*                                           # a tag cut off by the end of the page
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = frozenset(["/", " /", "\n/", "\t/", '"/', "'/"])

_CACHE_MAX_ENTRIES = 10_000
_CACHE_MAX_KEY_LENGTH = 500

# Emit results in small batches, so that Python's garbage collector has few objects to scan.
_PAGES_PER_BATCH = 200


class Selector(NamedTuple):
    """Matches elements by tag and, optionally, by testing an attribute against `value`.

    `has_words` requires every word of the value, in any order; an empty value only requires the
    attribute to be present.
    """

    tag: str
    attribute: str | None = None
    test: Literal["has_words", "equals", "contains"] = "has_words"
    value: str = ""

    def accepts(self, attributes: Mapping[str, str]) -> bool:
        """Return whether an element's attributes pass the test. The tag is not checked."""
        attribute_value = attributes.get(self.attribute)
        if attribute_value is None:
            return self.attribute is None
        if self.test == "has_words":
            return set(self.value.split()).issubset(attribute_value.split())
        return (
            attribute_value == self.value
            if self.test == "equals"
            else self.value in attribute_value
        )


class Part(NamedTuple):
    """A named extraction rule that selects the `first` match or all matches, with nested parts.

    Each match becomes a struct of its nested parts. `text` adds the element's text nodes as
    `pieces`, and `keyed` adds the value of the selector's attribute as `key`.
    """

    name: str
    selector: Selector
    parts: tuple["Part", ...] = ()
    axis: Literal["descendant", "child", "later_sibling"] = "descendant"
    first: bool = False
    text: bool = False
    keyed: bool = False

    @property
    def data_type(self) -> DataType:
        """The Spark data type of this part's extracted value."""
        match_type = StructType(
            [StructField(part.name, part.data_type) for part in self.parts]
        )
        if self.text:
            match_type.add("pieces", ArrayType(StringType()))
        if self.keyed:
            match_type.add("key", StringType())
        return match_type if self.first else ArrayType(match_type)


class _BoundedCache(dict):
    """A bounded memoization cache for short keys. Sites repeat the same few tags on every page."""

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        self._compute = compute

    def __missing__(self, key: Sized) -> Any:
        value = self._compute(key)
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            self[key] = value
        return value


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric entity that exceeds Python's integer digit limit must not fail the whole job.
        return text


def _parse_attributes(raw: str) -> dict[str, str]:
    attributes = {}
    for name, *value_groups in _ATTRIBUTE.findall(raw):
        attributes.setdefault(name.lower(), _decode_entities("".join(value_groups)))
    if "class" in attributes:
        attributes["class"] = " ".join(attributes["class"].split())
    return attributes


_ATTRIBUTE_CACHE = _BoundedCache(_parse_attributes)
_SELECTOR_MATCH_CACHE = _BoundedCache(
    lambda selector: _BoundedCache(lambda raw: selector.accepts(_ATTRIBUTE_CACHE[raw]))
)


class Page:
    """A parsed HTML document whose elements are identified by the position of their start tag.

    An unclosed element ends with its parent, and an unmatched end tag is ignored.
    """

    def __init__(self, body: str) -> None:
        tokens = _MARKUP.split(body)
        self._texts = tokens[0::4]
        self._raw = tokens[3::4]
        self.tags = [tag and tag.lower() for tag in tokens[1::4]]
        self.parents = parents = {}
        self._ends = ends = [len(self.tags)] * len(self._texts)
        self._by_tag = by_tag = defaultdict(list)
        self._matches: dict[Selector, list[int]] = {}
        open_elements, expected_end_tags = [ROOT], [None]
        for position, tag in enumerate(self.tags):
            if tag is None:
                continue
            if tag[0] != "/":
                parents[position] = open_elements[-1]
                by_tag[tag].append(position)
                if tag in VOID_TAGS or self._raw[position][-2:] in _SELF_CLOSING:
                    ends[position] = position
                else:
                    open_elements.append(position)
                    expected_end_tags.append("/" + tag)
            elif tag == expected_end_tags[-1] or tag in expected_end_tags:
                ends[open_elements.pop()] = position
                while expected_end_tags.pop() != tag:
                    ends[open_elements.pop()] = position

    def attributes(self, element: int) -> Mapping[str, str]:
        """Return an element's decoded attributes, with whitespace normalized in `class`."""
        return _ATTRIBUTE_CACHE[self._raw[element]]

    def pieces(self, element: int) -> list[str]:
        """Return the decoded text nodes inside an element, split at tags and comments."""
        text_nodes = self._texts[element + 1 : self._ends[element] + 1]
        return [
            _decode_entities(text) if "&" in text else text
            for text in text_nodes
            if text
        ]

    def leading_text(self, element: int) -> str:
        """Return the decoded text that directly follows an element's start tag."""
        return _decode_entities(self._texts[element + 1])

    def find(self, part: Part, context_element: int = ROOT) -> list[int]:
        """List the elements matching a part, relative to `context_element`, in document order."""
        matches = self._matches.get(part.selector)
        if matches is None:
            match_cache = _SELECTOR_MATCH_CACHE[part.selector]
            candidates = self._by_tag[part.selector.tag]
            matches = self._matches[part.selector] = [
                e for e in candidates if match_cache[self._raw[e]]
            ]
        scope = start_after = context_element
        if part.axis == "later_sibling":
            scope, start_after = (
                self.parents[context_element],
                self._ends[context_element],
            )
        match_indices = range(
            bisect_right(matches, start_after), bisect_right(matches, self._ends[scope])
        )
        elements = map(matches.__getitem__, match_indices)
        if part.axis != "descendant":
            elements = (
                element for element in elements if self.parents[element] == scope
            )
        return list(islice(elements, 1) if part.first else elements)

    def select(
        self, part: Part, context_element: int = ROOT
    ) -> dict | list[dict] | None:
        """Extract a part's matches as a value that conforms to its `data_type`."""
        matches = []
        for element in self.find(part, context_element):
            match = {"pieces": self.pieces(element)} if part.text else {}
            if part.keyed:
                match["key"] = self.attributes(element).get(part.selector.attribute)
            for nested_part in part.parts:
                match[nested_part.name] = self.select(nested_part, element)
            if part.first:
                return match
            matches.append(match)
        return None if part.first else matches


def map_pages(
    documents: DataFrame,
    extract: Callable[..., object],
    result_field: StructField,
    arg_columns: Sequence[str] = (),
) -> DataFrame:
    """Replace `body` with the column `result_field`, computed as `extract(page, *values)`.

    `values` are the row's values of `arg_columns`. A null or empty body yields null. Every body is
    parsed once and never sent back to the JVM.
    """
    passthrough_schema = documents.drop("body").schema
    passthrough_columns = passthrough_schema.names
    result_name = result_field.name
    result_type = to_arrow_type(result_field.dataType)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                pages = batch.slice(start, _PAGES_PER_BATCH)
                inputs = zip(
                    *(pages[name].to_pylist() for name in ("body", *arg_columns))
                )
                results = [
                    extract(Page(body), *values) if body else None
                    for body, *values in inputs
                ]
                columns = [
                    *pages.select(passthrough_columns).columns,
                    pa.array(results, result_type),
                ]
                yield pa.record_batch(
                    columns, names=[*passthrough_columns, result_name]
                )

    return documents.mapInArrow(
        process_batches, StructType([*passthrough_schema, result_field])
    )


def select_part(documents: DataFrame, part: Part) -> DataFrame:
    """Replace `body` with a column, named after `part`, that holds its extracted value."""
    result_field = StructField(part.name, part.data_type)
    return map_pages(documents, lambda page: page.select(part), result_field)


def select_by_layout(
    documents: DataFrame, parts_by_layout: Mapping[str, Part]
) -> DataFrame:
    """Replace `body` with `found`, a struct with only the field for the row's `layout` set."""
    return map_pages(
        documents,
        lambda page, layout: {layout: page.select(parts_by_layout[layout])},
        build_selection_field(parts_by_layout),
        ["layout"],
    )


def build_selection_field(parts_by_layout: Mapping[str, Part]) -> StructField:
    """Build the schema field for `found`, a struct with one field per layout."""
    fields = [
        StructField(layout, part.data_type) for layout, part in parts_by_layout.items()
    ]
    return StructField("found", StructType(fields))


def select_classes(documents: DataFrame) -> DataFrame:
    """Replace `body` with `classes`, the sorted distinct class names of all its elements."""

    def extract_classes(page: Page) -> list[str]:
        class_attributes = {
            page.attributes(element).get("class", "") for element in page.parents
        }
        return sorted(set(" ".join(class_attributes).split()))

    return map_pages(
        documents, extract_classes, StructField("classes", ArrayType(StringType()))
    )
