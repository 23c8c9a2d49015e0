"""Extract elements from an HTML column into nested Spark columns.

Spark has no HTML reader, so this step runs in Python on Arrow batches. It only selects
elements and returns their text and attributes. The values are interpreted downstream in
Column expressions.

An extractor defines what to read. `each("tr", each("td", TEXT))` yields an array of arrays of strings,
and `first("a", name=TEXT, link=attribute("href"))` yields a struct, or null if no element matches.
Selectors are CSS: `tag.class[attribute*=part]` steps, joined by a space or by ` > `.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from html import unescape
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from scrimlake.functions.text import WHITESPACE
from scrimlake.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Limit the HTML parsed per batch, because the extracted Python objects take several times the size of the page.
_BATCH_BYTES = 1 << 20

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Matches a markup token and its trailing text. Only tags populate the first three of the four capture groups.
_TOKEN_RE = re.compile(
    rf"""(?: <!--.*?(?:-->|\Z)
           | <script(?=[\s/>]){_ATTRIBUTES_PATTERN}>.*?(?:</script\s*>|\Z)
           | <style(?=[\s/>]){_ATTRIBUTES_PATTERN}>.*?(?:</style\s*>|\Z)
           | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?:>|\Z)
           | <[!?/][^>]*+>?
           | \A )
         (?P<text>(?:[^<]++|<(?![a-z!?/]))*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_SELECTOR_STEP_RE = re.compile(r"(> )?(\w+)((?:\.[\w-]+)*)(?:\[([\w-]+)\*=([^\]]+)\])?")

# HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Optional HTML end tags: start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
}


class _SelectorStep(NamedTuple):
    """One step of a CSS selector. `attribute` must contain the substring `part`, or is '' if there is no attribute filter."""

    children_only: bool
    tag: str
    classes: frozenset[str]
    attribute: str
    part: str


class _ParsedPage:
    """A page's elements, indexed in document order; the descendants of n span n + 1 up to ends[n].

    Element 0 is the document root. Pages of the same kind repeat their attributes, so they share
    `attribute_cache`, which maps a tag's raw attribute text to the decoded values.
    """

    def __init__(self, html: str, attribute_cache: dict[str, dict[str, str]]) -> None:
        self.tokens = [("", "", "", ""), *_TOKEN_RE.findall(html)]
        self.ends = [len(self.tokens)] * len(self.tokens)
        self.parents = [0] * len(self.tokens)
        self.by_tag: dict[str, list[int]] = defaultdict(list)
        self._decoded = attribute_cache
        self._nest()

    def _nest(self) -> None:
        open_tags, open_elements = [""], [0]
        for index, (closing, tag, attributes, _) in enumerate(self.tokens):
            if not tag:
                continue
            tag = tag.lower()
            depth = len(open_tags)
            if closing:
                depth = (
                    depth - 1
                    if open_tags[-1] == tag
                    else _depth_after_closing(open_tags, {tag}, ())
                )
            elif tag in _IMPLIED_END_TAGS:
                depth = _depth_after_closing(open_tags, *_IMPLIED_END_TAGS[tag])
            while len(open_tags) > depth:
                open_tags.pop()
                self.ends[open_elements.pop()] = index
            if closing:
                continue
            self.by_tag[tag].append(index)
            self.parents[index] = open_elements[-1]
            if (
                tag in _VOID_TAGS
                or attributes == "/"
                or attributes.endswith((" /", '"/', "'/"))
            ):
                self.ends[index] = index
            else:
                open_tags.append(tag)
                open_elements.append(index)

    def text(self, element: int) -> str:
        element_tokens = self.tokens[element : self.ends[element]]
        return "".join([unescape(text) for _, _, _, text in element_tokens]).strip(
            WHITESPACE
        )

    def attributes(self, element: int) -> dict[str, str]:
        """Return the element's decoded attributes, keeping the first occurrence of any duplicate."""
        _, _, source, _ = self.tokens[element]
        if source not in self._decoded:
            matches = reversed(_ATTRIBUTE_RE.findall(source))
            self._decoded[source] = {
                name.lower(): unescape("".join(value)) for name, *value in matches
            }
        return self._decoded[source]

    def select(self, root: int, steps: list[_SelectorStep]) -> list[int]:
        matches = [root]
        for step in steps:
            candidates, scopes, matches = self.by_tag[step.tag], matches, []
            for scope in scopes:
                descendants = candidates[
                    bisect_left(candidates, scope + 1) : bisect_left(
                        candidates, self.ends[scope]
                    )
                ]
                matches += (
                    [i for i in descendants if self.parents[i] == scope]
                    if step.children_only
                    else descendants
                )
            if len(scopes) > 1:
                matches = sorted(set(matches))
            if step.classes:
                matches = [
                    i
                    for i in matches
                    if step.classes.issubset(
                        self.attributes(i).get("class", "").split()
                    )
                ]
            if step.attribute:
                matches = [
                    i
                    for i in matches
                    if step.part in self.attributes(i).get(step.attribute, "")
                ]
        return matches


def _depth_after_closing(
    open_tags: list[str], tags_to_close: Collection[str], boundary_tags: Collection[str]
) -> int:
    """Return the stack depth after closing the innermost of `tags_to_close`, unless a boundary tag is open inside it."""
    for depth in range(len(open_tags) - 1, 0, -1):
        if open_tags[depth] in tags_to_close:
            return depth
        if open_tags[depth] in boundary_tags:
            break
    return len(open_tags)


class Extractor(NamedTuple):
    """A function that reads a value from an element, paired with that value's Spark data type."""

    data_type: DataType
    read: Callable[[_ParsedPage, int], Any]


# Extracts an element's text content, trimmed and with entities decoded. Comments and scripts are excluded.
TEXT = Extractor(StringType(), _ParsedPage.text)


def attribute(name: str) -> Extractor:
    """Extract an attribute's decoded value, or null if the attribute is missing."""
    return Extractor(
        StringType(), lambda page, element: page.attributes(element).get(name)
    )


def each(
    selector: str, extractor: Extractor | None = None, /, **fields: Extractor
) -> Extractor:
    """Extract an array with one item per matching descendant: the result of `extractor` or a struct of `fields`."""
    steps, (data_type, read) = _parse_selector(
        selector
    ), extractor or _struct_extractor(fields)
    return Extractor(
        ArrayType(data_type),
        lambda page, root: [
            read(page, element) for element in page.select(root, steps)
        ],
    )


def nth(
    index: int,
    selector: str,
    extractor: Extractor | None = None,
    /,
    **fields: Extractor,
) -> Extractor:
    """Apply `extractor`, or a struct of `fields`, to the match at a zero-based index; null if there is no such match."""
    steps, (data_type, read) = _parse_selector(
        selector
    ), extractor or _struct_extractor(fields)

    def read_nth(page: _ParsedPage, root: int) -> Any:
        matches = page.select(root, steps)
        return read(page, matches[index]) if index < len(matches) else None

    return Extractor(data_type, read_nth)


def first(
    selector: str, extractor: Extractor | None = None, /, **fields: Extractor
) -> Extractor:
    """Extract from the first matching element; shorthand for `nth(0, ...)`."""
    return nth(0, selector, extractor, **fields)


def parse_html(pages: DataFrame, /, **extractors: Extractor) -> DataFrame:
    """Replace the non-null `html` column with one column per extractor, parsing each page once."""
    passthrough_schema = pages.drop("html").schema
    arrow_types = {
        name: to_arrow_type(extractor.data_type)
        for name, extractor in extractors.items()
    }
    row_extractor = _struct_extractor(extractors)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            attribute_cache = {}
            rows = [
                row_extractor.read(_ParsedPage(html.as_py(), attribute_cache), 0)
                for html in batch["html"]
            ]
            columns = [
                pa.array([row[name] for row in rows], arrow_type)
                for name, arrow_type in arrow_types.items()
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *columns],
                names=[*passthrough_schema.names, *arrow_types],
            )

    return pages.mapInArrow(
        parse_batches, StructType([*passthrough_schema, *row_extractor.data_type])
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches in row order, ending each slice once its HTML size reaches _BATCH_BYTES."""
    for batch in batches:
        start = size = 0
        for end, html in enumerate(batch["html"], 1):
            size += html.as_buffer().size
            if size >= _BATCH_BYTES or end == len(batch):
                yield batch.slice(start, end - start)
                start, size = end, 0


def _struct_extractor(fields: dict[str, Extractor]) -> Extractor:
    data_type = StructType(
        [StructField(name, extractor.data_type) for name, extractor in fields.items()]
    )
    return Extractor(
        data_type,
        lambda page, element: {
            name: extractor.read(page, element) for name, extractor in fields.items()
        },
    )


def _parse_selector(selector: str) -> list[_SelectorStep]:
    return [
        _SelectorStep(
            bool(child_combinator),
            tag,
            frozenset(classes.split(".")[1:]),
            attribute_name,
            substring,
        )
        for child_combinator, tag, classes, attribute_name, substring in _SELECTOR_STEP_RE.findall(
            selector
        )
    ]
