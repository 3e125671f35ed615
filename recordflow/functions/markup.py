"""Select elements from HTML pages, the only ingest step with no built-in Spark function.

Spark's ``xpath`` requires well-formed XML, which crawled pages are not. This parser follows browser
behaviour where it matters for scraping: case insensitivity, entities, comments, scripts, templates,
inline SVG and MathML, omitted and misplaced end tags, misplaced table content and truncated pages.
Unlike a browser, it never clones misnested formatting elements, and misplaced table content stays
in source order. It only extracts matches; validation happens in Spark.

Pages from the same site repeat most of their markup verbatim, so parsed tags and transitions
between nesting states are computed once and cached.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from html.entities import html5
from itertools import accumulate, compress, count
from operator import attrgetter, getitem, not_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Element categories of the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "|".join(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_SCOPE_TAGS = frozenset("button caption object table td template th".split())
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
_NON_NESTING_TAGS = frozenset("a li td th tr".split())
_TABLE_STRUCTURE_TAGS = frozenset("table tbody tfoot thead tr".split())
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN_TAGS = frozenset(["math", "svg"])
_FOREIGN_BREAKOUT_TAGS = (
    _BLOCK_TAGS | _FORMATTING_TAGS - {"a", "font"} | {"br", "img", "span"}
)
# Placeholder for an element that was closed while a block inside it is still open.
_CLOSED = "-"
_UNSTACKED_TAGS = _VOID_TAGS | {"html", "head", "body", _CLOSED}

_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)[^>=]*+)*+"""
_ANY_TAG = re.compile(rf"(/?[a-zA-Z][^\s/>=]*+)({_TAG_BODY})>([^<]*+)", re.ASCII)
_TAG = re.compile(rf"(?!(?i:{_RAW_TEXT_TAGS})[\s/>]){_ANY_TAG.pattern}", re.ASCII)
# Inside an HTML comment in a script, a nested <script> consumes the next </script>.
_SCRIPT_END = r"</(?i:script)[\s/>]"
_IN_SCRIPT_COMMENT = rf"(?:[^<-]++|(?!-->|{_SCRIPT_END}).)"
_SCRIPT_COMMENT = rf"<!(?=--)(?:<(?i:script)[\s/>]{_IN_SCRIPT_COMMENT}*+(?:{_SCRIPT_END})?|{_IN_SCRIPT_COMMENT})*+"
_SKIPPED_MARKUP = re.compile(
    rf"""(?: (?i:script)(?=[\s/>]){_TAG_BODY}>(?:[^<]++|{_SCRIPT_COMMENT}|(?!{_SCRIPT_END})<)*+
           | ((?i:{_RAW_TEXT_TAGS}))(?=[\s/>]){_TAG_BODY}>
             (?:[^<]++|<(?!/(?i:\1)[\s/>]))*+      # a script or the like with its content,
           | !--(?:-?>|.*?(?:--!?>|\Z))            # a comment,
           | /?[a-zA-Z].*                          # a tag that is cut off
           | (?!/\Z)[!?/][^>]*+>?                  # or a declaration,
         )([^<]*+)                                 # and the text after it""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_FOREIGN_START = re.compile("<(?i:svg|math)")
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_ENTITY = re.compile(r"&#\w+;?|&([a-zA-Z0-9]++(?:;|(?!=)))")
# Python's int() rejects thousands of digits; any number with eight or more is outside the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# A reader resets its caches after this many tags to bound memory usage.
_TAG_CACHE_SIZE = 200_000


class Node(NamedTuple):
    """Matches elements by tag and, optionally, by the substring ``containing`` in any of ``attributes``."""

    tag: str
    containing: str | None = None
    attributes: tuple[str, ...] = ("class",)


class Selector(NamedTuple):
    """Selects the text or ``attribute`` of a ``node``, its ``child``, or that child's next matching ``sibling``."""

    node: Node
    child: Node | None = None
    sibling: Node | None = None
    attribute: str | None = None


_DIV_WITH_ID = Node("div", "", ("id",))


def _decode_entities(text: str) -> str:
    return html.unescape(
        _LONG_NUMERIC_ENTITY.sub(r"&#\1", text) if "&#" in text else text
    )


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode an entity in an attribute value, preserving URL parameters such as '&copy=1' and '&region'."""
    return html5.get(match[1], match[0]) if match[1] else _decode_entities(match[0])


class _Tag:
    """A tag and its trailing text. ``kind`` holds its name (prefixed with '/' for end tags) and any matching nodes."""

    __slots__ = ("attributes", "kind", "name", "nodes", "text")

    def __init__(
        self,
        name: str,
        attribute_text: str,
        text: str,
        nodes_by_tag: Mapping[str, list[Node]],
    ):
        name, attributes, nodes = name.lower(), {}, ()
        self.name = name = (
            "" if name in _FOREIGN_TAGS and attribute_text.endswith("/") else name
        )
        if name in nodes_by_tag:
            # Iterate in reverse so the first occurrence of a duplicate attribute takes precedence.
            for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
                attribute_text
            )[::-1]:
                value = double_quoted or single_quoted or unquoted
                attributes[key.lower()] = (
                    _ENTITY.sub(_decode_attribute_entity, value)
                    if "&" in value
                    else value
                )
            for node in nodes_by_tag[name]:
                for key in node.attributes:
                    if node.containing is None or (
                        key in attributes and node.containing in attributes[key]
                    ):
                        nodes += (node,)
                        break
        self.kind = (name, nodes) if nodes else name
        self.nodes = nodes
        self.attributes = attributes
        self.text = _decode_entities(text) if "&" in text else text


def _update_foreign_depth(before: int, tag: _Tag) -> int:
    """Return the SVG/MathML nesting depth after a tag. Raw text parsing does not apply inside these elements."""
    if tag.name in _FOREIGN_BREAKOUT_TAGS:
        return 0
    return (
        before + 1
        if tag.name in _FOREIGN_TAGS
        else max(0, before - (tag.name.removeprefix("/") in _FOREIGN_TAGS))
    )


class _Nesting(dict):
    """A parser state: the stack of open elements. Maps a tag's ``kind`` to the next state.

    ``fields`` lists the fields extracted from the innermost element, and ``id_count`` is the number of open
    divs with an id. For sibling selectors, the element matches the child for the fields in ``label_of`` and
    is a candidate sibling for those in ``value_of``. ``parent`` is the ``outer`` element, except that
    misplaced table content is foster-parented to the table's parent.
    """

    def __init__(
        self,
        selectors: Mapping[str, Selector],
        outer: "_Nesting | None" = None,
        name: str = "",
        nodes=(),
    ):
        self.selectors = selectors
        self.outer = outer
        self.name = name
        self.nodes = nodes
        self.depth = 0
        self.id_count = 0
        self.names = frozenset()
        self.element = object()
        self.parent = outer
        self.fields = []
        self.label_of = set()
        self.value_of = set()
        if outer is None:
            return
        while self.parent.name in _TABLE_STRUCTURE_TAGS and name not in _TABLE_TAGS:
            self.parent = self.parent.outer
        self.depth = outer.depth + 1
        self.id_count = outer.id_count + (_DIV_WITH_ID in nodes)
        self.names = outer.names if name in outer.names else outer.names | {name}
        for field, (node, child, sibling, _) in selectors.items():
            if node in (self.parent.nodes if child else nodes):
                if not sibling and (child or node) in nodes:
                    self.fields.append(field)
                if sibling and child in nodes:
                    self.label_of.add(field)
                if sibling in nodes:
                    self.value_of.add(field)

    def __missing__(self, kind: str | tuple[str, tuple[Node, ...]]) -> "_Nesting":
        name, nodes = (kind, ()) if isinstance(kind, str) else kind
        # Void elements, such as <img>, are implicitly closed by the next tag.
        state = self
        while state.name in _UNSTACKED_TAGS:
            state = state.outer
        if name.startswith("/"):
            state = state._closing(name[1:])
        elif name:
            implied_end = (
                name
                if name in _NON_NESTING_TAGS and name in state.names
                else "p" if name in _BLOCK_TAGS else None
            )
            state = _Nesting(self.selectors, state._closing(implied_end), name, nodes)
        self[kind] = state
        return state

    def _closing(self, name: str | None) -> "_Nesting":
        """Return the state after closing ``name``; unchanged if that element is not open or is out of scope."""
        if name not in self.names:
            return self
        if name == "template":
            scope_boundaries = ()
        elif name in _TABLE_TAGS:
            scope_boundaries = {"table", "template"}
        elif name in _BLOCK_TAGS or name in _SCOPE_TAGS or name in _FORMATTING_TAGS:
            scope_boundaries = (
                _SCOPE_TAGS | {"ol", "ul"} if name == "li" else _SCOPE_TAGS
            )
        else:
            scope_boundaries = _SCOPE_TAGS | _BLOCK_TAGS
        path = [self]
        while path[-1].name != name and path[-1].name not in scope_boundaries:
            path.append(path[-1].outer)
        if path[-1].name != name:
            return self
        state = path[-1].outer
        if name in _FORMATTING_TAGS and any(
            entry.name in _BLOCK_TAGS for entry in path
        ):
            for entry in reversed(path):
                state = _Nesting(
                    self.selectors,
                    state,
                    *(
                        (entry.name, entry.nodes)
                        if entry.name in _BLOCK_TAGS
                        else [_CLOSED]
                    ),
                )
                state.element = entry.element
        return state


class _Reader:
    """An HTML parser that caches markup across pages. ``container`` is the class of the divs to extract."""

    def __init__(self, selectors: Mapping[str, Selector], container: str | None = None):
        self.selectors = selectors
        self.container = container
        nodes = {
            node for selector in selectors.values() for node in selector[:3] if node
        }
        nodes |= {_DIV_WITH_ID, Node("div", container)} if container else set()
        self.wanted = {
            tag: [node for node in nodes if node.tag == tag] for tag, *_ in nodes
        }
        self._forget()

    def _forget(self) -> None:
        self.known, self.root, self.tags_read = {}, _Nesting(self.selectors), 0

    def _tags(self, page: str) -> list[_Tag]:
        """Tokenize a page into one tag per '<', with a nameless placeholder where it starts no parsed tag."""
        if self.tags_read > _TAG_CACHE_SIZE:
            self._forget()
        tag_cache, nodes_by_tag = self.known, self.wanted
        prefix, *chunks = page.split("<")
        self.tags_read += len(chunks)
        tags = list(map(tag_cache.get, chunks))
        last_index = 0
        offset = len(prefix) + 1
        foreign_depth = 0
        has_foreign_content = _FOREIGN_START.search(page)
        uncached_indices = compress(count(), map(not_, tags))
        for index in uncached_indices:
            if match := _TAG.match(chunks[index]):
                tags[index] = tag_cache[chunks[index]] = _Tag(
                    *match.groups(), nodes_by_tag
                )
                continue
            # Other markup may contain further '<' characters, so match it against the full page.
            if has_foreign_content:
                foreign_depth = reduce(
                    _update_foreign_depth, tags[last_index:index], foreign_depth
                )
            last_index, offset = (
                index,
                offset + sum(map(len, chunks[last_index:index])) + index - last_index,
            )
            if match := (_ANY_TAG if foreign_depth else _TAG).match(page, offset):
                tag = _Tag(*match.groups(), nodes_by_tag)
            else:
                match = _SKIPPED_MARKUP.match(page, offset)
                tag = _Tag(
                    "", "", match[2] if match else "<" + chunks[index], nodes_by_tag
                )
            extra_chunks = match[0].count("<") if match else 0
            tags[index : index + extra_chunks + 1] = [
                tag,
                *[_Tag("", "", "", nodes_by_tag)] * extra_chunks,
            ]
        return tags

    def matches(
        self, page: str | None
    ) -> Iterator[tuple[str | None, str | None, tuple[str, ...]]]:
        """Yield (field, value, enclosing div ids) for each match, in document order.

        For a container, the field is None and the value is its id.
        """
        tags = self._tags((page or "").replace("\r\n", "\n").replace("\r", "\n"))
        _, *states = accumulate(
            map(attrgetter("kind"), tags), getitem, initial=self.root
        )
        # Open div ids keyed by id_count, and fields with a matched label but no value yet, keyed by depth.
        div_ids, labels = {0: ()}, {}
        matched_indices = compress(count(), map(attrgetter("nodes"), tags))
        for index in matched_indices:
            state = states[index]
            attributes = tags[index].attributes
            if "template" in state.names:
                continue
            parent, fields = state.parent, state.fields
            labels.pop(state.depth, None)
            if state.value_of and (pending := labels.get(parent.depth)):
                fields, labels[parent.depth] = [
                    *fields,
                    *(pending & state.value_of),
                ], pending - state.value_of
            if state.label_of:
                labels[parent.depth] = state.label_of.union(
                    labels.get(parent.depth, ())
                )
            if state.id_count > parent.id_count:
                div_ids[state.id_count] = tuple(
                    {*div_ids[parent.id_count], attributes["id"]}
                )
            if state.name == "div" and attributes.get("class", "") == self.container:
                yield None, attributes.get("id"), ()
            for field in fields:
                _, child, _, attribute = self.selectors[field]
                value = (
                    attributes.get(attribute)
                    if attribute
                    else _extract_inner_text(index, tags, states)
                )
                yield field, value, div_ids[
                    (parent.outer if child else parent).id_count
                ]


def _extract_inner_text(start: int, tags: list[_Tag], states: list[_Nesting]) -> str:
    """Return the inner text of the element opened by the tag at index ``start``."""
    start_state = states[start]
    text = tags[start].text
    block_snapshot = None
    for index in range(start + 1, len(tags)):
        state = states[index]
        if state.depth <= start_state.depth and (
            state.element is not start_state.element or tags[index].nodes
        ):
            break
        if start_state.name not in state.names:
            # The end tag appeared inside a nested block, which browsers move out of the element.
            return block_snapshot[1]
        if block_snapshot and state.depth < block_snapshot[0]:
            block_snapshot = None
        if not block_snapshot and state.name in _BLOCK_TAGS:
            block_snapshot = state.depth, text
        if "template" not in state.names:
            text += tags[index].text
    return text


def select_from_page(page: Column, selector: Selector) -> Column:
    """Return an array of the values the selector matches on a page, in document order."""

    @arrow_udf("array<string>")
    def find_values(pages: pa.Array) -> pa.Array:
        reader = _Reader({"value": selector})
        values = [
            [value for _, value, _ in reader.matches(page.as_py())] for page in pages
        ]
        return pa.array(values, pa.list_(pa.string()))

    return find_values(page)


def select_from_containers(
    page: Column, container_class: str, selectors: Mapping[str, Selector]
) -> Column:
    """Return one struct per div whose class is exactly ``container_class``, in document order.

    Each struct holds the div's ``id`` and each selector's values (null if nothing matches).
    Selectors search every div on the page that shares the container's id.
    """
    return_type = pa.list_(
        pa.struct(
            {"id": pa.string(), **dict.fromkeys(selectors, pa.list_(pa.string()))}
        )
    )

    def extract_containers(reader: _Reader, markup: str | None) -> list[dict]:
        containers, fields_by_id = [], defaultdict(dict)
        for field, value, div_ids in reader.matches(markup):
            if field is None:
                fields_by_id[value]["id"] = value
                containers.append(fields_by_id[value])
            for div_id in div_ids:
                fields_by_id[div_id].setdefault(field, []).append(value)
        return containers

    @arrow_udf(from_arrow_type(return_type))
    def find_containers(pages: pa.Array) -> pa.Array:
        reader = _Reader(selectors, container_class)
        return pa.array(
            (extract_containers(reader, page.as_py()) for page in pages),
            return_type,
            size=len(pages),
        )

    return find_containers(page)
