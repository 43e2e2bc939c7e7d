"""HTML extraction over a table of pages.

Pages are parsed on the executors with the standard library's ``html.parser``
inside ``mapInArrow``: one parse per page, all requested fields at once, Arrow
batches in and out. Only the markup and the page id reach Python, and nothing
is shuffled unless the input has fewer splits than the cluster has cores.
Cleaning the extracted text is left to Spark expressions.

Parsing rules, chosen to be predictable on malformed markup:

* comments, and the contents of ``script`` and ``style``, hold no elements and
  contribute no text;
* void elements (``br``, ``img``, ...) have no children;
* an end tag closes the nearest open element of that name and everything opened
  inside it; an end tag with no open element of that name is ignored; elements
  still open at the end of the document end there;
* character references are decoded in text and attribute values;
* a class matches when it is one of the element's space-separated class tokens.

A field spec says what to take from each matched element:

* ``("text",)`` all text inside the element;
* ``("attr", name)`` one of its attributes;
* ``("child_text", tag, css_class)`` all text of its first descendant with that
  tag (and class, unless ``None``);
* ``("child_attr", tag, css_class, name)`` an attribute of that descendant.

A missing element or attribute gives NULL.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))

FieldSpec = tuple


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def has_class(self, css_class: str | None) -> bool:
        if css_class is None:
            return True
        return css_class in (self.attrs.get("class") or "").split()

    def iter_elements(self) -> Iterator[Element]:
        """Descendant elements in document order, excluding this one."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def find_all(self, tag: str, css_class: str | None = None) -> Iterator[Element]:
        return (e for e in self.iter_elements() if e.tag == tag and e.has_class(css_class))

    def find(self, tag: str, css_class: str | None = None) -> Element | None:
        return next(self.find_all(tag, css_class), None)

    def text(self) -> str:
        """All text inside the element, in document order, without script or style contents."""
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in RAW_TEXT_TAGS:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.open: list[Element] = [self.root]

    def _attrs(self, attrs) -> dict[str, str | None]:
        out: dict[str, str | None] = {}
        for name, value in attrs:
            # The first of repeated attributes wins; one without a value has an empty one.
            out.setdefault(name, value or "")
        return out

    def handle_starttag(self, tag, attrs):
        el = Element(tag, self._attrs(attrs))
        self.open[-1].children.append(el)
        if tag not in VOID_TAGS:
            self.open.append(el)

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Element(tag, self._attrs(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str) -> Element:
    """Parse a document into an element tree; never raises on malformed markup."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _take(el: Element, spec: FieldSpec) -> str | None:
    kind = spec[0]
    if kind == "text":
        return el.text()
    if kind == "attr":
        return el.attrs.get(spec[1])
    child = el.find(spec[1], spec[2])
    if child is None:
        return None
    if kind == "child_text":
        return child.text()
    if kind == "child_attr":
        return child.attrs.get(spec[3])
    raise ValueError(f"unknown field spec {spec!r}")


def extract_elements(
    html: str, tag: str, css_class: str | None, fields: Mapping[str, FieldSpec]
) -> list[list[str | None]]:
    """For each matching element in document order, the values of ``fields``."""
    root = parse_html(html or "")
    return [[_take(el, spec) for spec in fields.values()] for el in root.find_all(tag, css_class)]


def _check(fields: Mapping[str, FieldSpec]) -> None:
    arity = {"text": 1, "attr": 2, "child_text": 3, "child_attr": 4}
    for name, spec in fields.items():
        if not spec or spec[0] not in arity or len(spec) != arity[spec[0]]:
            raise ValueError(f"bad field spec for {name}: {spec!r}")


def _element_rows(id_col, html_col, tag, css_class, fields):
    names = list(fields)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(id_col)).to_pylist()
            pages = batch.column(batch.schema.get_field_index(html_col)).to_pylist()
            out_ids, out_pos = [], []
            cols: list[list] = [[] for _ in names]
            for page_id, html in zip(ids, pages):
                for pos, values in enumerate(extract_elements(html, tag, css_class, fields)):
                    out_ids.append(page_id)
                    out_pos.append(pos)
                    for c, v in zip(cols, values):
                        c.append(v)
            id_type = batch.schema.field(id_col).type
            arrays = [pa.array(out_ids, id_type), pa.array(out_pos, pa.int32())]
            arrays += [pa.array(c, pa.string()) for c in cols]
            yield pa.RecordBatch.from_arrays(arrays, names=[id_col, "pos", *names])

    return run


def _page_lists(id_col, html_col, lists):
    names = list(lists)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(id_col)).to_pylist()
            pages = batch.column(batch.schema.get_field_index(html_col)).to_pylist()
            cols: list[list] = [[] for _ in names]
            for html in pages:
                root = parse_html(html or "")
                for c, (tag, css_class, spec) in zip(cols, lists.values()):
                    c.append([_take(el, spec) for el in root.find_all(tag, css_class)])
            arrays = [pa.array(ids, pa.int64())]
            arrays += [pa.array(c, pa.list_(pa.string())) for c in cols]
            yield pa.RecordBatch.from_arrays(arrays, names=[id_col, *names])

    return run


def _spread(pages: DataFrame) -> DataFrame:
    """Spread pages over the cluster's cores when the input arrives in fewer splits.

    Parsing is CPU-bound Python, so a table stored as one large row group would
    otherwise be parsed by a single task. Inputs already split at least that
    finely (the usual case for large tables) are left as they are: no shuffle.
    """
    if pages.isStreaming:
        return pages
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def _ship_by_value() -> None:
    # Executors may not have this package installed; send this module's code
    # with the task instead of a reference to it.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def html_elements(
    pages: DataFrame,
    tag: str,
    css_class: str | None,
    fields: Mapping[str, FieldSpec],
    id_col: str = "page_id",
    html_col: str = "html",
) -> DataFrame:
    """One row per matching element of every page: ``page_id, pos, *fields``.

    ``pos`` numbers the matches of a page from 0 in document order. Only the id
    and the markup are passed to Python, and only for pages whose text contains
    ``<tag`` in any letter case: a page without it cannot hold a match, so the
    JVM drops it before any parsing.
    """
    _check(fields)
    _ship_by_value()
    id_type = pages.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, pos int, " + ", ".join(f"`{n}` string" for n in fields)
    fn = _element_rows(id_col, html_col, tag, css_class, dict(fields))
    mentioned = F.col(html_col).rlike("(?i)<" + re.escape(tag))
    return _spread(pages.select(id_col, html_col).where(mentioned)).mapInArrow(fn, schema)


def html_lists(
    pages: DataFrame,
    lists: Mapping[str, tuple[str, str | None, FieldSpec]],
    id_col: str = "page_id",
    html_col: str = "html",
) -> DataFrame:
    """One row per page with an array per entry of ``lists``.

    Each entry is ``(tag, css_class, field_spec)``: the values of the spec for
    every matching element, in document order. Lists from one page stay in one
    row, so pairing them by position needs no join.
    """
    _check({n: spec for n, (_, _, spec) in lists.items()})
    _ship_by_value()
    schema = f"{id_col} bigint, " + ", ".join(f"`{n}` array<string>" for n in lists)
    fn = _page_lists(id_col, html_col, dict(lists))
    return _spread(pages.select(id_col, html_col)).mapInArrow(fn, schema)


def html_select_text(pages: DataFrame, tag: str, css_class: str | None = None) -> DataFrame:
    """All text inside each element with the tag (and class): ``page_id, pos, text``."""
    return html_elements(pages, tag, css_class, {"text": ("text",)})


def html_child_text(
    pages: DataFrame, tag: str, css_class: str | None, child: str
) -> DataFrame:
    """Text of each match's first descendant with tag ``child``; NULL when there is none."""
    return html_elements(pages, tag, css_class, {"text": ("child_text", child, None)})


def html_child_attr(
    pages: DataFrame, tag: str, css_class: str | None, child: str, attr: str
) -> DataFrame:
    """An attribute of each match's first descendant with tag ``child``; NULL when missing."""
    return html_elements(pages, tag, css_class, {attr: ("child_attr", child, None, attr)})


def html_records(
    pages: DataFrame,
    container: tuple[str, str | None],
    fields: Mapping[str, FieldSpec],
    id_col: str = "page_id",
) -> DataFrame:
    """One row per container element (e.g. one product), with named fields taken inside it."""
    return html_elements(pages, container[0], container[1], fields, id_col=id_col)


__all__: Sequence[str] = [
    "Element",
    "extract_elements",
    "html_child_attr",
    "html_child_text",
    "html_elements",
    "html_lists",
    "html_records",
    "html_select_text",
    "parse_html",
]
