"""Extract the main text of web pages using wrappers (page templates) inferred per host from all its pages.

Each task aligns its own pages, and Spark aggregates the partial results by host and path. As a result, even a host
with a third of all pages is not a hot key, wrappers of any size are stored as rows, and inference shuffles no pages.
"""

import itertools
from collections.abc import Iterator
from dataclasses import fields
from functools import lru_cache
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stakewatch.llm.articles import extract_main_blocks
from stakewatch.llm.markup import parse
from stakewatch.llm.runtime import (
    column,
    to_python_rows,
    to_record_batches,
    ship_package,
)
from stakewatch.llm.wrappers import (
    STEP_COUNT_FIELDS,
    Step,
    Term,
    Wrapper,
    align_page,
    resolve_terms,
)
from stakewatch.operators.relational import skew_safe_join
from stakewatch.sources.folders import materialize

_ARROW_TYPES = {int: pa.int64(), bool: pa.bool_(), str: pa.string()}
_STEP_SCHEMA = pa.schema(
    [
        ("host", pa.string()),
        *((field.name, _ARROW_TYPES[field.type]) for field in fields(Step)),
    ]
)
_TERM_SCHEMA = pa.schema(
    [
        ("host", pa.string()),
        *(
            (name, _ARROW_TYPES[py_type])
            for name, py_type in Term.__annotations__.items()
        ),
    ]
)
# A task flushes and resets its buffer once it holds this many steps.
_MAX_BUFFERED_STEPS = 100_000


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    host = F.regexp_extract(
        F.make_valid_utf8(url),
        r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = to_python_rows(batches)
    get_step_values = attrgetter(*_STEP_SCHEMA.names[1:])
    for first_row in pages:
        steps_by_host, num_buffered = {}, 0
        for host, html in itertools.chain([first_row], pages):
            steps = steps_by_host.setdefault(host, {})
            num_buffered -= len(steps)
            align_page(steps, parse(html))
            num_buffered += len(steps)
            if num_buffered >= _MAX_BUFFERED_STEPS:
                break
        yield from to_record_batches(
            (
                (host, *get_step_values(step))
                for host in steps_by_host
                for step in steps_by_host[host].values()
            ),
            _STEP_SCHEMA,
        )


def _resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows_by_parent = itertools.groupby(to_python_rows(batches), lambda row: row[:2])
    terms = (
        (host, *term)
        for (host, _), rows in rows_by_parent
        for term in resolve_terms(Step(*row[1:]) for row in rows)
    )
    return to_record_batches(terms, _TERM_SCHEMA)


def infer_wrappers(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Infer each host's wrapper, returning one row per term with ``host`` and the fields of ``wrappers.Term``.

    The result does not depend on the order or partitioning of ``pages``. Pages with no host or HTML are ignored.
    """
    ship_package(pages.sparkSession)
    input_df = pages.select(
        extract_host(column(url_column)).alias("host"),
        F.make_valid_utf8(column(html_column)).alias("html"),
    )
    aggregations = {
        "least_digest": F.min,
        "greatest_digest": F.max,
        "text_bits": F.bit_or,
        "page_bits": F.bit_or,
    }
    aggregations |= dict.fromkeys(STEP_COUNT_FIELDS, F.sum)
    return (
        input_df.dropna()
        .mapInArrow(_align_batches, from_arrow_schema(_STEP_SCHEMA))
        .groupBy("host", "parent", "path", "before", "label")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
        .repartition("host", "parent")
        .sortWithinPartitions("host", "parent", "path", "before")
        .mapInArrow(_resolve_batches, from_arrow_schema(_TERM_SCHEMA))
    )


def _serialize_terms() -> Column:
    """Return an aggregate that serializes terms into one compact string, to be joined to every page that needs them."""
    required_columns = [
        F.col(name).cast("long")
        for name in Term._fields
        if name not in Term._field_defaults
    ]
    return F.listagg(F.concat_ws(",", *required_columns), ";")


@lru_cache(maxsize=128)
def _deserialize_wrapper(packed: str) -> Wrapper:
    return Wrapper(Term(*map(int, term.split(","))) for term in packed.split(";"))


def extract_page_text(html: str | None, wrapper: Wrapper | None) -> str:
    """Extract the article text of one page. If no wrapper is given, infer one from the page itself."""
    nodes = parse(html or "")
    return " ".join(
        extract_main_blocks(
            nodes, wrapper.match(nodes) if wrapper else Wrapper.of(nodes).terms
        )
    )


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    rows = to_python_rows(
        pa.record_batch(list(arrays), ["html", "wrapper"]) for arrays in batches
    )
    while chunk := list(itertools.islice(rows, 256)):
        yield pa.array(
            [
                extract_page_text(html, packed and _deserialize_wrapper(packed))
                for html, packed in chunk
            ],
            pa.string(),
        )


def _extract_node_paths(pages: pa.Array) -> pa.Array:
    return pa.array(
        [list({node.path for node in parse(page.as_py() or "")}) for page in pages],
        pa.list_(pa.int64()),
    )


def _join_wrappers(pages: DataFrame, terms: DataFrame, whole_terms: int) -> DataFrame:
    """Add a ``wrapper`` column with the host's full wrapper if it is small, or only the page's terms if it is large."""
    large_hosts = materialize(
        terms.groupBy("host").count().where(F.col("count") > whole_terms).select("host")
    )
    small_wrappers = (
        terms.join(large_hosts, "host", "left_anti")
        .groupBy("host")
        .agg(_serialize_terms().alias("wrapper"))
    )
    # Materialize the wrappers so Spark knows their size and shuffles the pages only if it cannot broadcast them.
    joined_df = pages.join(materialize(small_wrappers), "host", "left")
    if large_hosts.isEmpty():
        return joined_df
    large_host_pages = pages.join(large_hosts, "host", "left_semi").withColumn(
        "version", F.xxhash64("html")
    )
    paths = F.arrow_udf(_extract_node_paths, "array<long>")(F.make_valid_utf8("html"))
    page_paths = large_host_pages.select(
        "host", "version", F.explode(paths).alias("path")
    )
    terms_by_page = skew_safe_join(
        page_paths.distinct(), terms, ["host", "path"]
    ).groupBy("host", "version")
    large_host_pages = skew_safe_join(
        large_host_pages,
        terms_by_page.agg(_serialize_terms().alias("wrapper")),
        ["host", "version"],
        "left",
    ).drop("version")
    return joined_df.join(large_hosts, "host", "left_anti").unionByName(
        large_host_pages
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    url_column: str = "url",
    html_column: str = "html",
    whole_terms: int = 2_000,
) -> DataFrame:
    """Add each page's article as a ``text`` column, replacing any existing column of that name.

    Each page is matched against its host's wrapper, and the article is extracted from the slots whose prose varies
    between pages (see ``articles``). This removes boilerplate shared by the host's pages, link lists, repeated
    records such as comments, and elements whose tag or role marks a menu, form or notice. Character references are
    decoded, whitespace is collapsed, and blocks are joined with a single space.

    ``wrappers`` can be reused from an earlier crawl, and are inferred from ``pages`` if omitted. A wrapper with
    up to ``whole_terms`` terms is joined to its pages in full. For larger wrappers, each page looks up only its own
    terms, which costs a shuffle and produces the same text.

    A page with no host uses a wrapper inferred from itself. Null or empty HTML yields empty text, malformed markup is
    repaired, and there is no limit on page length or depth. If containers tie on amount of prose, the first is used.
    Duplicate rows yield the same text, other columns are preserved, and empty input returns no rows.
    """
    ship_package(pages.sparkSession)
    if wrappers is None:
        wrappers = materialize(
            infer_wrappers(pages, url_column=url_column, html_column=html_column)
        )
    # Alias the columns to avoid name collisions. Keep a single copy of the HTML in case the pages are shuffled.
    aliases = {
        name: "html" if name.lower() == html_column.lower() else f"own_{i}"
        for i, name in enumerate(pages.columns)
    }
    aliased_df = pages.select(extract_host(column(url_column)), "*").toDF(
        "host", *aliases.values()
    )
    text = F.arrow_udf(_extract_text_batches, "string")(
        F.make_valid_utf8("html"), "wrapper"
    )
    output_columns = {name: F.col(alias) for name, alias in aliases.items()} | {
        "text": text
    }
    return _join_wrappers(aliased_df, wrappers, whole_terms).select(
        *(expr.alias(name) for name, expr in output_columns.items())
    )
