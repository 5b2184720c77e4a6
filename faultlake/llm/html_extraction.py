"""Main text extraction for web pages, using a wrapper inferred from all pages of each host.

Pages with the same shape are merged map-side. Each host's shapes are then aligned by tree
aggregation over progressively fewer salt buckets (the ``lane`` column), ending with one. This
spreads a skewed host across many tasks, each holding one expression at a time, and makes the
alignment order depend only on the shapes.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.llm.arrays import iter_chunk_slices
from faultlake.llm.corpus import disable_broadcast, stored, text_or_empty
from faultlake.llm.html_tokens import tokenize_html
from faultlake.llm.main_content import extract_article_text
from faultlake.llm.wrappers import (
    Term,
    build_page_expression,
    from_json,
    generalise,
    to_json,
    drop_singleton_terms,
)
from faultlake.operators.joins import lookup
from faultlake.operators.sizing import repartition_if_small

_SALT_BUCKETS_PER_LEVEL = (4096, 64, 1)
_PARTIAL_WRAPPER_SCHEMA = "host string, shape bigint, wrapper string"
_HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
# Matches labels in a serialized wrapper that include words from a class, id or role.
_NAMED_LABEL_PATTERN = r'\["([^" ]+ [^"]+)"'
_WRAPPERS_PER_BATCH = 256


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` per ``host``, serialized with :func:`faultlake.llm.wrappers.to_json`.

    A wrapper covers every layout on its host, however large or rare. It only omits elements whose
    named label occurs once on the whole host, since no other page could be aligned with them.
    """
    shapes = (
        _prepare_pages_with_host(pages)
        .select("host", "html")
        .mapInArrow(_merge_pages_by_shape, _PARTIAL_WRAPPER_SCHEMA)
    )
    wrappers = _with_unique_labels(shapes).mapInArrow(
        _prune_one_off_elements, _PARTIAL_WRAPPER_SCHEMA
    )
    for num_buckets in _SALT_BUCKETS_PER_LEVEL:
        wrappers = (
            wrappers.withColumn("lane", F.col("shape") % num_buckets)
            .repartition("host", "lane")
            .sortWithinPartitions("host", "lane", "shape")
            .mapInArrow(_merge_partial_wrappers, _PARTIAL_WRAPPER_SCHEMA)
        )
    return stored(wrappers.drop("shape"))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. ``wrappers`` may come from an earlier crawl; by default they are inferred from
    ``pages``. A page from an unknown host is processed on its own, and pages without a URL share
    one host. Null or empty HTML yields an empty string, and long or malformed HTML is read in full.
    Ids may be null or duplicated, and other columns are not read.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    joined = lookup(_prepare_pages_with_host(pages), wrappers, ["host"], "left")
    extracted = joined.mapInArrow(
        _extract_text_batches, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _prepare_pages_with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
    page_id = F.col("page_id").cast("bigint")
    html = text_or_empty("html").alias("html")
    return repartition_if_small(
        pages.select(page_id, F.col("url").cast("string"), host, html)
    )


def _merge_pages_by_shape(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge pages with the same host and shape into one expression within each batch."""
    for batch in batches:
        merged = {}
        for host, page in _iter_rows([batch], "host", "html"):
            expression, _ = build_page_expression(tokenize_html(page), numbered=False)
            key = host, xxhash.xxh3_64_intdigest(str(expression).encode()) >> 1
            merged[key] = (
                generalise(merged[key], expression) if key in merged else expression
            )
            if len(merged) == _WRAPPERS_PER_BATCH:
                yield _to_record_batch(merged)
                merged = {}
        yield _to_record_batch(merged)


def _with_unique_labels(shapes: DataFrame) -> DataFrame:
    """Add ``own``, listing each expression's named labels that occur only once on its host."""
    shapes = stored(shapes.withColumn("row", F.monotonically_increasing_id()))
    label = F.explode(
        F.regexp_extract_all("wrapper", F.lit(_NAMED_LABEL_PATTERN))
    ).alias("label")
    by_label = shapes.select("host", "row", label).groupBy("host", "label")
    unique_labels = by_label.agg(
        F.count("*").alias("uses"), F.min("row").alias("row")
    ).filter("uses = 1")
    labels_by_row = unique_labels.groupBy("row").agg(
        F.collect_list("label").alias("own")
    )
    return shapes.join(disable_broadcast(labels_by_row), "row", "left")


def _prune_one_off_elements(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop one-off elements from each expression, so wrappers do not grow with every page."""
    for batch in batches:
        wrappers = [
            (
                to_json(drop_singleton_terms(from_json(wrapper), set(unique_labels)))
                if unique_labels
                else wrapper
            )
            for unique_labels, wrapper in _iter_rows([batch], "own", "wrapper")
        ]
        column = pa.array(wrappers, pa.string())
        yield batch.select(["host", "shape"]).append_column("wrapper", column)


def _merge_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge expressions per host and salt bucket. The bucket becomes the next level's ``shape``."""
    merged = {}
    for key, rows in groupby(
        _iter_rows(batches, "host", "lane", "shape", "wrapper"), itemgetter(0, 1)
    ):
        for _, shape_rows in groupby(rows, itemgetter(2)):
            expression = reduce(generalise, (from_json(row[3]) for row in shape_rows))
            merged[key] = (
                generalise(merged[key], expression) if key in merged else expression
            )
        if len(merged) == _WRAPPERS_PER_BATCH:
            yield _to_record_batch(merged)
            merged = {}
    yield _to_record_batch(merged)


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parse_wrapper = lru_cache(_WRAPPERS_PER_BATCH)(from_json)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["html"]):
            pages = batch[chunk]
            texts = [
                extract_article_text(
                    page, parse_wrapper(wrapper) if wrapper else Term("body", seen=0)
                )
                for wrapper, page in _iter_rows([pages], "wrapper", "html")
            ]
            yield pages.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )


def _iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield rows as tuples, converting one chunk at a time. Pass the largest column last."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch[columns[-1]]):
            yield from zip(
                *(batch[name][chunk].to_pylist() for name in columns), strict=True
            )


def _to_record_batch(wrappers: dict[tuple[str, int], Term]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "host": pa.array([host for host, _ in wrappers], pa.string()),
            "shape": pa.array([shape for _, shape in wrappers], pa.int64()),
            "wrapper": pa.array(list(map(to_json, wrappers.values())), pa.string()),
        }
    )
