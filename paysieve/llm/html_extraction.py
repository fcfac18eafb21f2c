"""Extract the main text of web pages using a per-host wrapper (page template) inferred from all of the host's pages.

Pages with the same structural pattern are merged map-side. Each host's patterns are then salted into buckets, merged
one at a time within each bucket, and finally merged across buckets into the wrapper. No task holds all of a host's
pages in memory, and the fixed merge order makes the wrapper independent of partitioning.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm import wrappers
from paysieve.llm.frames import apply_arrow_udf, stored, with_fields, with_lookup
from paysieve.llm.html_tokens import parse_page
from paysieve.llm.main_text import extract_article_blocks
from paysieve.llm.wrappers import Term

_WRAPPER_SCHEMA = "host string, pattern string, pages long, wrapper binary"
_SALT_BUCKETS = 64
_SHAPES_PER_TASK = 2_000


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a materialised (host, pattern, pages, wrapper) table from (url, html) rows.

    Each host gets one wrapper, which covers all of its pages and grows with the variety of their markup. ``pattern``
    is the wrapper's human-readable form. Rows with no host or a null ``html`` are ignored.
    """
    valid_pages = pages.select(_extract_host().alias("host"), "html").filter(
        "host IS NOT NULL AND html IS NOT NULL"
    )
    shapes = valid_pages.mapInArrow(_merge_equal_shapes, _WRAPPER_SCHEMA)
    partial_wrappers = _merge_by_host(
        shapes, F.pmod(F.xxhash64("pattern"), F.lit(_SALT_BUCKETS))
    )
    return stored(_merge_by_host(partial_wrappers, F.lit(0)), "wrappers")


def extract_main_text(pages: DataFrame, host_wrappers: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article blocks from the full ``html``, in page order and separated by blank lines.

    Character references are decoded and whitespace within each block is collapsed. Null pages and pages with no
    article produce an empty string. If a ``url`` has no wrapper, only the page's own markup is used. When containers
    tie on weight, the first is chosen. Duplicate rows get the same text, and empty input produces empty output.
    """

    def extract_batch(html_pages: pa.Array, serialised_wrappers: pa.Array) -> pa.Array:
        mergers = {
            value: _cached_page_merger(value)
            for value in serialised_wrappers.drop_null().unique().to_pylist()
        }
        texts = []
        for html, wrapper in zip(
            html_pages.to_pylist(), serialised_wrappers.to_pylist(), strict=True
        ):
            page = parse_page(html, with_text=True)
            texts.append(
                "\n\n".join(
                    extract_article_blocks(mergers[wrapper](page) if wrapper else page)
                )
            )
        return pa.array(texts, pa.string())

    def add_text(df: DataFrame, lookup_row: Column) -> DataFrame:
        return with_fields(
            df,
            apply_arrow_udf(extract_batch, "string", "html", lookup_row["wrapper"]),
            lambda text: {"text": text},
        )

    return with_lookup(
        pages, _extract_host(), host_wrappers.select("host", "wrapper"), add_text
    )


@lru_cache(maxsize=16)
def _cached_page_merger(wrapper: bytes) -> Callable[[Term], Term]:
    """Build a page merger, cached across batches because a batch fits only a few rows when the wrapper is large."""
    return wrappers.make_page_merger(wrappers.pooled(wrappers.load(wrapper)))


def _extract_host() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _to_record_batches(
    host_terms: Iterable[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        (host, wrappers.pattern(term), term.occurrences, wrappers.serialise_term(term))
        for host, term in host_terms
    )
    for chunk in batched(rows, 256):
        yield pa.record_batch(
            list(map(list, zip(*chunk, strict=True))),
            ["host", "pattern", "pages", "wrapper"],
        )


def _merge_equal_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_merged_shapes() -> Iterator[tuple[str, Term]]:
        shapes = {}
        for batch in batches:
            for host, html in zip(
                batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True
            ):
                page = parse_page(html, with_text=False)
                key = host, wrappers.pattern(page)
                shapes[key] = (
                    wrappers.merge(shapes.pop(key), page) if key in shapes else page
                )
                if len(shapes) > _SHAPES_PER_TASK:
                    lru_key = next(iter(shapes))
                    yield lru_key[0], shapes.pop(lru_key)
        yield from ((host, term) for (host, _), term in shapes.items())

    return _to_record_batches(iter_merged_shapes())


def _merge_by_host(partial_wrappers: DataFrame, salt: Column) -> DataFrame:
    """Merge partial wrappers into one per host and salt bucket, streaming over sorted partitions."""

    def merge_pattern_rows(rows: Iterable[dict]) -> Term:
        return reduce(wrappers.merge, (wrappers.load(row["wrapper"]) for row in rows))

    def merge_bucket(rows: Iterable[dict]) -> Term:
        return wrappers.merge_stream(
            merge_pattern_rows(group)
            for _, group in groupby(rows, itemgetter("pattern"))
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("host", "strand"),
        )
        return _to_record_batches(
            (host, merge_bucket(rows)) for (host, _), rows in buckets
        )

    salted = partial_wrappers.withColumn("strand", salt).repartition("host", "strand")
    return salted.sortWithinPartitions("host", "strand", "pattern").mapInArrow(
        merge_partition, _WRAPPER_SCHEMA
    )
