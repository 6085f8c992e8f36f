"""Main text extraction from web pages, using a wrapper (page template) inferred from all pages of each host.

Each task pre-aggregates its pages into one template per host and shape. These are merged in a tree aggregation with a
fan-in of 64, so even a skewed host with a third of all pages is spread over thousands of tasks. Shapes are merged in a
fixed order, which makes the wrapper independent of the input partitioning. Each page is then matched against its host's
wrapper, which contains every template node of every page.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.addresses import extract_host
from shelftrace.llm.article_slots import TermProfile, extract_article_text
from shelftrace.llm.frames import (
    Columns,
    broadcast_if_small,
    map_batches,
    map_partitions,
    materialize,
    unpack_rows,
)
from shelftrace.llm.html_tokens import tokens
from shelftrace.llm.wrappers import TemplateNode, generalise, build_page_template

# Wrappers up to this size are joined onto every page. Larger ones are sent once per bucket of their host's pages.
_MAX_INLINE_WRAPPER_BYTES = 64 << 10
_PAGES_PER_BUCKET = 500

_GROUPS_PER_LEVEL = (4096, 64, 1)
_WRAPPER_SCHEMA = "host string, shape bigint, wrapper string"


def _infer_page_wrappers(pages: pa.RecordBatch) -> Iterator[Columns]:
    templates: dict[tuple[str, int], TemplateNode] = {}
    for host, html in zip(pages["host"].to_pylist(), pages["html"].to_pylist()):
        page = build_page_template(tokens(html))
        key = host, page.shape()
        templates[key] = generalise(templates[key], page) if key in templates else page
    hosts, shape_hashes = zip(*templates)
    yield {
        "host": hosts,
        "shape": shape_hashes,
        "wrapper": [wrapper.to_json() for wrapper in templates.values()],
    }


def _merge_wrapper_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge sorted rows into one wrapper per host and group, two wrappers at a time to bound memory use."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (host, group), group_rows in groupby(rows, itemgetter("host", "group")):
        wrapper = None
        for _, shape_rows in groupby(group_rows, itemgetter("shape")):
            shape_wrapper = reduce(
                generalise,
                (TemplateNode.from_json(row["wrapper"]) for row in shape_rows),
            )
            wrapper = generalise(wrapper, shape_wrapper) if wrapper else shape_wrapper
        yield {"host": [host], "shape": [group], "wrapper": [wrapper.to_json()]}


def _host_and_html() -> list[Column]:
    return [
        extract_host(F.make_valid_utf8("url")).alias("host"),
        F.make_valid_utf8("html").alias("html"),
    ]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one ``(host, wrapper)`` row per host, with the wrapper serialized for ``TemplateNode.from_json``."""
    wrappers = map_batches(
        pages.select(*_host_and_html()).dropna(), _infer_page_wrappers, _WRAPPER_SCHEMA
    )
    for num_groups in _GROUPS_PER_LEVEL:
        partitioned_df = wrappers.withColumn(
            "group", F.col("shape") % num_groups
        ).repartition("host", "group")
        sorted_df = partitioned_df.sortWithinPartitions("host", "group", "shape")
        wrappers = map_partitions(sorted_df, _merge_wrapper_groups, _WRAPPER_SCHEMA)
    return wrappers.select("host", "wrapper")


def _extract_texts(htmls: pa.Array, wrappers: pa.Array) -> pa.Array:
    encoded_wrappers = wrappers.dictionary_encode()
    profiles = [
        TermProfile(TemplateNode.from_json(wrapper))
        for wrapper in encoded_wrappers.dictionary.to_pylist()
    ]
    texts = []
    for html, wrapper_index in zip(
        htmls.to_pylist(), encoded_wrappers.indices.to_pylist()
    ):
        page = build_page_template(tokens(html or ""))
        texts.append(
            extract_article_text(
                page,
                TermProfile(page) if wrapper_index is None else profiles[wrapper_index],
            )
        )
    return pa.array(texts, pa.string())


def _extract_bucket_texts(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Extract each page's text using the most recent preceding wrapper row. Wrapper rows produce null."""
    profile = None
    for htmls, wrappers in batches:
        texts = []
        for html, wrapper in zip(htmls.to_pylist(), wrappers.to_pylist()):
            if wrapper:
                profile = TermProfile(TemplateNode.from_json(wrapper))
            texts.append(
                None
                if wrapper
                else extract_article_text(
                    build_page_template(tokens(html or "")), profile
                )
            )
        yield pa.array(texts, pa.string())


def _extract_via_join(df: DataFrame, wrappers: DataFrame) -> DataFrame:
    joined_df = df.join(
        broadcast_if_small(wrappers, F.octet_length("wrapper") + 128), "host", "left"
    )
    # Mark the UDF nondeterministic so that it is evaluated once, however often the column is referenced downstream.
    text = F.arrow_udf(_extract_texts, "string").asNondeterministic()("html", "wrapper")
    return joined_df.select("row", text.alias("text"))


def _extract_via_buckets(df: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text by hashing each host's pages into buckets, each preceded by a row holding the wrapper.

    The number of buckets per host is capped at the number of shuffle partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = F.least(
        F.ceil(F.count("*") / _PAGES_PER_BUCKET), F.lit(num_partitions)
    )
    bucket_counts = materialize(
        df.groupBy("host").agg(num_buckets.alias("shares")), "host-shares"
    )
    bucket_counts = broadcast_if_small(bucket_counts, F.octet_length("host") + 128)
    wrapper_rows = wrappers.join(bucket_counts, "host").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    page_rows = df.join(bucket_counts, "host").withColumn(
        "share", F.pmod(F.xxhash64("row.url", "html"), F.col("shares"))
    )
    partitioned_df = page_rows.unionByName(
        wrapper_rows, allowMissingColumns=True
    ).repartition("host", "share")
    sorted_df = partitioned_df.sortWithinPartitions(
        "host", "share", F.col("wrapper").isNull()
    )
    # Marking the UDF nondeterministic also stops the optimizer from filtering out wrapper rows before it reads them.
    text = F.arrow_udf(_extract_bucket_texts, "string").asNondeterministic()(
        "html", "wrapper"
    )
    return sorted_df.select("row", text.alias("text")).filter(F.col("text").isNotNull())


def with_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with each page's main text, using ``wrappers`` or inferring them from ``pages``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and the trimmed blocks are joined with
    newlines.

    Null or empty HTML produces an empty string, and long pages are not truncated. A page that has no host, or is its
    host's only page, is extracted using its own markup alone. Ids are ignored, and duplicate rows produce the same
    text. All input columns are preserved, except that an existing ``text`` column is replaced.
    """
    host_wrappers = materialize(
        infer_wrappers(pages) if wrappers is None else wrappers, "wrappers"
    )
    packed_df = pages.select(*_host_and_html(), F.struct("*").alias("row"))
    is_large = F.octet_length("wrapper") > _MAX_INLINE_WRAPPER_BYTES
    large_wrappers = host_wrappers.filter(is_large)
    if large_wrappers.isEmpty():
        texts = _extract_via_join(packed_df, host_wrappers)
    else:
        large_wrapper_hosts = broadcast_if_small(
            large_wrappers.select("host"), F.octet_length("host") + 128
        )
        texts = _extract_via_join(
            packed_df.join(large_wrapper_hosts, "host", "left_anti"),
            host_wrappers.filter(~is_large),
        )
        texts = texts.unionByName(
            _extract_via_buckets(
                packed_df.join(large_wrapper_hosts, "host", "left_semi"), large_wrappers
            )
        )
    return unpack_rows(texts, {"text": F.col("text")})
