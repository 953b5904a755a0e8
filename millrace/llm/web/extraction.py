"""Extract the main text of web pages using a wrapper inferred from all pages of the same host."""

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import limit_arrow_batch_size, sanitize_text
from millrace.llm.web.main_text import Extractor
from millrace.llm.web.markup import parse
from millrace.llm.web.wrappers import Term, build_page_expression, merge, trim_wrapper
from millrace.operators.joins import broadcast_if_small
from millrace.session import materialize

# Above this limit a wrapper's rarest terms are pruned; those regions fall back to per-page stats.
MAX_TERMS = 2000
MERGES_BETWEEN_TRIMS = 16
# Number of salt buckets per host in the first stage of merging partial wrappers.
MERGE_GROUPS = 256
WRAPPER_BATCH_SIZE = 128


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer and materialize a JSON ``wrapper`` per ``host`` from each page's ``url`` and ``html``.

    Pages are aggregated map-side and only partial wrappers are shuffled, so this scales to hosts of
    any size. Pages whose URL has no host are skipped.
    """

    def build_partial_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = _rows(batch.sort_by("host") for batch in batches)
        return _merge_by_host(
            (host, build_page_expression(parse(html))) for host, html in rows
        )

    def merge_partial_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_by_host(
            (host, Term.from_json(wrapper_json))
            for host, wrapper_json in _rows(batches)
        )

    schema = "host string, wrapper string"
    host_pages = pages.select(
        _extract_host().alias("host"), sanitize_text("html").alias("html")
    ).filter("host != ''")
    wrappers = limit_arrow_batch_size(host_pages).mapInArrow(
        build_partial_wrappers, schema
    )
    for partition_keys in (
        ["host", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_GROUPS))],
        ["host"],
    ):
        sorted_wrappers = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = sorted_wrappers.mapInArrow(merge_partial_wrappers, schema)
    return materialize(wrappers)


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``n_chars`` (code points) for each row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty HTML yields an empty string, and pages without a wrapper fall back
    to single-page extraction. Ties between article candidates go to the first one. Pages are
    neither truncated nor deduplicated, and other columns are ignored.
    """

    @F.arrow_udf("string")
    def main_text(wrapper_jsons: pa.Array, html_docs: pa.Array) -> pa.Array:
        @lru_cache(WRAPPER_BATCH_SIZE)
        def get_extractor(wrapper_json: str | None) -> Extractor:
            return Extractor(wrapper_json and Term.from_json(wrapper_json))

        texts = (
            get_extractor(wrapper.as_py()).main_text(html.as_py())
            for wrapper, html in zip(wrapper_jsons, html_docs)
        )
        return pa.array(texts, pa.string())

    host_pages = pages.select(
        "page_id",
        "url",
        sanitize_text("html").alias("html"),
        _extract_host().alias("host"),
    )
    wrapper_lookup = broadcast_if_small(
        wrappers, F.octet_length("host") + F.octet_length("wrapper")
    )
    text_col = main_text.asNondeterministic()("wrapper", "html")
    joined = limit_arrow_batch_size(host_pages).join(wrapper_lookup, "host", "left")
    extracted = joined.select("page_id", "url", text_col.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _extract_host() -> Column:
    return F.lower(
        F.regexp_extract(
            sanitize_text("url"), r"^\s*(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    return (
        (host.as_py(), value.as_py())
        for batch in batches
        for host, value in zip(*batch.columns)
    )


def _merge_by_host(expressions: Iterator[tuple[str, Term]]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive expressions with the same host into a single wrapper."""

    def merge_group(host: str, group: Iterator[tuple[str, Term]]) -> dict:
        wrapper = next(group)[1]
        for merge_count, (_, expression) in enumerate(group, start=1):
            merge(wrapper, expression)
            if merge_count % MERGES_BETWEEN_TRIMS == 0:
                trim_wrapper(wrapper, MAX_TERMS)
        return {"host": host, "wrapper": trim_wrapper(wrapper, MAX_TERMS).to_json()}

    wrappers = (
        merge_group(*host_group) for host_group in groupby(expressions, itemgetter(0))
    )
    return (
        pa.RecordBatch.from_pylist(batch)
        for batch in batched(wrappers, WRAPPER_BATCH_SIZE)
    )
