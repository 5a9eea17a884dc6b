"""Two-pass Spark job: build the style tree of each host, then use it to prune boilerplate from every page."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickerchorus.llm.frames import iter_small_batches, text_or_empty
from tickerchorus.llm.html.pruning import main_text
from tickerchorus.llm.html.style_tree import compute_node_importance, parse_pages
from tickerchorus.runtime import materialize

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?(?:www\.)?([^/?#:]*+)"


def extract_main_text(
    pages: DataFrame, max_broadcast_nodes: int = 200_000
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, without boilerplate such as menus, ads and comments.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and blocks
    are joined by newlines in document order. A style tree of up to ``max_broadcast_nodes`` nodes is broadcast to
    avoid shuffling the pages; a larger one is joined to the pages, with the same result.

    Null HTML yields an empty string, and malformed or truncated HTML yields whatever text it contains. Pages without
    a host are treated as one site. Duplicate rows count as separate pages and get identical results. Other columns
    are ignored, and empty input gives an empty result.
    """
    host = F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1).cast(
        "binary"
    )
    pages = pages.select(
        "page_id",
        "url",
        host.alias("host"),
        text_or_empty("html").cast("binary").alias("html"),
    )
    tree = materialize(compute_node_importance(pages.select("host", "html")))
    output_schema = StructType([*pages.schema[:2], StructField("text", StringType())])
    if tree.count() <= max_broadcast_nodes:
        return pages.mapInArrow(
            partial(_prune_pages, tree=tree.toArrow()), output_schema
        )
    return _join_page_nodes(pages, tree).mapInArrow(
        partial(_prune_pages, tree=None), output_schema
    )


def _join_page_nodes(pages: DataFrame, tree: DataFrame) -> DataFrame:
    """Join each page to its style tree nodes. A large host's nodes are skewed join keys, which Spark splits."""
    pages = pages.withColumn(
        "key", F.unhex(F.md5(F.concat_ws("/", "page_id", "host", F.xxhash64("html"))))
    )
    page_nodes = (
        pages.select("key", "host", "html")
        .mapInArrow(_extract_nodes, "key binary, node long")
        .join(tree, "node")
    )
    nodes_by_page = page_nodes.groupBy("key").agg(
        F.collect_set(F.struct(*tree.columns)).alias("nodes")
    )
    return pages.join(materialize(nodes_by_page), "key", "left")


def _extract_nodes(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_small_batches(rows, "html"):
        nodes = [
            np.fromiter({element.node for element in page.elements}, np.uint64)
            for page in parse_pages(batch)
        ]
        keys = batch["key"].take(
            np.repeat(np.arange(len(batch)), list(map(len, nodes)))
        )
        yield pa.record_batch(
            {"key": keys, "node": np.concatenate(nodes).view(np.int64)}
        )


def _prune_pages(
    rows: Iterable[pa.RecordBatch], tree: pa.Table | None
) -> Iterator[pa.RecordBatch]:
    shared_lookup = None if tree is None else _build_importance_lookup(*tree.columns)
    for batch in iter_small_batches(rows, "html"):
        lookups = (
            repeat(shared_lookup)
            if shared_lookup is not None
            else map(_build_page_lookup, batch["nodes"])
        )
        texts = pa.array(list(map(main_text, parse_pages(batch), lookups)), pa.string())
        yield batch.select(["page_id", "url"]).append_column("text", texts)


def _build_importance_lookup(
    nodes: pa.Array, presentation: pa.Array, content: pa.Array
) -> dict[int, tuple[float, float]]:
    return dict(
        zip(
            nodes.to_numpy().view(np.uint64).tolist(),
            zip(presentation.to_pylist(), content.to_pylist()),
        )
    )


def _build_page_lookup(nodes: pa.ListScalar) -> dict[int, tuple[float, float]]:
    return _build_importance_lookup(*nodes.values.flatten()) if nodes.is_valid else {}
