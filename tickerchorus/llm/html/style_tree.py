"""The site style tree (Yi, Liu and Li, KDD 2003): the pages of each host, merged node by node.

The tree is a table with one row per node. It is built by partial aggregation on node and feature, so even a very
large host's pages never have to be collected in a single task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.llm.html.dom import Page

# Pseudocount of pages with unique features added to every node, so that small samples count as weak evidence.
SMOOTHING_PAGES = 1
FEATURES_PER_BATCH = 100_000


def compute_node_importance(pages: DataFrame) -> DataFrame:
    """Compute ``presentation`` and ``content`` importance for each ``node`` with features repeated across pages.

    ``pages`` has binary ``host`` and ``html`` columns. Both scores are entropies, normalized so that 1 means
    different on every page. Presentation is the entropy of the node's style (the layout of its children), and
    content is the length-weighted entropy of its text blocks. Omitted nodes have importance 1.
    """
    features = pages.mapInArrow(
        _count_features,
        "node long, is_style boolean, feature long, pages long, weight long",
    )
    totals = features.groupBy("node", "is_style", "feature").agg(
        *(F.sum(c).alias(c) for c in ("pages", "weight"))
    )

    def mean_log_frequency(is_style: bool) -> Column:
        weight = F.when(F.col("is_style") == is_style, F.col("weight"))
        return F.coalesce(F.sum(weight * F.ln("pages")) / F.sum(weight), F.lit(0.0))

    max_entropy = F.ln(
        F.sum(F.when(F.col("is_style"), F.col("pages"))) + SMOOTHING_PAGES
    )
    nodes = totals.groupBy("node").agg(
        (1 - mean_log_frequency(True) / max_entropy)
        .cast("float")
        .alias("presentation"),
        (1 - mean_log_frequency(False) / max_entropy).cast("float").alias("content"),
    )
    return nodes.filter("presentation < 1 or content < 1")


def parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    """Lazily parse each row of a batch into a ``Page``."""
    for host, markup in zip(batch["host"], batch["html"]):
        yield Page(host.as_py(), markup.as_py().decode(errors="replace"))


def _count_features(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial page counts for each style and text feature at each node."""
    counts = Counter()
    for page in (page for batch in rows for page in parse_pages(batch)):
        styles = {element.node: element.children for element in page.elements}
        counts.update(
            (node, True, xxhash.xxh3_64_intdigest(repr(style).encode()), 1)
            for node, style in styles.items()
        )
        texts = {
            (page.elements[block.element].node, _normalize_text(block.text))
            for block in page.blocks
        }
        counts.update(
            (node, False, xxhash.xxh3_64_intdigest(text), len(text))
            for node, text in texts
        )
        if len(counts) >= FEATURES_PER_BATCH:
            yield _counts_to_record_batch(counts)
            counts.clear()
    yield _counts_to_record_batch(counts)


def _normalize_text(text: str) -> bytes:
    """Strip digits so that dates and counters do not make texts distinct, unless the text is mostly digits."""
    encoded = text.encode()
    without_digits = encoded.translate(None, b"0123456789")
    return without_digits if 2 * len(without_digits) > len(encoded) else encoded


def _counts_to_record_batch(counts: Counter) -> pa.RecordBatch:
    node, is_style, feature, length = (
        np.array(list(counts), np.uint64).view(np.int64).reshape(-1, 4).T
    )
    page_counts = np.fromiter(counts.values(), np.int64)
    return pa.record_batch(
        {
            "node": node,
            "is_style": is_style > 0,
            "feature": feature,
            "pages": page_counts,
            "weight": page_counts * length,
        }
    )
