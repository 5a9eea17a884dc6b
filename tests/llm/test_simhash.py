"""Tests for SimHash near-duplicate clustering, checked against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_folder, table
from tickerchorus.llm import frames, queries, simhash
from tickerchorus.llm.bit_slices import find_hamming_pairs
from tickerchorus.llm.components import find_connected_components


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, radius):
    clusters = []
    for fingerprint in set(fingerprints):
        neighbors = [
            cluster
            for cluster in clusters
            if any(
                ((fingerprint ^ other) % 2**64).bit_count() <= radius
                for other in cluster
            )
        ]
        clusters = [
            *(cluster for cluster in clusters if cluster not in neighbors),
            {fingerprint}.union(*neighbors),
        ]
    return {fingerprint: cluster for cluster in clusters for fingerprint in cluster}


def brute_force_near_duplicates(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = reference_clusters(
        [fingerprint for _, fingerprint in doc_fingerprints], 3
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in clusters[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def generate_clustered_fingerprints(count, max_bit_flips):
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips))
            )
        )
    return np.array(fingerprints, np.uint64)


def test_report_matches_brute_force(spark):
    rows = load_fixture_rows("documents", "doc_id", "text")
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in brute_force_near_duplicates(rows)
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, get_data_folder("sf0.001")), expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_hamming_distances_are_exact(radius):
    fingerprints = generate_clustered_fingerprints(400, 5)
    bucket_starts = np.repeat([0, 1, 64, 130], [1, 63, 66, 270])
    actual_pairs = [
        pair
        for left, right in find_hamming_pairs(fingerprints, bucket_starts, radius)
        for pair in zip(left, right)
    ]
    candidate_pairs = ((i, j) for i in range(400) for j in range(bucket_starts[i], i))
    assert sorted(actual_pairs) == [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = set(generate_clustered_fingerprints(600, 4).view(np.int64).tolist())
    edges_df = simhash.build_fingerprint_edges(
        table(
            spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
        ),
        max_bucket=30,
    )
    expected = [
        (fingerprint, min(cluster))
        for fingerprint, cluster in reference_clusters(fingerprints, 3).items()
        if fingerprint != min(cluster)
    ]
    assert_same_rows(find_connected_components(edges_df), expected)


def test_finds_components_of_path_and_star_graphs_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    path_nodes = random.Random(1).sample(range(200), 200)
    edges = [
        *((max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])),
        *((999, n) for n in range(500, 999)),
    ]
    expected = [*((n, 0) for n in range(1, 200)), *((n, 500) for n in range(501, 1000))]
    assert_same_rows(
        find_connected_components(table(spark, "a long, b long", edges)), expected
    )


def test_handles_edge_cases_and_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 3000)
    null_id_text = generate_text(2, 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (21, f"{long_text} more"),
        (None, long_text),
        (20, "other words"),
    ]
    rows += [(None, null_id_text), (None, null_id_text.upper())]
    input_df = with_conflicting_columns(
        create_documents_df(spark, rows), "fingerprint", "row", "leader", "component"
    )
    expected = [
        (doc_id, cluster_id)
        for doc_id, _, cluster_id in brute_force_near_duplicates(rows)
    ]
    assert_same_rows(
        simhash.find_near_duplicates(input_df).drop("fingerprint"), expected
    )
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(0,), (4,), (5,), (6,), (7,), (20,), (20,), (None,)],
    )


def test_empty_input(spark):
    assert simhash.find_near_duplicates(create_documents_df(spark, [])).collect() == []
