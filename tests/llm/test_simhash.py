"""Tests for SimHash fingerprints and near-duplicate clusters, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from keyweave.llm import simhash
from keyweave.llm.simhash import (
    build_bucket_masks,
    find_near_duplicate_links,
    find_near_duplicates,
)
from keyweave.llm.text import iter_text_segments
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    reference_simhash,
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


def component_labels(nodes, pairs) -> dict:
    labels = {
        node: min_node
        for node, min_node, _ in brute_force.components(
            brute_force.build_adjacency(pairs)
        )
    }
    return {node: labels.get(node, node) for node in nodes}


def pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_edge_case_documents_match_brute_force(spark, every_key_hot):
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    clusters = component_labels(fingerprints, pairs_within_distance(fingerprints, 4))
    expected = []
    assert len(set(clusters.values())) < len(fingerprints)
    for doc_id, fingerprint in rows:
        members = [
            other_id
            for other_id, other_fingerprint in rows
            if clusters[other_fingerprint] == clusters[fingerprint]
        ]
        min_doc_id = min(set(members) - {None}, default=None)
        expected.append(
            (
                doc_id,
                f"{fingerprint:016x}",
                min_doc_id,
                len(members),
                doc_id == min_doc_id,
            )
        )
    assert_rows_equal(
        find_near_duplicates(
            with_conflicting_columns(create_df(spark, make_edge_case_documents()))
        ).drop("doc_key"),
        expected,
    )


@pytest.mark.parametrize("size", [1, 2, 5])
def test_custom_shingle_sizes_match_reference(spark, size):
    rows = [row for row in make_edge_case_documents() if (row[4] or 0) < 10_000]
    result = collect_rows(create_df(spark, rows).select(simhash.simhash("text", size)))
    assert sorted(value % 2**64 for [value] in result) == sorted(
        reference_simhash(row[1], size) for row in rows
    )


@pytest.mark.parametrize(
    ("distance", "bucket_rows", "tile_rows"),
    [(4, 64, 2000), (4, 1e-4, 40), (7, 64, 90)],
)
def test_links_preserve_connectivity_of_chains_and_dense_clusters(
    spark, configure, monkeypatch, distance, bucket_rows, tile_rows
):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    chain = [rng.getrandbits(64)]
    for _ in range(400):
        chain.append(
            flip_random_bits(chain[-1], rng.choice([distance] * 3 + [distance + 1]))
        )
    dense_cluster = [flip_random_bits(2**63, rng.randint(1, 5)) for _ in range(300)]
    fingerprints = {(value + 2**63) % 2**64 - 2**63 for value in chain + dense_cluster}

    links = collect_rows(
        find_near_duplicate_links(
            create_df(spark, zip(fingerprints), "id bigint"), distance, tile_rows
        )
    )
    assert component_labels(fingerprints, links) == component_labels(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_dense_cluster_produces_few_links(spark):
    fingerprints = [1 << a | 1 << b for a, b in combinations(range(60), 2)]
    links = collect_rows(
        find_near_duplicate_links(create_df(spark, zip(fingerprints), "id bigint"), 4)
    )
    assert len(set(component_labels(fingerprints, links).values())) == 1
    assert len(links) < 5 * len(fingerprints)


def test_bucket_granularity_increases_with_corpus_size():
    mask_sets = [
        build_bucket_masks(num_fingerprints, 4)
        for num_fingerprints in (10**5, 10**8, 10**10, 10**11)
    ]
    assert [len(masks) for masks in mask_sets] == [5, 15, 35, 70]
    assert [
        min((mask % 2**64).bit_count() for mask in masks) for masks in mask_sets
    ] == [12, 20, 27, 32]


def test_text_segments_never_split_words():
    text = b" one\ttwo  three\n" + b"x" * 30 + b" end"
    assert all(
        sum(map(bytes.split, iter_text_segments(text, size)), []) == text.split()
        for size in range(1, 20)
    )


def test_empty_input(spark):
    assert_rows_equal(find_near_duplicates(create_df(spark, [])), [])
