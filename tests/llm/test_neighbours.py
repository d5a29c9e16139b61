"""Tests for the posting list index, checked against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from keyweave.llm import neighbours
from keyweave.llm.centroids import CentroidGraph, squared_distances
from keyweave.llm.neighbours import PostingIndex
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.measure import shuffled_rows, written_frames

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def exact_neighbours(vectors: dict, query_ids, k=10) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[ids == query_id], axis=1)
        order = [
            index
            for index in np.lexsort((ids, distances))[: k + 1]
            if ids[index] != query_id
        ]
        rows += [
            (query_id, rank, int(ids[index]), float(distances[index]))
            for rank, index in enumerate(order[:k], 1)
        ]
    return rows


def recall(results, ground_truth) -> float:
    return len(
        {row[0:3:2] for row in results} & {row[0:3:2] for row in ground_truth}
    ) / len(ground_truth)


def make_clustered_vectors(count: int, dim: int = 12) -> np.ndarray:
    rng = np.random.default_rng(count)
    return rng.normal(size=(20, dim))[rng.zipf(1.6, count) % 20] + 0.3 * rng.normal(
        size=(count, dim)
    )


@pytest.mark.parametrize(
    "points",
    [
        make_clustered_vectors(600),
        make_clustered_vectors(6000),
        np.random.default_rng(0).normal(size=(3000, 48)),
    ],
)
def test_recall_generalizes_beyond_trial_queries(spark, monkeypatch, points):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 150)
    vectors = dict(enumerate(points.tolist()))
    df = create_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    index = PostingIndex.build(df)
    results = collect_rows(index.search(df.filter("vec_id < 500"), trial_queries=60))
    assert len(results) == 5000
    assert recall(results, exact_neighbours(vectors, range(500))) >= 0.93

    assignments = dict(collect_rows(index.members.select("vec_id", "lists")))
    assert assignments.keys() == vectors.keys()
    assert (
        1 <= min(map(len, assignments.values()))
        and max(map(len, assignments.values())) == 4
    )


def test_posting_lists_are_balanced_and_graph_prunes_most_lists():
    points = make_clustered_vectors(8000)
    graph = CentroidGraph.fit(points, 400)
    list_sizes = np.bincount(
        [lists[0] for lists in graph.assign(points, 1, 1.0)], minlength=400
    )
    assert list_sizes.max() < 4 * list_sizes.mean()

    selected = graph.select(points[:300], 1.2, list_sizes, needed=1)
    nearest = squared_distances(points[:300], graph.centroids).argmin(axis=1)
    assert np.mean([lists[0] == best for lists, best in zip(selected, nearest)]) > 0.9
    assert np.median([len(lists) for lists in selected]) < 20
    assert len(graph.select(points[:1], math.inf, list_sizes, needed=1)[0]) == 400


@pytest.mark.parametrize("listed_keys", [0, neighbours.MAX_HOT_KEYS])
def test_handles_invalid_rows_duplicates_and_ties(spark, monkeypatch, listed_keys):
    monkeypatch.setattr(neighbours, "MAX_HOT_KEYS", listed_keys)
    vectors = {vec_id: [1.0, 1.0] for vec_id in range(30)}
    vectors |= {
        -5: [2.0, 1.0],
        40: [0.0, 1.0],
        41: [1.0, 1.0000001],
        2**63 - 1: [3e38, -3e38],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 1.0]),
        (40, [0.0, 1.0]),
        (40, [5.0, 5.0]),
    ]
    df = with_conflicting_columns(
        create_df(spark, [*vectors.items(), *edge_case_rows], EMBEDDINGS_SCHEMA)
    )
    results = PostingIndex.build(df).search(df, recall=1.0).drop("trial_recall")
    assert_rows_equal(results, exact_neighbours(vectors, vectors), rel=1e-14)


def test_build_shuffles_only_vectors_with_duplicate_ids(spark):
    vectors = list(enumerate(make_clustered_vectors(600).tolist()))
    with written_frames() as written_dfs:
        index = PostingIndex.build(
            create_df(spark, [*vectors, *vectors[:3]], EMBEDDINGS_SCHEMA)
        )
    assert sum(map(shuffled_rows, written_dfs)) <= 6
    assert index.members.count() == 600


@pytest.mark.parametrize("count", [0, 1, 9])
def test_returns_all_other_vectors_when_fewer_than_k(spark, count):
    vectors = {vec_id: [10.0**vec_id] for vec_id in range(count)}
    df = create_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    results = PostingIndex.build(df).search(df, recall=0).drop("trial_recall")
    assert_rows_equal(results, exact_neighbours(vectors, vectors))


def test_saved_index_is_searchable_from_new_session_and_not_overwritten(
    spark, tmp_path
):
    vectors = dict(enumerate(make_clustered_vectors(200).tolist()))
    path = str(tmp_path / "index")
    df = create_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    PostingIndex.build(df, path)
    with pytest.raises(FileExistsError):
        PostingIndex.build(df, path)

    new_session = spark.newSession()
    results = PostingIndex(new_session, path).search(
        create_df(new_session, [(3, vectors[3])], EMBEDDINGS_SCHEMA), recall=1.0
    )
    assert_rows_equal(results.drop("trial_recall"), exact_neighbours(vectors, [3]))
