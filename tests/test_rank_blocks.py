"""Test that each PageRank iteration shuffles one array per pair of blocks."""

import random

from keyweave.operators.centrality import page_rank
from keyweave.plans.settings import BLOCK_ROWS
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.measure import shuffles_of_writes


def test_iterations_do_not_shuffle_per_node_or_per_edge_rows(spark, configure):
    configure({BLOCK_ROWS.key: 30_000})
    rng = random.Random(0)
    edges = [
        (rng.randrange(900), rng.randrange(1000), rng.randint(1, 3))
        for _ in range(2000)
    ]
    with shuffles_of_writes() as shuffle_counts:
        result = page_rank(
            spark.createDataFrame(edges, "id int, target bigint, n int"), damping=0.2
        )
    assert_rows_equal(result, brute_force.page_rank(edges, damping=0.2), rel=1e-8)
    assert sum(shuffle_counts) < 6 * len(edges)
