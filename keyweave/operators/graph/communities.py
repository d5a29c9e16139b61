"""Community detection by label propagation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.operators.graph.components import connected_components
from keyweave.operators.graph.edges import (
    PAIR_COLUMNS,
    symmetrize_pairs,
    compute_degrees,
    join_endpoint_attributes,
    with_self_loops,
)
from keyweave.plans.scratch import LoopState, materialize
from keyweave.plans.skew import lookup

STEPS_PER_PASS = 5
# Uniform and inverse-degree vote weights. Weights are integers, so their sums do not depend on summation order.
VOTE_WEIGHT_EXPRESSIONS = ["1L", f"1 + {2**30} div degree"]


def detect_communities(pairs: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return ``(id, community)``, where each community is connected and identified by its smallest id.

    Each user starts with a unique label and, for ``num_iterations`` iterations, adopts the label with the most
    votes among themselves and their friends; ties go to the smallest label. A hub's label can dominate
    the graph, so propagation runs twice, with uniform and with inverse-degree vote weights,
    and the result with the higher modularity is kept. The algorithm is deterministic.
    """
    arcs = materialize(with_self_loops(symmetrize_pairs(pairs)), "links")
    pairs = arcs.filter("id < friend").toDF(*PAIR_COLUMNS)
    best_labels = max(
        (
            _propagate_labels(arcs, weight_expr, num_iterations)
            for weight_expr in VOTE_WEIGHT_EXPRESSIONS
        ),
        key=partial(modularity, pairs),
    )
    # A label can span disconnected components. Splitting them never lowers the modularity.
    components = connected_components(
        join_endpoint_attributes(pairs, best_labels)
        .filter("label_a = label_b")
        .select(*PAIR_COLUMNS)
    )
    return best_labels.join(components, "id", "left").selectExpr(
        "id", "nvl(component, id) AS community"
    )


def modularity(pairs: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of edges within communities minus the fraction expected by chance."""
    community_stats = (
        join_endpoint_attributes(pairs, labels)
        .withColumn("label", F.expr("explode(array(label_a, label_b))"))
        .groupBy("label")
        .agg(
            F.expr("double(count(*)) AS ends"),
            F.expr("count_if(label_a = label_b) AS inside"),
        )
    )
    return community_stats.selectExpr(
        "nvl(sum(inside) / sum(ends) - sum(ends * ends) / pow(sum(ends), 2), 0)"
    ).first()[0]


def _propagate_labels(
    arcs: DataFrame, weight_expr: str, num_iterations: int
) -> DataFrame:
    state = LoopState("labels")
    labels = compute_degrees(arcs).selectExpr(
        "id", "id AS label", f"{weight_expr} AS vote"
    )
    for iteration in range(1, num_iterations + 1):
        vote_totals = (
            lookup(arcs, labels, "id")
            .groupBy("friend", "label")
            .agg(
                F.expr("sum(vote) AS votes"),
                F.expr("max(if(id = friend, vote, NULL)) AS own_vote"),
            )
        )
        top_label = F.expr("min((-votes AS shortfall, label)).label AS label")
        labels = vote_totals.groupBy(F.expr("friend AS id")).agg(
            top_label, F.expr("max(own_vote) AS vote")
        )
        if iteration % STEPS_PER_PASS == 0 or iteration == num_iterations:
            labels = state.save(labels)
    return labels.select("id", "label")
