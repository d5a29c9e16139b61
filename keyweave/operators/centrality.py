"""PageRank: the stationary distribution of a random walk over the nodes of a graph.

The expected visits x of walks started once at every node satisfy x = 1 + M x, where M holds the
damped transition probabilities, and the scores are x normalized to sum to 1. Iterating x <- 1 + M x
converges, but the error within closed groups of nodes decays only by the damping factor per step.
The extrapolation step x <- (1 + M x - r x) / (1 - r) has the same fixed point and cost, and cancels the
error mode that decays at rate r. A few such steps per pass halve the work (based on Kamvar et al., 2003).

Nodes are indexed once within each block. In each superstep, a block sends every other block one array
of partial sums in a precomputed order, so neither node ids nor links need to be shuffled.
"""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyweave.plans.blocks import block_count, block_of, both_by_block
from keyweave.plans.scratch import LoopState, materialize
from keyweave.plans.skew import lookup

# Pickle this module's helpers by value, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS_PER_PASS = 12
# Decay rates of the slowest error modes, as multiples of the damping factor. Negative rates are oscillating modes.
SLOW_MODE_RATES = (1.0, -1.0, 0.85, -0.85)

# The links from a block to a peer block. Each has a source slot and an index into the peer's distinct targets.
ROUTE_SCHEMA = "block int, peer int, sources array<int>, places array<int>, chances array<double>, targets array<int>"
# A message to a block from a peer. A row with a null peer holds the block's own visits and latest convergence metrics.
MESSAGE_SCHEMA = (
    "block int, peer int, amounts array<double>, change double, largest double"
)


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``(id, score)`` for every node of the ``links`` ``(id, target, n)`` with ``n > 0``. Scores sum to 1.

    With probability ``damping`` the walk follows a link, weighted by ``n``; otherwise, and always
    from a dangling node, it teleports to a random node. Iteration stops once a non-extrapolated step
    changes every score by a relative amount of at most ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            f"need 0 <= damping < 1 and tolerance > 0, not {damping} and {tolerance}"
        )
    links = materialize(links.where("n > 0").select("id", "target", "n"), "links")
    num_blocks = block_count(links.sparkSession, links.count())
    nodes = (
        links.selectExpr("explode(array(id, target)) AS id")
        .distinct()
        .withColumn("block", block_of("id", num_blocks))
    )
    slot = F.row_number().over(Window.partitionBy("block").orderBy("id")) - 1
    nodes = materialize(nodes.withColumn("slot", slot), "nodes")
    routes = _build_routes(links, nodes, num_blocks, damping)

    state = LoopState("visits")
    messages = nodes.groupBy("block").agg(
        F.expr("int(NULL) AS peer"),
        F.expr("array_repeat(1D, int(count(*))) AS amounts"),
    )
    messages = _run_superstep(routes, messages, num_blocks, rate=None)
    rates = [damping * rate for rate in SLOW_MODE_RATES]
    prev_residual = math.inf
    while True:
        for rate in rates + [0.0] * (STEPS_PER_PASS - len(rates)):
            messages = _run_superstep(routes, messages, num_blocks, rate)
        messages = state.save(messages)
        residual, max_relative_change = messages.selectExpr(
            "sum(change)", "max(largest)"
        ).first()
        if (max_relative_change or 0) <= tolerance:
            visits = messages.where("peer IS NULL").selectExpr(
                "block", "posexplode(amounts) AS (slot, visits)"
            )
            score = F.col("visits") / visits.agg(F.sum("visits")).scalar()
            return nodes.join(visits, ["block", "slot"]).select(
                "id", score.alias("score")
            )
        # Extrapolation hurts convergence on directed cycles. Disable it once it is slower than plain iteration's worst case.
        if residual > prev_residual * damping**STEPS_PER_PASS:
            rates = []
        prev_residual = residual


def _build_routes(
    links: DataFrame, nodes: DataFrame, num_blocks: int, damping: float
) -> DataFrame:
    """Build each block's outgoing routes (``ROUTE_SCHEMA``), plus separate rows with its incoming routes' ``targets``."""

    def build_block_routes(links, nodes):
        sources = nodes["slot"].take(pc.index_in(links["id"], nodes["id"])).to_numpy()
        peers, slots, counts = (
            links[name].to_numpy() for name in ("peer", "slot", "n")
        )
        probabilities = counts / np.bincount(sources, counts)[sources] * damping
        order = np.lexsort((sources, peers))
        unique_peers, starts = np.unique(peers[order], return_index=True)
        rows = []
        for peer, link_indices in zip(unique_peers, np.split(order, starts[1:])):
            targets, target_indices = np.unique(
                slots[link_indices], return_inverse=True
            )
            rows.append(
                (
                    nodes["block"][0].as_py(),
                    peer,
                    sources[link_indices],
                    np.int32(target_indices),
                    probabilities[link_indices],
                    targets,
                )
            )
        return _table(rows, schema)

    schema = _ddl_to_arrow_schema(ROUTE_SCHEMA)
    indexed_links = lookup(links, nodes.toDF("target", "peer", "slot"), "target")
    indexed_links = indexed_links.withColumn(
        "id", F.col("id").cast(nodes.schema["id"].dataType)
    )
    indexed_links = indexed_links.select(
        block_of("id", num_blocks).alias("block"),
        "id",
        "peer",
        "slot",
        F.col("n").cast("double"),
    )
    routes = materialize(
        both_by_block(indexed_links, nodes, num_blocks).applyInArrow(
            build_block_routes, ROUTE_SCHEMA
        ),
        "routes",
    )
    incoming_routes = routes.selectExpr("peer AS block", "block AS peer", "targets")
    return routes.drop("targets").unionByName(incoming_routes, allowMissingColumns=True)


def _run_superstep(
    routes: DataFrame, messages: DataFrame, num_blocks: int, rate: float | None
) -> DataFrame:
    """Update each block's visits from its messages and emit new messages. If ``rate`` is None, skip the update."""

    def update_block(routes, messages):
        block = messages["block"][0].as_py()
        residual = None
        max_relative_change = None
        amounts_by_peer = dict(_extract_peer_arrays(messages, "amounts"))
        visits = amounts_by_peer[None]
        if rate is not None:
            new_visits = np.ones(len(visits))
            for peer, targets in _extract_peer_arrays(routes, "targets"):
                new_visits[targets] += amounts_by_peer[peer]
            deltas, visits = np.abs(new_visits - visits), (
                new_visits - rate * visits
            ) / (1 - rate)
            residual = deltas.sum()
            max_relative_change = (deltas / visits.clip(1)).max()
        outgoing_messages = [
            (
                peer,
                block,
                np.bincount(target_indices, probabilities * visits[sources]),
                None,
                None,
            )
            for peer, sources, target_indices, probabilities in _extract_peer_arrays(
                routes, "sources", "places", "chances"
            )
        ]
        return _table(
            [(block, None, visits, residual, max_relative_change), *outgoing_messages],
            schema,
        )

    schema = _ddl_to_arrow_schema(MESSAGE_SCHEMA)
    return both_by_block(routes, messages, num_blocks).applyInArrow(
        update_block, MESSAGE_SCHEMA
    )


def _extract_peer_arrays(table: pa.Table, *columns: str) -> list[tuple]:
    """Return ``(peer, *arrays)`` for the given array ``columns``, skipping rows where the first array is null."""
    rows = zip(table["peer"].to_pylist(), *[table[name] for name in columns])
    return [
        (peer, *[array.values.to_numpy() for array in arrays])
        for peer, *arrays in rows
        if arrays[0].is_valid
    ]


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
