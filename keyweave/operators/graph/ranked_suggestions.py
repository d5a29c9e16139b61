"""Exact top-n friend suggestions per user, without enumerating the paths through hubs.

Candidates who share a non-hub friend with a user are found by path enumeration, and those who share
only hubs by the search in ``hubs``. Candidates from both sources then receive their full score.
Each path is shuffled once to each endpoint, where one task aggregates and ranks that user's candidates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyweave.functions.ordering import descending
from keyweave.functions.sets import collect_sorted
from keyweave.operators.graph.edges import (
    PAIR_COLUMNS,
    symmetrize_pairs,
    compute_degrees,
    join_endpoint_attributes,
)
from keyweave.operators.graph.hubs import (
    SCORE_DECIMALS,
    find_hub_candidates,
    build_hub_lists,
    shared_hub_weight,
)
from keyweave.operators.graph.suggestions import (
    SUGGESTION_KEYS,
    exclude_existing_friends,
    paths,
)
from keyweave.operators.ranking import first_n
from keyweave.plans.blocks import block_count, block_of, spread
from keyweave.plans.scratch import materialize
from keyweave.plans.settings import HUB_DEGREE
from keyweave.plans.skew import MAX_HOT_KEYS, lookup

_RANKING_ORDER = [descending("level"), "candidate"]


def top_suggestions(pairs: DataFrame, n: int = 5) -> DataFrame:
    """Return ``(id, pos, candidate, n, mutual)``: each user's top ``n`` non-friends by mutual friend count."""
    ranked = _rank_by_shared_friends(
        pairs, lambda degree: F.lit(1).cast("bigint"), n, names_mutual=True
    )
    return ranked.selectExpr("id", "pos", "candidate", "bigint(score) AS n", "mutual")


def weighted_suggestions(pairs: DataFrame, n: int = 5) -> DataFrame:
    """Return ``(id, pos, candidate, score)`` ranked by Adamic-Adar: a mutual friend of degree d adds 1 / ln(d)."""
    ranked = _rank_by_shared_friends(
        pairs,
        lambda degree: F.try_divide(F.lit(1.0), F.ln(degree)),
        n,
        names_mutual=False,
    )
    return ranked.select("id", "pos", "candidate", "score")


def compute_hit_rates(ranked: DataFrame, future_pairs: DataFrame) -> DataFrame:
    """Return ``(pos, suggested, accepted, hit_rate)``: how many suggestions per rank appear in ``future_pairs``."""
    ground_truth = symmetrize_pairs(future_pairs, *SUGGESTION_KEYS).withColumn(
        "is_hit", F.lit(True)
    )
    by_position = ranked.join(ground_truth, SUGGESTION_KEYS, "left").groupBy("pos")
    counts = by_position.agg(
        F.count("*").alias("suggested"), F.count("is_hit").alias("accepted")
    )
    return counts.withColumn("hit_rate", F.expr("accepted / suggested"))


def _rank_by_shared_friends(
    pairs: DataFrame, weight_fn: Callable[[Column], Column], n: int, names_mutual: bool
) -> DataFrame:
    """Rank candidates by the total weight of their mutual friends. ``weight_fn`` maps a degree to a positive weight."""
    pairs = materialize(pairs, "pairs")
    arcs = symmetrize_pairs(pairs)
    degrees = materialize(compute_degrees(arcs), "degrees")
    is_hub = F.col("degree") > HUB_DEGREE.get(pairs.sparkSession)
    hubs = materialize(degrees.filter(is_hub), "hubs")
    hub_lists = (
        None
        if hubs.isEmpty()
        else materialize(build_hub_lists(arcs, hubs, weight_fn), "hub-lists")
    )
    # Paths far outnumber the input edges, so derive the partition count from the estimated number of paths.
    [estimated_paths] = degrees.agg(
        F.sum(F.col("degree") * F.when(is_hub, 2 * n).otherwise(F.col("degree")))
    ).first()
    # Double the estimate because a task holds both its paths and their aggregates at once.
    num_blocks = block_count(pairs.sparkSession, 2 * (estimated_paths or 0))

    non_hub_arcs = lookup(arcs, hubs, "id", "left_anti")
    candidates = (
        paths(non_hub_arcs, num_blocks)
        if hub_lists is None
        else _find_candidates_with_shared_hubs(non_hub_arcs, hub_lists, n, num_blocks)
    )
    weighted = candidates.withColumn(
        "weight", F.when(F.isnotnull("via"), weight_fn(F.col("degree")))
    ).drop("degree")
    # Union in existing friendships to exclude them when aggregating. From here on, ``a`` is the user and ``b`` the candidate.
    friends = pairs.select(*PAIR_COLUMNS, F.lit(True).alias("is_friend"))
    links = symmetrize_pairs(
        weighted.unionByName(friends, allowMissingColumns=True), *PAIR_COLUMNS
    )
    if hub_lists is None:
        return _top_n_candidates(
            _aggregate_path_scores(spread(links, num_blocks, "a"), ["a"]), ["id"], n
        )

    # Salt each hub's candidates to avoid skew. Each bucket emits only its local top n for the final ranking.
    largest_hubs = F.broadcast(
        hubs.orderBy(F.desc("degree"), "id")
        .limit(MAX_HOT_KEYS)
        .withColumnRenamed("id", "a")
    )
    salted = lookup(links, largest_hubs, "a", "left").withColumn(
        "piece", F.when(F.isnotnull("degree"), block_of("b", num_blocks))
    )
    scored = _aggregate_path_scores(
        spread(salted, num_blocks, "a", "piece"),
        ["a", "piece"],
        keep=["shared_hubs", "hub_weight"],
    )
    local_top_n = _top_n_candidates(
        _add_shared_hub_scores(scored), ["id", "piece"], n
    ).drop("pos")
    return first_n(spread(local_top_n, num_blocks, "id"), ["id"], _RANKING_ORDER, n)


def _find_candidates_with_shared_hubs(
    arcs: DataFrame, hub_lists: DataFrame, n: int, num_blocks: int
) -> DataFrame:
    """Union the results of ``paths`` and ``find_hub_candidates``, adding each pair's ``shared_hubs`` and ``hub_weight``."""
    # A hash join streams the rows, whereas a sort-merge join would buffer and sort them.
    hub_lookup = hub_lists.select("id", "hubs", "weights").hint("shuffle_hash")
    # Join the hub lists before enumerating paths, since there are far fewer arcs than paths.
    enriched_arcs = lookup(
        arcs, hub_lookup.withColumnRenamed("id", "friend"), "friend", "left"
    )
    enriched_paths = paths(
        enriched_arcs.selectExpr("id", "(friend AS id, hubs, weights) AS friend"),
        num_blocks,
    ).selectExpr(
        "via",
        "degree",
        "a.hubs AS hubs_a",
        "a.weights AS weights_a",
        "b.hubs AS hubs_b",
        "a.id AS a",
        "b.id AS b",
    )
    candidates = enriched_paths.unionByName(
        join_endpoint_attributes(find_hub_candidates(hub_lists, n), hub_lookup),
        allowMissingColumns=True,
    )
    shared_hubs = F.array_intersect("hubs_a", "hubs_b").alias("shared_hubs")
    hub_weight = shared_hub_weight("hubs_a", "weights_a", "hubs_b").alias("hub_weight")
    return candidates.select("via", "degree", *PAIR_COLUMNS, shared_hubs, hub_weight)


def _aggregate_path_scores(
    links: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``(b, *keys, score, mutual, *keep)`` for non-friend pairs. ``keep`` columns must be constant per pair."""
    # Spark sorts to collect lists. Group by candidate first, as its cardinality within a task is far higher than the user's.
    aggregated = links.groupBy("b", *keys).agg(
        F.expr("nvl(sum(weight), 0) AS score"),
        collect_sorted("via").alias("mutual"),
        F.max("is_friend").alias("is_friend"),
        *[F.first(name).alias(name) for name in keep],
    )
    return aggregated.filter("is_friend IS NULL").drop("is_friend")


def _add_shared_hub_scores(scored: DataFrame) -> DataFrame:
    mutual = F.concat("mutual", F.coalesce("shared_hubs", F.array()))
    return scored.withColumns(
        {"score": F.expr("score + nvl(hub_weight, 0)"), "mutual": F.sort_array(mutual)}
    )


def _top_n_candidates(scored: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    candidates = scored.withColumnsRenamed(dict(zip(PAIR_COLUMNS, SUGGESTION_KEYS)))
    return first_n(
        candidates.withColumn("level", F.round("score", SCORE_DECIMALS)),
        keys,
        _RANKING_ORDER,
        n,
    )
