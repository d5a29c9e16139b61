"""Neighbourhood queries on the ``friend_edges`` graph: common friends and friend suggestions."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from keyweave.incremental.batches import split_by_arrival
from keyweave.incremental.friends import Friendships, Suggestions
from keyweave.models import embeddings
from keyweave.models.link_prediction import predict_links
from keyweave.operators.graph import (
    edges,
    ranked_suggestions,
    similarity,
    suggestions,
    triangles,
    walks,
)
from keyweave.plans.scratch import scratch_path
from keyweave.queries.inputs import (
    CHANGED_NETWORK_CTE,
    FRIEND_EDGES_CTE,
    read_friend_pairs,
)
from keyweave.sources.tables import read_table

# Link prediction treats friendships created before this timestamp as the known graph.
PREDICTION_CUTOFF = datetime(2024, 6, 1, tzinfo=timezone.utc)

ADDED_CTE = """
added AS (
    SELECT DISTINCT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b
    FROM friend_changes WHERE user_id <> friend_id AND changed_at IS NOT NULL AND change_kind = 'add')"""


def _records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "friend_edges")


def _read_added_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    changes_df = edges.filter_valid_changes(read_table(spark, sf_dir, "friend_changes"))
    return (
        changes_df.filter("change_kind = 'add'").select(*edges.PAIR_COLUMNS).distinct()
    )


def undirected_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per friendship, with a flag for whether it is recorded in both directions."""
    return edges.undirected_pairs(_records(spark, sf_dir))


UNDIRECTED_PAIRS_SQL = """
SELECT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b, count(DISTINCT user_id) = 2 AS both_ways,
       make_timestamp(epoch_us(min(made_at))) AS first_made_at
FROM friend_edges WHERE user_id <> friend_id GROUP BY a, b"""


def two_hop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every two-hop path in the graph, including the intermediate user."""
    return suggestions.two_hop(read_friend_pairs(spark, sf_dir))


TWO_HOP_SQL = f"WITH {FRIEND_EDGES_CTE} SELECT * FROM paths"


def common_friends_directed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find common friends from the directed edges as recorded, without adding missing reverse edges."""
    return triangles.common_friends_directed(
        edges.build_directed_arcs(_records(spark, sf_dir))
    )


COMMON_FRIENDS_DIRECTED_SQL = f"""WITH {FRIEND_EDGES_CTE},
lists AS (SELECT id, list(friend) AS friends FROM listed GROUP BY id),
sides AS (
    SELECT least(id, friend) AS a, greatest(id, friend) AS b, list(list_filter(friends, lambda x: x <> friend)) AS rests
    FROM listed JOIN lists USING (id) GROUP BY a, b)
SELECT a, b, len(common) AS n, common
FROM (SELECT a, b, list_sort(list_intersect(rests[1], rests[-1])) AS common FROM sides)"""


def common_friends_on_request(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the existing common friends of each pair added in ``friend_changes``, to display with the friend request."""
    return triangles.common_friends_for_pairs(
        _read_added_pairs(spark, sf_dir), read_friend_pairs(spark, sf_dir)
    )


COMMON_FRIENDS_ON_REQUEST_SQL = f"""WITH {FRIEND_EDGES_CTE}, {ADDED_CTE}
SELECT a, b, coalesce(n, 0) AS n, coalesce(mutual, []) AS common
FROM added LEFT JOIN shared ON id = a AND candidate = b"""


def suggest_friends_directed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest friends from the directed edges as recorded, pairing people who are listed by the same user."""
    return suggestions.suggest_friends_directed(
        edges.build_directed_arcs(_records(spark, sf_dir))
    )


SUGGEST_FRIENDS_DIRECTED_SQL = f"""WITH {FRIEND_EDGES_CTE}
SELECT x.friend AS id, y.friend AS candidate, count(*) AS n, list(x.id ORDER BY x.id) AS mutual
FROM listed x JOIN listed y ON x.id = y.id AND x.friend <> y.friend
ANTI JOIN listed known ON known.id = x.friend AND known.friend = y.friend
GROUP BY x.friend, y.friend"""


def top_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top five non-friends by number of mutual friends."""
    return ranked_suggestions.top_suggestions(read_friend_pairs(spark, sf_dir))


TOP_SUGGESTIONS_SQL = f"""WITH {FRIEND_EDGES_CTE}
SELECT id, row_number() OVER (PARTITION BY id ORDER BY n DESC, candidate)::INT AS pos, candidate, n, mutual
FROM suggested QUALIFY pos <= 5"""


def suggestion_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each of the top five ranks, compute the fraction of suggestions later added in ``friend_changes``."""
    return ranked_suggestions.compute_hit_rates(
        top_suggestions(spark, sf_dir), _read_added_pairs(spark, sf_dir)
    )


SUGGESTION_HIT_RATE_SQL = f"""WITH {ADDED_CTE}
SELECT pos, count(*) AS suggested, count(a) AS accepted, accepted / suggested AS hit_rate
FROM ({TOP_SUGGESTIONS_SQL}) LEFT JOIN added ON a = least(id, candidate) AND b = greatest(id, candidate)
GROUP BY pos"""


def weighted_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top five suggestions by Adamic-Adar score, which down-weights high-degree mutual friends."""
    return ranked_suggestions.weighted_suggestions(read_friend_pairs(spark, sf_dir))


WEIGHTED_SUGGESTIONS_SQL = f"""WITH {FRIEND_EDGES_CTE},
scored AS (
    SELECT s.id, candidate, sum(1 / ln(degree)) AS score
    FROM (SELECT id, candidate, unnest(mutual) AS via FROM suggested) s JOIN degrees d ON d.id = s.via GROUP BY ALL)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, candidate)::INT AS pos, candidate, score
FROM scored QUALIFY pos <= 5"""


def random_walk_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five non-friends where random walks from each user most often end, including those beyond two hops."""
    return walks.random_walk_suggestions(read_friend_pairs(spark, sf_dir))


def user_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn a graph embedding for every user and suggest the five nearest non-friends."""
    return embeddings.nearest_strangers(read_friend_pairs(spark, sf_dir))


def friend_link_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a link prediction model on historical friendships and score the candidate pairs that are not yet linked."""
    return predict_links(
        edges.build_dated_friendships(_records(spark, sf_dir)), PREDICTION_CUTOFF
    )


def friendship_strength(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the neighbourhood overlap (Jaccard) of each pair of friends, which separates strong ties from bridges."""
    return triangles.friendship_strength(read_friend_pairs(spark, sf_dir))


FRIENDSHIP_STRENGTH_SQL = f"""WITH {FRIEND_EDGES_CTE}
SELECT a, b, n AS n_both, x.degree + y.degree - 2 - n AS n_either, if(n_either = 0, 0, n / n_either) AS strength
FROM in_common JOIN degrees x ON x.id = a JOIN degrees y ON y.id = b"""


def clustering_coefficient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return triangles.clustering_coefficient(read_friend_pairs(spark, sf_dir))


CLUSTERING_COEFFICIENT_SQL = f"""WITH {FRIEND_EDGES_CTE},
corners AS (
    SELECT id, (sum(n) // 2)::BIGINT AS triangles FROM (SELECT unnest([a, b]) AS id, n FROM in_common) GROUP BY id)
SELECT *, if(degree = 1, 0, triangles / (degree * (degree - 1) / 2)) AS coefficient
FROM degrees JOIN corners USING (id)"""


def mutual_friends_when_linked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each pair's mutual friends at the time they became friends, and now."""
    return triangles.mutual_friends_when_linked(
        edges.build_dated_friendships(_records(spark, sf_dir))
    )


MUTUAL_FRIENDS_WHEN_LINKED_SQL = f"""WITH
dated AS (SELECT a, b, first_made_at AS linked_at FROM ({UNDIRECTED_PAIRS_SQL}) WHERE first_made_at IS NOT NULL),
arcs AS (SELECT a AS id, b AS friend, linked_at FROM dated UNION ALL SELECT b, a, linked_at FROM dated)
SELECT a, b, p.linked_at, count(y.id) FILTER (greatest(x.linked_at, y.linked_at) < p.linked_at) AS n_before,
       count(y.id) AS n_now
FROM dated p JOIN arcs x ON x.id = a LEFT JOIN arcs y ON y.id = b AND y.friend = x.friend GROUP BY ALL"""


def approx_similar_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of users with at least two common friends and a Jaccard similarity of at least 0.5."""
    return similarity.find_similar_users(read_friend_pairs(spark, sf_dir))


APPROX_SIMILAR_USERS_SQL = f"""WITH {FRIEND_EDGES_CTE}
SELECT s.id AS a, candidate AS b, n, n / (x.degree + y.degree - n) AS similarity
FROM shared s JOIN degrees x ON x.id = s.id JOIN degrees y ON y.id = candidate
WHERE a < b AND n >= 2 AND similarity >= 0.5"""


def friendship_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge ``friend_changes`` into a stored friendships table, one batch at a time in arrival order."""
    friendships_table = Friendships(spark, scratch_path(spark, "friendships"))
    friendships_table.start(_records(spark, sf_dir))
    for batch_index, batch_df in enumerate(
        split_by_arrival(read_table(spark, sf_dir, "friend_changes"), "change_id")
    ):
        friendships_table.apply(batch_df, f"batch-{batch_index}")
    return friendships_table.read()


FRIENDSHIP_MERGE_SQL = f"WITH {CHANGED_NETWORK_CTE} SELECT * FROM final_pairs"


def suggestions_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally refresh stored suggestions from ``friend_changes`` and return those whose mutual friend count changed."""
    suggestions_table = Suggestions(spark, scratch_path(spark, "suggestions"))
    suggestions_table.start(_records(spark, sf_dir))
    suggestions_table.apply(read_table(spark, sf_dir, "friend_changes"), "changes")
    return suggestions_table.revisions("changes")


SUGGESTIONS_REFRESH_SQL = f"""WITH {CHANGED_NETWORK_CTE},
afresh AS (
    SELECT x.friend AS id, y.friend AS candidate, count(*) AS n
    FROM final_arcs x JOIN final_arcs y ON x.id = y.id AND x.friend <> y.friend
    ANTI JOIN final_arcs known ON known.id = x.friend AND known.friend = y.friend
    GROUP BY x.friend, y.friend)
SELECT id, candidate, coalesce(suggested.n, 0) AS old_n, coalesce(afresh.n, 0) AS new_n
FROM suggested FULL JOIN afresh USING (id, candidate) WHERE old_n <> new_n"""
