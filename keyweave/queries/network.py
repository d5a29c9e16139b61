"""Queries on the structure of the friendship graph in ``friend_edges``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.models.ages import estimate_ages, clean_ages
from keyweave.operators.centrality import page_rank
from keyweave.operators.graph import cohesion, distances, edges, estimates
from keyweave.operators.graph.communities import detect_communities
from keyweave.operators.graph.components import connected_components
from keyweave.queries.inputs import FRIEND_EDGES_CTE, read_friend_pairs
from keyweave.sources.tables import read_table

# Hold out every Nth person from the age model so that estimates can be compared with actual ages.
HELD_OUT_EVERY = 5


def degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the degree distribution and two-hop path counts, for sizing a friend suggestion job."""
    return edges.degree_distribution(read_friend_pairs(spark, sf_dir))


DEGREE_DISTRIBUTION_SQL = f"""WITH {FRIEND_EDGES_CTE}
SELECT degree, count(*) AS n, n / (SELECT count(*) FROM degrees) AS share, n * degree * (degree - 1) AS paths
FROM degrees GROUP BY degree"""


def friend_age_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distribution of friends' age bands for each ten-year age band."""
    return edges.age_mixing(
        read_friend_pairs(spark, sf_dir), read_table(spark, sf_dir, "people")
    )


FRIEND_AGE_MIXING_SQL = f"""WITH {FRIEND_EDGES_CTE},
bands AS (SELECT DISTINCT person_id, age // 10 * 10 AS band FROM people WHERE age >= 0),
mixed AS (
    SELECT x.band, y.band AS friend_band, count(*) AS n
    FROM arcs JOIN bands x ON x.person_id = id JOIN bands y ON y.person_id = friend GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY band) AS freq FROM mixed"""


def age_from_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing ages from friends' ages, and estimate a 20% holdout of known ages for validation."""
    ages = clean_ages(read_table(spark, sf_dir, "people"))
    training_ages = ages.filter(
        F.isnotnull("age") & (F.col("person_id") % HELD_OUT_EVERY != 0)
    )
    return ages.join(
        estimate_ages(read_friend_pairs(spark, sf_dir), training_ages), "person_id"
    )


def friend_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return connected_components(read_friend_pairs(spark, sf_dir))


def degrees_of_separation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's distance to the highest-degree user, and the next hop on that path."""
    return distances.degrees_of_separation(read_friend_pairs(spark, sf_dir))


def friend_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score users by PageRank over the directed friend edges."""
    directed_arcs = edges.build_directed_arcs(read_table(spark, sf_dir, "friend_edges"))
    return page_rank(directed_arcs.selectExpr("id", "friend AS target", "1 AS n"))


def friend_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect densely connected communities in the friendship graph."""
    return detect_communities(read_friend_pairs(spark, sf_dir))


def friend_cores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's core number (k-core decomposition)."""
    return cohesion.core_numbers(read_friend_pairs(spark, sf_dir))


def close_knit_friendships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 4-truss by iteratively dropping friendships with fewer than two common friends."""
    return cohesion.close_knit_friendships(read_friend_pairs(spark, sf_dir))


def approx_friend_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how many people each user can reach within two and within three hops."""
    return estimates.estimate_friend_reach(read_friend_pairs(spark, sf_dir))


def approx_triangle_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the triangle count and the global clustering coefficient."""
    return estimates.estimate_triangle_count(read_friend_pairs(spark, sf_dir))
