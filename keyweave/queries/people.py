"""Queries on the ``people`` table."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.jobs import exports
from keyweave.operators import people, ranking
from keyweave.plans.scratch import scratch_path
from keyweave.sources.tables import read_table, table_path


def distinct_by(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate people by age, keeping the first record in name order."""
    people_with_age = read_table(spark, sf_dir, "people").filter("age IS NOT NULL")
    return ranking.distinct_by(
        people_with_age, ["age"], people.TIEBREAK_COLUMNS
    ).select("age", "person_id", "name", "sex")


DISTINCT_BY_SQL = """
SELECT age, person_id, name, sex FROM people WHERE age IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY age ORDER BY name NULLS LAST, person_id) = 1"""


def total_order_sort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all people, oldest first, with their global position; file name order matches the sort order."""
    return exports.total_order_sort(
        spark, table_path(sf_dir, "people"), scratch_path(spark, "people-by-age")
    )


TOTAL_ORDER_SORT_SQL = """
SELECT *, row_number() OVER (ORDER BY age DESC NULLS LAST, name NULLS LAST, person_id) AS pos
FROM (SELECT DISTINCT * FROM people)"""


def top_n_per_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten oldest people of each sex."""
    return people.oldest_by_sex(read_table(spark, sf_dir, "people")).select(
        "sex", "pos", "person_id", "name", "age"
    )


TOP_N_PER_GROUP_SQL = """
SELECT sex, row_number() OVER (PARTITION BY sex ORDER BY age DESC, name NULLS LAST, person_id)::INT AS pos,
       person_id, name, age
FROM (SELECT DISTINCT * FROM people WHERE sex IS NOT NULL AND age IS NOT NULL) QUALIFY pos <= 10"""


def age_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the relative and cumulative frequency of each age within each sex."""
    return people.age_distribution(read_table(spark, sf_dir, "people"))


AGE_DISTRIBUTION_SQL = """
SELECT *, n / sum(n) OVER (PARTITION BY sex) AS share,
       sum(n) OVER (PARTITION BY sex ORDER BY age) / sum(n) OVER (PARTITION BY sex) AS share_up_to
FROM (SELECT sex, age, count(DISTINCT person_id) AS n FROM people
      WHERE sex IS NOT NULL AND age IS NOT NULL GROUP BY ALL)"""
