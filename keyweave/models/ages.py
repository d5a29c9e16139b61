"""Estimate a person's age from the ages of their friends."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.operators.graph.edges import symmetrize_pairs
from keyweave.plans.scratch import materialize
from keyweave.plans.skew import lookup

MIN_AGE, MAX_AGE = 0, 120
# Hyperparameter grid: the weight of the friends' median (robust to outliers such as a parent or child)
# relative to their mean, and the weight of the global mean age, as a pseudo-count of friends.
MEDIAN_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
PRIOR_WEIGHTS = (0.0, 0.25, 1.0, 4.0)


def clean_ages(people: DataFrame) -> DataFrame:
    """Return distinct ``(person_id, age)`` rows, with out-of-range ages set to null."""
    return people.selectExpr(
        "person_id", f"if(age BETWEEN {MIN_AGE} AND {MAX_AGE}, age, NULL) AS age"
    ).distinct()


def estimate_ages(pairs: DataFrame, known_ages: DataFrame) -> DataFrame:
    """Return ``(person_id, estimate)`` for each user in ``pairs`` with no age in ``known_ages`` ``(person_id, age)``.

    A grid search selects the blend of friends' ages with the lowest mean absolute error on the known
    ages. Users with no friend of known age get the global mean, or null if no ages are known.
    """
    friend_ages = lookup(
        symmetrize_pairs(pairs),
        known_ages.selectExpr("person_id AS friend", "age"),
        "friend",
        "left",
    )
    # An exact median keeps one counter per distinct age, so its state stays small for any number of friends.
    friend_stats = friend_ages.groupBy(F.expr("id AS person_id")).agg(
        F.count("age").alias("n"),
        F.avg("age").alias("mean"),
        F.median("age").alias("median"),
    )
    users = materialize(
        friend_stats.join(known_ages, "person_id", "left"), "friend-ages"
    )

    global_mean = F.lit(users.agg(F.avg("age")).first()[0]).cast("double")
    users = users.withColumn("overall", global_mean)
    candidate_exprs = [
        f"if(n = 0, overall, (n * (mean + {median_weight}D * (median - mean)) + {prior_weight}D * overall) / (n + {prior_weight}D))"
        for median_weight, prior_weight in product(MEDIAN_WEIGHTS, PRIOR_WEIGHTS)
    ]
    errors = users.selectExpr(
        *[f"coalesce(avg(abs({expr} - age)), 0)" for expr in candidate_exprs]
    ).first()
    best_expr = candidate_exprs[errors.index(min(errors))]
    return users.filter("age IS NULL").selectExpr(
        "person_id", f"{best_expr} AS estimate"
    )
