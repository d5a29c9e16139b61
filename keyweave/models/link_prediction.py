"""Link prediction: score how likely candidate pairs are to become friends."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyweave.functions.dates import MICROS_PER_DAY, to_utc_date
from keyweave.operators.graph.edges import (
    PAIR_COLUMNS,
    symmetrize_pairs,
    join_endpoint_attributes,
)
from keyweave.plans.scratch import materialize
from keyweave.plans.skew import lookup, tiled_pairs

# Log-scaled common neighbor count, resource allocation index and preferential attachment score.
FEATURES = ["ln(n)", "ln(attention)", "ln(degree_a) + ln(degree_b)"]
# The fraction of pre-cutoff friendships, oldest first, in the training snapshot. The rest supply the labels.
EARLY_SNAPSHOT_FRACTION = 0.8
# Strength, in pseudo-examples, of the prior that the odds of a link increase with the number of mutual friends.
PRIOR_EXAMPLES = 20
# L1 threshold, in standard errors: a feature is weighted only to the extent that its effect exceeds this.
EVIDENCE_THRESHOLD = 3


def predict_links(friendships: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``(a, b, n, linked, score)`` for pairs who have mutual friends but are not friends at ``cutoff``.

    Training uses only ``friendships`` ``(a, b, linked_at)`` from before the cutoff. A logistic regression
    on features from an earlier graph snapshot learns which of that snapshot's candidate pairs were
    linked by the cutoff. ``linked`` is the actual outcome after the cutoff, for evaluation.
    """
    friendships = materialize(friendships, "friendships")
    is_before_cutoff = F.col("linked_at") < F.lit(cutoff)
    # At day granularity, the exact percentile needs only one counter per day.
    snapshot_epoch_days = (
        friendships.filter(is_before_cutoff)
        .agg(
            F.percentile(F.unix_date(to_utc_date("linked_at")), EARLY_SNAPSHOT_FRACTION)
        )
        .first()[0]
        or 0
    )
    is_early = F.col("linked_at") < F.timestamp_micros(
        F.lit(int(snapshot_epoch_days * MICROS_PER_DAY))
    )

    pair_features = _build_pair_features(
        friendships.filter(is_before_cutoff).select(
            *PAIR_COLUMNS, is_early.alias("is_early")
        )
    )
    pairs = materialize(
        pair_features.join(friendships, PAIR_COLUMNS, "left").filter(
            ~is_early.eqNullSafe(True)
        ),
        "open-pairs",
    )
    was_linked = is_before_cutoff.eqNullSafe(True)
    score = _fit_score_expression(
        pairs.filter("early.n > 0").select("early.*", was_linked.alias("linked"))
    )
    candidates = pairs.filter(~was_linked).select(
        *PAIR_COLUMNS, "late.*", F.isnotnull("linked_at").alias("linked")
    )
    return candidates.select(*PAIR_COLUMNS, "n", "linked", score.alias("score"))


def _build_pair_features(friendships: DataFrame) -> DataFrame:
    """Return ``(a, b, early, late)``: the feature inputs for both snapshots, from one enumeration of two-hop paths."""
    arcs = symmetrize_pairs(friendships)
    degrees = arcs.groupBy("id").agg(
        F.count("*").alias("degree"), F.count_if("is_early").alias("early")
    )
    # Arcs in the early snapshot carry the intermediate user's degree as of that snapshot.
    hops = lookup(arcs, degrees, "id").selectExpr(
        "id", "(friend, if(is_early, early, NULL) AS early) AS step"
    )
    two_hop_paths = tiled_pairs(hops, "id", "step").selectExpr(
        "a.friend AS a",
        "b.friend AS b",
        "members",
        "nvl2(b.early, a.early, NULL) AS early_members",
    )
    mutual_stats = two_hop_paths.groupBy(*PAIR_COLUMNS).agg(
        *[
            F.expr(
                f"(count({degree_col}) AS n, sum(1 / {degree_col}) AS attention) AS by_{degree_col}"
            )
            for degree_col in ("members", "early_members")
        ]
    )
    return join_endpoint_attributes(mutual_stats, degrees).selectExpr(
        *PAIR_COLUMNS,
        "struct(by_early_members.*, early_a AS degree_a, early_b AS degree_b) AS early",
        "struct(by_members.*, degree_a, degree_b) AS late",
    )


def _fit_score_expression(examples: DataFrame) -> Column:
    """Fit the model and return its score as an expression over the columns used by ``FEATURES``.

    The same model is used for any training set size. L1 regularization keeps weakly supported
    coefficients at zero, and the prior's weight decays as examples of both classes accumulate.
    """
    # Bin features to one decimal place and aggregate, so the training set does not grow with the graph.
    feature_bin = F.array(*[F.round(F.expr(feature), 1) for feature in FEATURES]).alias(
        "cell"
    )
    # Add one typical synthetic example per class, so that both classes are always present.
    synthetic_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "array(0D, -2D, 4D)", "id = 1", "1L"
    )
    bin_counts = materialize(
        examples.groupBy(feature_bin, "linked").count().union(synthetic_examples),
        "examples",
    )
    positives, total = bin_counts.selectExpr(
        "sum(if(linked, count, 0))", "sum(count)"
    ).first()
    fisher_information = positives * (1 - positives / total)

    training_df = bin_counts.withColumns(
        {"features": array_to_vector(F.col("cell")), "label": F.expr("double(linked)")}
    )
    l1_penalty = EVIDENCE_THRESHOLD * fisher_information**0.5 / total
    model = LogisticRegression(
        weightCol="count", regParam=l1_penalty, elasticNetParam=1, maxIter=50
    ).fit(training_df)
    terms = [
        float(weight) * F.expr(feature)
        for weight, feature in zip(model.coefficients, FEATURES)
    ]
    prior = PRIOR_EXAMPLES / (PRIOR_EXAMPLES + fisher_information) * F.ln("n")
    return 1 / (1 + F.exp(-sum(terms, prior + model.intercept)))
