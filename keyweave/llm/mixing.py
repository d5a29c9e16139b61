"""Sample a corpus to target token shares using iterative proportional fitting (raking).

Each dimension, such as source, language or topic, has one factor per value. A document's sampling
probability is the product of its factors, capped at 1. The factors are raked one dimension at a
time until the expected token counts match all target marginals.

The values of the first dimension are called sources. Their cardinality is unbounded (e.g. every host
in a crawl), so their factors stay in a DataFrame. Combinations of the other dimensions' values form strata.
Each pass rakes every source in Spark, then rakes the other dimensions on a summary of bounded size.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.rows import hash_to_unit_interval, row_as_struct
from keyweave.llm.text import null_to_empty
from keyweave.plans.scratch import materialize
from keyweave.plans.skew import salted_lookup

# Maximum number of strata. The summary has at most twice as many rows.
MAX_CELLS = 50_000
MAX_BROADCAST_BYTES = 32 * 2**20
# Raking a summary stops at this relative error, or after this many sweeps.
TOLERANCE, MAX_SWEEPS = 1e-9, 500
# The fit converges once the marginals are within this tolerance of their targets or of the previous pass.
PASS_TOLERANCE, MAX_PASSES = 1e-6, 100

# Computes the smallest factor at which a source reaches its target token count. Cells are sorted by ascending
# weight, and each yields the factor that would be required if all higher-weight cells were fully sampled.
_SOURCE_FACTOR_SQL = """
    aggregate(
        cells,
        (wanted - supply AS missing, 0D AS mass, 0D AS factor),
        (so_far, cell) -> (so_far.missing + cell.tokens AS missing,
                           so_far.mass + cell.tokens * cell.weight AS mass,
                           greatest(so_far.factor, try_divide(so_far.missing + cell.tokens,
                                                              so_far.mass + cell.tokens * cell.weight)) AS factor)
    ).factor
"""


@dataclass(frozen=True)
class MixtureTarget:
    """The target token shares for one dimension.

    Values listed in ``shares`` get the given share. The others split the remainder in proportion to their
    token counts raised to ``exponent``: 1 preserves their proportions, and 0 makes them uniform.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self):
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + TOLERANCE
        ):
            raise ValueError(
                f"shares must not be negative or add up to more than 1: {dict(self.shares)}"
            )


@dataclass(frozen=True)
class Marginal:
    """The fit result for one dimension. The arrays are aligned with ``values``."""

    values: list[str]
    wanted: np.ndarray
    expected: np.ndarray
    factors: np.ndarray

    def factor_of(self, label: Column) -> Column:
        """Return the factor for a value, or 1 if the value was not seen during fitting."""
        position = F.array_position(_array_literal(self.values, "string"), label)
        return _array_literal([1.0, *self.factors], "double")[position]


@dataclass(frozen=True)
class Mixture:
    """Fitted factors: ``sources`` ``(value, rows, wanted, factor)`` for the first dimension, ``marginals`` for others.

    If targets conflict, the source targets take priority, and ``expected`` token counts differ from ``wanted``.
    """

    source_column: str
    sources: DataFrame
    marginals: dict[str, Marginal]
    budget: float

    def sample(
        self,
        docs_df: DataFrame,
        key: Column,
        dimensions: Mapping[str, Column] | None = None,
        seed: int = 0,
    ) -> DataFrame:
        """Return all documents with their sampling ``probability`` and a ``kept`` flag.

        Each dimension is read from the column of the same name unless overridden in ``dimensions``. The
        random draw depends only on ``key`` and ``seed``, so duplicate rows get the same decision. A source
        with no tokens at fit time uses the budget as its factor. Existing ``probability`` and ``kept``
        columns are replaced, and all others are preserved. Documents are shuffled only if the source
        factors exceed ``MAX_BROADCAST_BYTES``.
        """

        def get_label(name: str) -> Column:
            return _label((dimensions or {}).get(name, F.col(name)))

        weight = math.prod(
            [
                marginal.factor_of(get_label(name))
                for name, marginal in self.marginals.items()
            ],
            start=F.lit(1.0),
        )
        weighted_df = docs_df.select(
            row_as_struct(docs_df, without=["probability", "kept"]),
            get_label(self.source_column).alias("value"),
            weight.alias("weight"),
            hash_to_unit_interval(F.lit(seed), key).alias("lot"),
        )
        factors_df = self.sources.select("value", "rows", "factor")
        if (
            factors_df.selectExpr("nvl(sum(octet_length(value) + 40), 0)").first()[0]
            <= MAX_BROADCAST_BYTES
        ):
            weighted_df = weighted_df.join(F.broadcast(factors_df), "value", "left")
        else:
            weighted_df = salted_lookup(weighted_df, factors_df, "value", "rows")
        probability = F.least(
            F.coalesce("factor", F.lit(self.budget)) * F.col("weight"), F.lit(1.0)
        )
        return weighted_df.select(
            "row.*",
            probability.alias("probability"),
            (F.col("lot") < probability).alias("kept"),
        )


def fit_mixture(
    docs_df: DataFrame,
    targets: Mapping[str, MixtureTarget],
    budget: float,
    tokens_col: str = "tokens",
) -> Mixture:
    """Fit sampling factors that keep about a ``budget`` fraction of all tokens. ``targets`` is keyed by column name.

    Every value has its own target and factor. The first column may have any cardinality; the
    others must not form more than ``MAX_CELLS`` combinations.

    Documents are never upsampled, so a value with too few tokens for its share is fully sampled, and
    the shortfall is redistributed proportionally among the others. A null value is treated as an empty
    string, and a null or negative token count as zero. A document without tokens does not affect the fit
    and is sampled like the rest of its cell. Duplicate rows are each counted, values with equal token
    counts get equal targets, and other columns are ignored. If there are no tokens or no rows, every
    probability is ``budget``.
    """
    if not targets or not 0 < budget <= 1:
        raise ValueError("a mixture needs a target, and a budget above 0 and at most 1")
    spark, (source_col, *strata_cols) = docs_df.sparkSession, targets
    labels = F.array(*[_label(F.col(name)) for name in strata_cols]).cast(
        "array<string>"
    )
    cells_df = docs_df.groupBy(
        _label(F.col(source_col)).alias("value"), labels.alias("labels")
    )
    cells_df = cells_df.agg(
        F.sum(F.greatest(tokens_col, F.lit(0))).cast("double").alias("tokens"),
        F.count("*").alias("rows"),
    )
    cells_df = materialize(cells_df.filter("tokens > 0"), "token-totals")

    strata = (
        cells_df.groupBy("labels")
        .sum("tokens")
        .orderBy("labels")
        .limit(MAX_CELLS + 1)
        .collect()
    )
    if len(strata) > MAX_CELLS:
        raise ValueError(
            f"{strata_cols} form over {MAX_CELLS} combinations; put the column with the most values first"
        )
    stratum_tokens = [total for _, total in strata]
    dimensions = [
        _Dimension(
            spark,
            [stratum.labels[i] for stratum in strata],
            stratum_tokens,
            targets[name],
            budget,
        )
        for i, name in enumerate(strata_cols)
    ]
    sources_df = _with_target_tokens(
        _group_cells_by_source(cells_df, [stratum.labels for stratum in strata]),
        targets[source_col],
        budget,
    )
    raked_df, marginals = _rake_in_passes(sources_df, dimensions, len(strata))
    factors_df = materialize(
        raked_df.select("value", "rows", "wanted", "factor"), "source-factors"
    )
    return Mixture(source_col, factors_df, dict(zip(strata_cols, marginals)), budget)


def rake(
    value_indices: Sequence[np.ndarray],
    tokens: np.ndarray,
    targets: Sequence[np.ndarray],
    initial_probs: np.ndarray | float,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Fit factors that scale the cells' ``initial_probs``, and return each dimension's factors and expected tokens.

    ``value_indices[d]`` holds the index of each cell's value in dimension ``d``.
    """
    factors = [np.ones(len(target)) for target in targets]

    def compute_expected_tokens(dim: int) -> np.ndarray:
        probs = np.minimum(
            initial_probs
            * math.prod(
                factor[indices] for factor, indices in zip(factors, value_indices)
            ),
            1,
        )
        return np.bincount(value_indices[dim], tokens * probs, len(targets[dim]))

    for _ in range(MAX_SWEEPS):
        max_error = 0.0
        for dim, target in enumerate(targets):
            expected = compute_expected_tokens(dim)
            correction = np.divide(
                target, expected, out=np.sign(target), where=expected > 0
            )
            # Clip the factors, since conflicting targets would drive them to zero and infinity.
            factors[dim] = np.clip(
                factors[dim] * correction, TOLERANCE * np.sign(target), 1 / TOLERANCE
            )
            max_error = max(
                max_error, np.abs(correction - 1).max(initial=0, where=expected > 0)
            )
        if max_error < TOLERANCE:
            break
    return factors, [compute_expected_tokens(dim) for dim in range(len(targets))]


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, as a proxy for the token count of untokenized text."""
    return F.regexp_count(null_to_empty(text), F.lit(r"\S+")).cast("bigint")


def classify_topic_by_keywords(
    text: Column | str, keywords: Mapping[str, Sequence[str]], default: str = "general"
) -> Column:
    """Assign an unlabelled text the first topic with a keyword anywhere in the text, or ``default`` if none matches."""
    matches = [
        F.when(F.contains(text, F.lit(word)), topic)
        for topic, words in keywords.items()
        for word in words
    ]
    return F.coalesce(*matches, F.lit(default))


class _Dimension:
    """A stratification dimension: its ``values``, target tokens (``wanted``) and each stratum's value index (``places``)."""

    def __init__(
        self,
        spark: SparkSession,
        labels: list[str],
        tokens: list[float],
        target: MixtureTarget,
        budget: float,
    ):
        values, self.places = np.unique(np.array(labels, object), return_inverse=True)
        self.values = values.tolist()
        supply_df = spark.createDataFrame(
            pa.table(
                {"value": pa.array(values, pa.string()), "supply": self.sums(tokens)}
            )
        )
        target_tokens = dict(
            _with_target_tokens(supply_df.coalesce(1), target, budget)
            .select("value", "wanted")
            .collect()
        )
        self.wanted = np.array([target_tokens[value] for value in self.values], float)

    def sums(self, stratum_totals: Sequence[float]) -> np.ndarray:
        return np.bincount(self.places, stratum_totals, len(self.values))


def _group_cells_by_source(cells_df: DataFrame, strata: list[list[str]]) -> DataFrame:
    """Return ``(value, rows, supply, cells)`` per source, with at most one ``(stratum, tokens)`` cell per stratum."""
    stratum_ids = pa.table(
        {
            "labels": pa.array(strata, pa.list_(pa.string())),
            "stratum": np.arange(len(strata)),
        }
    )
    indexed_df = cells_df.join(
        F.broadcast(cells_df.sparkSession.createDataFrame(stratum_ids)), "labels"
    )
    agg_exprs = [
        "sum(rows) AS rows",
        "sum(tokens) AS supply",
        "collect_list((stratum, tokens)) AS cells",
    ]
    return materialize(
        indexed_df.groupBy("value").agg(*map(F.expr, agg_exprs)), "source-cells"
    )


def _with_target_tokens(
    values_df: DataFrame, target: MixtureTarget, budget: float
) -> DataFrame:
    """Add ``wanted``, the target token count of each ``value``: its share of the budget, capped at its ``supply``."""
    supply = F.col("supply")
    explicit_share = F.try_element_at(
        F.from_json(F.lit(json.dumps(dict(target.shares))), "map<string, double>"),
        "value",
    )
    weight = F.when(explicit_share.isNull(), F.pow(supply, float(target.exponent)))
    total_tokens, total_weight = values_df.select(F.sum(supply), F.sum(weight)).first()
    share = F.coalesce(
        explicit_share,
        weight * max(1 - sum(target.shares.values()), 0) / (total_weight or 1),
    )

    # Water-filling: shares apply to this token level, which rises until no more values hit their supply cap.
    level = token_budget = budget * (total_tokens or 0)
    while True:
        is_capped = share * level >= supply
        capped_tokens, uncapped_share = values_df.select(
            F.sum(F.when(is_capped, supply)), F.sum(F.when(~is_capped, share))
        ).first()
        next_level = (token_budget - (capped_tokens or 0)) / (
            uncapped_share or math.inf
        )
        if next_level <= level * (1 + TOLERANCE):
            return values_df.withColumn("wanted", F.least(share * level, supply))
        level = next_level


def _rake_in_passes(
    sources_df: DataFrame, dimensions: list[_Dimension], num_strata: int
) -> tuple[DataFrame, list[Marginal]]:
    """Return the sources with their fitted ``factor``, and the fitted marginals of the other dimensions."""
    factors = [np.ones(len(dim.values)) for dim in dimensions]
    previous = targets = [dim.wanted for dim in dimensions]
    for pass_number in range(1, MAX_PASSES + 1):
        weights = math.prod(
            [dim_factors[dim.places] for dim_factors, dim in zip(factors, dimensions)],
            start=np.ones(num_strata),
        )
        raked_df = _rake_sources(sources_df, weights)
        group, stratum, tokens, mean_factor, sampled_tokens = _summarize_raked_cells(
            raked_df, groups=MAX_CELLS // max(num_strata, 1)
        )
        expected = [
            dim.sums(np.bincount(stratum, sampled_tokens, num_strata))
            for dim in dimensions
        ]
        if (
            _has_converged(expected, targets)
            or _has_converged(expected, previous)
            or pass_number == MAX_PASSES
        ):
            break
        # The hash groups approximate the sources here; the next pass rakes each source individually again.
        value_indices = [group, *[dim.places[stratum] for dim in dimensions]]
        (_, *factors), _ = rake(
            value_indices,
            tokens,
            [np.bincount(group, sampled_tokens), *targets],
            mean_factor,
        )
        previous = expected
    return raked_df, list(
        map(Marginal, [dim.values for dim in dimensions], targets, expected, factors)
    )


def _rake_sources(sources_df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the stratum ``weight`` to each cell, then compute the ``factor`` at which each source meets its target."""
    stratum_weights = _array_literal(weights.tolist(), "double")

    def add_weight(cell: Column) -> Column:
        cell_fields = [cell[name].alias(name) for name in ("stratum", "tokens")]
        return F.struct(stratum_weights[cell["stratum"]].alias("weight"), *cell_fields)

    weighted_df = sources_df.withColumn(
        "cells", F.sort_array(F.transform("cells", add_weight))
    )
    return weighted_df.withColumn("factor", F.expr(_SOURCE_FACTOR_SQL))


def _summarize_raked_cells(raked_df: DataFrame, groups: int) -> list[np.ndarray]:
    """Hash the sources into ``groups`` and return arrays of group, stratum, tokens, mean factor and sampled tokens.

    Fully sampled cells are aggregated separately, since a larger factor yields no more tokens from them.
    """
    cells_df = raked_df.selectExpr(
        f"pmod(xxhash64(value), {groups}) AS group", "factor", "inline(cells)"
    )
    agg_exprs = [
        "sum(tokens)",
        "sum(tokens * factor) / sum(tokens)",
        "sum(tokens * least(factor * weight, 1))",
    ]
    summary_df = cells_df.groupBy(
        "group", "stratum", F.expr("factor * weight >= 1 AS is_whole")
    ).agg(*map(F.expr, agg_exprs))
    return [
        column.to_numpy()
        for column in summary_df.drop("is_whole").coalesce(1).toArrow().columns
    ]


def _has_converged(current: list[np.ndarray], reference: list[np.ndarray]) -> bool:
    return all(
        np.allclose(a, b, rtol=PASS_TOLERANCE) for a, b in zip(current, reference)
    )


def _label(value: Column) -> Column:
    return null_to_empty(value.cast("string"))


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal that is sent as a single JSON string, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
