"""What the jobs of a piece of code read and shuffle, taken from their executed plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, node: str, metric: str = "numOutputRows") -> int:
    """Run ``df``, and add up a metric over the plan nodes whose names contain ``node``."""

    def total(plan) -> int:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return total(
                plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan()
            )
        children = plan.children()
        own = (
            plan.metrics().apply(metric).value()
            if node in name and plan.metrics().contains(metric)
            else 0
        )
        return own + sum(
            total(children.apply(place)) for place in range(children.size())
        )

    df.collect()
    return total(df._jdf.queryExecution().executedPlan())


def shuffled_rows(df: DataFrame) -> int:
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Every DataFrame that is written inside the block."""
    frames, start = [], DataFrameWriter.__init__

    def note(writer: DataFrameWriter, df: DataFrame) -> None:
        frames.append(df)
        start(writer, df)

    with patch.object(DataFrameWriter, "__init__", note):
        yield frames


@contextmanager
def shuffles_of_writes() -> Iterator[list[int]]:
    """The rows shuffled for each table that is written inside the block, counted while its inputs still exist."""
    counts, start = [], DataFrameWriter.__init__

    def note(writer: DataFrameWriter, df: DataFrame) -> None:
        counts.append(shuffled_rows(df))
        start(writer, df)

    with patch.object(DataFrameWriter, "__init__", note):
        yield counts
