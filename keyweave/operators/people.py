"""Reports on person records ``(person_id, name, age, sex)``, in which repeated rows count once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyweave.functions.ordering import descending
from keyweave.operators.keyed import count_by_key
from keyweave.operators.ranking import bottom_n_distinct, first_n, top_n

TIEBREAK_COLUMNS = ["name", "person_id"]
OLDEST_FIRST = [descending("age"), *TIEBREAK_COLUMNS]


def oldest_by_sex(people: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` oldest people of each sex, with their rank as ``pos``."""
    return first_n(
        people.dropna(subset=["sex", "age"]), ["sex"], OLDEST_FIRST, n, distinct=True
    )


def age_distribution(people: DataFrame) -> DataFrame:
    """Return ``(sex, age, n, share, share_up_to)``: the relative and cumulative frequency of each age by sex."""
    counts = count_by_key(
        people.select("person_id", "sex", "age").dropna().distinct(), ["sex", "age"]
    )
    # Each window partition has only one row per age, regardless of the number of people.
    age_window = Window.partitionBy("sex").orderBy("age")
    total = F.sum("n").over(
        age_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.withColumns(
        {
            "share": F.col("n") / total,
            "share_up_to": F.sum("n").over(age_window) / total,
        }
    )


def age_boards(people: DataFrame, n: int = 10) -> DataFrame:
    """Return two top-``n`` leaderboards: ``oldest``, and ``youngest_distinct`` with one person per age."""
    people_with_age = people.dropna(subset=["age"])
    oldest = top_n(
        people_with_age, "age", TIEBREAK_COLUMNS, n, distinct=True
    ).withColumn("board", F.lit("oldest"))
    youngest = bottom_n_distinct(
        people_with_age, "age", TIEBREAK_COLUMNS, n
    ).withColumn("board", F.lit("youngest_distinct"))
    return oldest.unionByName(youngest).select("board", "pos", *people.columns)
