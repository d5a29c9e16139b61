"""Jobs on people files, whose lines are ``name,age,sex``."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.functions.ordering import descending
from keyweave.operators import ranking
from keyweave.plans.scratch import materialize
from keyweave.sources.filesystem import require_new_output
from keyweave.sources.formats import read_people
from keyweave.sources.lines import tuple_text, write_text
from keyweave.sources.quarantine import materialize_and_quarantine

OUTPUT_FIELDS = ["sex", "name", "age"]


def secondary_sort(
    spark: SparkSession,
    pattern: str,
    output: str,
    files: int = 10,
    split_groups: bool = False,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write ``(sex,name,age)`` lines, grouped by sex and sorted by age descending.

    ``output`` must not exist. At most ``files`` files are written, and ``_SUCCESS`` is added only on
    completion. Each group goes to a single file, unless ``split_groups`` allows it to span consecutive files.
    Returns ``(sex, pos, name, age, out_line)``, where ``pos`` is the row number within the group.
    """
    ranking.validate_num_partitions(files)
    require_new_output(spark, output)
    people = materialize_and_quarantine(read_people(spark, pattern), quarantine, strict)
    numbered = ranking.with_row_number(
        people, ["sex"], [descending("age"), "name", "serial"]
    )
    ranked = materialize(numbered.select("sex", "pos", "name", "age"), "placed-people")
    write_text(
        ranking.secondary_sort_numbered(ranked, ["sex"], "pos", files, split_groups),
        output,
        OUTPUT_FIELDS,
    )
    return ranked.withColumn("out_line", tuple_text(OUTPUT_FIELDS))


def top_n(
    spark: SparkSession,
    pattern: str,
    n: int = 10,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report the ``n`` oldest people as ``(pos, name, age, sex)``; equal ages each take a place."""
    ranking.validate_row_count(n)
    people = materialize_and_quarantine(read_people(spark, pattern), quarantine, strict)
    return ranking.top_n(people, "age", ["name", "sex"], n).select(
        "pos", "name", "age", "sex"
    )


def bottom_n_distinct(
    spark: SparkSession,
    pattern: str,
    n: int = 10,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one person for each of the ``n`` lowest distinct ages as ``(pos, age, name, sex)``."""
    ranking.validate_row_count(n)
    people = materialize_and_quarantine(read_people(spark, pattern), quarantine, strict)
    return ranking.bottom_n_distinct(people, "age", ["name", "sex"], n).select(
        "pos", "age", "name", "sex"
    )
