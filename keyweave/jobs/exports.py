"""Jobs that write a directory of sorted Parquet files and return the rows read back from it."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.operators import ranking
from keyweave.operators.people import OLDEST_FIRST
from keyweave.operators.prices import QUOTE_COLUMNS, TIME_ORDER
from keyweave.operators.text import word_postings
from keyweave.sources.filesystem import require_new_output
from keyweave.sources.tables import SCHEMAS, write_in_order


def total_order_sort(spark: SparkSession, people: str, output: str) -> DataFrame:
    """Globally sort Parquet person records, oldest first, across files in file name order.

    Records are deduplicated, and ``pos`` is a person's global position.
    """
    require_new_output(spark, output)
    records = spark.read.schema(SCHEMAS["people"]).parquet(people)
    return write_in_order(
        ranking.total_order_sort(records, OLDEST_FIRST, distinct=True), output
    )


def series_sort(
    spark: SparkSession, quotes: str, output: str, split_groups: bool = False
) -> DataFrame:
    """Write Parquet quotes so that each company's history is in a single file, sorted by time.

    Quotes are deduplicated, and ``pos`` is a quote's position within its company. With
    ``split_groups``, a large history can span consecutive files.
    """
    require_new_output(spark, output)
    quotes_df = (
        spark.read.schema(SCHEMAS["prices"])
        .parquet(quotes)
        .select(*QUOTE_COLUMNS)
        .filter("company IS NOT NULL")
    )
    sorted_df = ranking.series_sort(
        quotes_df, "company", TIME_ORDER, distinct=True, split_groups=split_groups
    )
    return write_in_order(sorted_df, output)


def word_index(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Build an inverted index of Parquet text lines, sorted by word and line id across files in file name order.

    A frequent word can span consecutive files, which avoids skewing a single write task.
    """
    require_new_output(spark, output)
    postings = word_postings(spark.read.schema(SCHEMAS["text_lines"]).parquet(lines))
    sort_columns = ["word", "line_id"]
    return write_in_order(
        postings.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        output,
    )
