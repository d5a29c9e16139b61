"""Queries that run the file-based jobs on tables of raw lines, which are first written back to text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.jobs import friends, people, prices, text
from keyweave.jobs.loads import load
from keyweave.plans.scratch import scratch_path
from keyweave.queries.inputs import NETWORK_CTE, PRICE_LINES_CTE, WORD_PAIRS_CTE
from keyweave.sources import lines
from keyweave.sources.formats import parse_series
from keyweave.sources.quarantine import parse_error_report
from keyweave.sources.tables import read_table

PEOPLE_LINES_CTE = r"""
people_fields AS (
    SELECT line, string_split(rtrim(line, ','), ',') AS f,
           CASE WHEN regexp_full_match(f[2], '[+-]?\d+') THEN try_cast(f[2] AS INT) END AS years,
           CASE WHEN len(f) < 3 THEN 'short_line' WHEN years IS NULL THEN 'bad_age' ELSE 'ok' END AS status
    FROM people_lines),
parsed AS (
    SELECT line, status, if(status = 'ok', f[1], NULL) AS name, if(status = 'ok', years, NULL) AS age,
           if(status = 'ok', f[3], NULL) AS sex
    FROM people_fields),
valid AS (SELECT name, age, sex FROM parsed WHERE status = 'ok')"""

GRAPH_LINES_CTE = """
graph_fields AS (SELECT line, string_split(line, ',') AS f, len(f) > 1 AND f[1] <> '' AS ok FROM graph_lines),
parsed AS (
    SELECT line, if(ok, 'ok', 'malformed') AS status, if(ok, f[1], NULL) AS id,
           if(ok, list_sort(list_distinct([x FOR x IN string_split(f[2], ' ') IF x <> ''])), NULL) AS friends
    FROM graph_fields),
records AS (SELECT id AS user_id, unnest(friends) AS friend_id FROM parsed)"""

FRIEND_LINES_CTE = r"""
friend_tokens AS (
    SELECT line, [f[1]] || [x FOR x IN string_split(coalesce(f[2], ''), ',') IF x <> ''] AS tokens
    FROM (SELECT line, regexp_split_to_array(line, '[\t\n\v\f\r ]+') AS f FROM friend_lines)),
friend_ids AS (
    SELECT line, [if(regexp_full_match(x, '[+-]?\d+'), try_cast(x AS BIGINT), NULL) FOR x IN tokens] AS ids
    FROM friend_tokens),
parsed AS (
    SELECT line, if(list_count(ids) = len(ids), 'ok', 'malformed') AS status, if(status = 'ok', ids[1], NULL) AS id,
           if(status = 'ok', list_sort(list_distinct(ids[2:])), NULL) AS friends
    FROM friend_ids),
records AS (SELECT id AS user_id, unnest(friends) AS friend_id FROM parsed)"""


def _write_text_files(spark: SparkSession, sf_dir: str, table: str) -> str:
    """Write a table's lines to text files and return a glob pattern that matches them."""
    output_dir = scratch_path(spark, table)
    lines_df = read_table(spark, sf_dir, table, spread=True).filter("line IS NOT NULL")
    # Each row is a single line, so treat any embedded line break as whitespace.
    lines.write_lines(
        lines_df.select(F.regexp_replace("line", r"[\r\n]", " ").alias("line")),
        output_dir,
    )
    return f"{output_dir}/part-*"


def _new_quarantine_path(spark: SparkSession) -> str:
    return scratch_path(spark, "quarantine")


def _load_via_text_files(
    spark: SparkSession, sf_dir: str, table: str, line_format: str
) -> DataFrame:
    input_glob = _write_text_files(spark, sf_dir, table)
    return load(
        spark,
        line_format,
        input_glob,
        scratch_path(spark, line_format),
        _new_quarantine_path(spark),
    )


def read_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read every line of a set of text files, including empty and duplicate lines."""
    return lines.read_lines(
        spark, _write_text_files(spark, sf_dir, "text_lines")
    ).select("line")


READ_LINES_SQL = "SELECT line FROM text_lines WHERE line IS NOT NULL"


def write_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the deduplicated people as ``(sex,name,age)`` lines and return the lines written."""
    output_dir = scratch_path(spark, "people-export")
    lines.write_text(
        read_table(spark, sf_dir, "people").distinct(),
        output_dir,
        people.OUTPUT_FIELDS,
        _new_quarantine_path(spark),
    )
    return lines.read_lines(spark, output_dir).select("line")


WRITE_TEXT_SQL = r"""
SELECT format('({},{},{})', coalesce(sex, 'null'), coalesce(name, 'null'), coalesce(age::TEXT, 'null')) AS line
FROM (SELECT DISTINCT * FROM people) WHERE NOT regexp_matches(line, '[\r\n]')"""


def read_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the people files into a typed table and return every line with its parse status."""
    return _load_via_text_files(spark, sf_dir, "people_lines", "people")


READ_PEOPLE_SQL = f"WITH {PEOPLE_LINES_CTE} SELECT * FROM parsed"


def read_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the price files into a typed table and return every line with its parse status."""
    return _load_via_text_files(spark, sf_dir, "price_lines", "series")


READ_SERIES_SQL = f"""WITH {PRICE_LINES_CTE}
SELECT line, status, company, trade_date, epoch_ms(trade_date::TIMESTAMP) AS epoch_ms, price FROM parsed"""


def price_file_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the parse errors in each price file by type, with an example line to report to the supplier."""
    return parse_error_report(
        parse_series(read_table(spark, sf_dir, "price_lines", spread=True))
    )


PRICE_FILE_FAULTS_SQL = f"""WITH {PRICE_LINES_CTE}
SELECT file_name, status, count(*) AS n, n / any_value(lines) AS share, min(line) AS example
FROM parsed JOIN (SELECT file_name, count(*) AS lines FROM price_lines GROUP BY ALL) USING (file_name)
WHERE status <> 'ok' GROUP BY file_name, status"""


def read_adjacency_str(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the string-ID adjacency lists into a table of friend sets and return every line with its parse status."""
    return _load_via_text_files(spark, sf_dir, "graph_lines", "adjacency_str")


READ_ADJACENCY_STR_SQL = f"WITH {GRAPH_LINES_CTE} SELECT * FROM parsed"


def read_adjacency_int(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the integer-ID adjacency lists into a table of friend sets and return every line with its parse status."""
    return _load_via_text_files(spark, sf_dir, "friend_lines", "adjacency_int")


READ_ADJACENCY_INT_SQL = f"WITH {FRIEND_LINES_CTE} SELECT * FROM parsed"


def secondary_sort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the people to text files, grouped by sex and sorted by age descending, and number the rows in each group."""
    input_glob = _write_text_files(spark, sf_dir, "people_lines")
    return people.secondary_sort(
        spark,
        input_glob,
        scratch_path(spark, "sorted-people"),
        quarantine=_new_quarantine_path(spark),
    )


SECONDARY_SORT_SQL = f"""WITH {PEOPLE_LINES_CTE}
SELECT sex, row_number() OVER (PARTITION BY sex ORDER BY age DESC, name) AS pos, name, age,
       '(' || sex || ',' || name || ',' || age || ')' AS out_line
FROM valid"""


def top_n(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten oldest people in the people files."""
    return people.top_n(
        spark,
        _write_text_files(spark, sf_dir, "people_lines"),
        quarantine=_new_quarantine_path(spark),
    )


TOP_N_SQL = f"""WITH {PEOPLE_LINES_CTE}
SELECT row_number() OVER (ORDER BY age DESC, name, sex)::INT AS pos, name, age, sex FROM valid QUALIFY pos <= 10"""


def bottom_n_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one person for each of the ten lowest distinct ages in the people files."""
    return people.bottom_n_distinct(
        spark,
        _write_text_files(spark, sf_dir, "people_lines"),
        quarantine=_new_quarantine_path(spark),
    )


BOTTOM_N_DISTINCT_SQL = f"""WITH {PEOPLE_LINES_CTE},
one_per_age AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY age ORDER BY name, sex) = 1)
SELECT row_number() OVER (ORDER BY age)::INT AS pos, age, name, sex FROM one_per_age QUALIFY pos <= 10"""


def moving_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid record in the price files with the moving average of its company's last two prices."""
    return prices.moving_average(
        spark,
        _write_text_files(spark, sf_dir, "price_lines"),
        quarantine=_new_quarantine_path(spark),
    )


MOVING_AVERAGE_SQL = f"""WITH {PRICE_LINES_CTE}
SELECT company, row_number() OVER w AS pos, trade_date, price, avg(price) OVER w AS mean
FROM parsed WHERE status = 'ok'
WINDOW w AS (PARTITION BY company ORDER BY trade_date, price ROWS 1 PRECEDING)"""


def relative_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the relative frequency of each bigram in the text files, given its first word."""
    return text.relative_frequency(
        spark, _write_text_files(spark, sf_dir, "text_lines")
    )


RELATIVE_FREQUENCY_SQL = f"WITH {WORD_PAIRS_CTE} SELECT w1, w2, n / sum(n) OVER (PARTITION BY w1) AS freq FROM counts"


def common_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the common friends of each pair of friends in the string-ID adjacency lists."""
    return friends.common_friends(
        spark,
        _write_text_files(spark, sf_dir, "graph_lines"),
        quarantine=_new_quarantine_path(spark),
    )


COMMON_FRIENDS_SQL = f"WITH {GRAPH_LINES_CTE}, {NETWORK_CTE} SELECT * FROM in_common"


def friend_circles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each user's friends into circles connected by common friends, using the string-ID adjacency lists."""
    return friends.friend_circles(
        spark,
        _write_text_files(spark, sf_dir, "graph_lines"),
        quarantine=_new_quarantine_path(spark),
    )


def suggest_friends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each user's non-friends two hops away and their mutual friends, using the integer-ID adjacency lists."""
    return friends.suggest_friends(
        spark,
        _write_text_files(spark, sf_dir, "friend_lines"),
        quarantine=_new_quarantine_path(spark),
    )


SUGGEST_FRIENDS_SQL = f"WITH {FRIEND_LINES_CTE}, {NETWORK_CTE} SELECT * FROM suggested"


def suggestions_by_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one record per user that lists every suggested friend and their mutual friends."""
    return friends.suggestions_by_user(
        spark,
        _write_text_files(spark, sf_dir, "friend_lines"),
        quarantine=_new_quarantine_path(spark),
    )


SUGGESTIONS_BY_USER_SQL = f"""WITH {FRIEND_LINES_CTE}, {NETWORK_CTE},
users AS (SELECT id FROM parsed WHERE status = 'ok' UNION SELECT friend_id FROM records),
entries AS (SELECT id, list(struct_pack(candidate, mutual) ORDER BY candidate) AS entries FROM suggested GROUP BY id)
SELECT id, coalesce(entries, []) AS suggestions FROM users LEFT JOIN entries USING (id)"""
