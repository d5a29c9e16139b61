"""Shared input readers and SQL fragments for the query modules."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.operators.graph.edges import build_friendships
from keyweave.sources.tables import read_table


def read_friend_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read ``friend_edges`` as friendship pairs ``(a, b)``."""
    return build_friendships(read_table(spark, sf_dir, "friend_edges"))


PRICE_LINES_CTE = r"""
price_fields AS (
    SELECT file_name, line, string_split(line, ',') AS f,
           CASE WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\d') AND f[2] >= '0001' THEN try_cast(f[2] AS DATE) END AS d,
           CASE WHEN regexp_full_match(trim(f[3], ' '), 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(f[3] AS DOUBLE) END AS p,
           CASE WHEN len(f) < 3 THEN 'short_line' WHEN d IS NULL THEN 'bad_date'
                WHEN p IS NULL THEN 'bad_price' ELSE 'ok' END AS status
    FROM price_lines),
parsed AS (
    SELECT file_name, line, status, if(status = 'ok', f[1], NULL) AS company,
           if(status = 'ok', d, NULL) AS trade_date, if(status = 'ok', p, NULL) AS price
    FROM price_fields)"""

QUOTES_CTE = """
dated AS (SELECT DISTINCT * FROM prices WHERE company IS NOT NULL AND trade_date IS NOT NULL),
finite AS (SELECT * FROM dated WHERE isfinite(price)),
positive AS (SELECT * FROM finite WHERE price > 0),
closes AS (SELECT company, trade_date, arg_max(price, quote_id) AS close_price FROM positive GROUP BY ALL),
means AS (
    SELECT *, avg(price) OVER (PARTITION BY company ORDER BY trade_date, quote_id ROWS 1 PRECEDING) AS mean
    FROM finite)"""

LINE_WORDS_SQL = r"regexp_extract_all(line, '[^\t\n\v\f\r ]+')"

WORD_PAIRS_CTE = f"""
worded AS (SELECT *, {LINE_WORDS_SQL} AS w FROM text_lines),
pairs AS (
    SELECT line_id, written_at, unnest(range(1, len(w)))::INT AS pos, unnest(w[:-2]) AS w1, unnest(w[2:]) AS w2
    FROM worded WHERE len(w) >= 2),
counts AS (SELECT w1, w2, count(*) AS n FROM pairs GROUP BY ALL)"""

# Requires a relation records(user_id, friend_id).
NETWORK_CTE = """
listed AS (SELECT DISTINCT user_id AS id, friend_id AS friend FROM records WHERE user_id <> friend_id),
arcs AS (SELECT id, friend FROM listed UNION SELECT friend, id FROM listed),
degrees AS (SELECT id, count(*) AS degree FROM arcs GROUP BY id),
paths AS (
    SELECT x.friend AS id, y.friend AS candidate, x.id AS via
    FROM arcs x JOIN arcs y ON x.id = y.id AND x.friend <> y.friend),
shared AS (SELECT id, candidate, count(*) AS n, list(via ORDER BY via) AS mutual FROM paths GROUP BY ALL),
suggested AS (SELECT * FROM shared s ANTI JOIN arcs e ON e.id = s.id AND e.friend = s.candidate),
in_common AS (
    SELECT e.id AS a, e.friend AS b, coalesce(n, 0) AS n, coalesce(mutual, []) AS common
    FROM arcs e LEFT JOIN shared s ON e.id = s.id AND e.friend = s.candidate WHERE e.id < e.friend)"""

FRIEND_EDGES_CTE = f"records AS (SELECT * FROM friend_edges), {NETWORK_CTE}"

CHANGED_NETWORK_CTE = f"""{FRIEND_EDGES_CTE},
last_changes AS (
    SELECT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b, change_id, change_kind
    FROM friend_changes WHERE user_id <> friend_id AND changed_at IS NOT NULL AND change_kind IN ('add', 'remove')
    QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY changed_at DESC, change_id DESC) = 1),
final_pairs AS (
    SELECT a, b, change_id
    FROM (SELECT id AS a, friend AS b FROM arcs WHERE id < friend) FULL JOIN last_changes USING (a, b)
    WHERE change_kind IS DISTINCT FROM 'remove'),
final_arcs AS (SELECT a AS id, b AS friend FROM final_pairs UNION ALL SELECT b, a FROM final_pairs)"""
