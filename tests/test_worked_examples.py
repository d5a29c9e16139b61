"""Tests the catalog queries on small inputs against hand-computed results. All test data is synthetic."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from keyweave.queries.catalog import all_queries
from tests import made_up_tables
from tests.compare import assert_rows_equal


def noon_on_day(day_offset: int) -> datetime:
    return datetime(2024, 1, 1, 12) + timedelta(days=day_offset)


def date_on_day(day_offset: int) -> date:
    return noon_on_day(day_offset).date()


def with_reversed_pairs(*rows: tuple) -> list[tuple]:
    return [*rows, *[(b, a, *rest) for a, b, *rest in rows]]


LAST_MICROSECOND = datetime(2400, 1, 1, 23, 59, 59, 999_999)
TEXT = [
    (1, noon_on_day(0), "a b a b"),
    (2, noon_on_day(0), " a\tc"),
    (3, LAST_MICROSECOND, "a b"),
    (4, None, "b"),
    (5, None, None),
]
TEXT += [(6, None, "a b a b"), (10, noon_on_day(1), "a c d")]
BO = (1, "Bo", 30, "F")
AL = (2, "Al", 30, "F")
NAMELESS = (3, None, 41, "F")
AGELESS = (4, "Cy", None, "M")
TWO_LINES = (5, "D\ny", 9, None)
# (quote ID, company, day offset, price). In SMALL_TABLES, quote 2 arrives a day late and quote 3 is duplicated.
QUOTES = [(1, "A", 0, 10.0), (2, "A", 29, 20.0), (3, "A", 29, 40.0), (4, "A", 30, 5.0)]
QUOTES += [(5, "B", 0, 8.0), (6, "B", 30, None), (7, "B", 31, 4.0)]

SMALL_TABLES = {
    "people_lines": [("f", "Ann,+07,F,x"), ("f", "Bo,3,,"), ("f", "Cy,3.5,M")],
    "price_lines": [
        ("f", "A,2024-02-30,1"),
        ("f", "A,1970-01-02,3."),
        ("f", ",1970-01-01, -.5 ,x"),
    ]
    + [("g", "A,1970-01-01,1e"), ("g", "A,1")],
    "graph_lines": [("f", "u,7 007  7 u,x"), ("f", "v,"), ("f", ",u")],
    "friend_lines": [("f", "007\t3,,+2,3 9"), ("f", "4"), ("f", " 1 2")],
    "text_lines": [
        (line_id, "fg"[line_id > 2], timestamp, line)
        for line_id, timestamp, line in TEXT
    ],
    "documents": [(1, "a b\ra c", "en"), (2, "a b", "de"), (3, "a b", None)],
    "people": [BO, BO, AL, NAMELESS, AGELESS, TWO_LINES],
    "prices": [
        (n, company, date_on_day(d), price, noon_on_day(d + (n == 2)))
        for n, company, d, price in [*QUOTES, QUOTES[2]]
    ],
    "friend_lists": [
        ("h", ["b", "a", "a", None, ""]),
        ("h", ["b", "c"]),
        ("k", ["a"]),
        ("m", None),
        ("", ["a"]),
    ],
    # Users 1, 2 and 3 form a triangle; user 4 is connected only to user 3.
    "friend_edges": [
        (1, 2, noon_on_day(1)),
        (2, 1, noon_on_day(5)),
        (1, 3, noon_on_day(2)),
        (3, 2, noon_on_day(3)),
        (3, 4, None),
    ]
    + [(4, 4, noon_on_day(1)), (None, 1, noon_on_day(1))],
    "friend_changes": [(1, 4, 1, "add", noon_on_day(6)), (2, 2, 4, "add", None)]
    + [(3, 3, 2, "remove", noon_on_day(7)), (4, 2, 3, "add", noon_on_day(6))],
}

EXPECTED_FROM_SMALL = {
    "read_lines": [(line,) for _, _, line in TEXT if line],
    "write_text": [("(F,Bo,30)",), ("(F,Al,30)",), ("(F,null,41)",), ("(M,Cy,null)",)],
    "read_people": [
        ("Ann,+07,F,x", "ok", "Ann", 7, "F"),
        ("Bo,3,,", "short_line", None, None, None),
        ("Cy,3.5,M", "bad_age", None, None, None),
    ],
    "read_series": [
        ("A,2024-02-30,1", "bad_date", None, None, None, None),
        ("A,1970-01-02,3.", "ok", "A", date(1970, 1, 2), 86_400_000, 3.0),
        (",1970-01-01, -.5 ,x", "ok", "", date(1970, 1, 1), 0, -0.5),
        ("A,1970-01-01,1e", "bad_price", None, None, None, None),
        ("A,1", "short_line", None, None, None, None),
    ],
    "price_file_faults": [
        ("f", "bad_date", 1, 1 / 3, "A,2024-02-30,1"),
        ("g", "bad_price", 1, 0.5, "A,1970-01-01,1e"),
        ("g", "short_line", 1, 0.5, "A,1"),
    ],
    "stream_price_load": [
        ("f", 2, 1, date(1970, 1, 1), date(1970, 1, 2)),
        ("g", 0, 2, None, None),
    ],
    "read_adjacency_str": [
        ("u,7 007  7 u,x", "ok", "u", ["007", "7", "u"]),
        ("v,", "ok", "v", []),
        (",u", "malformed", None, None),
    ],
    "read_adjacency_int": [
        ("007\t3,,+2,3 9", "ok", 7, [2, 3]),
        ("4", "ok", 4, []),
        (" 1 2", "malformed", None, None),
    ],
    "distinct_by": [(30, 2, "Al", "F"), (41, 3, None, "F"), (9, 5, "D\ny", None)],
    "total_order_sort": [
        (*NAMELESS, 1),
        (*AL, 2),
        (*BO, 3),
        (*TWO_LINES, 4),
        (*AGELESS, 5),
    ],
    "top_n_per_group": [
        ("F", 1, 3, None, 41),
        ("F", 2, 2, "Al", 30),
        ("F", 3, 1, "Bo", 30),
    ],
    "age_distribution": [("F", 30, 2, 2 / 3, 2 / 3), ("F", 41, 1, 1 / 3, 1.0)],
    "stream_top_n": [
        ("oldest", pos, *person)
        for pos, person in enumerate([NAMELESS, AL, BO, TWO_LINES], 1)
    ]
    + [
        ("youngest_distinct", pos, *person)
        for pos, person in enumerate([TWO_LINES, AL, NAMELESS], 1)
    ],
    "series_sort": [
        (n, company, date_on_day(d), price, n if company == "A" else n - 4)
        for n, company, d, price in QUOTES
    ],
    "moving_sum_count": [
        (1, "A", 10.0, 1),
        (2, "A", 30.0, 2),
        (3, "A", 60.0, 2),
        (4, "A", 45.0, 2),
    ]
    + [(5, "B", 8.0, 1), (6, "B", 8.0, 1), (7, "B", 4.0, 1)],
    "sum_by_key": [
        ("A", date_on_day(0), 1, 10.0),
        ("A", date_on_day(29), 2, 45.0),
        ("A", date_on_day(30), 1, 22.5),
    ]
    + [("B", date_on_day(0), 1, 8.0), ("B", date_on_day(31), 1, 6.0)],
    "moving_average_unkeyed": [
        (1, "A", 10.0),
        (2, "A", 15.0),
        (3, "A", 30.0),
        (4, "A", 22.5),
    ]
    + [(5, "B", 6.5), (7, "B", 6.0)],
    "stream_moving_average": [
        (1, "A", date_on_day(0), 10.0),
        (2, "A", date_on_day(29), 15.0),
        (3, "A", date_on_day(29), 30.0),
    ]
    + [
        (4, "A", date_on_day(30), 22.5),
        (5, "B", date_on_day(0), 8.0),
        (7, "B", date_on_day(31), 6.0),
    ],
    "moving_average_wide": [
        (1, "A", 1, 10.0, 10.0, 10.0),
        (2, "A", 2, 15.0, 10.0, 20.0),
        (3, "A", 3, 70 / 3, 10.0, 40.0),
        (4, "A", 4, 75 / 4, 5.0, 40.0),
        (5, "B", 1, 8.0, 8.0, 8.0),
        (7, "B", 2, 6.0, 4.0, 8.0),
    ],
    "moving_average_by_days": [
        ("A", date_on_day(0), 1, 10.0),
        ("A", date_on_day(29), 3, 70 / 3),
        ("A", date_on_day(30), 3, 65 / 3),
    ]
    + [("B", date_on_day(0), 1, 8.0), ("B", date_on_day(31), 1, 4.0)],
    "exponential_moving_average": [
        (1, "A", 10.0),
        (2, "A", 11.0),
        (3, "A", 13.9),
        (4, "A", 13.01),
    ]
    + [(5, "B", 8.0), (7, "B", 7.6)],
    "moving_average_backfill": [(2, "A", None, 15.0), (3, "A", 25.0, 30.0)],
    "daily_price_bars": [("A", date_on_day(29), 20.0, 40.0, 20.0, 40.0, 30.0, 2)]
    + [
        (company, date_on_day(d), *[price] * 5, 1)
        for n, company, d, price in QUOTES
        if n in (1, 4, 5, 7)
    ],
    "daily_close_upsert": [
        (company, date_on_day(d), n, price, noon_on_day(d))
        for n, company, d, price in QUOTES
        if n not in (2, 6)
    ],
    "daily_close_filled": [
        ("A", date_on_day(0), date_on_day(0), 10.0),
        ("A", date_on_day(29), date_on_day(29), 40.0),
        ("A", date_on_day(30), date_on_day(30), 5.0),
    ]
    + [
        *[("B", date_on_day(d), date_on_day(0), 8.0) for d in (0, 29, 30)],
        ("B", date_on_day(31), date_on_day(31), 4.0),
    ],
    "company_risk": [
        ("A", 2, math.log(4 / 0.125) / math.sqrt(2), 1.0, 0.875),
        ("B", 0, None, None, 0.5),
    ],
    "top_daily_movers": [
        (date_on_day(29), 1, "A", 40.0, 4.0),
        (date_on_day(30), 1, "A", 5.0, 0.125),
        (date_on_day(31), 1, "B", 4.0, 0.5),
    ],
    "lowest_prices_per_company": [
        ("A", 1, 5.0, date_on_day(30), 4),
        ("A", 2, 10.0, date_on_day(0), 1),
        ("A", 3, 20.0, date_on_day(29), 2),
    ]
    + [
        ("A", 4, 40.0, date_on_day(29), 3),
        ("B", 1, 4.0, date_on_day(31), 7),
        ("B", 2, 8.0, date_on_day(0), 5),
    ],
    "bigrams": [
        (line_id, pos, *pair)
        for line_id in (1, 6)
        for pos, pair in enumerate(["ab", "ba", "ab"], 1)
    ]
    + [(2, 1, "a", "c"), (3, 1, "a", "b"), (10, 1, "a", "c"), (10, 2, "c", "d")],
    "word_index": [
        ("a", 1, [1, 3], 5),
        ("a", 6, [1, 3], 5),
        *[("a", line_id, [1], 5) for line_id in (2, 3, 10)],
    ]
    + [("b", 1, [2, 4], 4), ("b", 6, [2, 4], 4), ("b", 3, [2], 4), ("b", 4, [1], 4)]
    + [("c", 2, [2], 2), ("c", 10, [2], 2), ("d", 10, [3], 1)],
    "bigram_counts": [("a", "b", 5), ("a", "c", 2), ("b", "a", 2), ("c", "d", 1)],
    "stream_relative_frequency": [
        ("a", "b", 5, 5 / 7),
        ("a", "c", 2, 2 / 7),
        ("b", "a", 2, 1.0),
        ("c", "d", 1, 1.0),
    ],
    "marginal_counts": [("a", 7), ("b", 2), ("c", 1)],
    "top_bigrams": [
        (1, "a", "b", 5),
        (2, "a", "c", 2),
        (3, "b", "a", 2),
        (4, "c", "d", 1),
    ],
    "top_next_words": [
        ("a", 1, "b", 5, 5 / 7),
        ("a", 2, "c", 2, 2 / 7),
        ("b", 1, "a", 2, 1.0),
        ("c", 1, "d", 1, 1.0),
    ],
    "completion_hit_rate": [(1, 0, 0.0, 0.0), (2, 1, 0.5, 0.5)],
    "neighbour_frequency": [
        ("a", neighbour, n, n / 14) for neighbour, n in zip("abcd", (4, 7, 2, 1))
    ]
    + [
        ("b", "a", 7, 7 / 11),
        ("b", "b", 4, 4 / 11),
        ("c", "a", 2, 2 / 3),
        ("c", "d", 1, 1 / 3),
    ]
    + [("d", "a", 1, 0.5), ("d", "c", 1, 0.5)],
    "trigram_frequency": [(*"aba", 2, 1.0), (*"bab", 2, 1.0), (*"acd", 1, 1.0)],
    "collocations": [("a", "b", 5, 5 * 10 / (7 * 5))],
    "relative_frequency_by_lang": [
        ("en", "a", "b", 1, 0.5),
        ("en", "a", "c", 1, 0.5),
        ("de", "a", "b", 1, 1.0),
    ],
    "stream_trending_bigrams": [
        (date_on_day(0), 1, "a", "b", 2, 2),
        (date_on_day(0), 2, "a", "c", 1, 1),
        (date_on_day(0), 3, "b", "a", 1, 1),
    ]
    + [(date_on_day(1), 1, "c", "d", 1, 1), (date(2400, 1, 1), 1, "a", "b", 1, 1)],
    "other_friends": [
        ("h", "a", ["b"]),
        ("h", "b", ["a"]),
        ("h", "b", ["c"]),
        ("h", "c", ["b"]),
        ("k", "a", []),
    ],
    "intersect_by_key": [("h", ["b"]), ("k", ["a"])],
    "union_by_key": [("h", ["a", "b", "c"]), ("k", ["a"]), ("m", [])],
    "merge_multimaps": [
        ("a", [("h", ["b"]), ("k", [])]),
        ("b", [("h", ["a", "c"])]),
        ("c", [("h", ["b"])]),
    ],
    "invert_multimap": with_reversed_pairs(("a", "b", ["h"]), ("b", "c", ["h"])),
    "undirected_pairs": [
        (1, 2, True, noon_on_day(1)),
        (1, 3, False, noon_on_day(2)),
        (2, 3, False, noon_on_day(3)),
        (3, 4, False, None),
    ],
    "two_hop": with_reversed_pairs(
        (2, 3, 1), (1, 3, 2), (1, 2, 3), (1, 4, 3), (2, 4, 3)
    ),
    "common_friends_directed": [
        (1, 2, 0, []),
        (1, 3, 1, [2]),
        (2, 3, 1, [4]),
        (3, 4, 1, [2]),
    ],
    "common_friends_on_request": [(1, 4, 1, [3]), (2, 3, 1, [1])],
    "suggest_friends_directed": [(2, 3, 1, [1]), *with_reversed_pairs((2, 4, 1, [3]))],
    "top_suggestions": [
        (*suggestion, 1, [3])
        for suggestion in [(1, 1, 4), (2, 1, 4), (4, 1, 1), (4, 2, 2)]
    ],
    "weighted_suggestions": [
        (*suggestion, 1 / math.log(3))
        for suggestion in [(1, 1, 4), (2, 1, 4), (4, 1, 1), (4, 2, 2)]
    ],
    "suggestion_hit_rate": [(1, 3, 2, 2 / 3), (2, 1, 0, 0.0)],
    "friendship_strength": [
        (1, 2, 1, 1, 1.0),
        (1, 3, 1, 2, 0.5),
        (2, 3, 1, 2, 0.5),
        (3, 4, 0, 2, 0.0),
    ],
    "clustering_coefficient": [
        (1, 2, 1, 1.0),
        (2, 2, 1, 1.0),
        (3, 3, 1, 1 / 3),
        (4, 1, 0, 0.0),
    ],
    "mutual_friends_when_linked": [
        (1, 2, noon_on_day(1), 0, 1),
        (1, 3, noon_on_day(2), 0, 1),
        (2, 3, noon_on_day(3), 1, 1),
    ],
    "friendship_merge": [(1, 2, None), (1, 3, None), (3, 4, None), (1, 4, 1)],
    "suggestions_refresh": with_reversed_pairs((1, 4, 1, 0), (2, 3, 0, 1)),
    "stream_friend_sets": [
        (1, 3, [2, 3, 4]),
        (2, 1, [1]),
        (3, 2, [1, 4]),
        (4, 2, [1, 3]),
    ],
    "stream_common_friends": [
        (1, 2, 1, [3]),
        (1, 3, 1, [2]),
        (2, 3, 1, [1]),
        (3, 4, 0, []),
    ],
    "degree_distribution": [(1, 1, 0.25, 0), (2, 2, 0.5, 4), (3, 1, 0.25, 6)],
    "friend_age_mixing": [(30, 30, 2, 0.5), (30, 40, 2, 0.5), (40, 30, 2, 1.0)],
}

# Closing prices by company and day offset. The "jump" series spike at the 20th and 21st close,
# and the "climb" series yield 9, 10 and 11 forecast samples.
CLOSES = {
    "jump20": dict(enumerate([10.0] * 19 + [30.0])),
    "jump21": dict(enumerate([10.0] * 20 + [30.0])),
    **{
        f"climb{samples}": {d: 101.0 + d for d in range(samples + 2)}
        for samples in (9, 10, 11)
    },
    "gaps": {0: 1.0, 6: 2.0, 11: 3.0},
}
LONG_TABLES = {
    "prices": [
        (100 * company_index + d, company, date_on_day(d), close, noon_on_day(d))
        for company_index, (company, closes) in enumerate(CLOSES.items())
        for d, close in closes.items()
    ]
}
EXPECTED_FROM_LONG = {
    "moving_average_crossovers": [("jump21", date_on_day(20), "up", 14.0, 11.0)],
    "price_spikes": [
        (19, "jump20", date_on_day(19), 30.0, 10.0),
        (120, "jump21", date_on_day(20), 30.0, 10.0),
    ],
    "price_forecast": [
        ("climb10", 10, 1.0, 1.5, 113.0),
        ("climb11", 11, 1.0, 1.5, 114.0),
    ],
    "price_forecast_backtest": [("climb11", 1, 0.0, 1.0)],
    "trading_gaps": [("gaps", date_on_day(0), date_on_day(6), 5, 2.0)],
}
EXPECTED = EXPECTED_FROM_SMALL | EXPECTED_FROM_LONG


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected query. Queries run concurrently because each uses only about one core."""
    small_dir, long_dir = (
        made_up_tables.write(tmp_path_factory.mktemp("worked"), tables)
        for tables in (SMALL_TABLES, LONG_TABLES)
    )

    def run_query(name: str):
        return all_queries()[name](
            spark, long_dir if name in EXPECTED_FROM_LONG else small_dir
        ).toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_result(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name])
