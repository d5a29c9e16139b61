"""Test the text file jobs end to end against hand-computed results. Malformed lines are synthetic test data."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from keyweave.cli import main
from keyweave.jobs import friends, loads, people, prices, text
from keyweave.plans.settings import HOT_GROUP_ROWS
from keyweave.sources import lines
from keyweave.sources.quarantine import MalformedInputError
from tests.compare import assert_rows_equal, collect_rows
from tests.measure import plan_text, written_frames

PEOPLE = (
    "p1,34,F\np2,19,M\np3,71,F\n",
    "p4,19,F\np5,71,M\n",
    "p6,25,M\np7,34,F\np8,52,M",
)

# Company, date, price, and the expected moving average with a window size of 2.
PRICES = [
    ("AAPL", "2013-10-03", 483.41, 483.41),
    ("AAPL", "2013-10-04", 483.03, 483.22),
    ("AAPL", "2013-10-07", 487.75, 485.39),
    ("AAPL", "2013-10-08", 480.94, 484.345),
    ("AAPL", "2013-10-09", 486.59, 483.765),
    ("GOOG", "2004-11-02", 194.87, 194.87),
    ("GOOG", "2004-11-03", 191.67, 193.27),
    ("GOOG", "2004-11-04", 184.70, 188.185),
    ("GOOG", "2013-07-17", 918.55, 551.625),
    ("GOOG", "2013-07-18", 910.68, 914.615),
    ("GOOG", "2013-07-19", 896.60, 903.64),
    ("IBM", "2013-09-25", 189.47, 189.47),
    ("IBM", "2013-09-26", 190.22, 189.845),
    ("IBM", "2013-09-27", 186.92, 188.57),
    ("IBM", "2013-09-30", 185.18, 186.05),
]

SENTENCES = """\
java is a great language
java is a programming language
java is green fun language
java is great
programming with java is fun
"""

TEXT_ID_LISTS = """\
100,200 300 400 500 600
200,100 300 400
300,100 200 400 500
400,100 200 300
500,100 300
600,100
"""

INTEGER_ID_LISTS = """\
1 2,3,4,5,6,7,8
2 1,3,4,5,7
3 1,2
4 1,2,6
5 1,2
6 1,4
7 1,2
8 1
"""

SUGGESTIONS = {
    1: {},
    2: {6: [1, 4], 8: [1]},
    3: {4: [1, 2], 5: [1, 2], 6: [1], 7: [1, 2], 8: [1]},
    4: {3: [1, 2], 5: [1, 2], 7: [1, 2], 8: [1]},
    5: {3: [1, 2], 4: [1, 2], 6: [1], 7: [1, 2], 8: [1]},
    6: {2: [1, 4], 3: [1], 5: [1], 7: [1], 8: [1]},
    7: {3: [1, 2], 4: [1, 2], 5: [1, 2], 6: [1], 8: [1]},
    8: {2: [1], 3: [1], 4: [1], 5: [1], 6: [1], 7: [1]},
}


def read_part_files(directory: Path) -> list[list[str]]:
    return [
        part.read_text(encoding="utf-8").splitlines()
        for part in sorted(directory.glob("part-*"))
    ]


@pytest.mark.parametrize("files", [1, 2, 10])
def test_secondary_sort_keeps_each_group_contiguous_in_one_file(
    spark, text_files, tmp_path, configure, files
):
    configure({"spark.sql.files.maxRecordsPerFile": 2})
    result = people.secondary_sort(
        spark, text_files(*PEOPLE), str(tmp_path / "out"), files
    )

    groups = defaultdict(list)
    for sex, _, _, _, line in sorted(collect_rows(result)):
        groups[sex].append(line)
    assert groups == {
        "F": ["(F,p3,71)", "(F,p1,34)", "(F,p7,34)", "(F,p4,19)"],
        "M": ["(M,p5,71)", "(M,p8,52)", "(M,p6,25)", "(M,p2,19)"],
    }
    part_files = read_part_files(tmp_path / "out")
    assert len(part_files) <= files
    assert sorted(filter(None, part_files)) in (
        [groups["F"] + groups["M"]],
        [groups["F"], groups["M"]],
    )
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_secondary_sort_can_split_group_across_consecutive_files(
    spark, text_files, tmp_path
):
    pattern = text_files("".join(f"p,{age},F\n" for age in range(400)))
    people.secondary_sort(
        spark, pattern, str(tmp_path / "out"), files=4, split_groups=True
    )
    part_files = read_part_files(tmp_path / "out")
    assert sum(part_files, []) == [f"(F,p,{age})" for age in reversed(range(400))]
    assert max(map(len, part_files)) < 150


def test_secondary_sort_writes_sliced_hot_group_to_one_file(
    spark, text_files, tmp_path, configure
):
    configure({HOT_GROUP_ROWS.key: 2_500})
    ages = [age * 7 % 10_000 for age in range(10_000)]
    pattern = text_files("".join(f"p,{age},F\n" for age in ages), "q,1,A\nq,1,M\nq,2,M")
    people.secondary_sort(spark, pattern, str(tmp_path / "out"), files=1)
    hot_group_lines = [f"(F,p,{age})" for age in sorted(ages, reverse=True)]
    assert read_part_files(tmp_path / "out") == [
        ["(A,q,1)", *hot_group_lines, "(M,q,2)", "(M,q,1)"]
    ]


def test_secondary_sort_rejects_existing_output_directory(spark, text_files, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        people.secondary_sort(spark, text_files(*PEOPLE), str(tmp_path / "out"))
    assert not list((tmp_path / "out").iterdir())


def test_failed_secondary_sort_writes_no_success_marker(
    spark, text_files, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        lines,
        "tuple_text",
        lambda _: F.expr("if(age = 19, raise_error('stopped'), name)"),
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        people.secondary_sort(spark, text_files(*PEOPLE), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "_SUCCESS").exists()


def test_top_n_allows_duplicate_ages(spark, text_files):
    result = people.top_n(spark, text_files(*PEOPLE), 3)
    assert_rows_equal(
        result, [(1, "p3", 71, "F"), (2, "p5", 71, "M"), (3, "p8", 52, "M")]
    )


@pytest.mark.parametrize(
    ("n", "names"),
    [(0, ""), (3, "p2 p6 p1"), (10, "p2 p6 p1 p8 p3"), (5000, "p2 p6 p1 p8 p3")],
)
def test_bottom_n_distinct_deduplicates_by_age(spark, text_files, n, names):
    result = people.bottom_n_distinct(spark, text_files(*PEOPLE), n)
    assert_rows_equal(result.select("pos", "name"), enumerate(names.split(), 1))


def test_moving_average_is_partitioned_by_company(spark, text_files):
    unsorted = [
        f"{company},{day},{price}\n" for company, day, price, _ in reversed(PRICES)
    ]
    result = prices.moving_average(
        spark, text_files("".join(unsorted[::2]), "".join(unsorted[1::2]))
    )
    assert_rows_equal(
        result.drop("pos"),
        [(company, date.fromisoformat(day), *rest) for company, day, *rest in PRICES],
    )


def test_moving_average_with_custom_window_size(spark, text_files):
    result = prices.moving_average(
        spark,
        text_files("".join(f"A,2024-01-0{day},{day}\n" for day in (4, 1, 3, 2))),
        3,
    )
    assert_rows_equal(
        result.select("pos", "mean"), [(1, 1.0), (2, 1.5), (3, 2.0), (4, 3.0)]
    )


@pytest.mark.parametrize(
    "contents",
    [[SENTENCES], SENTENCES.splitlines() * 2],
    ids=["one file", "doubled and spread"],
)
def test_relative_frequency(spark, text_files, contents):
    expected = {
        "a": {"great": 0.5, "programming": 0.5},
        "fun": {"language": 1.0},
        "great": {"language": 1.0},
        "green": {"fun": 1.0},
        "is": {"a": 0.4, "fun": 0.2, "great": 0.2, "green": 0.2},
        "java": {"is": 1.0},
        "programming": {"language": 0.5, "with": 0.5},
        "with": {"java": 1.0},
    }
    result = text.relative_frequency(spark, text_files(*contents))
    assert_rows_equal(
        result,
        [
            (w1, w2, freq)
            for w1, next_words in expected.items()
            for w2, freq in next_words.items()
        ],
    )


def test_common_friends(spark, text_files):
    expected = {
        "100 200": "300 400",
        "100 300": "200 400 500",
        "100 400": "200 300",
        "100 500": "300",
        "100 600": "",
        "200 300": "100 400",
        "200 400": "100 300",
        "300 400": "100 200",
        "300 500": "100",
    }
    result = friends.common_friends(spark, text_files(TEXT_ID_LISTS))
    assert_rows_equal(
        result,
        [
            (*pair.split(), len(common.split()), common.split())
            for pair, common in expected.items()
        ],
    )


def test_adjacency_lists_are_symmetrized_unless_directed(spark, text_files):
    pattern = text_files("1,1 2 3")
    assert_rows_equal(
        friends.common_friends(spark, pattern), [("1", "2", 0, []), ("1", "3", 0, [])]
    )
    assert_rows_equal(
        friends.common_friends(spark, pattern, directed=True),
        [("1", "2", 1, ["3"]), ("1", "3", 1, ["2"])],
    )
    pattern = text_files("1 2\n1 3\n3 2")
    assert_rows_equal(friends.suggest_friends(spark, pattern), [])
    assert_rows_equal(
        friends.suggest_friends(spark, pattern, directed=True), [(2, 3, 1, [1])]
    )
    assert_rows_equal(
        friends.suggestions_by_user(spark, pattern, directed=True),
        [(1, []), (2, [(3, [1])]), (3, [])],
    )


def test_suggest_friends(spark, text_files):
    expected = [
        (user, other, len(via), via)
        for user, candidates in SUGGESTIONS.items()
        for other, via in candidates.items()
    ]
    assert_rows_equal(
        friends.suggest_friends(spark, text_files(INTEGER_ID_LISTS)), expected
    )


def test_suggestions_by_user_keeps_users_without_suggestions(spark, text_files):
    result = friends.suggestions_by_user(spark, text_files(INTEGER_ID_LISTS, "9\n"))
    assert_rows_equal(
        result,
        [
            (user, list(candidates.items()))
            for user, candidates in {**SUGGESTIONS, 9: {}}.items()
        ],
    )


@pytest.mark.parametrize(
    ("job", "valid"),
    [
        (people.top_n, "p,1,F"),
        (people.bottom_n_distinct, "p,1,F"),
        (prices.moving_average, "A,2024-01-01,1"),
        (friends.common_friends, "a,b"),
        (friends.suggest_friends, "1 2"),
        (friends.suggestions_by_user, "1 2"),
    ],
)
def test_strict_job_quarantines_malformed_lines_and_fails(
    spark, text_files, tmp_path, job, valid
):
    quarantine_path = str(tmp_path / "quarantine")
    with pytest.raises(MalformedInputError, match="1.txt: 'nonsense'"):
        job(
            spark,
            text_files(valid, "nonsense"),
            quarantine=quarantine_path,
            strict=True,
        )
    assert_rows_equal(
        loads.show(spark, quarantine_path).select("line"), [("nonsense",)]
    )


def test_strict_secondary_sort_writes_only_when_input_is_valid(
    spark, text_files, tmp_path
):
    with pytest.raises(MalformedInputError):
        people.secondary_sort(
            spark, text_files("p,1,F\np,x,F"), str(tmp_path / "out"), strict=True
        )
    assert (
        people.secondary_sort(
            spark, text_files("p,1,F"), str(tmp_path / "out"), strict=True
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (people.top_n, {"n": -1}),
        (people.bottom_n_distinct, {"n": -1}),
        (people.secondary_sort, {"output": "unused", "files": 0}),
        (prices.moving_average, {"size": 0}),
    ],
)
def test_invalid_parameters_are_rejected_before_reading_input(spark, job, options):
    with pytest.raises(ValueError, match="must"):
        job(spark, "no such file", **options)


def test_load_is_idempotent(spark, text_files, tmp_path):
    pattern = text_files("p1,34,F,extra\np1,34,F\n\n", "p2,x,F")
    table_path = str(tmp_path / "people")
    for _ in range(2):
        assert loads.load(spark, "people", pattern, table_path).count() == 4
        assert_rows_equal(loads.show(spark, table_path), [("p1", 34, "F")] * 2)
        rejected_df = loads.show(spark, f"{table_path}/quarantine")
        assert_rows_equal(
            rejected_df.drop("file_name"), [("", "short_line"), ("p2,x,F", "bad_age")]
        )


def test_failed_strict_load_leaves_table_unchanged(spark, text_files, tmp_path):
    table_path = str(tmp_path / "sets")
    loads.load(
        spark, "adjacency_int", text_files("1 3,2,3\n9"), table_path, strict=True
    )
    with pytest.raises(MalformedInputError):
        loads.load(
            spark, "adjacency_int", text_files("5 6\n1 x"), table_path, strict=True
        )
    assert_rows_equal(loads.show(spark, table_path), [(1, [2, 3]), (9, [])])


@pytest.mark.parametrize(
    "command",
    [
        "top-n {}",
        "bottom-n-distinct {}",
        "moving-average {}",
        "common-friends {}",
        "suggestions-by-user {}",
    ]
    + ["secondary-sort {} {}/sorted", "load {} {}/table --format people"],
)
def test_job_scans_input_once(spark, text_files, tmp_path, command):
    arguments = command.format(text_files("Ann,3,F\n1 2"), tmp_path).split()
    with written_frames() as written_dfs:
        assert (
            main(
                [
                    *arguments,
                    "--quarantine",
                    f"{tmp_path}/rejected",
                    "--save",
                    f"{tmp_path}/result",
                ],
                spark,
            )
            == 0
        )
    plans = "".join(map(plan_text, written_dfs))
    assert plans.count("FileScan text") == 1
    assert arguments[0] != "secondary-sort" or plans.count("Window [") == 1


def test_load_result_is_unaffected_by_later_input_changes(spark, tmp_path):
    (tmp_path / "people.txt").write_text("Ann,3,F")
    result = loads.load(
        spark, "people", str(tmp_path / "people.txt"), str(tmp_path / "table")
    )
    (tmp_path / "people.txt").write_text("Bob,4,M")
    assert_rows_equal(result, [("Ann,3,F", "ok", "Ann", 3, "F")])


def test_malformed_line_count_is_logged_without_quarantine(spark, text_files, caplog):
    people.top_n(spark, text_files("Ann,3,F\nBob,old,M\nCy"))
    assert "2 malformed lines" in caplog.text and "Bob,old,M" in caplog.text
