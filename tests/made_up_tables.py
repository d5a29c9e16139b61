"""Small test tables of edge-case rows. All names, prices and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from keyweave.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
# The last two names sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    "Ada",
    "ada",
    " Ada",
    "",
    "Zoë",
    "Bo",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "\N{GRINNING FACE}",
]
LARGEST_ID = 2**63 - 1


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[data_type])
                for column, data_type in map(str.split, ddl.split(","))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows with nulls, duplicates, ties, extreme values and one hot key per table."""
    rng = random.Random(seed)
    user_ids = [-LARGEST_ID - 1, -5, LARGEST_ID, *range(30)]
    return {
        "people_lines": _assign_file_names(rng, _make_people_lines(rng)),
        "price_lines": _assign_file_names(rng, _make_price_lines(rng)),
        "graph_lines": _assign_file_names(rng, _make_graph_lines(rng)),
        "friend_lines": _assign_file_names(rng, _make_friend_lines(rng)),
        "text_lines": [
            (
                i - 20,
                rng.choice("abcd"),
                _random_timestamp(rng, 5),
                _random_sentence(rng),
            )
            for i in range(200)
        ],
        "documents": [
            (doc_id, _random_document(rng), rng.choice(["en", "EN", "", None]))
            for doc_id in range(40)
        ],
        "people": _with_duplicates(
            rng,
            [
                _random_person(rng, person_id)
                for person_id in [*user_ids[1:], *range(100, 190)]
            ],
        ),
        "prices": _with_duplicates(
            rng, [_random_quote(rng, quote_id) for quote_id in range(-10, 500)]
        ),
        "friend_lists": _with_duplicates(rng, [_random_upload(rng) for _ in range(40)]),
        "friend_edges": _with_duplicates(
            rng,
            [
                (*_random_user_pair(rng, user_ids), _random_timestamp(rng, 400))
                for _ in range(170)
            ],
        ),
        "friend_changes": _with_duplicates(
            rng,
            [_random_change(rng, change_id, user_ids[:18]) for change_id in range(150)],
        ),
    }


def _assign_file_names(rng: random.Random, lines: list[str]) -> list[tuple]:
    return _with_duplicates(
        rng,
        [
            (rng.choice(["a.txt", "a.txt", "b c.txt", "é/ü.txt", ""]), line)
            for line in lines
        ],
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[-1]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random, lookback_days: int) -> datetime | None:
    if rng.random() < 0.08:
        return None
    return datetime(2024, 12, 1, tzinfo=timezone.utc) - timedelta(
        hours=6 * rng.randrange(4 * lookback_days)
    )


def _make_people_lines(rng: random.Random) -> list[str]:
    edge_cases = [
        "",
        ",,,",
        "name,age,sex",
        "Bo,3",
        "Bo,3,",
        "Bo,3,,",
        "Bo,3,,x",
        ",3,F",
    ]
    edge_cases += ["Bo;3;F", '"Bo, Jr",3,M', "Bo,3,F,x"]
    ages = ["", " 5", "5 ", "+5", "-1", "-0", "007", "3.5", "1e2"]
    ages += [
        "2147483647",
        "2147483648",
        "-2147483648",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "5\x85",
    ]
    regular_lines = [
        f"{rng.choice(NAMES)},{rng.randrange(14)},{rng.choice(['F', 'F', 'M', 'f', 'F '])}"
        for _ in range(90)
    ]
    return [
        *edge_cases,
        "\N{BYTE ORDER MARK}Bo,4,M",
        *[f"Cy,{age},F" for age in ages],
        *regular_lines,
    ]


def _make_price_lines(rng: random.Random) -> list[str]:
    edge_cases = [
        "",
        "A",
        "A,2024-01-02",
        "A,,",
        ",2024-01-02,1",
        "company,date,price",
        " A,2024-01-02,1",
        "A,2024-01-02,1,x",
    ]
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-1-02",
        "2024-01-02 ",
        "2024-01-02T10",
        "0000-01-01",
        "1500-03-01",
    ]
    prices = ["NaN", " NaN ", "nan", "-NaN", "Infinity", "-.5", "3.", "+1.2e3"]
    prices += [".", "1e", "1d", "0x1", "\t1", "$1", "0"]
    regular_lines = [
        f"{rng.choice('AAABb')},2024-01-{rng.randint(1, 9):02},{rng.randint(1, 30) / 4}"
        for _ in range(90)
    ]
    return [
        *edge_cases,
        *[f"A,{day},1" for day in dates],
        *[f"A,2024-01-05,{price}" for price in prices],
        *regular_lines,
    ]


def _make_graph_lines(rng: random.Random) -> list[str]:
    ids = [name for name in NAMES if name.strip() == name != ""] + [
        "7",
        "007",
        "x\ty",
        *"klmnop",
    ]
    edge_cases = [
        "",
        "k",
        ",k l",
        "lone,",
        "k,k",
        "k,l  m ",
        "l,m,n o",
        " k,l",
        f"hub,{' '.join(ids)}",
    ]
    return edge_cases + [
        f"{rng.choice(ids)},{' '.join(rng.choices(ids, k=3))}" for _ in range(14)
    ]


def _make_friend_lines(rng: random.Random) -> list[str]:
    edge_cases = [
        "",
        " 1 2",
        "90",
        "91 ",
        "92 92",
        "93 ,",
        "1\t2,,3,",
        "1 2, 94",
        "1 95,x",
        "007 +8,-9",
        "1.0 2",
        "1\x0b4",
    ]
    large_cases = [
        f"2 {LARGEST_ID}",
        f"96 {LARGEST_ID + 1}",
        f"0 {','.join(map(str, range(20)))}",
    ]
    return (
        edge_cases
        + large_cases
        + [
            f"{rng.randrange(25)} {rng.randrange(25)},{rng.randrange(25)}"
            for _ in range(20)
        ]
    )


def _random_sentence(rng: random.Random) -> str | None:
    words = ["the", "the", "the", "The", "*", "!", "a\N{NO-BREAK SPACE}b"]
    words += ["é", "e\N{COMBINING ACUTE ACCENT}", *NAMES[-3:]]
    separators = [" ", " ", "  ", "\t", "\x0b", "\x0c"]
    line = "".join(
        rng.choice(words) + rng.choice(separators)
        for _ in range(rng.choice([0, 1, 2, 3, 8, 20]))
    )
    return rng.choice([line, line.strip(), line.strip(), f" {line}", None])


def _random_document(rng: random.Random) -> str | None:
    lines = [
        (_random_sentence(rng) or "")
        + rng.choice(["\n", "\r", "\r\n", "\N{LINE SEPARATOR}"])
        for _ in range(3)
    ]
    return "".join(lines) if rng.random() < 0.9 else None


def _random_person(rng: random.Random, person_id: int) -> tuple:
    age = (
        rng.choice([None, -1, 1990, 2**31 - 1])
        if rng.random() < 0.15
        else 5 * rng.randrange(15)
    )
    return (
        person_id,
        rng.choice([*NAMES, None]),
        age,
        rng.choice(["F", "F", "F", "M", "f", "", None]),
    )


def _random_quote(rng: random.Random, quote_id: int) -> tuple:
    day_offset = rng.choice(
        [7, rng.randrange(50), rng.randrange(50), rng.randrange(90, 110)]
    )
    midnight = datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=day_offset)
    edge_case_price = rng.choice([None, math.nan, math.inf, -math.inf, 0.0, -3.0, 1e4])
    received_at = midnight + timedelta(hours=rng.choice([1, 13, 23, 24, 900]))
    return (
        quote_id,
        rng.choice(["HOT"] * 8 + ["B", "B", "B", "b", "", None, f"rare{quote_id}"]),
        midnight.date() if rng.random() < 0.95 else None,
        rng.randint(80, 160) / 8 if rng.random() < 0.85 else edge_case_price,
        received_at,
    )


def _random_upload(rng: random.Random) -> tuple:
    friends = rng.choices([*NAMES, None], k=rng.choice([0, 1, 4, 12, 12, 12]))
    return rng.choice([*NAMES, None, *"pqrstuvw"]), (
        friends if rng.random() < 0.9 else None
    )


def _random_user_pair(rng: random.Random, user_ids: list[int]) -> list[int | None]:
    pair = [
        rng.choice([0, 0, 1, None] + [rng.choice(user_ids)] * 7),
        rng.choice(user_ids),
    ]
    rng.shuffle(pair)
    return pair


def _random_change(rng: random.Random, change_id: int, user_ids: list[int]) -> tuple:
    change_type = rng.choice(["add", "remove"] * 4 + ["ADD", "mute", None])
    return (
        change_id,
        *_random_user_pair(rng, [*user_ids, 500]),
        change_type,
        _random_timestamp(rng, 1),
    )
