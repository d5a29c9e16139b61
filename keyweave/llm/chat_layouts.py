"""Normalize JSON records with different layouts into canonical chat turns.

A record's schema fingerprint is a hash of its nested field paths. The fingerprint selects a
declarative layout, which is compiled to column expressions. No shuffle is required.

Field paths have the form ``messages[].content``, where ``[]`` matches every element of a list.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType
from xxhash import xxh64_hexdigest

from keyweave.llm.rows import row_as_struct
from keyweave.llm.text import null_to_empty, to_utf8_bytes

_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class TurnMapping:
    """Maps the text at ``path`` to a turn with a fixed role. Any text at ``addition`` is appended after a blank line."""

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def paths(self) -> list[str]:
        """Return the field paths that this mapping reads."""
        return [self.path, self.addition] if self.addition else [self.path]

    def required(self) -> list[str]:
        """Return the field paths that a record must contain."""
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        """Return the turn as a single-element array, or an empty array if it is optional and its text is null."""
        text = _get_nested_field(record, self.path)
        additions = [
            F.nullif(_get_nested_field(record, path), F.lit(""))
            for path in self.paths()[1:]
        ]
        turns = F.array(
            _build_turn(
                F.lit(self.role), F.concat_ws("\n\n", null_to_empty(text), *additions)
            )
        )
        return (
            F.slice(turns, 1, text.isNotNull().cast("int")) if self.optional else turns
        )


@dataclass(frozen=True)
class MessageListMapping:
    """Maps each element of the list at ``path`` to a turn. ``roles`` renames roles; multipart text is concatenated."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """Return the field paths that this mapping reads."""
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def required(self) -> list[str]:
        """Return the field paths that a record must contain."""
        return self.paths()

    def turns(self, record: Column) -> Column:
        """Return the turns as an array."""

        def to_turn(message: Column) -> Column:
            role = _get_nested_field(message, self.role)
            mapped_role = F.coalesce(
                *[F.when(role == old, new) for old, new in self.roles.items()],
                role,
                F.lit(""),
            )
            return _build_turn(
                mapped_role, F.concat_ws("", _get_nested_field(message, self.text))
            )

        return F.transform(_get_nested_field(record, self.path), to_turn)


Layouts = Mapping[str, Sequence[TurnMapping | MessageListMapping]]

_SYSTEM_TURN = TurnMapping("system", "system", optional=True)
LAYOUTS: Layouts = {
    "content_parts": [
        _SYSTEM_TURN,
        MessageListMapping("messages", "role", "content[].text"),
    ],
    "messages": [_SYSTEM_TURN, MessageListMapping("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        MessageListMapping(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        TurnMapping("user", "instruction", addition="input"),
        TurnMapping("assistant", "output"),
    ],
    "prompt": [
        _SYSTEM_TURN,
        TurnMapping("user", "prompt"),
        TurnMapping("assistant", "completion"),
    ],
    "question": [
        _SYSTEM_TURN,
        TurnMapping("user", "question.text", addition="context"),
        TurnMapping("assistant", "answer.text"),
    ],
}


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Parse the JSON in ``record`` and add ``fingerprint``, ``layout`` and ``turns`` ``(role, text)`` columns.

    Each fingerprint maps to the first layout whose required fields are all present; extra fields are
    ignored. Null roles and texts become empty strings. Records that match no layout are kept with null
    ``layout`` and ``turns``; null or malformed JSON also has a null ``fingerprint``. Rows are not
    deduplicated. Existing columns with the three output names are replaced, and all others are preserved.
    """
    required_paths = {
        name: {path for mapping in mappings for path in mapping.required()}
        for name, mappings in layouts.items()
    }

    @F.arrow_udf(
        StructType().add("fingerprint", StringType()).add("layout", StringType())
    )
    def detect_layout(texts: pa.Array) -> pa.Array:
        layout_cache: dict[str | None, str | None] = {None: None}
        fingerprints = []
        for text in texts:
            paths = extract_field_paths(text.as_py())
            fingerprint = (
                None
                if paths is None
                else xxh64_hexdigest(json.dumps(sorted(paths)).encode())
            )
            if fingerprint not in layout_cache:
                layout_cache[fingerprint] = next(
                    (
                        name
                        for name, required in required_paths.items()
                        if required <= paths
                    ),
                    None,
                )
            fingerprints.append(fingerprint)
        columns = [
            pa.array(values, pa.string())
            for values in (fingerprints, [layout_cache[f] for f in fingerprints])
        ]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "layout"])

    row = row_as_struct(records, without=["fingerprint", "layout", "turns"])
    detected = records.select(row, detect_layout(to_utf8_bytes("record")).alias("seen"))
    layout = F.col("seen.layout")
    record = F.col("row.record")
    turn_exprs = [
        F.when(layout == name, _parse_turns(record, mappings))
        for name, mappings in layouts.items()
    ]
    return detected.select("row.*", "seen.*", F.coalesce(*turn_exprs).alias("turns"))


def build_layout_report(normalized: DataFrame) -> DataFrame:
    """Return ``(fingerprint, layout, records, example)`` per fingerprint. A null layout indicates a missing mapping."""
    shortest_record = F.min(F.struct(F.length("record"), "record"))["record"]
    return normalized.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("records"), shortest_record.alias("example")
    )


def extract_field_paths(record: bytes | str) -> set[str] | None:
    """Return the paths of all scalar values in a JSON document, or ``None`` if it cannot be parsed."""

    def walk(value: object, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            for name, child in value.items():
                yield from walk(child, f"{path}.{name}")
        elif isinstance(value, list):
            for child in value:
                yield from walk(child, f"{path}[]")
        else:
            yield path.removeprefix(".")

    try:
        return set(walk(json.loads(record), ""))
    except (ValueError, RecursionError):
        return None


def _parse_turns(
    record: Column, mappings: Sequence[TurnMapping | MessageListMapping]
) -> Column:
    parsed = F.from_json(
        record,
        _schema(path.split(".") for mapping in mappings for path in mapping.paths()),
        _UNLIMITED_STRING_OPTIONS,
    )
    # Bind the record to a lambda argument so it is parsed only once, however many fields are read.
    return F.transform(
        F.array(parsed),
        lambda fields: F.concat(*[mapping.turns(fields) for mapping in mappings]),
    )[0]


def _schema(paths: Iterable[list[str]]) -> DataType:
    """Build a nested schema with a string field at each path."""
    subpaths: dict[str, list[list[str]]] = {}
    for segment, *rest in filter(None, paths):
        subpaths.setdefault(segment, []).append(rest)
    fields = [
        (
            StructField(segment[:-2], ArrayType(_schema(rest)))
            if segment.endswith("[]")
            else StructField(segment, _schema(rest))
        )
        for segment, rest in subpaths.items()
    ]
    return StructType(fields) if fields else StringType()


def _get_nested_field(record: Column, path: str) -> Column:
    return reduce(
        lambda value, name: value[name], path.replace("[]", "").split("."), record
    )


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
