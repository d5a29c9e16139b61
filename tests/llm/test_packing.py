"""Tests for token pieces and sequence packing, using exact round trips and a sequential reference packer."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyweave.llm import word_memory
from keyweave.llm.packing import pack_pieces, plan_packs, build_sequences
from keyweave.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

# Synthetic tokenizer edge cases: special tokens, the separator, combining marks, non-Latin scripts, unusual whitespace.
EDGE_CASE_TEXTS = [
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "~ a~b ~~ x",
    "e \u0301 e\u0301 İ ΣΑΣ ǅ J\u030c",
]
EDGE_CASE_TEXTS += ["it's 12 漢字 😀\u2003x\x85y\x1c"]


def pack_sequentially(lengths, capacity):
    packs, current_pack = [], None
    for length in sorted(lengths, reverse=True):
        if not (
            current_pack
            and current_pack[-1] == length
            and sum(current_pack) + length <= capacity
        ):
            current_pack = min(packs, key=sum, default=None)
        if current_pack is None or sum(current_pack) + length > capacity:
            packs.append(current_pack := [])
        current_pack.append(length)
    return packs


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_matches_sequential_packing(lengths):
    packs = defaultdict(list)
    for run in plan_packs(Counter(lengths), 24):
        for piece_index in range(run.pieces):
            pack = packs[run.first_sequence + piece_index // run.each]
            assert sum(pack) == run.first_offset + piece_index % run.each * run.length
            pack.append(run.length)
    assert [
        packs[sequence_id] for sequence_id in range(len(packs))
    ] == pack_sequentially(lengths, 24)


def test_plan_for_trillion_pieces_is_compact_with_high_utilization():
    rng = random.Random(0)
    histogram = {
        length: int(10**9 * rng.uniform(1, 2) * math.exp(-length / 700))
        for length in range(1, 2049)
    }
    plan = plan_packs(histogram, 2048)
    num_packs = max(
        run.first_sequence + math.ceil(run.pieces / run.each) for run in plan
    )
    assert len(plan) < 2 * 2048 * 13
    assert (
        sum(length * count for length, count in histogram.items())
        > 0.999 * num_packs * 2048
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_ids_match_tokenizer_output(spark, monkeypatch, name, by_word):
    monkeypatch.setattr(word_memory, "REMEMBERED_IDS", 50)
    rows = make_edge_case_documents() + [
        (100 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = {start: ids[start : start + 500] for start in range(0, len(ids), 500)}
        expected += [
            (doc_id, start, len(piece), len(ids), piece.tobytes())
            for start, piece in pieces.items()
        ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    assert_rows_equal(
        tokenize_into_pieces(docs_df, get_tokenizer_path(name), 1, 500, by_word),
        expected,
    )


@pytest.mark.parametrize("slot_bits", [2, 12])
def test_word_cache_handles_slot_collisions_and_long_shared_prefixes(
    monkeypatch, slot_bits
):
    def encode(text):
        return np.array(list(b"".join(text.split())), "<u4")

    monkeypatch.setattr(word_memory, "SLOT_BITS", slot_bits)
    rng = random.Random(0)
    cache = word_memory.WordEncodingCache(encode)
    fragments = [
        b"a",
        b"b",
        b"\0",
        b"\xff",
        b"c" * 23,
        b"~",
        b" ",
        b" ",
        b"\r",
        b"\x0b",
    ]
    for _ in range(200):
        texts = [
            b"".join(rng.choices(fragments, k=rng.randrange(12)))
            for _ in range(rng.randint(1, 4))
        ]
        assert [ids.tolist() for ids in cache.encode_all(texts)] == [
            encode(text).tolist() for text in texts
        ]


def test_pieces_round_trip_through_packed_sequences(spark):
    pieces_df = tokenize_into_pieces(
        create_df(spark, make_edge_case_documents()),
        get_tokenizer_path("word_bpe_49k.json"),
        1,
        384,
        by_word=True,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 384)
    assert_rows_equal(
        packed_df.select(*pieces_df.columns, "rank"),
        pieces_df.selectExpr("*", "'clash'"),
    )

    pieces_by_sequence = defaultdict(list)
    for sequence_id, offset, ids in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "ids"))
    ):
        assert 4 * offset == sum(
            len(previous_ids) for _, previous_ids in pieces_by_sequence[sequence_id]
        )
        pieces_by_sequence[sequence_id].append((offset, ids))
    assert list(pieces_by_sequence) == list(range(len(pieces_by_sequence)))
    sequences = collect_rows(build_sequences(packed_df, 384, pad_id=7))
    for sequence_id, num_tokens, offsets, ids in sequences:
        padding = (7).to_bytes(4, "little") * (
            0 if num_tokens.bit_count() == 1 else 384 - num_tokens
        )
        assert num_tokens <= 384 and offsets == [
            offset for offset, _ in pieces_by_sequence[sequence_id]
        ]
        assert (
            ids
            == b"".join(piece for _, piece in pieces_by_sequence[sequence_id]) + padding
        )
    assert sum(row[1] for row in sequences) > 0.99 * 384 * len(pieces_by_sequence)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, configure):
    pieces_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 5, 1 + id % 16) AS length"
    )
    expected = collect_rows(pack_pieces(pieces_df, 16))
    assert len({row[2:] for row in expected}) == 3000
    configure({"spark.sql.shuffle.partitions": 3})
    assert_rows_equal(pack_pieces(pieces_df.repartition(5), 16), expected)


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    packed_df = pack_pieces(
        create_df(spark, [(4, b"a" * 16), (7, b"b" * 28)], "length int, ids binary"), 8
    )
    assert_rows_equal(
        build_sequences(packed_df, 8).selectExpr("tokens", "length(ids) div 4"),
        [(4, 4), (7, 8)],
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_df(spark, [(length,), (3,)], "length int"), 8)


def test_empty_input(spark):
    assert_rows_equal(
        pack_pieces(
            tokenize_into_pieces(
                create_df(spark, []), get_tokenizer_path("word_bpe_49k.json"), 1, 8
            ),
            8,
        ),
        [],
    )
