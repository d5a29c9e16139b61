"""Tests for the byte-level network and quality scoring. All junk texts are synthetic."""

import random

import numpy as np
import pytest

from keyweave.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    ByteNetwork,
    TrainingConfig,
    split_into_chunks,
)
from keyweave.llm.quality import fit_quality_model, quality_score
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

TEXTS = "doc_id bigint, text string"
LABELS = "doc_id bigint, quality int"
SHORT_TRAINING = TrainingConfig(steps=150)


def junk(rng: random.Random, words: int) -> str:
    pattern = rng.choice(["{0} | ", "{0}$$$ ", "{0} {0} {0} {0} "])
    return "".join(map(pattern.format, prose(rng, words).split()))


def make_labelled_documents(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, (prose if n % 4 else junk)(rng, rng.randint(20, 150)), int(n % 4 > 0))
        for n in range(count)
    ]


def fit(spark, rows, **options) -> ByteNetwork:
    docs_df = with_conflicting_columns(
        create_df(spark, [row[:2] for row in rows], TEXTS)
    )
    return fit_quality_model(
        docs_df,
        create_df(spark, [row[::2] for row in rows], LABELS),
        training=SHORT_TRAINING,
        **options,
    )


@pytest.fixture(scope="module")
def network(spark):
    edge_cases = [
        (None, "no id", 0),
        (900, None, 1),
        (901, "", None),
        (902, "no such label", 7),
        (903, "a", 0),
        (903, "a", 1),
    ]
    return fit(spark, make_labelled_documents(0, 200) + edge_cases)


@pytest.mark.parametrize("size", [0, 1, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_filter_window(size):
    text = random.Random(size).randbytes(size)
    chunks = [chunk.tobytes() for chunk in split_into_chunks(text)]
    assert chunks and {len(chunk) for chunk in chunks} == {CHUNK_BYTES}
    assert all(
        any(text[start : start + FILTER_WIDTH] in chunk for chunk in chunks)
        for start in range(size)
    )


def test_gradients_match_finite_differences():
    rng = random.Random(0)
    chunks = np.stack(
        [
            split_into_chunks(make_text(rng, 90).encode())[:2]
            for make_text in (junk, prose)
        ]
    )
    labels = np.array([0.0, 1.0])
    network = ByteNetwork.fit(list(chunks), labels, 0.5, TrainingConfig(steps=4))

    def loss():
        return -np.log(1 - abs(network.probabilities(list(chunks)) - labels)).mean()

    for params, gradient in zip(
        [network.filters, network.weights, network.bias],
        network.gradients(chunks, labels),
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = loss()
        params.flat[max_index] += 1e-4
        assert (loss() - base_loss) / 1e-4 == pytest.approx(
            gradient.flat[max_index], rel=0.05
        )
        params.flat[max_index] -= 1e-4


def test_classifies_held_out_texts(spark, network):
    scored_df = create_df(
        spark, make_labelled_documents(1, 200), f"{TEXTS}, quality int"
    ).select("quality", quality_score(network))
    assert (
        np.mean([(score >= 0.7) == label for label, score in collect_rows(scored_df)])
        > 0.97
    )


def test_start_and_end_of_long_text_are_weighted_equally(spark, network):
    rng = random.Random(2)
    good, bad = prose(rng, 30_000), junk(rng, 90_000)
    texts_df = create_df(
        spark, enumerate([good, f"{good} {bad}", f"{bad} {good}"]), TEXTS
    )
    scores = dict(collect_rows(texts_df.select("doc_id", quality_score(network))))
    assert scores[0] > 0.7 > scores[1] == pytest.approx(scores[2], abs=0.01)


def test_edge_case_scores_depend_only_on_text(spark, network):
    docs_df = with_conflicting_columns(create_df(spark, make_edge_case_documents()))
    rows = [
        (text or "", score)
        for text, score in collect_rows(docs_df.select("text", quality_score(network)))
    ]
    assert len(rows) == len(make_edge_case_documents())
    assert len(set(rows)) == len(dict(rows))
    assert all(0 <= score <= 1 for _, score in rows)


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    rows = make_labelled_documents(3, 60)
    first, second = (
        fit(spark, ordered_rows, max_examples=20, max_chunks=2)
        for ordered_rows in (rows, rows[::-1])
    )
    assert (first.filters == second.filters).all()
    assert (first.filters != fit(spark, rows).filters).any()


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.8), ([(1, "good", 1)], 5 / 6), ([(1, "bad", 0)], 4 / 6)]
)
def test_score_is_constant_when_a_class_is_missing(spark, rows, score):
    scored_df = create_df(spark, [(1, "bad"), (2, None)], TEXTS).select(
        quality_score(fit(spark, rows))
    )
    assert_rows_equal(scored_df, [(score,)] * 2)


def test_empty_input(spark, network):
    assert_rows_equal(create_df(spark, []).select(quality_score(network)), [])
