"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow.parquet as pq

import corpus_pipeline
from keyweave.llm import recipe
from keyweave.plans.scratch import materialize
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    ascii_lower,
    reference_simhash,
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


def test_each_stage_filters_previous_stage_output(spark, sample_tables):
    docs_df = recipe.read_corpus_table(spark, sample_tables, "documents")
    labels = dict(
        collect_rows(
            recipe.read_corpus_table(spark, sample_tables, "labels").select(
                "doc_id", "quality"
            )
        )
    )
    stage_rows = [set(collect_rows(docs_df))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_tables), "stage")
        stage_rows.append(set(collect_rows(docs_df)))
        assert (
            docs_df.columns == recipe.DOCUMENT_COLUMNS
            and stage_rows[-1] < stage_rows[-2]
        )
    _, high_quality, exact_deduped, near_deduped, mixed = (
        {row[0]: row[1] for row in rows} for rows in stage_rows
    )

    assert sum(
        (doc_id in high_quality) == label for doc_id, label in labels.items()
    ) > 0.98 * len(labels)
    assert exact_deduped.keys() == set(
        {
            ascii_lower(text): doc_id for doc_id, text in sorted(high_quality.items())
        }.values()
    )
    assert len(near_deduped) > 0.9 * len(exact_deduped)
    assert (
        0.5 < sum(map(len, mixed.values())) / sum(map(len, near_deduped.values())) < 0.7
    )
    pieces_df = corpus_pipeline.run_pipeline(spark, sample_tables)
    assert_rows_equal(pieces_df.filter("start = 0").select("doc_id"), zip(mixed))
    assert pieces_df.filter(
        "length(ids) != 4 * length OR crc32(ids) != ids_crc32"
    ).isEmpty()


def test_every_stage_handles_edge_case_documents(spark, sample_tables):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(create_df(spark, rows))
    results = [
        collect_rows(stage(spark, docs_df, sample_tables))
        for _, stage in corpus_pipeline.STAGES
    ]
    high_quality, exact_deduped, near_deduped, mixed, pieces = results
    assert all(
        result and set(result) <= set(rows)
        for result in (high_quality, exact_deduped, near_deduped, mixed)
    )
    assert sorted(ascii_lower(row[1]) for row in exact_deduped) == sorted(
        {ascii_lower(row[1]) for row in rows}
    )
    assert (
        len({reference_simhash(row[1]) for row in near_deduped})
        == len(near_deduped)
        < len(exact_deduped)
    )
    assert sum(row[1] == 0 for row in pieces) == len(rows)


def test_empty_input(spark, sample_tables, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_tables}/{name}").empty_table(), tmp_path / name
        )
    assert_rows_equal(corpus_pipeline.run_pipeline(spark, str(tmp_path)), [])
