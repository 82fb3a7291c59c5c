"""Stage-by-stage tests of the corpus pipeline on documents with injected edge cases."""

import pytest

import corpus_pipeline
from rxassay.sources.scratch import stored_table
from rxassay.sources.tables import load
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)

NULL, EMPTY, DIGITS, COPY, REWRAPPED, LEAK, REPEATED, LONG = range(10_001, 10_009)


@pytest.fixture(scope="module")
def stage_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    source_df = load(spark, data_dir, "documents")
    rows, benchmark_text = (
        source_df.orderBy("doc_id").collect(),
        load(spark, data_dir, "benchmark").first().text,
    )
    english_texts = [row.text for row in rows if row.lang == "en"]
    prose_texts = [
        text
        for text in english_texts
        if 8 < text.count("\n") == len(set(text.split("\n"))) - 1
    ]

    def make_unique_text(index):
        return " ".join(reversed(prose_texts[index].split()))

    injected_rows = [
        (NULL, None),
        (EMPTY, ""),
        (DIGITS, "12 34"),
        (COPY, prose_texts[0]),
        (REWRAPPED, prose_texts[0].replace("\n", " ") + " the end"),
        (LEAK, f"{make_unique_text(1)} {benchmark_text[:30]}#{benchmark_text[31:]}"),
        *[(REPEATED, make_unique_text(2))] * 2,
        (LONG, " ".join([make_unique_text(3)] * 200)),
        (None, make_unique_text(4)),
    ]
    rows += [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in injected_rows
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows, source_df.schema),
        "score",
        "matches",
        "is_kept",
        "removed_chunks",
    )
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored_table(stage(spark, docs_df, data_dir))
        results[name] = docs_df.collect()
    return results


def test_each_stage_removes_expected_documents(stage_rows):
    injected_ids_by_stage = {
        name: sorted(row.doc_id for row in rows if row.doc_id and row.doc_id >= NULL)
        for name, rows in stage_rows.items()
    }
    assert injected_ids_by_stage["language_id"] == [
        COPY,
        REWRAPPED,
        LEAK,
        REPEATED,
        REPEATED,
        LONG,
    ]
    assert injected_ids_by_stage["line_dedup"] == [
        REWRAPPED,
        LEAK,
        REPEATED,
        REPEATED,
        LONG,
    ]
    assert injected_ids_by_stage["near_dedup"] == [LEAK, REPEATED, LONG]
    assert injected_ids_by_stage["decontamination"] == [REPEATED, LONG]
    assert len(stage_rows["decontamination"]) > 0.75 * len(stage_rows["input"])
    assert any(row.doc_id is None for row in stage_rows["decontamination"])


def test_stages_preserve_schema_and_column_semantics(stage_rows):
    columns = stage_rows["input"][0].__fields__
    for name, _ in corpus_pipeline.STAGES:
        assert stage_rows[name][0].__fields__ == columns + ["epoch"] * (
            name == "mixing"
        )
        assert all(row.n_chars == len(row.text) for row in stage_rows[name])
        assert_extra_columns_preserved(stage_rows[name])


def test_mixing_upsamples_token_count_by_fifty_percent(stage_rows):
    input_tokens, mixed_tokens = (
        sum(len(row.text.split()) for row in stage_rows[name])
        for name in ("decontamination", "mixing")
    )
    max_doc_tokens = max(len(row.text.split()) for row in stage_rows["decontamination"])
    assert (
        abs(mixed_tokens - 1.5 * input_tokens)
        < max_doc_tokens / 2 + 0.05 * input_tokens
    )
    assert {row.epoch for row in stage_rows["mixing"]} == {1, 2}


def test_empty_input_returns_no_rows(spark, data_root, tmp_path):
    for table in ("documents", "benchmark"):
        load(spark, f"{data_root}/sf0.001", table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
