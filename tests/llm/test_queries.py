"""Tests for the queries and the corpus pipeline on sample, synthetic and empty tables."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import queries
from orderlake.llm.__main__ import QUERIES, main
from orderlake.llm.documents import store
from orderlake.sources.tables import read_table, table_path
from tests.compare import assert_matches_sql, sort_rows, collect_rows
from tests.llm.corpus import assert_preserves_columns, documents, edge_case_rows
from tests.llm.test_repeated_passages import reference_passage_removal
from tests.llm.test_sanitising import REFERENCE_PII_RULES, reference_spans


@pytest.fixture(scope="module")
def no_documents(spark, small_dir, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("no-documents"))
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


@pytest.fixture(scope="module")
def sample(spark, small_dir) -> list[tuple]:
    return collect_rows(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_results(spark, no_documents, query):
    result_df = query(spark, no_documents)
    assert result_df.dtypes[0] == ("doc_id", "bigint") and result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["contamination", "passages"],
)
def test_query_matches_reference_sql_on_sample(spark, small_dir, query, statement):
    assert assert_matches_sql(query(spark, small_dir), statement, small_dir) > 0


def test_repeated_passages_match_brute_force_on_sample(spark, small_dir, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_passage_removal(
            sample, 400
        )
    ]
    assert collect_rows(queries.repeated_passages(spark, small_dir)) == sort_rows(
        expected
    )


def test_personal_data_matches_reference_regexes_on_sample(spark, small_dir, sample):
    def summarise_spans(spans: list[tuple]) -> tuple:
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        return (
            *counts,
            sha256(",".join("%s:%d:%d" % span for span in spans).encode()).hexdigest(),
        )

    actual = [row[:6] for row in collect_rows(queries.personal_data(spark, small_dir))]
    assert actual == [
        (doc_id, *summarise_spans(reference_spans(text))) for doc_id, text in sample
    ]


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["benchmark_contamination", small_dir, f"{tmp_path}/result"])
    output_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_rows(output_df) == collect_rows(
        queries.benchmark_contamination(spark, small_dir)
    )


def test_language_predictions_are_accurate_on_holdout_set(spark, large_dir):
    labels_df = read_table(spark, large_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, large_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_quality_predictions_are_accurate_on_holdout_set(spark, large_dir):
    scores_df = queries.quality_scores(spark, large_dir).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    acceptance_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.1


def test_each_stage_removes_its_injected_bad_rows(spark, large_dir):
    high_quality_df = read_table(spark, large_dir, "labels").filter("quality = 1")
    texts = (
        read_table(spark, large_dir, "documents")
        .join(high_quality_df, "doc_id")
        .filter("n_chars > 2000")
    )
    texts = [" ".join(row.text.split()) for row in texts.orderBy("doc_id").take(10)]
    benchmark_text = read_table(spark, large_dir, "benchmark").first().text
    bad_rows_by_stage = {
        "quality_classifier": [(100, " | ".join(texts[0].split()))],
        "line_dedup": [(101, "Share page 7 with your friends")],
        "simhash_near_dedup": [(102, texts[1].replace(" ", "  ", 1))],
        "benchmark_decontamination": [(103, f"{texts.pop()} {benchmark_text}")],
    }
    clean_rows = [
        (n, f"{text}\nShare page {n} with your friends") for n, text in enumerate(texts)
    ]
    rows = [
        *clean_rows,
        *(row for stage_rows in bad_rows_by_stage.values() for row in stage_rows),
    ]
    docs_df = input_df = documents(
        spark, [(*row, "web") for row in rows], "source string"
    )
    edge_cases_df = documents(
        spark, [(*row, None) for row in edge_case_rows()], "source string"
    )

    expected_ids = {doc_id for doc_id, _ in rows}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(
            stage(spark, docs_df.filter("doc_id >= 0").union(edge_cases_df), large_dir),
            name,
        )
        results = docs_df.collect()
        expected_ids -= {doc_id for doc_id, _ in bad_rows_by_stage.get(name, [])}
        assert {row.doc_id for row in results if row.source} == expected_ids, name
        assert_preserves_columns(docs_df, input_df, results)
    assert {row.text for row in results if row.source} == {clean_rows[0][1], *texts[1:]}
