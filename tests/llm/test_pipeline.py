"""Tests for the pipeline on a corpus with injected low-quality and duplicate documents, and for jobs with SQL equivalents."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetgauge.llm import jobs, jobs_sql
from fleetgauge.session import checkpoint_iteration
from tests.compare import assert_rows, collect_tuples
from tests.fleet import create_df
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, generate_prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_removes_only_expected_documents(spark, tmp_path, encode):
    clean_docs = {
        n: (
            (generate_prose(n, 80, "south"), "es")
            if n % 8 == 0
            else (generate_prose(n, 80), "en")
        )
        for n in range(160)
    }
    clean_docs[160] = (generate_prose(160, 6000), None)
    low_quality_docs = {
        n: (generate_prose(n, 80).upper().replace(" ", "!! "), "en")
        for n in range(200, 240)
    }
    whitespace_duplicates = {300: (clean_docs[1][0] + " ", "en")}
    near_duplicates = {301: (clean_docs[160][0] + " one", "en")}
    edge_cases = {400: (None, None), 401: ("", "en"), 402: (EDGE_CASE_TEXTS[5], "en")}
    rows = [
        (doc_id, *row)
        for doc_id, row in (
            clean_docs
            | low_quality_docs
            | whitespace_duplicates
            | near_duplicates
            | edge_cases
        ).items()
    ]
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [*rows, rows[2], (None, generate_prose(-1), "en")]
    ).coalesce(2)
    docs_df = docs_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )
    labels = [
        (doc_id, int(doc_id in clean_docs), None)
        for doc_id in [*clean_docs, *low_quality_docs][::2]
    ]
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")

    input_columns, ids_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage.append(
            Counter(
                doc_id
                for (doc_id,) in collect_tuples(docs_df, "doc_id")
                if doc_id not in edge_cases
            )
        )

    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = ids_by_stage
    assert filtered_ids == Counter(
        [*clean_docs, *whitespace_duplicates, *near_duplicates, 2, None]
    )
    assert filtered_ids - exact_dedup_ids == Counter(
        [1, 2, None]
    ) and exact_dedup_ids - near_dedup_ids == Counter([301])
    assert mixed_ids < near_dedup_ids and packed_ids.keys() == mixed_ids.keys()
    assert all(
        doc_id in mixed_ids for doc_id, (_, lang) in clean_docs.items() if lang == "es"
    )
    checksum = zlib.crc32(np.array([*encode(clean_docs[0][0]), 0], "<u4").tobytes())
    assert collect_tuples(
        docs_df.where("doc_id = 0"), "piece", "start", "ids_crc32"
    ) == [(0, 0, checksum)]


def test_every_stage_treats_null_text_as_empty(spark, tmp_path):
    create_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df, ids_by_stage = (
        create_df(
            spark,
            DOCUMENTS_SCHEMA,
            [
                (1, None, None),
                (2, "", "en"),
                (3, generate_prose(3), "en"),
                (None, None, None),
            ],
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint_iteration(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id"))
        )
    assert ids_by_stage == [Counter([1, 2, 3, None]), *[Counter([1, 3])] * 4]
    assert collect_tuples(docs_df.where("doc_id = 1"), "length", "ids") == [
        (1, bytes(4))
    ]


@pytest.mark.parametrize("lone_id", [-6, 1_000_006, 1_000_028])
def test_single_document_in_another_language_does_not_cause_downsampling(
    spark, caplog, lone_id
):
    rows = [
        *((n, generate_prose(n, 30), "en") for n in range(6000)),
        (lone_id, generate_prose(1, 30, "south"), "es"),
    ]
    assert corpus_pipeline.mix_to_target_weights(
        spark, create_df(spark, DOCUMENTS_SCHEMA, rows), ""
    ).count() == len(rows)
    assert "keeps all of es, which is too scarce" in caplog.text


def test_mixing_retains_entire_monolingual_corpus(spark):
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(n, generate_prose(n, 40), "en") for n in range(200)]
    ).coalesce(2)
    assert corpus_pipeline.mix_to_target_weights(spark, docs_df, "").count() == 200


def test_mixing_downsamples_only_as_needed_to_meet_weights(spark, encode):
    english_rows = [(n, generate_prose(n, 80), "en") for n in range(900)]
    spanish_rows = [(n, generate_prose(n, 80, "south"), "es") for n in range(900, 1000)]
    mixed_rows = collect_tuples(
        corpus_pipeline.mix_to_target_weights(
            spark, create_df(spark, DOCUMENTS_SCHEMA, english_rows + spanish_rows), ""
        )
    )
    token_counts = {
        lang: sum(
            len(encode(text)) for _, text, doc_lang in mixed_rows if doc_lang == lang
        )
        for lang in ("en", "es")
    }
    assert set(spanish_rows) <= set(mixed_rows)
    assert token_counts["en"] / token_counts["es"] == pytest.approx(50 / 12, rel=0.05)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        create_df(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_exact_dedup_matches_reference_sql_on_sample_data(spark, sample_data):
    data_dir = sample_data("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(jobs_sql.EXACT_DUPLICATES).to_arrow_table()
    actual = jobs.exact_dedup(spark, data_dir).toArrow()
    assert (
        actual.schema.names == expected.schema.names
        and actual.schema.types == expected.schema.types
    )
    assert_rows(collect_tuples(actual), collect_tuples(expected))
