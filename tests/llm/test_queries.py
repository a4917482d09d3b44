"""Test the corpus queries on the sample tables against reference SQL or held-out labels."""

import hashlib
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.test_simhash import (
    brute_force_close_pairs,
    find_connected_components,
    simhash,
)
from tests.support import assert_same_rows
from tests.test_executor_loss import simulate_executor_loss
from tillstream.llm import queries
from tillstream.llm.__main__ import QUERIES, main
from tillstream.llm.tables import BYTE_BPE_FILE, vocabulary_path
from tillstream.plans.summary import summarize_plan

TABLES = ("documents", "pages", "benchmark", "labels")


@pytest.fixture(scope="module")
def database(sample_dir):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(database.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.page_verdicts, "matching_url_rules"),
        (queries.repetition_verdicts, "repetition_counts"),
        (queries.document_likelihoods, "word_baseline_scores"),
    ],
)
def test_query_columns_match_reference_sql(
    spark, sample_dir, database, query, statement
):
    expected = database.sql(
        (Path(queries.__file__).parent / "sql" / f"{statement}.sql").read_text()
    )
    assert_same_rows(
        query(spark, sample_dir).select(*expected.columns).collect(),
        expected.fetchall(),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_preserves_row_count_for_all_null_input(spark, sample_dir, tmp_path, name):
    for file in (f"{table}.parquet" for table in TABLES):
        pq.write_table(
            pa.Table.from_pylist([{}] * 3, pq.read_schema(f"{sample_dir}/{file}")),
            tmp_path / file,
        )
    assert len(QUERIES[name](spark, str(tmp_path)).collect()) == 3


def test_language_predictions_match_held_out_labels(spark, sample_dir, database):
    labels = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_components_match_brute_force(spark, sample_dir, texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    components = find_connected_components(
        fingerprints.values(), brute_force_close_pairs(set(fingerprints.values()))
    )
    min_doc_ids = {}
    expected = [
        (doc_id, f"{fp % 2**64:016x}", min_doc_ids.setdefault(components[fp], doc_id))
        for doc_id, fp in sorted(fingerprints.items())
    ]
    assert (
        sorted(queries.near_duplicate_components(spark, sample_dir).collect())
        == expected
    )


def test_secret_counts_and_digests_match_spans(spark, sample_dir, texts):
    actual = queries.document_secrets(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        rule_spans = ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
        assert row[1:5] == (
            *map(rule_spans.count, ("assign", "access", "hex")),
            hashlib.sha256(rule_spans.encode()).hexdigest(),
        )
        assert bool(row.spans) == bool(
            re.search('AKIA|password=|token = "', texts[row.doc_id])
        )


def test_assignment_span_covers_full_match(spark, tmp_path):
    # These credentials are dummy test values.
    expected_spans = {
        '😀 PassWord\' :  "abcdefgh"': "assign:2:24",
        f"api_key={'0123456789abcdef' * 2}": "assign:0:40,hex:8:40",
        "my_token = AKIA0123456789AB": "assign:3:27,access:11:27",
        "password=1234567": "",
        None: "",
    }
    docs = spark.createDataFrame(enumerate(expected_spans), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for row, rule_spans in zip(
        sorted(queries.document_secrets(spark, str(tmp_path)).collect()),
        expected_spans.values(),
        strict=True,
    ):
        assert row[1:5] == (
            *map(rule_spans.count, ("assign", "access", "hex")),
            hashlib.sha256(rule_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("crf:")
            )
            == rule_spans
        )


def test_flags_documents_containing_benchmark_items(spark, sample_dir, database):
    exact_matches = database.sql(
        "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    )
    exact_match_ids = {doc_id for (doc_id,) in exact_matches.fetchall()}
    result_df = queries.benchmark_leaks(spark, sample_dir)
    flagged_ids = {row.doc_id for row in result_df.collect() if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


def test_token_digests_match_tokenizers_library(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_BPE_FILE))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in outputs))
        )
    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_quality_selection_matches_labels(spark, sample_dir, database):
    kept_by_doc_id = dict(
        queries.quality_selection(spark, sample_dir).select("doc_id", "kept").collect()
    )
    labels = database.sql("SELECT doc_id, quality FROM labels").fetchall()
    assert (
        np.mean([kept_by_doc_id[doc_id] == quality for doc_id, quality in labels])
        > 0.95
    )


def test_cli_writes_size_balanced_shards(spark, sample_dir, texts, output):
    main(["document_shards", "--data", sample_dir, "--output", output])
    sizes = dict(spark.read.parquet(output).groupBy("shard").sum("size").collect())
    mean_size = sum(len(text.encode()) + 1 for text in texts.values()) / 8
    assert (
        sizes == pytest.approx(dict.fromkeys(range(8), mean_size), rel=0.1)
        and sum(sizes.values()) == 8 * mean_size
    )


def test_shards_are_unchanged_after_executor_loss(spark, sample_dir):
    shards_df = queries.document_shards(spark, sample_dir)
    expected = shards_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(shards_df.collect(), expected)


def test_page_verdicts_prunes_html_column_and_avoids_python_udfs(spark, sample_dir):
    plan = summarize_plan(queries.page_verdicts(spark, sample_dir))
    assert not plan.python_steps and not any(
        "html" in schema for schema in plan.read_schemas
    )
