"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.support import prose, table, with_extra_columns
from tillstream.storage import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose(500, 25)
# The password is a dummy test value.
LEAKED, MASKED = (
    f"{prose(501, 30)} password={value} {prose(502, 9)}"
    for value in ("a1b2c3d4e5f6", "[SECRET]")
)


def write_folder(spark, corpus_dir, rows):
    documents = [
        (doc_id, text, lang, None, len(text) if text else None)
        for doc_id, text, lang in rows
    ]
    extra_columns = (
        "score",
        "lang_pred",
        "fingerprint",
        "contaminated",
        "secrets",
        "token_ids",
    )
    with_extra_columns(
        table(spark, documents, DOCUMENT_SCHEMA), *extra_columns
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    retained_rows = [
        (doc_id, prose(doc_id, 300, lang), lang)
        for doc_id, lang in enumerate(["aa", "cc"] * 10)
    ]
    retained_rows += [
        (20, prose(20, 20_000), None),
        (None, prose(21, 50), "aa"),
        (22, LEAKED, "aa"),
    ]
    dropped_by_stage = {
        "language_id": [(30, None, "aa"), (31, "", None), (32, "12 34", "aa")],
        "near_dedup": [
            retained_rows[1],
            (40, retained_rows[0][1].upper(), "aa"),
            (41, f"{retained_rows[20][1]} kalo", "aa"),
        ],
        "decontamination": [(50, f"{prose(50, 40)} {BENCHMARK_ITEM}", "aa")],
        "secret_scan": [],
    }
    corpus_dir = write_folder(
        spark, tmp_path, sum(dropped_by_stage.values(), retained_rows)
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_docs, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == previous_docs.dtypes
        dropped_rows = (
            previous_docs.select("doc_id").exceptAll(docs.select("doc_id")).collect()
        )
        assert sorted(row.doc_id for row in dropped_rows) == [
            row[0] for row in dropped_by_stage[name]
        ]

    expected_texts = {
        doc_id: MASKED if text == LEAKED else text for doc_id, text, _ in retained_rows
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        n: (t, len(t)) for n, t in expected_texts.items()
    }
    expected_digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected_texts.items()
    }
    assert (
        dict(
            corpus_pipeline.run(spark, corpus_dir)
            .select("doc_id", "decoded_sha256")
            .collect()
        )
        == expected_digests
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_corpus_without_text_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, rows)).collect() == []
    )
