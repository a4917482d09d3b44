"""Tests for importance weights against a pure-Python reference, and for the sampling distribution."""

import itertools
import math
from collections import Counter

import pytest

from tests.llm.support import (
    to_multiset,
    make_edge_case_rows,
    prose,
    table,
    with_extra_columns,
    split_words,
)
from tillstream.llm.resampling import (
    fit_importance_model,
    resample,
    add_importance_weights,
)


def count_ngrams(*texts):
    bigrams = [
        pair if pair[0] != pair[1] else "doubled"
        for text in texts
        for pair in itertools.pairwise(text.split())
    ]
    return Counter([*" ".join(texts).split(), *bigrams])


def test_log_ratios_match_reference(spark):
    texts = ["a b c", "a b , d", "x x x y y", "c"]
    num_buckets = 2**18
    model = fit_importance_model(
        table(spark, enumerate(texts)), table(spark, enumerate(texts[:2])), num_buckets
    )
    raw_counts = count_ngrams(*texts)
    target_counts = count_ngrams(*texts[:2])

    def compute_log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    for row in add_importance_weights(
        table(spark, enumerate(texts)), model, reference_ngrams=4
    ).collect():
        doc_counts = count_ngrams(row.text)
        assert (row.n_ngrams, row.log_ratio) == (
            doc_counts.total(),
            pytest.approx(sum(map(compute_log_ratio, doc_counts.elements()))),
        )
        assert row.log_weight == pytest.approx(
            row.log_ratio * min(1, 4 / doc_counts.total())
        )


def test_selects_unlabelled_documents_similar_to_target(spark):
    clean_rows = [(doc_id, prose(doc_id, 20 + 3 * doc_id)) for doc_id in range(120)]
    symbol_heavy_rows = [
        (doc_id, prose(doc_id, 80).replace(" ", " ### ")) for doc_id in range(200, 215)
    ]
    repetitive_rows = [
        (doc_id, f"{prose(doc_id, 1)} " * 80) for doc_id in range(300, 315)
    ]
    docs_df = table(spark, clean_rows + symbol_heavy_rows + repetitive_rows)
    model = fit_importance_model(docs_df, table(spark, clean_rows[::2]), buckets=512)
    assert (
        sorted(
            resample(add_importance_weights(docs_df, model), 120)
            .filter("kept")
            .select("doc_id", "text")
            .collect()
        )
        == clean_rows
    )


def test_sample_follows_weights_regardless_of_partitioning(spark):
    weighted_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "ln(1 + 3 * (id % 2)) AS log_weight"
    )
    sample, repartitioned_sample = (
        sorted(resample(df, 1000).filter("kept").collect())
        for df in (weighted_df, weighted_df.repartition(5))
    )
    assert sample == repartitioned_sample and sorted(row.draw for row in sample) == [
        *range(1, 1001)
    ]
    assert sum(row.doc_id % 2 for row in sample) == pytest.approx(800, abs=40)


@pytest.mark.parametrize("size", [0, 5, 100])
def test_handles_edge_case_rows_and_column_name_collisions(spark, size):
    docs_df = with_extra_columns(
        table(spark, make_edge_case_rows()), "log_weight", "kept", "draw"
    )
    model = fit_importance_model(docs_df, docs_df.limit(0))
    actual = resample(add_importance_weights(docs_df, model), size).collect()
    rows_with_words = [row for row in actual if split_words(row.text)]
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(
        make_edge_case_rows()
    )
    assert [row.log_weight for row in rows_with_words] == pytest.approx(
        [0] * len(rows_with_words), abs=1e-9
    )
    assert (
        sum(row.kept for row in actual)
        == sum(row.kept for row in rows_with_words)
        == min(size, len(rows_with_words))
    )


def test_handles_empty_input(spark):
    empty_df = table(spark, [])
    assert (
        resample(
            add_importance_weights(empty_df, fit_importance_model(empty_df, empty_df)),
            3,
        ).collect()
        == []
    )
