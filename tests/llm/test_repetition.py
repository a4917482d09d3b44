"""Tests for repetition metrics against a pure-Python reference implementation."""

import random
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
from tillstream.llm.repetition import NGRAM_LIMITS, evaluate_repetition


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    word_chars = sum(map(len, words))
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "line_coverage": sum(map(len, split_words(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for n in NGRAM_LIMITS:
        ngrams, first_seen = list(zip(*(words[offset:] for offset in range(n)))), {}
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams)
            if first_seen.setdefault(ngram, start) != start
        ]
        covered_indices = {
            start + offset for start in duplicate_starts for offset in range(n)
        }
        metrics[f"ngram_coverage_{n}"] = sum(
            len(words[i]) for i in covered_indices
        ) / max(word_chars, 1)
        if n == 5:
            ngram_counts = Counter(ngrams)
            non_unique_starts = [
                start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
            ]
            metrics["n_repeat_words"] = len(
                {start + offset for start in non_unique_starts for offset in range(5)}
            )
    return metrics


def test_metrics_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    tokens = ("a ", "a ", "b ", "é#\t", "A\n", "\n")
    rows = [
        *enumerate(
            "".join(rng.choices(tokens, k=rng.randrange(80))) for _ in range(200)
        ),
        *make_edge_case_rows(),
    ]
    actual = evaluate_repetition(
        with_extra_columns(table(spark, rows), "kept", "n_words", "base_failed")
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(rows)
    for row in actual:
        expected = compute_expected_metrics(row.text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_coverage_limits_reject_documents_that_pass_base_rule(spark):
    expected_by_text = {
        prose(0, 300): True,
        f"{prose(1, 5)} {prose(2, 40)} {prose(1, 5)}": True,
        "\n".join(
            f"{prose(i, 3)}\nsubscribe-to-our-newsletter" for i in range(10)
        ): False,
        " ".join(f"buy cheap things now {prose(i, 1)}{i}" for i in range(20)): False,
    }
    actual = (
        evaluate_repetition(table(spark, enumerate(expected_by_text)))
        .select("text", "base_failed", "kept")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (text, False, is_kept) for text, is_kept in expected_by_text.items()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert [row.kept for row in evaluate_repetition(table(spark, rows)).collect()] == [
        False
    ] * len(rows)
