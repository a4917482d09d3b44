"""Test the unigram lattice against exhaustive segmentation and the word-level baseline against reference counts."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    ascii_lower,
    make_edge_case_rows,
    prose,
    table,
    with_extra_columns,
    split_words,
)
from tests.support import assert_same_rows
from tillstream.llm import lattice
from tillstream.llm.lattice import UnigramModel
from tillstream.llm.likelihood import fit_corpus_model, score_documents
from tillstream.llm.tables import PIECE_BPE_FILE, vocabulary_path

SCORES = {
    b"a": -1.0,
    b"b": -2.0,
    b" a": -1.5,
    b"ab": -0.5,
    b"ba": -3.0,
    b" aba": -2.5,
    "é".encode(): -4.0,
}
PIECES = [*dict.fromkeys([*(bytes([byte]) for byte in range(256)), *SCORES])]
END = None


def enumerate_segmentations(data):
    if not data:
        yield ()
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def compute_segmentation_probs(model, text):
    normalized_bytes = "".join(f" {word}" for word in split_words(text)).encode()
    return {
        path: math.exp(model.scores[list(path)].sum())
        for path in enumerate_segmentations(normalized_bytes)
    }


def test_likelihood_sums_over_all_segmentations(spark):
    unigram = UnigramModel.of(SCORES)
    texts = ["abab\n baé", "", "中 a", "ababababa"]
    model = fit_corpus_model(table(spark, []), unigram)
    assert np.exp(model.pieces.scores).sum() == pytest.approx(1)
    actual = sorted(score_documents(table(spark, enumerate(texts)), model).collect())
    expected = [
        math.log10(
            sum(compute_segmentation_probs(unigram, text).values())
            * math.exp(unigram.end_score())
        )
        for text in texts
    ]
    assert [row.score for row in actual] == pytest.approx(expected)
    assert {(row.n_known, row.base_score) for row in actual} == {(0, 0)}


@pytest.mark.parametrize("section_bytes", [1, 7, 101, 2**16])
def test_expected_counts_match_brute_force_for_any_section_size(
    monkeypatch, section_bytes
):
    monkeypatch.setattr(lattice, "_SECTION_BYTES", section_bytes)
    words = ["bé", "a", *map("".join, itertools.product("ab", repeat=5))]
    unigram = UnigramModel.of(SCORES)
    word_counts = {word: count for count, word in enumerate(words, start=1)}
    expected = np.zeros(len(unigram.scores))
    for word, count in word_counts.items():
        path_probs = compute_segmentation_probs(unigram, word)
        for path, prob in path_probs.items():
            np.add.at(expected, list(path), count * prob / sum(path_probs.values()))
    assert unigram.expected_counts(
        pa.array(word_counts), pa.array(word_counts.values())
    ) == pytest.approx(expected)


@pytest.mark.parametrize("frequent_words", [0, 20, 100_000])
def test_baseline_matches_reference_counts_on_edge_case_rows(
    spark, frequent_words, tiny_limits
):
    rows = [*make_edge_case_rows(), (1, "unseen words only"), (2, prose(2, 50).upper())]
    counts = Counter(
        token
        for _, text in make_edge_case_rows()
        for token in [*split_words(ascii_lower(text)), END]
    )
    expected = []
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*split_words(ascii_lower(text)), END]]
        expected.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((freq + 1) / smoothed_total) for freq in freqs),
            )
        )

    model = fit_corpus_model(
        with_extra_columns(table(spark, make_edge_case_rows()), "word"),
        UnigramModel.of(SCORES),
    )
    actual = score_documents(
        with_extra_columns(table(spark, rows), "score", "word"), model, frequent_words
    ).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert model.tokens == counts.total() and all(
        -math.inf < row.score < 0 for row in actual
    )


def test_training_favours_held_out_text_in_same_language(spark):
    unigram = UnigramModel.load(vocabulary_path(PIECE_BPE_FILE))
    train_df = table(spark, [(seed, prose(seed, 300)) for seed in range(30)])
    held_out_df = table(spark, [(0, prose(99, 100, "aa")), (1, prose(99, 100, "bb"))])
    initial_scores, trained_scores = (
        [
            row.score
            for row in sorted(
                score_documents(
                    held_out_df, fit_corpus_model(train_df, unigram, passes)
                ).collect()
            )
        ]
        for passes in (0, 1)
    )
    assert (
        trained_scores[0] > initial_scores[0] and trained_scores[0] > trained_scores[1]
    )


def test_handles_empty_input(spark):
    empty_df = table(spark, [])
    assert (
        score_documents(
            empty_df, fit_corpus_model(empty_df, UnigramModel.of(SCORES))
        ).collect()
        == []
    )
