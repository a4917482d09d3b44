"""Tests for secret detection patterns and the CRF tagger. All credentials here are synthetic."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    to_multiset,
    make_edge_case_rows,
    prose,
    table,
    with_extra_columns,
)
from tillstream.llm.crf import OUTSIDE, TAGS, CrfTagger
from tillstream.llm.secret_examples import made_up_examples
from tillstream.llm.secret_scan import (
    TAGGED,
    find_secrets,
    fit_tagger_to_corpus,
    redact_secrets,
    scan_secrets,
)

HEX = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger_to_corpus(table(spark, make_edge_case_rows()))


def compute_path_scores(crf, features):
    emission_scores = crf.scores(features)
    return {
        path: sum(emission_scores[position, tag] for position, tag in enumerate(path))
        + sum(
            crf.transitions[transition]
            for transition in itertools.pairwise((OUTSIDE, *path, OUTSIDE))
        )
        for path in itertools.product(TAGS, repeat=features.shape[1])
    }


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    crf = CrfTagger(rng.normal(size=(9, 3)) * 2 + [1, 0, 0], rng.normal(size=(3, 3)))
    features = rng.integers(0, 9, (2, 12))
    offsets = np.array([0, 6, 6, 7, 12])
    scores_per_sequence = (
        compute_path_scores(crf, features[:, start:end])
        for start, end in itertools.pairwise(offsets)
    )
    assert crf.decode(features, offsets).tolist() == [
        tag for scores in scores_per_sequence for tag in max(scores, key=scores.get)
    ]


def test_gradients_match_finite_differences_of_negative_log_likelihood():
    rng = np.random.default_rng(0)
    crf = CrfTagger(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(0, 9, (2, 8))
    offsets = np.array([0, 4, 5, 8])
    tags = rng.integers(0, 3, 8)

    def compute_loss():
        total = 0
        for start, end in itertools.pairwise(offsets):
            path_scores = compute_path_scores(crf, features[:, start:end])
            total += (
                np.logaddexp.reduce(list(path_scores.values()))
                - path_scores[tuple(tags[start:end])]
            )
        return total

    for weights, gradient in zip(
        crf.parameters(), crf.gradients(features, offsets, tags)
    ):
        direction = rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += 1e-7 * direction
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('😀 PassWord\' :  "abcdefgh"', [("assign", 16, 24)]),
        (f"api_key={HEX}", [("assign", 8, 40), ("hex", 8, 40)]),
        ("secret=1234567 token=token: abcdefgh", []),
        ("to\u212aen=abcdefgh token\t=abcdefgh", []),
        ("xAKIA0123456789AB AKIA0123456789A", [("access", 1, 17)]),
        (f"{HEX[1:]} g{HEX}0 {HEX.upper()}", [("hex", 33, 66)]),
    ],
)
def test_patterns_match_leftmost_then_filter_by_min_length(tagger, text, expected):
    [detections] = find_secrets(tagger, pa.array([text]))
    assert [secret for secret in detections if secret.kind != TAGGED] == expected


def test_tagger_has_high_precision_and_recall_on_held_out_examples(tagger):
    examples = made_up_examples(400, seed=99)
    detections = find_secrets(tagger, pa.array([example.text for example in examples]))
    predicted_spans = [
        (row_idx, span)
        for row_idx, secrets in enumerate(detections)
        for kind, *span in secrets
        if kind == TAGGED
    ]
    predicted = {
        (row_idx, offset)
        for row_idx, span in predicted_spans
        for offset in range(*span)
    }
    expected = {
        (row_idx, offset)
        for row_idx, example in enumerate(examples)
        for span in example.spans
        for offset in range(*span)
    }
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))


def test_detection_is_independent_of_batching(tagger):
    texts = [example.text for example in made_up_examples(60, seed=5)] + [
        "password=",
        "Abc123xyz",
        "",
        "@",
    ]
    assert find_secrets(tagger, pa.array(texts)) == [
        find_secrets(tagger, pa.array([text]))[0] for text in texts
    ]


def test_redacts_secrets_missed_by_patterns_and_preserves_other_text(spark, tagger):
    secrets_by_template = {
        "Use {} to log in.": "ghp_Zx81Qm4Lk7Rt2Vb9Nc5Hs3Jd6Fw0PyAe",
        "Authorization: Bearer {}\nAccept: text/html": "q7Lm2Xv9Kd4Rt8Zp1Wc6Yb3N",
        "connect to postgres://admin:{}@db.example.com/shop today": "Kq7vTz92mX",
        "é DB_PASS='{}' and more": "r4Xk!9vQz2",
        'token = "{}"': HEX,
        prose(0, 40_000) + " password={}": "a1b2c3d4e5",
    }
    benign_texts = [
        "The secret of good bread is time, and the key is patience. Forgot your password? Reset it here.",
        "Write to ann.lee42@mail3.example.com or call +1 (202) 555-0143 from 192.0.2.17 before 2024-03-01.",
        "Licensed under the Apache License, Version 2.0. See getElementById and MAX_RETRY_COUNT.",
    ]
    rows = [
        *enumerate(
            [
                *(
                    template.format(secret)
                    for template, secret in secrets_by_template.items()
                ),
                *benign_texts,
            ]
        )
    ]
    actual = redact_secrets(table(spark, rows), tagger, "<>").collect()
    assert sorted(actual) == [
        *enumerate(
            [
                *(template.format("<>") for template in secrets_by_template),
                *benign_texts,
            ]
        )
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark, tagger):
    docs_df = with_extra_columns(
        table(spark, make_edge_case_rows()), "secrets", "clean"
    )
    assert [row.secrets for row in scan_secrets(docs_df, tagger).collect()] == [
        []
    ] * len(make_edge_case_rows())
    assert to_multiset(redact_secrets(docs_df, tagger).collect()) == to_multiset(
        docs_df.collect()
    )


def test_handles_empty_input(spark):
    empty_df = table(spark, [])
    assert (
        scan_secrets(empty_df, fit_tagger_to_corpus(empty_df, made_up=20)).collect()
        == []
    )
