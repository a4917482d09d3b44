"""Test language identification on held-out texts and check the network's gradients numerically."""

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    to_multiset,
    make_edge_case_rows,
    prose,
    table,
    with_extra_columns,
)
from tillstream.llm.byte_network import ByteCNN
from tillstream.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_rows(start, stop, num_words):
    return [
        (seed, prose(seed, num_words, language), language)
        for language in SYLLABLES
        for seed in range(start, stop)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "zz"), (1, "123", "zz"), (2, prose(2, 20), None)]
    return fit_language_model(
        table(spark, make_labelled_rows(0, 30, 40) + invalid_rows, LABELLED_SCHEMA),
        steps=150,
    )


def test_gradients_match_finite_differences():
    untrained = ByteCNN.untrained(3, (1, 3), 2, seed=0)
    network = ByteCNN(*(layer.astype(float) for layer in untrained.parameters()))
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 256, (5, 12)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        direction = rng.normal(size=param.shape)
        base_loss = compute_loss()
        if param is network.filters:
            direction *= param != 0
        param += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3, abs=1e-6
        )


def test_classifies_held_out_texts_when_languages_differ_only_in_letter_order(
    spark, model
):
    predictions = identify_languages(
        table(spark, make_labelled_rows(100, 150, 5), LABELLED_SCHEMA), model
    ).collect()
    assert np.mean([row.lang == row.lang_pred for row in predictions]) >= 0.98
    assert model.languages == tuple(SYLLABLES)


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    text = f"{prose(0, 3000, 'aa')} {prose(1, 9000, 'bb').upper()}"
    [row] = identify_languages(table(spark, [(1, text)]), model).collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.75, abs=0.03))


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    predictions = identify_languages(
        with_extra_columns(table(spark, make_edge_case_rows()), "SCORE", "lang_pred"),
        model,
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in predictions) == to_multiset(
        make_edge_case_rows()
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES, 0 < row.score <= 1, row.key) == (
            has_letter,
            has_letter,
            "extra",
        )
        assert has_letter or (row.lang_pred, row.score) == ("und", 0)


def test_filter_returns_matching_rows_unchanged(spark, model):
    mixed_text = f"{prose(3, 200, 'aa')} {prose(3, 200, 'bb')}"
    rows = [
        (1, prose(1, 9)),
        (2, prose(2, 9, "bb")),
        (3, mixed_text),
        (4, "42"),
        (5, None),
    ]
    docs = with_extra_columns(table(spark, rows), "score")
    assert (
        filter_by_language(docs, model).collect() == docs.filter("doc_id < 4").collect()
    )
    assert (
        filter_by_language(docs, model, 0.8, ["aa"]).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_training_is_independent_of_row_order(spark):
    rows = make_labelled_rows(0, 12, 20)
    forward_model, reversed_model = (
        fit_language_model(
            table(spark, train_rows, LABELLED_SCHEMA), documents_per_language=5, steps=3
        )
        for train_rows in (rows, rows[::-1])
    )
    assert np.array_equal(forward_model.network.filters, reversed_model.network.filters)


def test_handles_empty_input(spark, model):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    docs = table(spark, [(1, "word"), (2, "42")])
    untrained = fit_language_model(empty_df)
    assert identify_languages(docs, untrained).collect() == [
        (1, "word", "und", 0),
        (2, "42", "und", 0),
    ]
    assert filter_by_language(docs, untrained).collect() == [(1, "word")]
