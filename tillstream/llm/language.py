"""Language identification with a byte-level CNN applied to sliding windows over the full text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import annotate, to_valid_text
from tillstream.llm.byte_network import ByteCNN
from tillstream.llm.samples import sample_excerpts
from tillstream.llm.texts import (
    TextBuffer,
    build_byte_table,
    group_indices,
    positions_in_group,
)

UNDETERMINED = "und"

_WINDOW_BYTES = 96
_WINDOW_OVERLAP = 4
_MIN_WINDOW_BYTES = 8
_BATCH_SIZE = 96
_LETTER = r"\p{L}"
_LETTER_BYTES = np.frombuffer(build_byte_table({rb"[a-z\x80-\xFF]": 1}), np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier network and the language label of each class. An untrained model has neither."""

    languages: tuple[str, ...] = ()
    network: ByteCNN | None = None

    def predict(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its mean window probability, weighted by letter count."""
        votes = np.zeros((len(column), 1 + len(self.languages)))
        if self.network:
            texts = TextBuffer.of(pc.utf8_lower(column))
            has_letter = pc.match_substring_regex(column, _LETTER).to_numpy(
                zero_copy_only=False
            )
            stride = _WINDOW_BYTES - _WINDOW_OVERLAP
            window_counts = -(-np.diff(texts.bounds) // stride) * has_letter
            row_indices = group_indices(window_counts)
            windows = _extract_windows(
                texts,
                texts.bounds[row_indices] + stride * positions_in_group(window_counts),
                texts.bounds[row_indices + 1],
            )
            letter_counts = _LETTER_BYTES.take(windows).sum(axis=1, keepdims=True)
            np.add.at(
                votes[:, 1:],
                row_indices,
                self.network.probabilities(windows) * letter_counts,
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            votes.argmax(axis=1)
        )
        return predictions, votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)


def fit_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = 900,
    max_documents: int = 20_000,
    excerpt_characters: int = 600,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on a bounded sample of the ``text`` and ``lang`` columns.

    The sample takes one excerpt per row, from at most ``documents_per_language`` rows per language and
    ``max_documents`` rows in total. Sampling is by text hash, so it is independent of row order. Each language is
    weighted by the square root of its sample size. Rows with no language or no letters are ignored.
    """
    excerpts_df = sample_excerpts(
        labelled_df,
        F.col("lang").cast("string"),
        documents_per_language,
        excerpt_characters,
        seed,
    )
    sample = excerpts_df.orderBy("place", "lot", "label").limit(max_documents).collect()
    if not sample:
        return LanguageModel()

    languages, labels, class_counts = np.unique(
        [row.label for row in sample], return_inverse=True, return_counts=True
    )
    texts = TextBuffer.of(pc.utf8_lower(pa.array([row.text for row in sample])))
    rng = np.random.default_rng(seed)
    sampling_probs = 1 / np.sqrt(class_counts[labels]) / np.sqrt(class_counts).sum()

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        rows = rng.choice(len(labels), _BATCH_SIZE, p=sampling_probs)
        text_starts = texts.bounds[rows]
        text_ends = texts.bounds[rows + 1]
        # Truncate about half of the windows to mimic short texts and the last window of a text.
        lengths = np.minimum(
            rng.integers(_MIN_WINDOW_BYTES, 2 * _WINDOW_BYTES, len(rows)), _WINDOW_BYTES
        )
        starts = rng.integers(
            text_starts, np.maximum(text_ends - lengths, text_starts) + 1
        )
        return (
            _extract_windows(texts, starts, np.minimum(starts + lengths, text_ends)),
            labels[rows],
        )

    network = ByteCNN.untrained(len(languages), widths, filters_per_width, seed)
    network.fit(sample_batch, steps)
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, classifying each row independently on its full ``text``.

    The score approximates the fraction of the text in the predicted language. Null texts, texts without letters
    and untrained models yield ``und`` with a score of 0. Ties go to the language that sorts first, and
    duplicate rows are preserved. No shuffle is required.
    """
    return annotate(
        docs, "lang_pred string, score double", model.predict, to_valid_text()
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.35,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, that are classified as one of ``languages`` (default: any) with at least ``min_score``.

    Rows classified as ``und`` are dropped. An untrained model can't classify, so it only drops texts without letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    predictions_df = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return predictions_df.filter(
        F.col("lang_pred").isin(allowed) & (F.col("score") >= min_score)
    ).select("row.*")


def _extract_windows(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a fixed-width byte window for each start offset, padded with spaces from its end offset onward."""
    windows = sliding_window_view(
        np.pad(texts.data, (0, _WINDOW_BYTES)), _WINDOW_BYTES
    )[starts]
    windows[np.arange(_WINDOW_BYTES) >= (ends - starts)[:, None]] = ord(" ")
    return windows
