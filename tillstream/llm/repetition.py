"""Quality filters based on the fraction of a text covered by duplicate lines and word n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import annotate, to_valid_text
from tillstream.llm.texts import (
    RADIX,
    Spans,
    TextBuffer,
    counts_to_offsets,
    build_byte_table,
    mix64,
    totals,
)

# Maximum fraction of a text's word characters in duplicate n-grams, keyed by n. Thresholds for n >= 5 are
# from Rae et al. (2021). Shorter n-grams recur in any long prose, so their thresholds are looser.
NGRAM_LIMITS = {
    2: 0.90,
    3: 0.60,
    4: 0.35,
    5: 0.15,
    6: 0.14,
    7: 0.13,
    8: 0.12,
    9: 0.11,
    10: 0.10,
}
LINE_LIMIT = 0.20

_MIN_WORDS = 10
_BASE_NGRAM = 5
_BASE_PERCENT = 20
_SYMBOLS = build_byte_table({rb"[#*$%&|<>]": 1})
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def evaluate_repetition(
    docs: DataFrame,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = LINE_LIMIT,
) -> DataFrame:
    """Compute repetition metrics over the full ``text``, split on ASCII whitespace, and add these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a 5-gram that occurs more than once, including its first occurrence;
    - ``line_coverage`` and ``ngram_coverage_N``: the fraction of word characters in lines or N-grams that
      duplicate an earlier occurrence. Characters in overlapping N-grams are counted once;
    - ``base_failed``: the text has fewer than 10 words, or ``n_repeat_words`` exceeds 20% of them;
    - ``kept``: the base rule passes and every coverage is at or below its limit.

    Null text is treated as empty: it scores 0 and fails. Duplicate rows are evaluated independently. No shuffle.
    """
    lengths = sorted(ngram_limits)
    limits = {"line_coverage": line_limit} | {
        f"ngram_coverage_{length}": ngram_limits[length] for length in lengths
    }
    schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in limits),
        ]
    )
    metrics = annotate(
        docs,
        schema,
        functools.partial(_compute_repetition_metrics, lengths),
        to_valid_text(),
    )
    failed_expr = (
        f"n_words < {_MIN_WORDS} OR 100 * n_repeat_words > {_BASE_PERCENT} * n_words"
    )
    kept_expr = " AND ".join(
        ["NOT base_failed", *(f"{name} <= {limit}" for name, limit in limits.items())]
    )
    return metrics.withColumn("base_failed", F.expr(failed_expr)).withColumn(
        "kept", F.expr(kept_expr)
    )


def _compute_repetition_metrics(
    lengths: Sequence[int], column: pa.Array
) -> list[np.ndarray]:
    texts = TextBuffer.of(column)
    words = texts.words()
    text_ids = words.owners()
    word_lengths = texts.characters_before(words.ends) - texts.characters_before(
        words.starts
    )
    word_chars = totals(word_lengths, words.bounds)
    symbol_counts = np.diff(
        np.searchsorted(np.flatnonzero(texts.classes(_SYMBOLS)), texts.bounds)
    )

    dup_lines, dup_line_chars = _count_duplicate_lines(texts, words, word_lengths)
    covered_chars = [dup_line_chars]
    for length, repeated_starts, duplicate_starts in _find_repeated_ngrams(
        texts, words, max([*lengths, _BASE_NGRAM])
    ):
        if length == _BASE_NGRAM:
            repeat_words = np.bincount(
                text_ids[_get_covered_words(repeated_starts, length)],
                minlength=len(texts),
            )
        if length in lengths:
            covered_words = _get_covered_words(duplicate_starts, length)
            covered_chars.append(
                np.bincount(
                    text_ids[covered_words], word_lengths[covered_words], len(texts)
                )
            )
    coverages = [
        char_counts / np.maximum(word_chars, 1) for char_counts in covered_chars
    ]
    return [
        words.counts(),
        word_chars,
        symbol_counts,
        dup_lines,
        repeat_words,
        *coverages,
    ]


def _find_repeated_ngrams(
    texts: TextBuffer, words: Spans, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length and the start indices of n-grams repeated within a text, with and without first occurrences.

    A rolling hash adds one word per step. A repeated n-gram needs a repeated prefix, so the rest are pruned.
    """
    text_ids = words.owners()
    word_hashes = texts.hashes(words)
    text_ends = words.bounds[text_ids + 1]
    starts = np.arange(len(words))
    hashes = mix64(text_ids.astype(np.uint64))
    for length in range(1, max_length + 1):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * RADIX + word_hashes[starts + length - 1]
        codes = _factorize(pa.array(hashes))
        is_repeated = np.bincount(codes)[codes] > 1
        yield length, starts[is_repeated], starts[_is_duplicate(codes)]
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]


def _count_duplicate_lines(
    texts: TextBuffer, words: Spans, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that duplicate an earlier line and the word characters in them."""
    lines = texts.runs(texts.data != ord("\n"))
    text_ids = lines.owners()
    offsets = counts_to_offsets(word_lengths)
    sizes = (
        offsets[np.searchsorted(words.starts, lines.ends)]
        - offsets[np.searchsorted(words.starts, lines.starts)]
    )
    codes = _factorize(
        pa.array(
            text_ids * len(lines) + _factorize(texts.cut(lines.starts, lines.ends))
        )
    )
    is_dup = _is_duplicate(codes) & (sizes > 0)
    return np.bincount(text_ids[is_dup], minlength=len(texts)), np.bincount(
        text_ids[is_dup], sizes[is_dup], len(texts)
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes, assigned in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy()


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _get_covered_words(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the distinct word indices covered by the n-grams at ``starts``, which must be sorted ascending."""
    gaps = np.diff(starts, append=np.iinfo(np.int64).max)
    return (starts[:, None] + np.arange(length))[np.arange(length) < gaps[:, None]]
