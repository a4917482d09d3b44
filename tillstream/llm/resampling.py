"""Select documents that resemble a trusted target corpus, using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's weight is
its likelihood ratio under the two models, and Gumbel top-k samples by weight without replacement.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import annotate, sum_over_blocks, to_valid_text
from tillstream.llm.texts import build_byte_table, normalize_texts, mix64
from tillstream.operators.ordered import with_positions
from tillstream.storage import materialize

_TOKEN_BYTE_CLASSES = build_byte_table({rb"[\w\x80-\xFF]": 1, rb"\S": 2})


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw corpus probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    def weigh(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram count and the sum of log ratios for each text."""
        bucket_ids, text_ids = _hash_ngrams(len(self.log_ratios), column)
        return np.bincount(text_ids, minlength=len(column)), np.bincount(
            text_ids, self.log_ratios[bucket_ids], len(column)
        )


def fit_importance_model(
    raw: DataFrame, target: DataFrame, buckets: int = 10_000, smoothing: float = 1.0
) -> ImportanceModel:
    """Fit the model on n-grams from the full ``text`` of both tables. Only per-bucket counts reach the driver.

    The raw model uses add-one smoothing. The target model adds ``smoothing * buckets`` pseudocounts in proportion
    to the raw model, so a small target has little influence and an empty one gives uniform weights.
    """
    count_ngrams = functools.partial(_tally, buckets)
    raw_counts, target_counts = (
        sum_over_blocks(
            docs.select(to_valid_text().alias("text")), buckets, count_ngrams
        )
        for docs in (raw, target)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    smoothed_counts = target_counts + smoothing * buckets * raw_probs
    return ImportanceModel(np.log(smoothed_counts / smoothed_counts.sum() / raw_probs))


def add_importance_weights(
    docs: DataFrame, model: ImportanceModel, reference_ngrams: int = 256
) -> DataFrame:
    """Add ``n_ngrams``, ``log_ratio`` and the sampling weight ``log_weight``, computed over the full ``text``.

    Ratios are only comparable at equal length, so weights of longer texts are normalized to ``reference_ngrams``
    to keep length from dominating the sample. Null or blank text has no n-grams and gets a null weight.
    """
    scored = annotate(
        docs, "n_ngrams long, log_ratio double", model.weigh, to_valid_text()
    )
    scale = F.least(F.lit(1.0), reference_ngrams / F.col("n_ngrams"))
    return scored.withColumn(
        "log_weight", F.when(F.col("n_ngrams") > 0, F.col("log_ratio") * scale)
    )


def resample(weighted: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Return all rows with a 1-based sampling rank, ``draw``, and a ``kept`` flag for the top ``sample_size``.

    Rows are ranked by ``log_weight`` plus Gumbel noise from a hash of ``doc_id``, so sampling is deterministic.
    Ties go to the smallest id, and each duplicate row counts towards ``sample_size``. Null weights rank last
    and are never selected. Ranking is a distributed sort of all columns, so drop the text column first.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2**52
    sort_key = (F.col("log_weight") - F.log(-F.log(uniform))).alias("key")
    keyed = materialize(weighted.select(sort_key, "doc_id", F.struct("*").alias("row")))
    ranked = with_positions(
        keyed, [F.desc_nulls_last("key"), F.asc_nulls_last("doc_id")], "draw"
    )
    is_selected = (F.col("draw") <= sample_size) & F.col("key").isNotNull()
    row = F.col("row").withField("draw", F.col("draw")).withField("kept", is_selected)
    return ranked.select(row.alias("row")).select("row.*")


def _tally(buckets: int, column: pa.Array) -> np.ndarray:
    return np.bincount(_hash_ngrams(buckets, column)[0], minlength=buckets)


def _hash_ngrams(buckets: int, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each unigram's and bigram's bucket and text index. Tokens are lowercased words and punctuation runs."""
    texts = normalize_texts(column)
    tokens = texts.runs(texts.classes(_TOKEN_BYTE_CLASSES))
    hashes = texts.hashes(tokens)
    text_ids = tokens.owners()
    is_same_text = text_ids[1:] == text_ids[:-1]
    # Hashing the difference puts all repeated-token bigrams in one bucket, so repetition generalizes across words.
    bigrams = mix64((hashes[1:] - hashes[:-1])[is_same_text])
    bucket_ids = (np.concatenate([hashes, bigrams]) >> 32) * buckets >> 32
    return bucket_ids.view(np.int64), np.concatenate(
        [text_ids, text_ids[1:][is_same_text]]
    )
