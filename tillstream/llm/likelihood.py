"""Document likelihood scoring with a subword language model and a word-level baseline."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    annotate,
    flat_map_blocks,
    sum_over_blocks,
    to_valid_text,
)
from tillstream.llm.lattice import UnigramModel
from tillstream.llm.texts import (
    Spans,
    TextBuffer,
    counts_to_offsets,
    to_list_array,
    totals,
)
from tillstream.operators.joins import lookup_join
from tillstream.storage import materialize

# Large blocks amortize the work, which is done once per distinct word in a block.
_BLOCK_BYTES = 2**22
_MAX_FREQUENT_WORD_LENGTH = 64


@dataclass(frozen=True)
class CorpusModel:
    """A subword model and word statistics fitted on a training corpus.

    Attributes:
        pieces: The subword model.
        counts: The ``count`` of each distinct ``word`` (UTF-8 bytes). Grows with the corpus.
        documents: The number of training documents, each with one end-of-sequence (EOS) token.
        tokens: The total number of words and EOS tokens.
        distinct: The number of distinct tokens, including EOS.
    """

    pieces: UnigramModel
    counts: DataFrame
    documents: int
    tokens: int
    distinct: int


def fit_corpus_model(
    train_df: DataFrame,
    pieces: UnigramModel,
    passes: int = 1,
    prior_weight: float = 10_000,
) -> CorpusModel:
    """Count all words in the ``text`` column and adapt an existing vocabulary's scores to them.

    Text is ASCII-lowercased and split on ASCII whitespace. The set of pieces is fixed. Each of the ``passes``
    runs one expectation-maximization step over all distinct words, with the initial scores as a prior worth
    ``prior_weight`` pseudo-counts. With zero passes or an empty corpus, the scores are unchanged.
    """
    texts_df = train_df.select(to_valid_text().alias("text"))
    partial_counts_df = flat_map_blocks(
        texts_df, "word binary, count long", _count_words, _BLOCK_BYTES
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    [(n_words, n_distinct)] = counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).collect()
    n_docs, adapted_model = train_df.count(), pieces
    for _ in range(passes):
        expected_counts = sum_over_blocks(
            counts_df, len(pieces.scores), adapted_model.expected_counts
        )
        expected_counts[-1] = n_docs
        adapted_model = pieces.updated(expected_counts, prior_weight)
    return CorpusModel(
        adapted_model, counts_df, n_docs, n_words + n_docs, n_distinct + bool(n_docs)
    )


def score_documents(
    docs: DataFrame, model: CorpusModel, max_frequent_words: int = 1_000_000
) -> DataFrame:
    """Score the whole ``text`` of every row, repeated rows included. The result has these columns:

    - ``doc_id``;
    - ``n_tokens``: the words and one end, so a null or empty text has 1;
    - ``n_known``: those of them that occur in the training corpus;
    - ``base_score``: the log10 chance of these tokens by their counts, with one added to each and to an unknown;
    - ``score``: the log10 chance of the text under the subword model, summed over all its segmentations.

    No piece crosses white space, so the lattice of a text is a chain of the lattices of its words. The counts
    of short words that make up over one in ``frequent_words`` tokens, of which there are fewer than that, travel
    with the tasks. Only the other words are joined with the counts, so that no hot word is shuffled; the result
    is the same for any number.
    """
    short_words_df = model.counts.filter(F.length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    frequent = (
        short_words_df.filter(F.col("count") * float(max_frequent_words) > model.tokens)
        .toArrow()
        .combine_chunks()
    )
    schema = "n_words long, n_frequent long, frequent_sum double, rare array<binary>, score double"
    compute_stats = functools.partial(_compute_word_stats, model.pieces, frequent)
    stats_df = annotate(
        docs.select("doc_id", "text"),
        schema,
        compute_stats,
        to_valid_text(),
        block_bytes=_BLOCK_BYTES,
    )
    # Materialize with a surrogate key, because document ids may be null or duplicated.
    keyed_df = materialize(
        stats_df.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    rare_counts_df = lookup_join(
        keyed_df.select("row", F.explode("rare").alias("word")),
        model.counts,
        ["word"],
        "inner",
    )
    rare_stats_df = rare_counts_df.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_sum"),
    )
    n_tokens = F.col("n_words") + 1
    log_numerator = (
        F.col("frequent_sum")
        + F.coalesce("rare_sum", F.lit(0))
        + math.log10(model.documents + 1)
    )
    return keyed_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (
            F.col("n_frequent")
            + F.coalesce("n_rare", F.lit(0))
            + int(model.documents > 0)
        ).alias("n_known"),
        (
            log_numerator - n_tokens * math.log10(model.tokens + model.distinct + 1)
        ).alias("base_score"),
        "score",
    )


def _tokenize_words(column: pa.Array) -> tuple[Spans, pa.DictionaryArray]:
    texts = TextBuffer.of(pc.ascii_lower(column))
    spans = texts.words()
    return (
        spans,
        texts.cut(spans.starts, spans.ends).cast(pa.binary()).dictionary_encode(),
    )


def _count_words(column: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    _, words = _tokenize_words(column)
    yield words.dictionary, np.bincount(words.indices.to_numpy())


def _compute_word_stats(
    pieces: UnigramModel, frequent: pa.Table, column: pa.Array
) -> list:
    spans, words = _tokenize_words(column)
    word_ids = words.indices.to_numpy()
    row_indices = spans.owners()
    counts = (
        frequent["count"]
        .take(pc.index_in(words.dictionary, frequent["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[word_ids]
    n_rare = totals(is_rare, spans.bounds)
    log_probs = (
        np.bincount(
            row_indices, pieces.word_scores(words.dictionary)[word_ids], len(column)
        )
        + pieces.end_score()
    )
    return [
        spans.counts(),
        spans.counts() - n_rare,
        np.bincount(row_indices, np.log10(counts + 1)[word_ids], len(column)),
        to_list_array(
            words.dictionary.take(word_ids[is_rare]), counts_to_offsets(n_rare)
        ),
        log_probs / math.log(10),
    ]
