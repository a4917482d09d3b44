"""Corpus preprocessing pipeline: language ID, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the
last preserves its input columns, including any extra ones. All stages process texts of any length without
truncation and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.bpe import decode_tokens, encode_texts
from tillstream.llm.byte_pairs import BpeVocabulary
from tillstream.llm.decontamination import decontaminate
from tillstream.llm.language import fit_language_model, filter_by_language
from tillstream.llm.secret_scan import fit_tagger_to_corpus, redact_secrets
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.tables import BYTE_BPE_FILE, read_corpus, vocabulary_path
from tillstream.sources.tables import read_raw_table
from tillstream.storage import materialized, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are excluded from
    training but still classified, and duplicate rows get the same result.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, ordered by ID (nulls last) and then by text.

    Exact duplicates are also removed, and all null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Matching uses only the text, so null and empty texts are kept and duplicate rows get the same result.
    """
    return decontaminate(docs, read_raw_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and adjust ``n_chars`` by the change in text length.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    text_length = F.coalesce(F.length("text"), F.lit(0))
    tagger = fit_tagger_to_corpus(docs)
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length), tagger
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, packed ``token_ids`` and the SHA-256 of its decoded text.

    Null and empty texts produce no tokens. Duplicate rows are preserved.
    """
    vocabulary = BpeVocabulary.load(vocabulary_path(BYTE_BPE_FILE))
    decoded_df = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    return decoded_df.select(
        "doc_id", "n_tokens", "token_ids", F.sha2("text", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage.

    Each output is released once the next is written, so at most two versions of the corpus are stored at a time.
    """
    docs = source_docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialized(stage)(spark, docs, sf_dir)
        if previous_docs is not source_docs:
            release(previous_docs)
    return docs
