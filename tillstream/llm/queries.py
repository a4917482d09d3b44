"""Queries that run each corpus operator, with production settings, on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import (
    bpe,
    decontamination,
    language,
    likelihood,
    resampling,
    secret_scan,
    sharding,
    simhash,
    urls,
)
from tillstream.llm.byte_pairs import BpeVocabulary
from tillstream.llm.lattice import UnigramModel
from tillstream.llm.repetition import evaluate_repetition
from tillstream.llm.tables import (
    BYTE_BPE_FILE,
    PIECE_BPE_FILE,
    is_held_out,
    read_corpus,
    vocabulary_path,
)
from tillstream.operators.joins import lookup_join
from tillstream.operators.literals import literal_table
from tillstream.sources.tables import read_raw_table

URL_RULES = (
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_corpus(spark, sf_dir)
    held_out = is_held_out(4)
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate component."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on the rules matching its URL or its declared aliases."""
    pages = read_corpus(spark, sf_dir, "pages")
    classified = urls.classify_urls(
        pages,
        literal_table(spark, URL_RULES, urls.RULE_SCHEMA),
        urls.extract_alias_links(pages),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, repetition filter result and underlying coverage metrics."""
    metrics = evaluate_repetition(
        read_corpus(spark, sf_dir).select("doc_id", "text")
    ).drop("text")
    return metrics.select(*sorted(metrics.columns, key=lambda name: "coverage" in name))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's regex matches, plus all spans, including the tagger's."""
    docs = read_corpus(spark, sf_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def serialize_secrets(secrets: Column) -> Column:
        fields = secret_scan.Secret._fields
        return F.array_join(
            F.transform(
                secrets, lambda secret: F.concat_ws(":", *(secret[f] for f in fields))
            ),
            ",",
        )

    return secret_scan.scan_secrets(
        docs, secret_scan.fit_tagger_to_corpus(docs), whole_matches=True
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ],
        F.sha2(serialize_secrets(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_secrets(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching benchmark item."""
    docs = read_corpus(spark, sf_dir).select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read_raw_table(spark, sf_dir, "benchmark")
    ).drop("text")


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = BpeVocabulary.load(vocabulary_path(BYTE_BPE_FILE, tokenizer_dir))
    decoded = bpe.decode_tokens(
        bpe.encode_texts(read_corpus(spark, sf_dir), vocabulary), vocabulary
    )
    digests = "sha2(token_ids, 256) AS ids_sha256", "sha2(text, 256) AS decoded_sha256"
    return decoded.selectExpr("doc_id", "n_tokens", *digests)


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling selects it.

    The target set is the documents labelled high quality and not toxic. The sampling fraction is the
    fraction of labels that are high quality, or 1 if there are no labels.
    """
    docs = read_corpus(spark, sf_dir).select("doc_id", "text")
    labels = read_raw_table(spark, sf_dir, "labels")
    target_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    model = resampling.fit_importance_model(
        docs, lookup_join(docs, target_ids, ["doc_id"], "left_semi")
    )
    [(sample_fraction,)] = labels.selectExpr("coalesce(avg(quality), 1)").collect()
    weighted = resampling.add_importance_weights(docs, model).drop("text")
    resampled = resampling.resample(weighted, round(sample_fraction * docs.count()))
    return resampled.select(
        "doc_id", "kept", "draw", "log_weight", "log_ratio", "n_ngrams"
    )


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, keeping shards approximately equal in bytes."""
    records = read_raw_table(spark, sf_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return sharding.assign_shards(records, shards, "text_hash", "size").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def document_likelihoods(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 likelihood under word and subword models trained on 6/7 of the corpus."""
    docs = read_corpus(spark, sf_dir)
    held_out = is_held_out(7)
    tokenizer = UnigramModel.load(vocabulary_path(PIECE_BPE_FILE, tokenizer_dir))
    model = likelihood.fit_corpus_model(docs.filter(~held_out), tokenizer)
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return likelihood.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
