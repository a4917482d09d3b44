"""Deterministic, bounded-size text samples for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.groups import count_by, top_n_per_group
from tillstream.operators.joins import lookup_join
from tillstream.storage import materialize

# Oversample to compensate for dropping duplicates and texts with no letters.
_OVERSAMPLING_FACTOR = 4


def sample_excerpts(
    docs: DataFrame, label: Column, sample_size: int, max_chars: int, seed: int
) -> DataFrame:
    """Sample a ``text`` excerpt from up to ``sample_size`` distinct texts per non-null ``label``, ranked by ``place``.

    Text hashes determine both the sample and the excerpt offsets, so the result is independent of row order.
    Texts with no letters are excluded. Only a small multiple of ``sample_size`` rows per label is shuffled,
    regardless of table size.
    """
    labelled = docs.select(label.alias("label"), F.col("text").cast("string"))
    with_counts = lookup_join(
        labelled, materialize(count_by(labelled, "label")), ["label"], "inner"
    )
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11)
    sampled = with_counts.filter(
        (text_hash / 2**53 * F.col("count") < _OVERSAMPLING_FACTOR * sample_size)
        & F.col("text").rlike(r"\p{L}")
    )
    start = (text_hash % F.greatest(F.length("text") - max_chars + 1, F.lit(1))).cast(
        "int"
    ) + 1
    excerpt = F.make_valid_utf8(F.substring("text", start, max_chars))
    return top_n_per_group(
        sampled.select(
            "label", text_hash.alias("lot"), excerpt.alias("text")
        ).distinct(),
        ["label"],
        ["lot"],
        sample_size,
    )
