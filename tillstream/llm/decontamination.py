"""Finding benchmark passages in a corpus, even with words replaced, by spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the words under a mask that ignores some positions. Seeds of the corpus are joined
with those of the benchmark, and the words around each hit are then compared one by one.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import flat_map_blocks, to_valid_text
from tillstream.llm.texts import (
    RADIX,
    build_byte_table,
    normalize_texts,
    to_list_array,
    mix64,
)
from tillstream.operators.groups import count_by
from tillstream.operators.joins import choose_join_strategy, lookup_join
from tillstream.storage import materialize, materialized

PASSAGES_PER_SEED = 32

_WORD_BYTES = build_byte_table({rb"[a-z0-9\x80-\xFF]": 1})
_SEEDS_PER_PART = 2**14
_SMALLEST_FILTER, _LARGEST_FILTER = 2**10, 2**22
_SEED_SCHEMA = "seed long, context array<int>, length long, owner long"


def _get_mask_positions(mask: str) -> list[int]:
    return [place for place, mark in enumerate(mask) if mark == "#"]


@dataclass(frozen=True)
class OverlapConfig:
    """What counts as a leak: ``window`` consecutive words of an item, with at most ``substitutions`` replaced.

    In ``masks``, ``#`` is a word that a seed uses and ``-`` one that it ignores. They must be lossless: wherever
    the substitutions fall, some mask fits between them. The solid one also finds items shorter than the window.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("#####", "##-###", "###-##", "##-#----##")

    def __post_init__(self) -> None:
        if not self.substitutions < self.window <= 32:
            raise ValueError(
                "the window must be longer than its substitutions, and at most 32 words long"
            )
        placed = [
            {shift + place for place in _get_mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in itertools.combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(replaced) for seed in placed):
                raise ValueError(
                    f"no mask survives substitutions at the words {replaced}"
                )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    passages_per_seed: int = PASSAGES_PER_SEED,
) -> DataFrame:
    """Say for every row whether its whole ``text`` overlaps the ``text`` of an ``item_id`` of ``benchmark``.

    The new columns are ``contaminated``, the closest ``item_id``, and its ``matched_words`` in the best window.
    A tie goes to the least item id, and null is the least.

    Words are runs of letters and digits, in any case. An item shorter than the window must occur whole, and one
    shorter than every mask, null included, can't be told from ordinary prose and matches nothing. A null or
    empty text is clean, as is everything if the benchmark is empty. Repeated rows each get their answer.

    A seed that more than ``passages_per_seed`` passages share, as in the stock phrase of a question template, is
    split by the words around it. That number never changes the result.
    """
    judged = lookup_join(
        _key_by_text(docs),
        _find_contaminated_texts(docs, benchmark, overlap, passages_per_seed),
        ["owner"],
    )
    row = (
        F.col("row")
        .withField("contaminated", F.col("matched").isNotNull())
        .withField("item_id", F.col("item_id"))
    )
    return judged.select(
        row.withField("matched_words", F.coalesce("matched", F.lit(0))).alias("row")
    ).select("row.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    passages_per_seed: int = PASSAGES_PER_SEED,
) -> DataFrame:
    """The rows, unchanged, that :func:`find_contamination` finds clean."""
    leaks = _find_contaminated_texts(
        docs, benchmark, overlap, passages_per_seed
    ).select("owner")
    return lookup_join(_key_by_text(docs), leaks, ["owner"], "left_anti").select(
        "row.*"
    )


def find_candidate_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    passages_per_seed: int = PASSAGES_PER_SEED,
) -> DataFrame:
    """The pairs to verify: the ``context`` of a seed in the text ``owner``, and the words ``expected`` by an item."""
    items = benchmark.select(
        to_valid_text().alias("text"), F.col("item_id").cast("long")
    )
    passages = flat_map_blocks(
        items, _SEED_SCHEMA, functools.partial(_extract_seeds, overlap, None)
    ).selectExpr(
        "seed",
        "context AS expected",
        f"least(length, {overlap.window}) AS size",
        "owner AS item_id",
    )
    sought = materialize(_deduplicate_passages(passages))
    texts = docs.select(to_valid_text().alias("text"), _text_key().alias("key"))
    passing = flat_map_blocks(
        texts,
        _SEED_SCHEMA,
        functools.partial(
            _extract_distinct_text_seeds, overlap, _build_bloom_filter(sought)
        ),
    )
    hits = materialize(passing.select("seed", "context", "owner"))

    crowded = materialize(
        count_by(sought, "seed").filter(F.col("count") > passages_per_seed)
    )
    if not crowded.isEmpty():
        join = choose_join_strategy(crowded)
        split = _split_skewed_seeds(
            join(sought, crowded, ["seed"], "left_semi"), overlap, passages_per_seed
        )
        sought = materialize(
            join(sought, crowded, ["seed"], "left_anti").unionByName(split)
        )
        longer = F.explode(F.array_compact(_extend_seeds("context")))
        hits = hits.unionByName(
            join(hits, crowded, ["seed"], "left_semi").withColumn("seed", longer)
        )
    return lookup_join(hits, sought, ["seed"], "inner")


def _key_by_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), _text_key().alias("owner"))


@materialized
def _find_contaminated_texts(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig,
    passages_per_seed: int,
) -> DataFrame:
    """One row for each distinct contaminated text, whose key is the ``owner``."""
    by_text = _verify_candidates(
        find_candidate_passages(docs, benchmark, overlap, passages_per_seed), overlap
    ).groupBy("owner")
    closest = F.min(F.struct(-F.col("matched"), "item_id"))["item_id"]
    return by_text.agg(closest.alias("item_id"), F.max("matched").alias("matched"))


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """A passage that many items share is sought once, under the least of them."""
    return passages.groupBy("seed", "expected", "size").agg(
        F.min(F.struct("item_id"))["item_id"].alias("item_id")
    )


def _split_skewed_seeds(
    passages: DataFrame, overlap: OverlapConfig, passages_per_seed: int
) -> DataFrame:
    """The passages of crowded seeds, filed so that a hit meets few of them and still meets its closest.

    A word is rare if at most ``passages_per_seed`` passages of the seed have it in that place. A text that agrees
    with a passage on a rare word finds it under the seed extended by that word. Any other text agrees just as well
    with the passage's outline, in which the rare words are hidden. Only outlines stay under the seed itself: equal
    ones count once, and those that show too few words to be a leak go.
    """
    extended = passages.withColumn("longer", F.explode(_extend_seeds("expected")))
    rare = materialize(
        count_by(extended.dropna(subset="longer"), "longer").filter(
            F.col("count") <= passages_per_seed
        )
    )
    by_word = materialize(lookup_join(extended, rare, ["longer"], "left_semi"))

    with_rare = by_word.unionByName(passages, allowMissingColumns=True).groupBy(
        *passages.columns
    )
    listed = with_rare.agg(F.collect_list("longer").alias("rare")).withColumnRenamed(
        "expected", "context"
    )
    outline = F.zip_with(
        "context",
        _extend_seeds("context"),
        lambda word, longer: F.when(~F.array_contains("rare", longer), word),
    )
    outlines = _deduplicate_passages(
        _verify_candidates(listed.withColumn("expected", outline), overlap)
    )
    return outlines.unionByName(
        by_word.drop("seed").withColumnRenamed("longer", "seed")
    )


def _extend_seeds(context: str) -> Column:
    """The ``seed`` extended by each word of a context in turn, and null where there is no word."""
    return F.transform(
        context,
        lambda word, place: F.when(word.isNotNull(), F.xxhash64("seed", place, word)),
    )


def _verify_candidates(candidates: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """The rows whose ``context`` is a leak of what is ``expected``, with the words ``matched`` in the best window.

    Null agrees with nothing, so a window gains nothing by reaching past the end of an item or of a text.
    """
    words = range(2 * overlap.window - 1)
    window = 2**overlap.window - 1
    agreeing = " | ".join(
        f"IF(get(expected, {word}) = get(context, {word}), {1 << word}L, 0L)"
        for word in words
    )
    counts = ", ".join(
        f"bit_count(agreeing & {window << start}L)" for start in range(overlap.window)
    )
    needed = F.when(
        F.col("size") == overlap.window, overlap.window - overlap.substitutions
    ).otherwise(F.col("size"))
    # Behind a generator, so that the words are compared once for all windows and the filter.
    compared = candidates.withColumn("agreeing", F.explode(F.array(F.expr(agreeing))))
    return compared.withColumn("matched", F.expr(f"greatest(0, {counts})")).filter(
        F.col("matched") >= needed
    )


def _text_key() -> Column:
    """Verdicts are keyed by the text, so that copies share one and ids need not be unique."""
    return F.xxhash64("text")


def _build_bloom_filter(sought: DataFrame) -> np.ndarray:
    """A Bloom filter of the seeds, with three bits of one 64-bit word for each.

    It takes at most 32 MB whatever the benchmark. A crowded filter passes more seeds on but never loses one.
    """
    size = min(max(2 * sought.count(), _SMALLEST_FILTER), _LARGEST_FILTER)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
    )
    used = (
        sought.groupBy(F.expr(f"shiftrightunsigned(seed, 18) % {size}"))
        .agg(F.expr(f"bit_or({bits})"))
        .toArrow()
    )
    words = np.zeros(size, np.uint64)
    words[used[0].to_numpy()] = used[1].to_numpy().view(np.uint64)
    return words


def _bloom_might_contain(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    bits = (1 << (seeds & 63)) | (1 << (seeds >> 6 & 63)) | (1 << (seeds >> 12 & 63))
    return words[(seeds >> 18).view(np.int64) % len(words)] & bits == bits


def _extract_distinct_text_seeds(
    overlap: OverlapConfig, wanted: np.ndarray, column: pa.Array, keys: pa.Array
) -> Iterator[list]:
    """The :func:`_seeds` of each distinct text of a block, so that copies add nothing."""
    _, firsts = np.unique(keys, return_index=True)
    return _extract_seeds(overlap, wanted, column.take(firsts), keys.take(firsts))


def _extract_seeds(
    overlap: OverlapConfig, wanted: np.ndarray | None, column: pa.Array, keys: pa.Array
) -> Iterator[list]:
    """The seeds of a block that pass the filter ``wanted``, if any, in parts of bounded size.

    Each has the hashes of all words that a window around it can hold, with its own first word in the middle,
    and with nulls beyond the ends of its text.
    """
    texts = normalize_texts(column)
    words = texts.runs(texts.classes(_WORD_BYTES))
    hashes = texts.hashes(words)
    owners = words.owners()
    lengths = words.counts()

    def contexts(starts: np.ndarray) -> pa.Array:
        rows = owners[starts, None]
        around = starts[:, None] + np.arange(1 - overlap.window, overlap.window)
        inside = (around >= words.bounds[rows]) & (around < words.bounds[rows + 1])
        context = pa.array(
            hashes.take(around.ravel(), mode="clip").astype(np.int32),
            mask=~inside.ravel(),
        )
        return to_list_array(context, np.arange(len(starts) + 1) * around.shape[1])

    for number, mask in enumerate(overlap.masks):
        count = max(len(words) - len(mask) + 1, 0)
        seeds = np.full(count, number, np.uint64)
        for place in _get_mask_positions(mask):
            seeds = seeds * RADIX + hashes[place : place + count]
        seeds = mix64(seeds)
        whole = owners[:count] == owners[len(mask) - 1 :]
        found = np.flatnonzero(
            whole if wanted is None else whole & _bloom_might_contain(wanted, seeds)
        )
        for first in range(0, len(found), _SEEDS_PER_PART):
            starts = found[first : first + _SEEDS_PER_PART]
            yield [
                seeds[starts].view(np.int64),
                contexts(starts),
                lengths[owners[starts]],
                keys.take(owners[starts]),
            ]
