"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import annotate, to_valid_text
from tillstream.llm.pivots import build_similarity_edges
from tillstream.llm.texts import (
    TextBuffer,
    counts_to_offsets,
    to_list_array,
    group_indices,
    positions_in_group,
)
from tillstream.operators.graph import connected_components
from tillstream.operators.groups import top_n_per_group
from tillstream.operators.joins import choose_join_strategy, lookup_join
from tillstream.storage import materialize, materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CELL_ROWS = 2048

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of the full ``text``, as a signed 64-bit integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of ``shingle_words``
    words (or all words of a shorter text) is joined with spaces and hashed with XXH64. A bit is set if it is set
    in more than half of the hashes, so ties give 0. Null texts and texts with no words get fingerprint 0.
    """
    return annotate(
        docs,
        "fingerprint long",
        functools.partial(_compute_fingerprints, shingle_words),
        to_valid_text(),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """The ``doc_id``, ``fingerprint`` and ``component_id`` of every row, repeated rows included.

    Fingerprints link if at most ``max_distance`` bits differ, and 0 links like any other. A component is
    named by its least id, which is null only if all its ids are. ``cell_rows`` bounds the rows of a pivot
    table and never changes the result. Equal fingerprints are searched once, however many copies there are.
    """
    fingerprints = materialize(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint")
    )
    labelled_df = _with_component_ids(
        fingerprints, _find_components(fingerprints, max_distance, cell_rows)
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Keep exactly one unmodified row per group in :func:`near_duplicate_groups`: the one with the lowest ID.

    Null IDs sort last. Ties on ID within a group are broken by ascending text.
    """
    fingerprints = materialize(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint")
    )
    components = _find_components(fingerprints, max_distance, cell_rows)
    by_id = _with_component_ids(fingerprints, components).groupBy("doc_id")
    id_flags = by_id.agg(
        F.expr("count(doc_id) <> 1 AS unclear"),
        F.expr("any(doc_id <> component_id) AS copy"),
    )
    flagged_ids = materialize(id_flags.filter("unclear OR copy"))
    join = choose_join_strategy(flagged_ids)
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated_df = join(
        rows.filter("doc_id IS NOT NULL"), flagged_ids, ["doc_id"], "left_anti"
    ).select("row.*")
    if flagged_ids.filter("unclear").isEmpty():
        return deduplicated_df

    # Null or duplicate IDs don't identify a single row, so fingerprint those rows again to find their components.
    ambiguous_df = join(
        rows, flagged_ids.filter("unclear"), ["doc_id"], "left_semi"
    ).union(rows.filter("doc_id IS NULL"))
    rehashed_df = materialize(
        with_fingerprints(ambiguous_df.select("*", "row.text"), shingle_words).drop(
            "text"
        )
    )
    candidates = _with_component_ids(rehashed_df, components).filter(
        "doc_id <=> component_id"
    )
    return deduplicated_df.union(
        top_n_per_group(candidates, ["component"], ["row.text"], 1).select("row.*")
    )


@materialized
def _find_components(prints: DataFrame, max_distance: int, cell_rows: int) -> DataFrame:
    """Map each ``fingerprint`` with exact or near duplicates to its ``component`` and that component's minimum ID (``least``)."""
    distinct_df = materialize(
        prints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("own"), F.count("*").alias("rows")
        )
    )
    components = connected_components(
        build_similarity_edges(distinct_df, max_distance, cell_rows)
    ).toDF("fingerprint", "component")
    duplicates = lookup_join(distinct_df, components, ["fingerprint"]).filter(
        "rows > 1 OR component IS NOT NULL"
    )
    members = materialize(
        duplicates.selectExpr(
            "fingerprint", "own", "coalesce(component, fingerprint) AS component"
        )
    )
    min_ids = materialize(members.groupBy("component").agg(F.min("own").alias("least")))
    return lookup_join(members, min_ids, ["component"]).drop("own")


def _with_component_ids(prints: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(prints, components, ["fingerprint"]).withColumns(
        {
            "component": F.coalesce("component", "fingerprint"),
            "component_id": F.coalesce("least", "doc_id"),
        }
    )


def _compute_fingerprints(shingle_words: int, column: pa.Array) -> list[np.ndarray]:
    texts = TextBuffer.of(pc.ascii_lower(column))
    words = texts.words()
    all_words = to_list_array(
        texts.cut(words.starts, words.ends).cast(pa.binary()), np.array([0, len(words)])
    )
    joined = pc.binary_join(all_words, b" ")[0].as_py()
    offsets = counts_to_offsets(words.ends - words.starts + 1)

    shingle_counts = np.maximum(words.counts() - shingle_words + 1, words.counts() > 0)
    text_indices = group_indices(shingle_counts)
    first_words = words.bounds[text_indices] + positions_in_group(shingle_counts)
    starts = offsets[first_words]
    ends = (
        offsets[np.minimum(first_words + shingle_words, words.bounds[text_indices + 1])]
        - 1
    )
    digests = (
        xxhash.xxh64_intdigest(joined[start:end], _SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(text_indices)).view(np.uint8).reshape(-1, 8)
    )

    fingerprint_bytes = np.empty((len(texts), 8), np.uint8)
    for byte_index in range(8):
        byte_counts = np.bincount(
            text_indices * 256 + hash_bytes[:, byte_index], minlength=256 * len(texts)
        ).reshape(-1, 256)
        fingerprint_bytes[:, byte_index] = np.packbits(
            2 * (byte_counts @ _BITS_OF_BYTE) > shingle_counts[:, None]
        )
    return [fingerprint_bytes.view("<i8").ravel()]
