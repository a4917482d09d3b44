"""BPE encoding and decoding of a corpus, with long texts split into chunks and encoded in parallel.

A long text is recursively split at its midpoint, and the resulting leaves are encoded in parallel: within one
task, or across several if the text is long enough to justify a shuffle. The tokens are then merged bottom-up
along the same tree. At each merge, a window around the boundary is re-encoded and widened until its outer
tokens match those of both halves.

This check makes the result exact. Pre-token boundaries depend only on nearby bytes, and a token sequence is a
valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe, 2023). Every adjacent pair
in the result is also adjacent in one of the halves or in the window, outside the range affected by any split.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import annotate, to_valid_text
from tillstream.llm.byte_pairs import BpeVocabulary
from tillstream.llm.texts import (
    TextBuffer,
    counts_to_offsets,
    is_continuation,
    group_indices,
    positions_in_group,
    totals,
)

LEAF_BYTES = 2**13
BRANCH_BYTES = 2**16
ID_TYPE = np.dtype("<u4")

_WINDOW_GROWTH = 4


def encode_texts(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    leaf_bytes: int = LEAF_BYTES,
    branch_bytes: int = BRANCH_BYTES,
) -> DataFrame:
    """The ``doc_id``, ``n_tokens`` and ``token_ids`` of every row, repeated rows included.

    The ids are packed as little-endian unsigned 32-bit integers, as trainers read them. They equal those of
    the tokenizers library without added special tokens; a special token that stands in the text gets its id.
    A null or empty ``text`` has no tokens.

    Texts are halved down to ``leaf_bytes``. Only those over ``branch_bytes`` are shuffled, in branches of at most
    that size. Neither size changes the result.
    """
    texts = docs.select("doc_id", to_valid_text().cast("binary").alias("text"))
    is_long = F.length("text") > branch_bytes
    encode = functools.partial(_encode_block, vocabulary, leaf_bytes)
    short_docs = annotate(
        texts.filter(~is_long), "token_ids binary", encode, "text"
    ).drop("text")

    branches = annotate(
        _split_into_branches(texts.filter(is_long), branch_bytes),
        "ids binary",
        encode,
        "text",
    )
    sorted_branches = F.sort_array(F.collect_list(F.struct("branch", "ids")))[
        "ids"
    ].alias("branches")
    trees = branches.groupBy("doc_id", "digest", "copies").agg(sorted_branches)
    merged = annotate(
        trees,
        "token_ids binary",
        functools.partial(_merge_block, vocabulary),
        "branches",
    )
    long_docs = merged.select(
        "doc_id", "token_ids", F.expr("explode(sequence(1, copies)) AS copy")
    ).drop("copy")
    return short_docs.union(long_docs).selectExpr(
        "doc_id", f"length(token_ids) div {ID_TYPE.itemsize} AS n_tokens", "token_ids"
    )


def decode_tokens(encoded: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode the packed ``token_ids`` into a ``text`` column, including special tokens.

    Null decodes to an empty string, out-of-vocabulary IDs are skipped, and invalid UTF-8 becomes
    the replacement character. Requires no shuffle.
    """
    return annotate(
        encoded,
        "text string",
        functools.partial(_decode_block, vocabulary),
        "token_ids",
    )


def merge_leaf_encodings(
    vocabulary: BpeVocabulary, trees: Sequence[Sequence[np.ndarray]]
) -> list[np.ndarray]:
    """Merge each text's leaf encodings into a single encoding. The leaf count per text must be a power of two."""
    while pairs := [pair for nodes in trees for pair in zip(nodes[::2], nodes[1::2])]:
        merged = iter(_merge_encoding_pairs(vocabulary, pairs))
        trees = [[next(merged) for _ in nodes[1::2]] or nodes for nodes in trees]
    return [root for (root,) in trees]


def _merge_encoding_pairs(
    vocabulary: BpeVocabulary, pairs: Sequence[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    """Merge each (left, right) pair into the encoding of its concatenated text, re-encoding boundary windows in batches."""
    tokens = TextBuffer.of(vocabulary.tokens)
    starts_mid_char = is_continuation(tokens.data.take(tokens.bounds[:-1], mode="clip"))
    margin = vocabulary.reach() + 1
    merged = {}
    widths = np.full((len(pairs), 2), 2 * margin)
    while pending := [index for index in range(len(pairs)) if index not in merged]:
        window_bounds, windows = [], []
        for index in pending:
            (left, right), (left_width, right_width) = pairs[index], widths[index]
            start = max(len(left) - left_width, 0)
            end = min(right_width, len(right))
            while start > 0 and starts_mid_char[left[start]]:
                start -= 1
            while end < len(right) and starts_mid_char[right[end]]:
                end += 1
            window_bounds.append((start, end))
            windows.append(np.concatenate([left[start:], right[:end]]))
        encoded = vocabulary.encode(
            vocabulary.decode(
                np.concatenate(windows), counts_to_offsets([*map(len, windows)])
            )
        )

        for index, (start, end), old_ids, encoded_window in zip(
            pending, window_bounds, windows, encoded
        ):
            (left, right), new_ids = pairs[
                index
            ], encoded_window.values.to_numpy().view(ID_TYPE)
            left_matches = start == 0 or np.array_equal(
                new_ids[:margin], old_ids[:margin]
            )
            right_matches = end == len(right) or np.array_equal(
                new_ids[-margin:], old_ids[-margin:]
            )
            if left_matches and right_matches:
                merged[index] = np.concatenate([left[:start], new_ids, right[end:]])
            widths[index] *= np.where([left_matches, right_matches], 1, _WINDOW_GROWTH)
    return [merged[index] for index in range(len(pairs))]


def _split_into_branches(texts: DataFrame, branch_bytes: int) -> DataFrame:
    """Split texts into numbered ``branch`` rows shuffled across tasks. Duplicates are collapsed and counted in ``copies``."""
    depth_expr = f"int(ceil(log2(length(text) / {branch_bytes})))"
    with_branch_count = texts.selectExpr(
        "*", "sha2(text, 256) AS digest", f"shiftleft(1L, {depth_expr}) AS parts"
    )
    offsets_expr = (
        "transform(sequence(0, parts), part -> part * length(text) div parts)"
    )
    # Advance each split offset past any UTF-8 continuation bytes to avoid splitting a character.
    continuation_bytes_expr = "length(regexp_extract(hex(substring(text, cut + 1, 3)), '^([89AB].)*', 0)) div 2"
    with_offsets = with_branch_count.withColumn(
        "cuts",
        F.expr(f"transform({offsets_expr}, cut -> cut + {continuation_bytes_expr})"),
    )
    branches_expr = "transform(sequence(0, int(parts) - 1), at -> substring(text, cuts[at] + 1, cuts[at + 1] - cuts[at]))"
    branches = with_offsets.selectExpr(
        "doc_id", "digest", f"posexplode({branches_expr}) AS (branch, text)"
    )
    return branches.groupBy(*branches.columns).agg(F.count("*").alias("copies"))


def _encode_block(
    vocabulary: BpeVocabulary, leaf_bytes: int, column: pa.Array
) -> list[list[bytes]]:
    texts = TextBuffer.of(column)
    sizes = np.diff(texts.bounds)
    leaf_counts = 2 ** np.ceil(np.log2(np.maximum(sizes / leaf_bytes, 1))).astype(
        np.int64
    )
    text_indices = group_indices(leaf_counts)
    split_offsets = np.append(
        texts.bounds[text_indices]
        + positions_in_group(leaf_counts)
        * sizes[text_indices]
        // leaf_counts[text_indices],
        len(texts.data),
    )
    char_offsets = np.flatnonzero(np.append(~is_continuation(texts.data), True))
    encoded = vocabulary.encode(
        TextBuffer(texts.data, char_offsets[char_offsets.searchsorted(split_offsets)])
    )
    leaves = iter(
        np.split(
            encoded.values.to_numpy().view(ID_TYPE), encoded.offsets.to_numpy()[1:-1]
        )
    )
    return [
        [
            ids.tobytes()
            for ids in merge_leaf_encodings(
                vocabulary,
                [[*itertools.islice(leaves, count)] for count in leaf_counts],
            )
        ]
    ]


def _merge_block(vocabulary: BpeVocabulary, column: pa.Array) -> list[list[bytes]]:
    trees = [
        [np.frombuffer(packed, ID_TYPE) for packed in branches]
        for branches in column.to_pylist()
    ]
    return [[ids.tobytes() for ids in merge_leaf_encodings(vocabulary, trees)]]


def _decode_block(vocabulary: BpeVocabulary, column: pa.Array) -> list[list[str]]:
    packed = TextBuffer.of(column)
    if (packed.bounds % ID_TYPE.itemsize).any():
        raise ValueError(f"token_ids must hold {ID_TYPE.itemsize} bytes for each id")
    ids = packed.data.view(ID_TYPE)
    in_vocabulary = ids < len(vocabulary.tokens)
    texts = vocabulary.decode(
        ids[in_vocabulary],
        counts_to_offsets(totals(in_vocabulary, packed.bounds // ID_TYPE.itemsize)),
    )
    return [[text.decode(errors="replace") for text in texts.to_arrow().to_pylist()]]
