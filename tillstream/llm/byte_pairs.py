"""Vectorized byte-level BPE encoding and decoding (Sennrich et al., 2016; Radford et al., 2019)."""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tillstream.llm.texts import (
    TextBuffer,
    counts_to_offsets,
    is_continuation,
    to_list_array,
)

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_NO_MERGE_RANK = np.iinfo(np.int32).max
_MAX_VECTORIZED_LENGTH = 256


@dataclass(frozen=True)
class BpeVocabulary:
    """A BPE vocabulary: token bytes indexed by id, merge rules in rank order, and special tokens."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> BpeVocabulary:
        """Load a ``tokenizers`` JSON file. Raise ValueError unless it defines a plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        )
        if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
            unsupported_options
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")

        # The file stores visible Latin-1 bytes as themselves and maps the rest to consecutive code points from U+0100.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        unprintable = sorted(set(range(256)) - set(printable))
        byte_decoder = {byte: byte for byte in printable} | {
            256 + i: byte for i, byte in enumerate(unprintable)
        }
        vocab = model["vocab"]
        specials = {token["content"].encode(): token["id"] for token in added_tokens}
        token_to_id = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        id_to_token = {
            token_id: token
            for token, token_id in [*token_to_id.items(), *specials.items()]
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            pa.array(
                [
                    id_to_token.get(token_id, b"")
                    for token_id in range(max(id_to_token) + 1)
                ],
                pa.large_binary(),
            ),
            np.array([token_to_id[bytes([byte])] for byte in range(256)]),
            pd.Index([vocab[left] << 32 | vocab[right] for left, right in merges]),
            np.array([vocab[left + right] for left, right in merges]),
            specials,
        )

    def reach(self) -> int:
        """Return how far, in bytes, a split can affect piece boundaries: one special token plus four characters."""
        return max(map(len, self.specials), default=0) + 16

    def encode(self, texts: TextBuffer) -> pa.Array:
        """Encode each text as token ids, running BPE once per distinct piece in the block."""
        offsets, special_starts, special_ids = self._split(texts)
        pieces = TextBuffer(texts.data, offsets).to_arrow().dictionary_encode()
        encoded = self._merge(pieces.dictionary)
        indices = pieces.indices.to_numpy().copy()
        indices[np.searchsorted(offsets, special_starts)] = len(encoded) + np.arange(
            len(special_ids)
        )
        ids = pa.concat_arrays([encoded, pa.array(special_ids, encoded.type)]).take(
            indices
        )
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(offsets, texts.bounds)]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> TextBuffer:
        """Decode ``ids`` to bytes, producing one text per pair of consecutive ``offsets``."""
        tokens = TextBuffer.of(self.tokens.take(ids))
        return TextBuffer(tokens.data, tokens.bounds[offsets])

    def _split(
        self, texts: TextBuffer
    ) -> tuple[np.ndarray, list[int], list[list[int]]]:
        """Pre-tokenize into pieces that no token crosses. Return piece offsets and special token starts and ids."""
        data = texts.data.tobytes()
        matches = []
        if any(special in data for special in self.specials):
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            )
            matches = [
                match
                for span in zip(texts.bounds, texts.bounds[1:])
                for match in pattern.finditer(data, *span)
            ]
        boundaries = np.union1d(
            texts.bounds, np.array([match.span() for match in matches], int)
        )

        is_start = _find_word_starts(TextBuffer(texts.data, boundaries))
        for match in _CONTRACTION.finditer(data):
            start, end = match.span()
            if (
                is_start[start]
                and boundaries[boundaries.searchsorted(start, side="right")] >= end
            ):
                is_start[start + 1], is_start[end] = False, True
        for match in matches:
            is_start[match.start() + 1 : match.end()] = False
        return (
            np.flatnonzero(is_start),
            [match.start() for match in matches],
            [[self.specials[m[0]]] for m in matches],
        )

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. Each iteration merges the lowest-rank pair of every active piece."""
        sizes = np.diff(TextBuffer.of(pieces).bounds)
        oversized = np.flatnonzero(sizes > _MAX_VECTORIZED_LENGTH)
        active = np.flatnonzero(sizes <= _MAX_VECTORIZED_LENGTH)
        pair_to_rank = (
            dict(zip(self.pairs.tolist(), range(len(self.pairs))))
            if len(oversized)
            else {}
        )
        oversized_ids = [
            self._merge_long(piece, pair_to_rank)
            for piece in pieces.take(oversized).to_pylist()
        ]
        finished = [(oversized, pa.array(oversized_ids, pa.list_(pa.int32())))]
        ids = self.byte_ids.take(TextBuffer.of(pieces.take(active)).data)
        sizes = sizes[active]
        ranks = self._ranks(ids, np.roll(ids, -1))
        while len(active):
            offsets = counts_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
            can_merge = best >> 32 < _NO_MERGE_RANK
            positions = best[can_merge] & 2**32 - 1
            keep_mask = np.repeat(can_merge, sizes)
            finished.append(
                (
                    active[~can_merge],
                    to_list_array(
                        ids[~keep_mask].astype(np.int32),
                        counts_to_offsets(sizes[~can_merge]),
                    ),
                )
            )

            ids[positions], keep_mask[positions + 1] = (
                self.merged[ranks[positions]],
                False,
            )
            ranks[positions - 1] = self._ranks(ids[positions - 1], ids[positions])
            ranks[positions] = self._ranks(
                ids[positions], ids.take(positions + 2, mode="clip")
            )
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            active = active[can_merge]
            sizes = sizes[can_merge] - 1
        rows, encoded = zip(*finished)
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(rows)))

    def _merge_long(self, piece: bytes, pair_to_rank: dict[int, int]) -> list[int]:
        """Apply BPE merges using a heap, for a piece that would need too many vectorized iterations."""
        byte_ids = self.byte_ids.take(np.frombuffer(piece, np.uint8))
        ids = [*byte_ids.tolist(), -1]
        ranks = [
            *self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(),
            _NO_MERGE_RANK,
            _NO_MERGE_RANK,
        ]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 2))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < _NO_MERGE_RANK
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] == rank:
                removed_pos = next_pos[pos]
                ids[pos], ids[removed_pos], ranks[removed_pos] = (
                    self.merged.item(rank),
                    -1,
                    _NO_MERGE_RANK,
                )
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    ranks[left] = pair_to_rank.get(
                        ids[left] << 32 | ids[right], _NO_MERGE_RANK
                    )
                    if ranks[left] < _NO_MERGE_RANK:
                        heapq.heappush(heap, (ranks[left], left))
        return [token_id for token_id in ids if token_id >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left << 32 | right) & _NO_MERGE_RANK


def _find_word_starts(texts: TextBuffer) -> np.ndarray:
    """Return a mask of the bytes that start a word, with an extra entry for the end of the buffer.

    A word is a run of letters, numbers or other symbols, including one leading space. A whitespace run
    also counts as a word, except that its last character is split off when more text follows.
    """
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points, minlength=1))
    class_table = np.zeros(unique_code_points.max(initial=0) + 1, np.uint8)
    class_table[unique_code_points] = [
        _classify_character(chr(code_point)) for code_point in unique_code_points
    ]
    classes = class_table.take(code_points)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[texts.characters_before(texts.bounds)] = True

    is_start_char = is_boundary.copy()
    class_changed = (classes[1:] != classes[:-1]) & ~is_boundary[1:-1]
    is_start_char[1:-1] |= class_changed & (code_points[:-1] != ord(" "))
    is_start_char[:-2] |= class_changed & (classes[:-1] == _BLANK)
    is_start_byte = np.append(~is_continuation(texts.data), True)
    is_start_byte[is_start_byte.copy()] = is_start_char
    return is_start_byte


def _classify_character(character: str) -> int:
    """Classify a character by probing ``tokenizers``, so the result follows that library's Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, probe in ((_LETTER, "a"), (_NUMBER, "0"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(probe + character)) == 1:
            return char_class
    return _BLANK
