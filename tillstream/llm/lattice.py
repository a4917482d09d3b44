"""A unigram subword model (Kudo, 2018) that marginalizes over all segmentations of a word."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tillstream.llm.texts import TextBuffer, counts_to_offsets

_WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_EOS_PROBABILITY = 1e-3
_SECTION_BYTES = 2**16
_MIN_VECTORIZED_EDGES = 16


class _Lattice:
    """A segmentation lattice over space-prefixed words, with a node before each byte and after each word."""

    def __init__(self, words: pa.Array):
        self.texts = TextBuffer.of(
            pc.binary_join_element_wise(b"", words.cast(pa.binary()), b" ")
        )
        word_ids = np.arange(len(words))
        self.firsts, self.lasts = (
            self.texts.bounds[:-1] + word_ids,
            self.texts.bounds[1:] + word_ids,
        )

    def sections(self) -> list[range]:
        """Split the bytes into ranges small enough for their edges to fit in memory, regardless of word length."""
        positions = range(len(self.texts.data))
        return [
            positions[start : start + _SECTION_BYTES]
            for start in positions[::_SECTION_BYTES]
        ]

    def starting_at(self, start_nodes: np.ndarray) -> np.ndarray:
        """Return initial node log probabilities: 0 at ``start_nodes`` and -inf elsewhere."""
        log_probs = np.full(len(self.texts.data) + len(self.texts), -np.inf)
        log_probs[start_nodes] = 0
        return log_probs


@dataclass(frozen=True)
class UnigramModel:
    """A trie of subword pieces and their natural log probabilities. The last score is for end of sequence (EOS).

    A text is modeled as independent pieces that form its space-prefixed words, followed by EOS. Every single
    byte is a piece, so any text can be segmented. ``branches[i]`` encodes a trie edge as ``256 * node + byte``
    and leads to node ``i + 1``. ``pieces[i]`` is that node's piece id, or -1 if it is only a prefix.
    """

    scores: np.ndarray
    branches: pd.Index
    pieces: np.ndarray

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> UnigramModel:
        """Build a model by normalizing log scores. Missing single bytes default to the minimum score."""
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | scores
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(scores)}
        prefixes = dict.fromkeys(
            piece[:size] for piece in scores for size in range(1, len(piece) + 1)
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        logits = np.array(list(scores.values()))
        return cls(
            np.append(
                logits - np.logaddexp.reduce(logits) + np.log1p(-_EOS_PROBABILITY),
                np.log(_EOS_PROBABILITY),
            ),
            pd.Index(
                [256 * prefix_to_node[prefix[:-1]] + prefix[-1] for prefix in prefixes]
            ),
            np.array([piece_to_id.get(prefix, -1) for prefix in prefixes]),
        )

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """Load pieces and scores from a SentencePiece file, skipping pieces that can't occur in a lowercased word.

        Unigram files store log probabilities. BPE files store negated ranks, which are converted to
        probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        skip_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in skip_checks)
        ]
        scores = np.array([processor.get_score(i) for i in piece_ids])
        if (scores == scores.round()).all():
            scores = -np.log(np.clip(-scores, 0, len(processor)) + 1)
        pieces = (
            processor.id_to_piece(i).replace(_WORD_MARK, " ").encode()
            for i in piece_ids
        )
        return cls.of(
            {
                piece: score
                for piece, score in zip(pieces, scores)
                if _is_valid_word_piece(piece)
            }
        )

    def end_score(self) -> float:
        return self.scores[-1]

    def updated(self, counts: np.ndarray, prior_weight: float) -> UnigramModel:
        """Return a model re-estimated from piece and EOS ``counts``, using the current scores as a prior."""
        smoothed_counts = counts + prior_weight * np.exp(self.scores)
        return replace(self, scores=np.log(smoothed_counts / smoothed_counts.sum()))

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's log probability, marginalized over segmentations with the forward algorithm."""
        lattice = _Lattice(words)
        return self._forward(lattice)[lattice.lasts]

    def expected_counts(self, words: pa.Array, counts: pa.Array) -> np.ndarray:
        """Return each piece's expected count over all segmentations of ``words``, weighted by the word ``counts``."""
        lattice = _Lattice(words)
        expected = np.zeros(len(self.scores))
        forward = self._forward(lattice)
        backward = lattice.starting_at(lattice.lasts)
        for section in reversed(lattice.sections()):
            piece_ids, word_ids, sources, targets = self._edges(lattice, section)
            scores = self.scores[piece_ids]
            end_nodes = lattice.lasts[word_ids]
            _accumulate_path_log_probs(
                backward,
                targets,
                sources,
                scores,
                np.minimum(end_nodes, targets.max()) - targets,
            )
            posteriors = np.exp(
                forward[sources] + scores + backward[targets] - forward[end_nodes]
            )
            expected += np.bincount(
                piece_ids, posteriors * counts.to_numpy()[word_ids], len(expected)
            )
        return expected

    def _forward(self, lattice: _Lattice) -> np.ndarray:
        """Return each node's forward log probability, covering all paths from the start of its word."""
        forward = lattice.starting_at(lattice.firsts)
        for section in lattice.sections():
            piece_ids, word_ids, sources, targets = self._edges(lattice, section)
            _accumulate_path_log_probs(
                forward,
                sources,
                targets,
                self.scores[piece_ids],
                sources - np.maximum(lattice.firsts[word_ids], sources.min()),
            )
        return forward

    def _edges(self, lattice: _Lattice, section: range) -> tuple[np.ndarray, ...]:
        """Return the piece id, word id, source node and target node of each edge that starts in ``section``.

        The trie traversal is vectorized over all start positions in the section.
        """
        texts = lattice.texts
        starts = np.arange(section.start, section.stop)
        edges = []
        word_ids = texts.bounds.searchsorted(starts, side="right") - 1
        nodes = np.zeros_like(starts)
        for size in itertools.count(1):
            branch = self.branches.get_indexer(
                256 * nodes + texts.data[starts + size - 1]
            )
            matches = np.flatnonzero((branch >= 0) & (self.pieces[branch] >= 0))
            sources = starts[matches] + word_ids[matches]
            edges.append(
                (
                    self.pieces[branch[matches]],
                    word_ids[matches],
                    sources,
                    sources + size,
                )
            )
            active = np.flatnonzero(
                (branch >= 0) & (starts + size < texts.bounds[word_ids + 1])
            )
            if not len(active):
                return tuple(map(np.concatenate, zip(*edges)))
            starts = starts[active]
            word_ids = word_ids[active]
            nodes = branch[active] + 1


def _accumulate_path_log_probs(
    log_probs: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    scores: np.ndarray,
    levels: np.ndarray,
) -> None:
    """Accumulate path probabilities along the given edges, updating the node ``log_probs`` in place.

    Edges are processed in order of ``levels``, the position of each source node within its word. Edges in one level
    have distinct targets, so each level is a single vectorized operation over all words. The trailing levels,
    which only the few longest words reach, fall back to a scalar loop.
    """
    order = np.argsort(levels.astype(np.min_scalar_type(levels.max())), kind="stable")
    sources = sources[order]
    targets = targets[order]
    scores = scores[order]
    level_sizes = np.bincount(levels)
    offsets = counts_to_offsets(
        level_sizes[
            : np.flatnonzero(level_sizes >= _MIN_VECTORIZED_EDGES).max(initial=-1) + 1
        ]
    )
    for start, end in itertools.pairwise(offsets.tolist()):
        nodes = targets[start:end]
        log_probs[nodes] = np.logaddexp(
            log_probs[nodes], log_probs[sources[start:end]] + scores[start:end]
        )
    log_probs_view = log_probs.data
    remaining = slice(offsets[-1], None)
    for source, target, score in zip(
        sources[remaining].data, targets[remaining].data, scores[remaining].data
    ):
        low, high = sorted((log_probs_view[target], log_probs_view[source] + score))
        log_probs_view[target] = high + math.log1p(math.exp(low - high))


def _is_valid_word_piece(piece: bytes) -> bool:
    return piece == piece.lower() and b" " not in piece[1:]
