"""Feature extraction for the secret tagger: token shape, surrounding words and file type.

A token is a run of letters and digits. Tokens separated only by punctuation, as in most keys, form a chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from tillstream.llm.texts import Spans, TextBuffer, build_byte_table, totals

# Cue words, grouped by the type of content that they typically precede.
_CUES = {
    "credential": "password passwd pwd pass passphrase secret token key apikey accesskey secretkey credential"
    " credentials auth passwort kennwort passe contraseña clave",
    "scheme": "bearer basic authorization",
    "prefix": "ghp gho ghs glpat sk rk xoxb xoxp hf npm pypi",
    "armour": "begin private",
    "harmless": "id uuid version name user host path file date port url end commit checksum",
    "address": "http https www com org net",
}
_CREDENTIAL, _ARMOUR = (
    1 + list(_CUES).index(category) for category in ("credential", "armour")
)
_CUE_COUNT = len(_CUES) + 1

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_FOREIGN = 8
_BEYOND_HEX = 16
_CHAR_CLASS_FLAGS = build_byte_table(
    {
        b"[a-f]": _LOWER,
        b"[g-z]": _LOWER | _BEYOND_HEX,
        b"[A-F]": _UPPER,
        b"[G-Z]": _UPPER | _BEYOND_HEX,
        b"[0-9]": _DIGIT,
        rb"[\x80-\xFF]": _LOWER | _BEYOND_HEX | _FOREIGN,
    }
)
_SPACE, _LINE_END, _ASSIGN, _QUOTE, _AT, _DASH, _SLASH, _DOT = (
    1 << bit for bit in range(8)
)
_DELIMITER_FLAGS = build_byte_table(
    {
        rb"[\r\n]": _LINE_END,
        rb"[\s,;|()\[\]{}<>]": _SPACE,
        b"[=:]": _ASSIGN,
        b"[\"'`]": _QUOTE,
        b"@": _AT,
        b"[_-]": _DASH,
        b"[/+]": _SLASH,
        b"[.]": _DOT,
    }
)
_CHUNK_BOUNDARY_MASK = _SPACE | _LINE_END | _ASSIGN | _QUOTE | _AT
_LENGTH_BUCKETS = np.searchsorted(
    [3, 5, 8, 12, 16, 24, 32], np.arange(33), side="right"
)
_TEMPLATES, _VALUES = 12, 512

FEATURE_COUNT = _TEMPLATES * _VALUES


def extract_token_features(texts: TextBuffer) -> tuple[Spans, np.ndarray]:
    """Return the token spans of ``texts`` and their feature ids per template. Features never cross text boundaries."""
    byte_classes = texts.classes(_CHAR_CLASS_FLAGS)
    runs = texts.runs(1 + (byte_classes > 0).view(np.uint8))
    token_runs = np.flatnonzero(byte_classes[runs.starts])
    tokens = Spans(
        runs.starts[token_runs],
        runs.ends[token_runs],
        np.searchsorted(token_runs, runs.bounds),
    )
    text_ids = tokens.owners()
    first_tokens = tokens.bounds[:-1][tokens.counts() > 0]
    last_tokens = tokens.bounds[1:][tokens.counts() > 0] - 1

    def lag(values: np.ndarray) -> np.ndarray:
        values = np.roll(values, 1)
        values[first_tokens] = 0
        return values

    def lead(values: np.ndarray) -> np.ndarray:
        values = np.roll(values, -1)
        values[last_tokens] = 0
        return values

    delimiter_flags = np.append(
        np.bitwise_or.reduceat(texts.classes(_DELIMITER_FLAGS), runs.starts), 0
    )
    left_delimiters = delimiter_flags[token_runs - 1] * (
        tokens.starts > texts.bounds[text_ids]
    )
    right_delimiters = delimiter_flags[token_runs + 1] * (
        tokens.ends < texts.bounds[text_ids + 1]
    )
    left_delimiters[first_tokens] |= _LINE_END
    right_delimiters[last_tokens] |= _LINE_END

    token_classes = np.bitwise_or.reduceat(byte_classes, tokens.starts).astype(int)
    lengths = tokens.ends - tokens.starts
    case_flags = byte_classes & (_LOWER | _UPPER | _DIGIT)
    is_transition = np.append(
        False, (case_flags[1:] != case_flags[:-1]) & (case_flags[1:] > 0)
    )
    is_transition[tokens.starts] = False
    transitions = np.bincount(
        np.searchsorted(tokens.ends, np.flatnonzero(is_transition)),
        minlength=len(tokens),
    )
    shape = 8 * token_classes + _bucketize_lengths(lengths)

    is_chunk_start = left_delimiters & _CHUNK_BOUNDARY_MASK > 0
    chunk_starts = np.flatnonzero(is_chunk_start)
    chunk_ids = np.cumsum(is_chunk_start) - 1
    chunk_classes = np.bitwise_or.reduceat(token_classes, chunk_starts)[chunk_ids]
    chunk_size = (
        2 * _bucketize_lengths(np.add.reduceat(lengths, chunk_starts))[chunk_ids]
        + is_chunk_start
    )
    chunk_transitions = _bucketize_lengths(
        np.add.reduceat(transitions, chunk_starts) + 1
    )[chunk_ids]
    has_digit = chunk_classes & _DIGIT > 0

    cue = _classify_cues(texts, tokens)
    prev_cue, prev2_cue = lag(cue), lag(lag(cue))
    is_assigned = left_delimiters & _ASSIGN > 0
    chunk_context = (2 * np.where(prev_cue > 0, prev_cue, prev2_cue) + is_assigned)[
        chunk_starts
    ][chunk_ids]
    is_url_password = (
        is_assigned[chunk_starts]
        & (right_delimiters[np.roll(chunk_starts, -1) - 1] == _AT)
    )[chunk_ids]

    # Document-level features: assignment density and the presence of a PEM private key header.
    density = np.digitize(
        totals(is_assigned, tokens.bounds) / np.maximum(tokens.counts(), 1), [0.02, 0.1]
    )
    has_pem_header = (
        totals((cue == _CREDENTIAL) & (prev_cue == _ARMOUR), tokens.bounds) > 0
    )
    file_type = (2 * density + has_pem_header)[text_ids]

    templates = (
        shape,
        8 * np.minimum(transitions, 15) + _bucketize_lengths(lengths),
        left_delimiters,
        right_delimiters,
        lag(shape),
        lead(shape),
        16 * chunk_classes + chunk_size,
        16 * (2 * chunk_transitions + is_url_password) + chunk_size,
        2 * (_CUE_COUNT * cue + lead(cue)) + (right_delimiters == _DASH),
        2 * (_CUE_COUNT * prev_cue + prev2_cue) + is_assigned,
        16 * (2 * chunk_context + has_digit) + chunk_size,
        2 * file_type + has_digit,
    )
    return tokens, np.array(
        [_VALUES * index + values for index, values in enumerate(templates)], np.int16
    )


def _bucketize_lengths(lengths: np.ndarray) -> np.ndarray:
    return _LENGTH_BUCKETS.take(lengths, mode="clip")


def _classify_cues(texts: TextBuffer, tokens: Spans) -> np.ndarray:
    """Return each token's 1-based cue category, or 0 if it is not a cue word. Matching is case-insensitive."""
    cue_words = TextBuffer.of(pa.array(list(_CUES.values())))
    lowercased = TextBuffer(
        np.frombuffer(texts.data.tobytes().lower(), np.uint8), texts.bounds
    )
    cue_indices = pd.Index(cue_words.hashes(cue_words.words())).get_indexer(
        lowercased.hashes(tokens)
    )
    return np.append(cue_words.words().owners() + 1, 0)[cue_indices]
