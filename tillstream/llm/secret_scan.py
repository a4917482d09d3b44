"""Detect and redact credentials using regex patterns and a conditional random field (CRF)."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import annotate, to_valid_text
from tillstream.llm.crf import BEGIN, INSIDE, OUTSIDE, CrfTagger
from tillstream.llm.samples import sample_excerpts
from tillstream.llm.secret_examples import Example, made_up_examples
from tillstream.llm.secret_features import FEATURE_COUNT, extract_token_features
from tillstream.llm.texts import TextBuffer

# Maps each kind to a regex whose last capture group is the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
TAGGED = "crf"

_KINDS = (*PATTERNS, TAGGED)
_BLOCK_BYTES = 2**18


class Secret(NamedTuple):
    """A secret's span in code points (end exclusive), and the pattern or tagger that detected it."""

    kind: str
    start: int
    end: int


def fit_tagger(
    examples: Iterable[Example], steps: int = 250, seed: int = 0
) -> CrfTagger:
    """Train the tagger on examples with labelled secret spans."""
    examples = list(examples)
    texts = TextBuffer.of(pa.array([example.text for example in examples]))
    tokens, features = extract_token_features(texts)
    starts = texts.characters_before(tokens.starts)
    tags = np.full(len(tokens), OUTSIDE)
    for example, text_offset in zip(examples, texts.characters_before(texts.bounds)):
        for span in example.spans:
            span_tags = tags[
                slice(*np.searchsorted(starts, text_offset + np.array(span)))
            ]
            span_tags[:], span_tags[:1] = INSIDE, BEGIN
    return CrfTagger.fit(features, tokens.bounds, tags, FEATURE_COUNT, steps, seed)


def fit_tagger_to_corpus(
    docs: DataFrame,
    sample_size: int = 1000,
    excerpt_chars: int = 240,
    made_up: int = 3000,
    seed: int = 0,
) -> CrfTagger:
    """Train with weak supervision on ``made_up`` synthetic examples and up to ``sample_size`` corpus excerpts.

    The excerpts are labelled by the regex patterns and expose the tagger to typical text from this corpus.
    """
    sample = sample_excerpts(docs, F.lit(0), sample_size, excerpt_chars, seed).collect()
    column = pa.array(sorted(row.text for row in sample), pa.string())
    spans = (
        [(secret.start, secret.end) for secret in secrets]
        for secrets in _find_secrets(column)
    )
    return fit_tagger(
        [*map(Example, column.to_pylist(), spans), *made_up_examples(made_up, seed)],
        seed=seed,
    )


def scan_secrets(
    docs: DataFrame, tagger: CrfTagger, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` array with the ``kind``, ``start`` and ``end`` of each regex and tagger match in ``text``.

    Each pattern finds its leftmost non-overlapping matches, then drops those below its minimum length. Different
    kinds may overlap. The array is sorted by start, then by ``PATTERNS`` order, with tagger matches last.
    Null or empty text gives an empty array. Duplicate rows are scanned independently. No shuffle.

    An assignment's span covers only its value. With ``whole_matches`` it covers the full match, from the keyword.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    scan_batch = functools.partial(find_secrets, tagger, whole_matches=whole_matches)
    return annotate(
        docs,
        schema,
        lambda column: [scan_batch(column)],
        to_valid_text(),
        block_bytes=_BLOCK_BYTES,
    )


def redact_secrets(
    docs: DataFrame, tagger: CrfTagger, marker: str = "[SECRET]"
) -> DataFrame:
    """Return all rows, replacing each span of ``text`` that :func:`scan_secrets` detects with ``marker``.

    Overlapping or adjacent spans are merged into one marker. Null texts and texts without secrets are unchanged.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    redact = functools.partial(_redact_batch, tagger, marker)
    redacted = annotate(
        rows, "clean string", redact, to_valid_text(), block_bytes=_BLOCK_BYTES
    )
    return redacted.select(
        F.col("row").withField("text", F.coalesce("clean", "row.text")).alias("row")
    ).select("row.*")


def find_secrets(
    tagger: CrfTagger, column: pa.Array, whole_matches: bool = False
) -> list[list[Secret]]:
    """Return the secrets detected in each text of a batch."""
    secrets_by_row = _find_secrets(column, whole_matches)
    texts = TextBuffer.of(column)
    tokens, features = extract_token_features(texts)
    tags = tagger.decode(features, tokens.bounds)
    tagged = np.flatnonzero(tags != OUTSIDE)
    is_span_start = (
        (tags[tagged] == BEGIN)
        | (np.diff(tagged, prepend=-2) > 1)
        | np.isin(tagged, tokens.bounds)
    )
    first_tokens = tagged[is_span_start]
    last_tokens = tagged[np.roll(is_span_start, -1)]
    rows = np.searchsorted(tokens.bounds, first_tokens, side="right") - 1
    offsets = texts.characters_before(
        np.array(
            [texts.bounds[rows], tokens.starts[first_tokens], tokens.ends[last_tokens]]
        )
    )
    for row, (text_offset, start, end) in zip(rows, offsets.T.tolist()):
        secrets_by_row[row].append(
            Secret(TAGGED, start - text_offset, end - text_offset)
        )
    return [
        sorted(secrets, key=lambda secret: (secret.start, _KINDS.index(secret.kind)))
        for secrets in secrets_by_row
    ]


def _find_secrets(column: pa.Array, whole_matches: bool = False) -> list[list[Secret]]:
    secrets_by_row: list[list[Secret]] = [[] for _ in range(len(column))]
    for kind, (pattern, min_length) in PATTERNS.items():
        # Prefilter rows with Arrow's regex engine, which is much faster than locating matches in Python.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(column, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, column[row].as_py(), re.ASCII):
                if len(match[match.lastindex]) >= min_length:
                    secrets_by_row[row].append(
                        Secret(
                            kind, *match.span(0 if whole_matches else match.lastindex)
                        )
                    )
    return secrets_by_row


def _redact_batch(
    tagger: CrfTagger, marker: str, column: pa.Array
) -> list[list[str | None]]:
    secrets_by_row = find_secrets(tagger, column)
    return [
        [
            _redact_text(column[row].as_py(), secrets, marker) if secrets else None
            for row, secrets in enumerate(secrets_by_row)
        ]
    ]


def _redact_text(text: str, secrets: Sequence[Secret], marker: str) -> str:
    segments = [text[: secrets[0].start]]
    cursor = secrets[0].end
    for secret in secrets:
        if secret.start > cursor:
            segments.append(text[cursor : secret.start])
        cursor = max(cursor, secret.end)
    return marker.join([*segments, text[cursor:]])
