"""Test BPE encoding against the tokenizers library, including arbitrary split points and round-trip decoding."""

import itertools
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    to_multiset,
    make_edge_case_rows,
    table,
    with_extra_columns,
)
from tillstream.llm.bpe import (
    ID_TYPE,
    merge_leaf_encodings,
    decode_tokens,
    encode_texts,
)
from tillstream.llm.byte_pairs import BpeVocabulary
from tillstream.llm.tables import BYTE_BPE_FILE, vocabulary_path
from tillstream.llm.texts import TextBuffer

TEXT_FRAGMENTS = (
    *"' ' s t re ve m ll d S a aa the ing 1 23 ! . é 中 😀 ² <|endoftext|> <|endof".split(),
    *" \n\t\u00a0\u2003\x85\x1c\x00\u088f",
    "  ",
    "a" * 301,
    " " * 75,
    "=" * 333,
)
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=300).map("".join) | st.text()


@pytest.fixture(scope="module")
def vocabulary():
    return BpeVocabulary.load(vocabulary_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_batch_encoding_matches_tokenizers_library(vocabulary, library_ids, texts):
    assert vocabulary.encode(TextBuffer.of(pa.array(texts))).to_pylist() == [
        *map(library_ids, texts)
    ]


def test_merged_leaves_match_full_encoding_at_any_split_point(vocabulary, library_ids):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS[: rng.choice([12, -3, None])], k=900))
        for _ in range(60)
    ]
    leaf_encodings = []
    for text in texts:
        offsets = [
            0,
            *sorted(rng.choices(range(len(text) + 1), k=rng.choice([0, 1, 3, 7]))),
            len(text),
        ]
        leaf_encodings.append(
            [
                np.array(library_ids(text[start:end]), ID_TYPE)
                for start, end in itertools.pairwise(offsets)
            ]
        )
    assert [
        ids.tolist() for ids in merge_leaf_encodings(vocabulary, leaf_encodings)
    ] == [*map(library_ids, texts)]


@pytest.mark.parametrize("sizes", [(999, 5001), ()])
def test_round_trips_edge_cases_and_long_unbroken_texts(
    spark, vocabulary, library_ids, sizes
):
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=70_001))
    long_texts = [
        letters,
        "a" * 70_003,
        "0" * 9_001,
        " " * 3_001 + "x",
        "😀中é" * 1_001,
        "<|endoftext|>" * 301,
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(long_texts),
        (1, long_texts[1]),
        (1, long_texts[2]),
        (None, letters),
    ]
    docs = with_extra_columns(table(spark, rows), "token_ids", "leaf", "digest")
    actual = decode_tokens(encode_texts(docs, vocabulary, *sizes), vocabulary).collect()
    expected = [
        (doc_id, np.array(library_ids(text), ID_TYPE), text or "")
        for doc_id, text in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, len(ids), ids.tobytes(), text) for doc_id, ids, text in expected
    )


def test_decoding_handles_nulls_unknown_ids_and_incomplete_utf8(
    spark, vocabulary, library_ids
):
    ids = [*library_ids("a"), 999_999, library_ids("😀")[0]]
    encoded_df = table(
        spark,
        [(None, "old"), (np.array(ids, ID_TYPE).tobytes(), "old")],
        "token_ids binary, text string",
    )
    assert [row.text for row in decode_tokens(encoded_df, vocabulary).collect()] == [
        "",
        "a\ufffd",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BpeVocabulary.load(vocabulary_path("word_bpe_49k.json"))


def test_handles_empty_input(spark, vocabulary):
    assert (
        decode_tokens(encode_texts(table(spark, []), vocabulary), vocabulary).collect()
        == []
    )
