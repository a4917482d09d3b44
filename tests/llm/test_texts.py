"""Tests for the array-backed text buffer shared by all corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import table, split_words
from tillstream.llm.batches import annotate, to_valid_text
from tillstream.llm.texts import TextBuffer, counts_to_offsets, iter_group_chunks
from tillstream.plans.summary import summarize_plan


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab é😀\n\x1c", max_size=30), min_size=1, max_size=8)
)
def test_tokenization_respects_text_boundaries(texts):
    buffer = TextBuffer.of(pa.array(["cut off", *texts], pa.string())[1:])
    words = buffer.words()
    expected = [word for text in texts for word in split_words(text)]
    assert [
        word.decode() for word in buffer.cut(words.starts, words.ends).to_pylist()
    ] == expected
    assert words.counts().tolist() == [len(split_words(text)) for text in texts]
    lengths = buffer.characters_before(words.ends) - buffer.characters_before(
        words.starts
    )
    assert lengths.tolist() == [*map(len, expected)]
    hashes = buffer.hashes(words).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(st.lists(st.integers(0, 30)))
def test_chunks_cover_all_groups_and_have_bounded_size(group_sizes):
    chunks = [
        group_sizes[chunk_slice]
        for chunk_slice in iter_group_chunks(
            counts_to_offsets(np.array(group_sizes, int)), 10
        )
    ]
    assert [size for chunk in chunks for size in chunk] == group_sizes
    assert all(chunk and sum(chunk[:-1]) < 10 for chunk in chunks)


def test_filter_on_annotated_column_evaluates_udf_once(spark):
    docs_df = table(spark, [(1, "ab"), (2, None), (3, "c")])
    annotated_df = annotate(
        docs_df,
        "size long",
        lambda column: [np.diff(TextBuffer.of(column).bounds)],
        to_valid_text(),
        block_bytes=1,
    )
    assert annotated_df.filter("size <> 1").collect() == [(1, "ab", 2), (2, None, 0)]
    assert summarize_plan(annotated_df.filter("size <> 1")).python_steps == 1


def test_invalid_utf8_is_replaced_before_arrow_conversion(spark):
    # These bytes are deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        annotate(
            docs_df, "same string", lambda column: [column.to_pylist()], to_valid_text()
        )
        .first()
        .same
        == "a\ufffdb"
    )
