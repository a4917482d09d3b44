"""Test spaced-seed contamination search against a brute-force sliding-window comparison."""

import itertools
import random

import pytest

from tests.llm.support import (
    to_multiset,
    make_edge_case_rows,
    prose,
    table,
    with_extra_columns,
)
from tillstream.llm.decontamination import (
    OverlapConfig,
    find_candidate_passages,
    decontaminate,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def count_best_window_matches(words, item):
    window_size = min(13, len(item))
    starts = itertools.product(
        range(len(item) - window_size + 1), range(-window_size, len(words))
    )
    match_counts = (
        sum(
            0 <= doc_start + i < len(words)
            and words[doc_start + i] == item[item_start + i]
            for i in range(window_size)
        )
        for item_start, doc_start in starts
    )
    max_matches = max(match_counts, default=0)
    return (
        max_matches
        if window_size >= 5
        and max_matches >= (10 if window_size == 13 else window_size)
        else 0
    )


def verdict(words, items):
    matches = {
        item_id: count
        for item_id, item in enumerate(items)
        if (count := count_best_window_matches(words, item))
    }
    best_item_id = max(matches, key=matches.get, default=None)
    return bool(matches), best_item_id, matches.get(best_item_id, 0)


def test_contamination_matches_brute_force(spark, tiny_limits):
    rng = random.Random(0)
    items = [
        prose(seed, size).split()
        for seed, size in enumerate([4, 5, 9, 13, 14, 20, 30], start=50)
    ]
    items.append(items[-1])
    docs, expected = [], []
    for doc_id in range(150):
        passage = rng.choice(items)[rng.choice([0, 0, 2]) :]
        edited = [word if rng.random() < 0.8 else "other" for word in passage]
        words = [
            *prose(doc_id + 100, rng.randrange(4)).split(),
            *edited,
            *prose(doc_id + 300, doc_id % 3).split(),
        ]
        docs.append((doc_id, " ".join(words)))
        expected.append((*docs[-1], *verdict(words, items)))
    benchmark = table(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    assert (
        sorted(find_contamination(table(spark, docs), benchmark).collect()) == expected
    )
    assert {row[-1] for row in expected} == {0, 5, 9, 10, 11, 12, 13}


def test_contamination_matches_brute_force_for_templated_items(spark):
    rng = random.Random(1)
    templates = [prose(size, size).split() for size in (5, 8, 11)]

    def make_filler():
        return [
            rng.choice(["the", "the", f"w{rng.randrange(20)}"])
            for _ in range(rng.randrange(6))
        ]

    items = [[*make_filler(), *template, *make_filler()] for template in templates * 15]
    texts = [[*make_filler(), *template, *make_filler()] for template in templates * 25]
    texts += [
        [word if rng.random() < 0.8 else "other" for word in item] for item in items
    ]
    expected = [
        (doc_id, " ".join(words), *verdict(words, items))
        for doc_id, words in enumerate(texts)
    ]
    docs = table(spark, [row[:2] for row in expected])
    benchmark = table(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    assert (
        sorted(find_contamination(docs, benchmark, passages_per_seed=3).collect())
        == expected
    )
    assert {row[-1] for row in expected} >= {0, 10, 11, 12, 13}


@pytest.mark.parametrize(
    ("phrase_words", "pairs_per_text"), [(7, 0), (11, 7 + 6 + 6 + 2)]
)
def test_common_phrase_does_not_cause_join_explosion(
    spark, phrase_words, pairs_per_text
):
    rows = [
        (n, f"before{n} {prose(0, phrase_words)} " + f"after{n} " * 9)
        for n in range(500)
    ]
    candidates_df = find_candidate_passages(
        table(spark, rows[:100]), table(spark, rows[100:], BENCHMARK_SCHEMA)
    )
    assert candidates_df.count() == 100 * pairs_per_text


def test_detects_contamination_when_seed_hits_exceed_one_chunk(spark):
    decoy, item = prose(1, 13), prose(2, 13)
    text = " ".join([*decoy.split()[:6] * 20_000, item])
    result_df = find_contamination(
        table(spark, [(1, text)]),
        table(spark, enumerate([decoy, item]), BENCHMARK_SCHEMA),
    )
    assert result_df.select("item_id", "matched_words").collect() == [(1, 13)]


def test_tolerates_three_substitutions_at_any_position(spark):
    item = prose(7, 13).split()
    substitutions = [
        *itertools.combinations(range(13), 3),
        *itertools.combinations(range(13), 4),
    ]
    docs = [
        (
            len(indices),
            " ".join("x" if i in indices else word for i, word in enumerate(item)),
        )
        for indices in substitutions
    ]
    result_df = find_contamination(
        table(spark, docs), table(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    )
    assert set(result_df.select("doc_id", "contaminated").collect()) == {
        (3, True),
        (4, False),
    }


def test_keeps_edge_case_rows_and_drops_reformatted_passages(spark):
    item = prose(70, 20, "cc")
    cjk_item = "".join(map(chr, range(0x4E00, 0x4E14)))
    partial_matches = [
        (1, " ".join(item.split()[:9])),
        (2, " ".join(item.split()[9:18])),
    ]
    contaminated_rows = [
        (3, prose(5, 50_000) + "«" + item.upper().replace(" ", ",\N{NO-BREAK SPACE}")),
        (None, item),
        (2000, item),
        (2000, item),
        (4, f"abc{cjk_item[2:]}"),
    ]
    docs = with_extra_columns(
        table(spark, [*partial_matches, *contaminated_rows, *make_edge_case_rows()]),
        "contaminated",
        "owner",
        "item_id",
        "seed",
    )
    benchmark = with_extra_columns(
        table(
            spark,
            [(1, item), (1, item), (None, cjk_item), (2, None), (3, "")],
            BENCHMARK_SCHEMA,
        ),
        "seed",
    )
    clean_df = decontaminate(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert to_multiset(clean_df.select("doc_id", "text").collect()) == to_multiset(
        [*partial_matches, *make_edge_case_rows()]
    )
    flagged_df = find_contamination(docs, benchmark).filter("contaminated")
    assert to_multiset(flagged_df.select("doc_id", "text").collect()) == to_multiset(
        contaminated_rows
    )


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapConfig(masks=("#####",))


def test_handles_empty_input(spark):
    assert (
        decontaminate(
            table(spark, []), table(spark, [(1, prose(0, 20))], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        decontaminate(
            table(spark, [(1, prose(0, 20))]), table(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
