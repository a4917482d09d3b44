"""Invariant tests for queries with multiple valid results, checked against brute-force references."""

import json
import math
from collections import Counter

import numpy as np
import pytest

from tests.support import assert_same_rows, sql
from tillstream.baskets.queries import rank_anchor_items
from tillstream.invoices import queries as invoices
from tillstream.loyalty.queries import (
    share_notification_topic,
    stream_card_alerts,
    stream_loyalty_milestones,
)
from tillstream.members.queries import lookalike_members
from tillstream.quality.queries import detect_unusual_tills, sample_invoices_for_audit
from tillstream.sales.queries import approx_amount_quantiles, approx_distinct_cards
from tillstream.schemas import FLAT_LINE, INVOICE
from tillstream.sources.queries import infer_invoice_schema
from tillstream.streaming.queries import supervise_streams
from tillstream.words.queries import (
    stream_approx_frequent_words,
    stream_approx_vocabulary,
)

IS_MEMBER = "CustomerCardNo NOT IN ('', '0000000000')"


def test_flatten_inferred_fields_preserves_line_items_and_all_leaf_fields(
    spark, data_dir
):
    flattened_df = invoices.flatten_inferred_fields(spark, data_dir)
    leaf_fields = [
        row
        for row in infer_invoice_schema(spark, data_dir).collect()
        if row[1] not in ("struct", "array")
    ]
    assert Counter(data_type for _, data_type in flattened_df.dtypes) == Counter(
        row.data_type for row in leaf_fields
    )
    string_cols = [
        field.name for field in FLAT_LINE if field.dataType.typeName() == "string"
    ]
    expected = sql(
        data_dir,
        f"SELECT {', '.join(string_cols)} FROM payload_lines WHERE origin.route = 'files'",
    )
    assert_same_rows(flattened_df.select(*string_cols).collect(), expected)


def test_ingestion_archives_all_lines_and_cleans_up_landing_files(spark, data_dir):
    rows = {
        row.file_name: row
        for row in invoices.ingest_and_remove_files(spark, data_dir).collect()
    }
    expected = sql(
        data_dir,
        """SELECT file_name, count(line_no), count(InvoiceNumber)
           FROM file_batches LEFT JOIN file_invoices USING (file_name)
           GROUP BY file_name, batch_no ORDER BY batch_no""",
    )
    assert_same_rows([row[:3] for row in rows.values()], expected)
    removed = [rows[name].removed for name, *_ in expected]
    assert removed == sorted(removed, reverse=True)
    assert removed.count(True) > len(removed) / 2


def test_published_invoices_round_trip(spark, data_dir):
    rows = invoices.publish_invoices(spark, data_dir).collect()
    assert_same_rows([row[1:] for row in rows], sql(data_dir, "SELECT * FROM invoices"))
    for row in rows:
        assert list(json.loads(row.value)) == [
            name for name in INVOICE.names if row[name] is not None
        ]


def test_deduplication_keeps_one_source_record_per_invoice(spark, data_dir):
    deduplicated_rows = invoices.stream_dedupe_invoices(spark, data_dir).collect()
    source_rows = sql(
        data_dir,
        """SELECT InvoiceNumber, CreatedTime, TotalAmount, partition_no, record_offset
           FROM topic_invoices WHERE InvoiceNumber IS NOT NULL""",
    )
    assert set(map(tuple, deduplicated_rows)) < set(source_rows)
    assert_same_rows(
        [row[:3] for row in deduplicated_rows],
        {source_row[:3] for source_row in source_rows},
    )


def test_each_reached_milestone_is_emitted_once(spark, data_dir):
    rows = stream_loyalty_milestones(spark, data_dir).collect()
    points = dict(
        sql(
            data_dir,
            """SELECT CustomerCardNo, 0.2 * sum(TotalAmount) FROM topic_invoices
               WHERE CustomerCardNo IS NOT NULL AND TotalAmount > 0 AND isfinite(TotalAmount) GROUP BY 1""",
        )
    )
    expected = [
        (card, milestone)
        for card in points
        for milestone in (1_000, 10_000, 100_000)
        if points[card] >= milestone
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(
        milestone <= balance <= points[card] + 1e-6 for card, milestone, balance in rows
    )


def test_card_alerts_match_brute_force_self_join(spark, data_dir):
    alerts = stream_card_alerts(spark, data_dir).collect()
    pairs = sql(
        data_dir,
        f"""WITH uses AS (
                SELECT CustomerCardNo, StoreID, CreatedTime FROM topic_invoices
                WHERE {IS_MEMBER} AND CreatedTime BETWEEN 946684800000 AND 4102444799999
            )
            SELECT DISTINCT here.*, there.StoreID FROM uses AS here JOIN uses AS there USING (CustomerCardNo)
            WHERE here.StoreID <> there.StoreID AND here.CreatedTime - there.CreatedTime BETWEEN 0 AND 600000""",
    )
    assert pairs and set(map(tuple, alerts)) <= set(pairs)
    assert_same_rows([row[:3] for row in alerts], {pair[:3] for pair in pairs})


def test_supervised_streams_consume_all_input(spark, data_dir):
    report = {row.name: row for row in supervise_streams(spark, data_dir).collect()}
    source_tables = {
        "word_count": "text_lines",
        "flatten_topic": "invoice_topic",
        "notifications": "invoice_topic",
        "flatten_files": "invoice_files",
    }
    assert set(report) == set(source_tables)
    for name, row in report.items():
        assert (row.state, row.backlog_rows, row.error) == ("ended", 0, None)
        assert [(row.input_rows,)] == sql(
            data_dir, f"SELECT count(*) FROM {source_tables[name]}"
        )
    assert report["word_count"].state_rows > 0
    assert not spark.streams.active


def test_distinct_card_estimates_are_within_tolerance(spark, data_dir):
    estimates = {
        row[:2]: row[2:] for row in approx_distinct_cards(spark, data_dir).collect()
    }
    expected = sql(
        data_dir,
        """SELECT DISTINCT storeid, sale_day, count(DISTINCT customercardno) OVER (PARTITION BY storeid, sale_day),
                  count(DISTINCT customercardno) OVER (
                      PARTITION BY storeid ORDER BY sale_day RANGE INTERVAL 27 DAYS PRECEDING)
           FROM dated_invoices WHERE storeid IS NOT NULL AND customercardno IS NOT NULL""",
    )
    assert len(estimates) == len(expected)
    for store, day, *counts in expected:
        assert list(estimates[store, day]) == pytest.approx(counts, rel=0.05)


def test_approx_quantiles_are_observed_totals_within_rank_error(spark, data_dir):
    rows = approx_amount_quantiles(spark, data_dir).collect()
    totals_query = "SELECT storeid, list(totalamount) FROM invoices WHERE isfinite(totalamount) GROUP BY 1"
    totals = dict(sql(data_dir, totals_query))
    assert_same_rows(
        [row[:3] for row in rows],
        [(s, p, len(totals[s])) for s in totals for p in (50, 90, 99)],
    )
    for store, percentile, invoice_count, amount in rows:
        ranks = [
            rank
            for rank, total in enumerate(sorted(totals[store]), 1)
            if total == amount
        ]
        assert (
            min(abs(rank - invoice_count * percentile / 100) for rank in ranks)
            <= 0.001 * invoice_count + 1
        )


def test_frequent_word_estimates_are_within_error_bounds(spark, data_dir):
    rows = stream_approx_frequent_words(spark, data_dir).collect()
    lines = sql(
        data_dir, "SELECT line_text FROM text_lines WHERE line_text IS NOT NULL"
    )
    counts = Counter(word for (line,) in lines for word in line.split(" "))
    total_words = counts.total()
    assert {word for word in counts if counts[word] >= 0.001 * total_words} <= {
        row.word for row in rows
    }
    for word, estimate, reported_total in rows:
        assert reported_total == total_words and counts[word] >= 0.0005 * total_words
        assert 0 <= counts[word] - estimate <= 0.0005 * total_words


def test_vocabulary_estimates_are_within_tolerance(spark, data_dir):
    rows = sorted(stream_approx_vocabulary(spark, data_dir).collect())
    daily_texts = sql(
        data_dir,
        """SELECT epoch_ms(epoch_ms(sent_at))::DATE, string_agg(line_text, ' ') FROM text_lines
           WHERE sent_at IS NOT NULL AND line_text IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    vocabulary = set()
    for row, (day, text) in zip(rows, daily_texts, strict=True):
        words = text.split(" ")
        vocabulary.update(words)
        assert row[:2] == (day, len(words))
        assert row[2:] == pytest.approx((len(set(words)), len(vocabulary)), rel=0.05)


def test_both_producers_deliver_all_messages_at_unique_partition_offsets(
    spark, data_dir
):
    rows = share_notification_topic(spark, data_dir).collect()
    fields = "InvoiceNumber, unnest([NULL, InvoiceNumber]), CustomerCardNo, TotalAmount, TotalAmount * 0.2"
    assert_same_rows(
        [row[2:] for row in rows], sql(data_dir, f"SELECT {fields} FROM topic_invoices")
    )
    assert len({row[:2] for row in rows if None not in row[:2]}) == len(rows)


def test_micro_batches_follow_trigger_interval_and_offset_order(spark, data_dir):
    rows = sorted(
        invoices.trace_interval_batches(spark, data_dir, "1 second").collect()
    )
    fields = "partition_no, record_offset, coalesce(len(InvoiceLineItems), 0)"
    assert_same_rows(
        [row[:3] for row in rows], sql(data_dir, f"SELECT {fields} FROM topic_invoices")
    )
    assert all(
        a.batch_no <= b.batch_no
        for a, b in zip(rows, rows[1:])
        if a.partition_no == b.partition_no
    )
    batch_ids, times = zip(*sorted({row[3:] for row in rows}))
    assert (
        batch_ids == tuple(range(5))
        and list(times) == sorted(set(times))
        and times[4] - times[0] >= 2000
    )


def test_lookalikes_have_exact_similarity_and_high_recall(spark, data_dir):
    rows = lookalike_members(spark, data_dir).collect()
    purchases = sql(
        data_dir,
        f"""SELECT customercardno, list(DISTINCT item.itemcode)
            FROM (SELECT *, unnest(invoicelineitems) AS item FROM invoices)
            WHERE {IS_MEMBER} AND item.itemcode IS NOT NULL GROUP BY 1""",
    )
    item_sets = {card: set(codes) for card, codes in purchases if len(codes) >= 5}

    def jaccard(left, right):
        return len(item_sets[left] & item_sets[right]) / len(
            item_sets[left] | item_sets[right]
        )

    expected_cards = {
        left
        for left in item_sets
        if any(jaccard(left, right) >= 0.2 for right in item_sets if right != left)
    }
    assert all(
        card != lookalike and 0.2 <= score == jaccard(card, lookalike)
        for card, lookalike, score in rows
    )
    assert len({row[0] for row in rows}) == len(rows) >= 0.95 * len(expected_cards) > 0


def test_audit_sample_is_stratified_by_store(spark, data_dir):
    rows = sample_invoices_for_audit(spark, data_dir).collect()
    population = {
        pair
        for pair in sql(data_dir, "SELECT storeid, invoicenumber FROM invoices")
        if None not in pair
    }
    stratum_sizes = Counter(store for store, _ in population)
    assert len({row[:2] for row in rows} & population) == len(rows)
    assert Counter((row[0], row[2]) for row in rows) == {
        (s, n): math.ceil(n / 50) for s, n in stratum_sizes.items()
    }


def test_anchor_scores_match_exact_pagerank(spark, data_dir):
    rows = sorted(rank_anchor_items(spark, data_dir).collect())
    edges = sql(
        data_dir,
        """SELECT a.ItemCode, b.ItemCode, count(*) FROM basket_items AS a JOIN basket_items AS b
           ON a.InvoiceNumber = b.InvoiceNumber AND a.ItemCode <> b.ItemCode GROUP BY ALL""",
    )
    item_index = {code: i for i, code in enumerate(sorted({edge[0] for edge in edges}))}
    weights = np.zeros((len(item_index), len(item_index)))
    for src, dst, basket_count in edges:
        weights[item_index[src], item_index[dst]] = basket_count
    teleport = np.full(len(item_index), 0.15 / len(item_index))
    exact_scores = np.linalg.solve(
        np.eye(len(item_index)) - 0.85 * weights / weights.sum(0), teleport
    )
    assert [row[:2] for row in rows] == list(zip(item_index, (weights > 0).sum(0)))
    assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-7)


def test_all_till_days_are_ranked_by_score(spark, data_dir):
    rows = sorted(detect_unusual_tills(spark, data_dir).collect())
    expected = sql(
        data_dir,
        """SELECT storeid, posid, sale_day, count(*), count(*) FILTER (totalamount < 0)
           FROM (SELECT DISTINCT invoicenumber, storeid, posid, sale_day, createdtime, totalamount, paymentmethod
                 FROM dated_invoices WHERE storeid IS NOT NULL AND posid IS NOT NULL)
           GROUP BY ALL""",
    )
    assert_same_rows([row[1:6] for row in rows], expected)
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )
