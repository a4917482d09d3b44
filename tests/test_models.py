"""Tests for model accuracy on held-out data and for data leakage."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.awkward import DAY, HOUR, NEW_YEAR
from tests.support import area_under_curve, assert_same_rows, invoice, sql
from tillstream.functions.times import start_of_day_ms
from tillstream.members.queries import (
    predict_member_return,
    recommend_items,
    segment_members,
)
from tillstream.members.returns import predict_return_probabilities
from tillstream.members.segments import assign_segments
from tillstream.quality.tills import rank_till_days
from tillstream.sales.forecast import forecast_week, predict_next_week
from tillstream.sales.queries import forecast_store_traffic, stream_score_delivery
from tillstream.schemas import INVOICE
from tillstream.sources.tables import read_table

IS_MEMBER = "customercardno NOT IN ('', '0000000000')"
MIN_MEMBERS = 500


def test_segments_are_compact_and_cover_all_members(spark, data_dir):
    rows = segment_members(spark, data_dir).collect()
    expected = sql(
        data_dir,
        f"""SELECT customercardno, count(*), avg(totalamount), avg(coalesce(len(invoicelineitems), 0))
            FROM invoices WHERE {IS_MEMBER} AND isfinite(totalamount) AND totalamount > 0 GROUP BY 1""",
    )
    assert_same_rows([row[:4] for row in rows], expected)

    features = np.log1p([row[1:4] for row in rows])
    features, labels = features / features.std(axis=0), np.array(
        [row.segment for row in rows]
    )
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        distances[range(len(rows)), labels].sum()
        <= 0.45 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_identical_members_share_one_segment(spark):
    invoices = [
        invoice(card, "a", CustomerCardNo=card, TotalAmount=5.0) for card in "123"
    ]
    assert {
        row.segment
        for row in assign_segments(spark.createDataFrame(invoices, INVOICE)).collect()
    } == {0}


def test_recommendations_exclude_purchased_items_and_beat_popularity_baseline(
    spark, data_dir
):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommendations = defaultdict(list)
    for card, code, is_train in sql(
        data_dir,
        f"""SELECT DISTINCT customercardno, item.itemcode, sale_day < DATE '2024-03-11'
            FROM (SELECT *, unnest(invoicelineitems) AS item FROM dated_invoices)
            WHERE {IS_MEMBER} AND item.itemcode IS NOT NULL""",
    ):
        (train_items if is_train else holdout_items)[card].add(code)
    for row in sorted(recommend_items(spark, data_dir).collect()):
        recommendations[row.CustomerCardNo].append(row)
    popular = [
        code
        for code, _ in Counter(
            code for codes in train_items.values() for code in codes
        ).most_common()
    ]

    assert set(recommendations) == set(train_items)
    hits = baseline_hits = 0
    for card, rows in recommendations.items():
        candidates = [code for code in popular if code not in train_items[card]]
        codes, scores = {row.ItemCode for row in rows}, [row.score for row in rows]
        assert [row.place for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(codes) == len(rows) and codes <= set(candidates)
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
        hits += len(codes & holdout_items[card])
        baseline_hits += len(set(candidates[:10]) & holdout_items[card])
    assert len(train_items) < MIN_MEMBERS or hits > 1.2 * baseline_hits


def test_return_probabilities_meet_auc_threshold(spark, data_dir):
    rows = predict_member_return(spark, data_dir).collect()
    expected = sql(
        data_dir,
        f"""SELECT customercardno, bool_or(sale_day BETWEEN DATE '2024-02-26' AND DATE '2024-03-24')
            FROM dated_invoices WHERE {IS_MEMBER} GROUP BY 1 HAVING min(sale_day) < DATE '2024-02-26'""",
    )
    assert_same_rows([(row.CustomerCardNo, row.returned) for row in rows], expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    assert len(rows) < MIN_MEMBERS or area_under_curve(row[1:] for row in rows) >= 0.70


def test_return_probabilities_ignore_future_invoices(spark, sample_dir):
    cutoff = dt.date(2024, 2, 26)
    invoices_df = read_table(spark, sample_dir, "invoices")
    history_df = invoices_df.filter(F.col("CreatedTime") < start_of_day_ms(cutoff))
    with_future, without_future = (
        dict(predict_return_probabilities(df, cutoff).drop("returned").collect())
        for df in (invoices_df, history_df)
    )
    assert with_future == pytest.approx(without_future, abs=1e-9)


def test_models_run_in_session_with_observed_metrics(spark, awkward_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    assert (
        predict_member_return(session, awkward_dir).collect()
        and segment_members(session, awkward_dir).collect()
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    rows = forecast_store_traffic(spark, data_dir).collect()
    counts = Counter(sql(data_dir, "SELECT storeid, sale_day FROM dated_invoices"))
    days = [dt.date(2024, 3, day) for day in range(18, 25)]
    stores = sql(data_dir, "SELECT storeid FROM stores")
    assert_same_rows(
        [(*row[:2], row.actual) for row in rows],
        [(s, d, counts[s, d]) for (s,) in stores for d in days],
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    if counts.total() >= 5000:
        baseline_sse = sum(
            (counts[store, day - dt.timedelta(7)] - actual) ** 2
            for store, day, _, actual in rows
        )
        assert (
            sum((row.forecast - row.actual) ** 2 for row in rows) < 0.8 * baseline_sse
        )
        assert sum(row.forecast for row in rows) == pytest.approx(
            sum(row.actual for row in rows), rel=0.1
        )


def test_forecast_ignores_future_invoices(spark, sample_dir):
    cutoff = dt.date(2024, 3, 18)
    invoices_df = read_table(spark, sample_dir, "invoices")
    history_df = invoices_df.filter(F.col("CreatedTime") < start_of_day_ms(cutoff))
    stores_df = read_table(spark, sample_dir, "stores")
    assert_same_rows(
        *(
            forecast_week(df, stores_df, cutoff).drop("actual").collect()
            for df in (invoices_df, history_df)
        )
    )


def test_forecast_uses_full_invoice_history(spark):
    cutoff = dt.date(2024, 3, 18)
    sales = [
        (store, start_of_day_ms(cutoff - dt.timedelta(weeks=age)))
        for store, age in [("old", 25)] * 4 + [("new", 1)]
    ]
    invoices_df = spark.createDataFrame(sales, "StoreID string, CreatedTime long")
    forecast_df = (
        forecast_week(invoices_df, invoices_df.select("StoreID").distinct(), cutoff)
        .groupBy("StoreID")
        .sum("forecast")
    )
    assert dict(forecast_df.collect()) == pytest.approx({"old": 0.5, "new": 0.5})


def test_trend_is_robust_to_early_outlier_invoice():
    seasonality = np.array([1, 1, 1, 1, 2, 3, 1.0])
    weeks = np.array(
        [
            np.zeros(7),
            np.eye(7)[6],
            *[seasonality * level for level in (10, 11, 12, 13, 14, 15)],
        ]
    )
    assert predict_next_week(weeks) == pytest.approx(seasonality * 16)
    assert not predict_next_week(np.zeros((3, 7))).any()


def test_delivery_scores_meet_auc_threshold(spark, data_dir):
    rows = stream_score_delivery(spark, data_dir).collect()
    expected = sql(
        data_dir,
        """SELECT partition_no, record_offset, InvoiceNumber,
                  CASE DeliveryType WHEN 'HOME-DELIVERY' THEN true WHEN 'TAKEAWAY' THEN false END
           FROM topic_invoices WHERE InvoiceNumber IS NOT NULL""",
    )
    assert_same_rows([(*row[:3], row.delivered) for row in rows], expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    labeled_scores = [row[3:] for row in rows if row.delivered is not None]
    assert len(labeled_scores) < 1000 or area_under_curve(labeled_scores) >= 0.67


def test_till_days_with_injected_anomalies_rank_highest(spark):
    def make_sale(till, day, seq, **overrides):
        defaults = {
            "CreatedTime": NEW_YEAR + day * DAY + 10 * HOUR + seq,
            "TotalAmount": 9.0,
        }
        defaults["PaymentMethod"] = "CASH" if till == "cash only" or seq < 2 else "CARD"
        return invoice(
            f"{till}/{day}/{seq}", StoreID="S", PosID=till, **defaults | overrides
        )

    anomalies = {
        ("a", 3): {"TotalAmount": -9.0},
        ("b", 5): {"PaymentMethod": "CASH"},
        ("c", 7): {"CreatedTime": NEW_YEAR + 7 * DAY + HOUR},
    }
    tills = ("a", "b", "c", "d", "cash only")
    sales = [
        make_sale(t, d, n, **anomalies.get((t, d), {}))
        for t in tills
        for d in range(20)
        for n in range(15)
    ]
    sales += [make_sale("d", 9, seq, TotalAmount=1.0) for seq in range(15)]
    ranked = sorted(
        rank_till_days(spark.createDataFrame(sales + sales[:40], INVOICE)).collect()
    )
    assert {
        (row.PosID, row.sale_day.day - 1, row.trait, row.trait_count)
        for row in ranked[:4]
    } == {
        ("a", 3, "refund", 15),
        ("b", 5, "cash", 15),
        ("c", 7, "hours 0-4 UTC", 15),
        ("d", 9, "correction", 15),
    }
    assert ranked[3].score > 25 > ranked[4].score
