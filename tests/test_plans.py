"""Tests for physical plan properties that affect scalability, such as shuffles, pruning and pushdown."""

import pyarrow.parquet as pq
import pytest

from tillstream.invoices.decoding import decode_invoices
from tillstream.invoices.lines import flatten_records
from tillstream.plans.registry import discover_queries
from tillstream.plans.summary import summarize_plan
from tillstream.sources.tables import read_table, read_texts

SHUFFLE_COUNTS = {
    "tokenize": 0,
    "flatten_invoices": 0,
    "flatten_envelope": 0,
    "notification_message": 0,
    "validate_invoice_amounts": 0,
    "word_count": 1,
    "diff_table_rows": 1,
    "diff_changed_cells": 1,
    "trace_invoice_sources": 1,
    "reconcile_lines_with_notifications": 1,
    "detect_schema_drift": 1,
    "approx_amount_quantiles": 1,
    "loyalty_statement": 1,
    "diff_nested_feeds": 2,
    "profile_flat_lines": 2,
    "audit_topic_offsets": 2,
    "payment_mix": 2,
    "top_items_per_store": 2,
}


@pytest.fixture
def plan_of(spark, awkward_dir):
    """Return a function that summarizes a query's plan, using multi-file tables to mimic large inputs."""
    return lambda name: summarize_plan(discover_queries()[name](spark, awkward_dir))


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_has_expected_shuffles_and_stays_in_jvm(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.shuffles,
        plan.single_task_shuffles,
        plan.cross_joins,
        plan.python_steps,
    ) == (SHUFFLE_COUNTS[name], 0, 0, 0)


def test_read_texts_repartitions_only_unsplittable_files(spark, sample_dir, tmp_path):
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    shuffle_counts = []
    for row_group_size in (len(documents), 100):
        pq.write_table(
            documents, tmp_path / "documents.parquet", row_group_size=row_group_size
        )
        shuffle_counts.append(
            summarize_plan(read_texts(spark, str(tmp_path), "documents")).shuffles
        )
    assert shuffle_counts == [1 if spark.sparkContext.defaultParallelism > 2 else 0, 0]


def test_scans_prune_nested_fields_and_push_down_filters(plan_of):
    plan = plan_of("delivery_area_sales")
    assert (
        "InvoiceLineItems:array<struct<ItemQty:int,TotalValue:double>>"
        in plan.read_schemas[0]
    )
    assert "AddressLine" not in plan.read_schemas[0]
    assert "EqualTo(DeliveryType,HOME-DELIVERY)" in plan.pushed_filters[0]
    assert (
        "GreaterThanOrEqual(CreatedTime"
        in plan_of("daily_store_sales").pushed_filters[0]
    )
    assert "ItemDescription" not in plan_of("validate_invoice_amounts").read_schemas[0]


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_items_per_store").text


def test_filters_on_decoded_fields_do_not_reparse_payload(spark, sample_dir):
    records_df = read_table(spark, sample_dir, "invoice_topic")
    filtered_df = decode_invoices(records_df, "StoreID", "PosID").filter(
        "StoreID > 'a' AND PosID < 'z'"
    )
    for df in (filtered_df, flatten_records(records_df)):
        assert summarize_plan(df).text.count("cast(record_value") == 1
