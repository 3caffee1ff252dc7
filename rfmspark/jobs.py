"""Runnable jobs: one function per report or table, each taking a Spark
session and the folder that holds the shop's tables.

Every job reads the raw tables, merges the order feed into current orders,
builds whatever model it needs and returns a lazy DataFrame with the report's
columns.  Jobs that also write tables take an output folder; by default they
write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import config as C
from .operators.latest import merge_order_feed
from .operators.materialize import materialize, require_checkpoint_dir
from .plans import (
    activity, approx, attribution, campaigns, channels, cohorts, coupons, forecast, history, lifecycle, lifetime, model, overview, periods, recommendations,
    reorders, retention, segments, strategy, unified, views,
)
from .sources import catalog, csv_exports, sinks, tables
from .streaming import order_feed, reactions

CURRENT_ORDER_COLUMNS = [
    "order_id", "record_id", "order_date", "customer_id", "product", "quantity", "unit_price",
    "total_price", "order_status", "coupon_code", "referral_source", "payment_method",
    "tracking_number", "items_in_cart", "updated_at",
]
REPORT_COLUMNS = ["customer_id", "order_date", "product", "total_price", "order_status", "coupon_code", "referral_source"]


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed merged to one row per order in its latest state."""
    return merge_order_feed(tables.read_feed(spark, data_dir)).select(*CURRENT_ORDER_COLUMNS)


def build_model(spark: SparkSession, data_dir: str, as_of: dt.date = C.AS_OF, ties: str = "split") -> model.RfmModel:
    return model.RfmModel(current_orders(spark, data_dir), as_of=as_of, ties=ties)


# --- feed ---------------------------------------------------------------

def merge_order_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the current-orders table, replacing it, and return the table."""
    orders = merge_order_feed(tables.read_feed(spark, data_dir), CURRENT_ORDER_COLUMNS)
    return sinks.write_version(orders, sinks.output_path(spark, "current_orders"))


def order_life_cycles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.order_life_cycles(tables.read_feed(spark, data_dir))


def revenue_as_reported_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each month's revenue as it was known at every later month end, partitioned by report date, and return it."""
    report = lifecycle.revenue_as_reported(tables.read_feed(spark, data_dir))
    table = sinks.write_version(report, sinks.output_path(spark, "revenue_as_reported", out_dir), partition_by=["reportdate"])
    return table.select(*lifecycle.REPORTED_COLUMNS)


# --- model --------------------------------------------------------------

def rfm_base_job(spark: SparkSession, data_dir: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    return model.rfm_base(current_orders(spark, data_dir), as_of)


def rfm_scores_job(spark: SparkSession, data_dir: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    return build_model(spark, data_dir, as_of).scores


def rfm_segments_job(spark: SparkSession, data_dir: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    return build_model(spark, data_dir, as_of).segments


def rfm_scores_keep_ties_job(spark: SparkSession, data_dir: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    return build_model(spark, data_dir, as_of, ties="keep").scores


def rfm_segments_keep_ties_job(spark: SparkSession, data_dir: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    return build_model(spark, data_dir, as_of, ties="keep").segments


def rfm_snapshot_job(spark: SparkSession, data_dir: str, as_of: dt.date = C.SNAPSHOT_AS_OF) -> DataFrame:
    return model.rfm_snapshot(current_orders(spark, data_dir), as_of)


def loyalty_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.loyalty_tiers(build_model(spark, data_dir).segments, C.LOYALTY_TIERS)


# --- overview -----------------------------------------------------------

def customer_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.customer_overview(current_orders(spark, data_dir))


def buyer_type_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.buyer_type_split(model.rfm_base(current_orders(spark, data_dir)))


def value_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.value_tiers(model.rfm_base(current_orders(spark, data_dir)))


def top_customers_by_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.top_customers_by_value(model.rfm_base(current_orders(spark, data_dir)))


def rfm_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.rfm_distribution(model.rfm_base(current_orders(spark, data_dir)))


def top_customers_by_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.top_customers_by_score(build_model(spark, data_dir).segments)


def score_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.score_distribution(build_model(spark, data_dir).segments)


# --- segments -----------------------------------------------------------

def segment_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_overview(build_model(spark, data_dir).segments)


def segment_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_revenue(build_model(spark, data_dir).segments)


def segment_efficiency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_efficiency(build_model(spark, data_dir).segments)


def revenue_at_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.revenue_at_risk(build_model(spark, data_dir).segments)


def winback_potential_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.winback_potential(build_model(spark, data_dir).segments)


def executive_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.executive_summary(build_model(spark, data_dir).segments)


# --- coupons ------------------------------------------------------------

def merged_once(spark: SparkSession, data_dir: str, columns: list[str] = REPORT_COLUMNS) -> DataFrame:
    """The current orders' columns that reports use, stored for this run, since both the model and the report read them."""
    path = f"{require_checkpoint_dir(spark)}/orders-{uuid.uuid4()}"
    return spark.read.parquet(sinks.write_table(merge_order_feed(tables.read_feed(spark, data_dir), columns), path))


def _segments_and_orders(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = merged_once(spark, data_dir)
    return model.RfmModel(orders).segments, orders


def coupon_usage_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupons.coupon_usage_by_segment(*_segments_and_orders(spark, data_dir))


def coupon_rate_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupons.coupon_rate_by_segment(*_segments_and_orders(spark, data_dir))


def coupon_returns_by_segment_job(spark: SparkSession, data_dir: str, code: str = "FREESHIP") -> DataFrame:
    return coupons.coupon_returns_by_segment(*_segments_and_orders(spark, data_dir), code=code)


def coupon_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupons.coupon_outcomes(current_orders(spark, data_dir))


def coupon_eligibility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    segs = build_model(spark, data_dir).segments
    return coupons.coupon_eligibility(segs, tables.read_coupon_policy(spark, data_dir))


def coupon_policy_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    segs, orders = _segments_and_orders(spark, data_dir)
    return coupons.coupon_policy_audit(segs, orders, tables.read_coupon_policy(spark, data_dir))


# --- channels -----------------------------------------------------------

def channel_segment_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_segment_mix(*_segments_and_orders(spark, data_dir))


def channel_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_quality(*_segments_and_orders(spark, data_dir))


def channel_quality_customer_weighted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_quality(*_segments_and_orders(spark, data_dir), weight="customer")


def top_channel_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.top_channel_segments(*_segments_and_orders(spark, data_dir))


def approx_channel_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.approx_channel_reach(current_orders(spark, data_dir))


def active_customers_by_channel_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a summary per day and channel, and return from these alone how many customers each channel kept active."""
    summaries = activity.daily_channel_summaries(current_orders(spark, data_dir))
    table = sinks.write_version(summaries, sinks.output_path(spark, "daily_channel_summaries", out_dir))
    return activity.active_customers(table)


# --- retention ----------------------------------------------------------

def repeat_purchase_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.repeat_purchase_rate(model.rfm_base(current_orders(spark, data_dir)))


def days_to_second_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.days_to_second_order(current_orders(spark, data_dir))


def reorder_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorders.reorder_curve(current_orders(spark, data_dir))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(current_orders(spark, data_dir))


def coupon_uplift_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.coupon_uplift_by_segment(*_segments_and_orders(spark, data_dir))


def campaign_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.campaign_revenue(tables.read_responses(spark, data_dir), current_orders(spark, data_dir))


def campaign_path_credit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.campaign_path_credit(tables.read_responses(spark, data_dir), current_orders(spark, data_dir))


def recency_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.recency_buckets(build_model(spark, data_dir).segments)


def winback_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.winback_list(build_model(spark, data_dir).segments)


def retention_action_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_action_list(build_model(spark, data_dir).segments)


# --- strategy -----------------------------------------------------------

def revenue_uplift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    segs = build_model(spark, data_dir).segments
    return strategy.revenue_uplift(segs, tables.read_uplift_plan(spark, data_dir))


def combined_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategy.combined_impact(revenue_uplift_job(spark, data_dir))


def product_affinity_job(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return strategy.product_affinity(*_segments_and_orders(spark, data_dir), k=k)


def top_products_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategy.top_products_by_segment(*_segments_and_orders(spark, data_dir))


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = merge_order_feed(tables.read_feed(spark, data_dir), ["order_id", "customer_id", "product", "total_price"])
    return recommendations.product_recommendations(orders)


def customer_value_forecast_job(spark: SparkSession, data_dir: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    return lifetime.customer_value_forecast(current_orders(spark, data_dir), as_of)


def reorder_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who orders again in the half-year after the snapshot date, learned from the half-year before it."""
    return forecast.reorder_forecast(merged_once(spark, data_dir), C.FORECAST_LEARNS_FROM, C.SNAPSHOT_AS_OF, C.AS_OF)


def segment_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = merged_once(spark, data_dir)
    before = model.rfm_snapshot(orders, C.SNAPSHOT_AS_OF)
    after = model.RfmModel(orders, C.AS_OF).segments
    return strategy.segment_migration(before, after)


def customer_360_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide customer table, written for the CRM and returned."""
    segs, orders = _segments_and_orders(spark, data_dir)
    table = strategy.customer_360(
        segs,
        orders,
        model.loyalty_tiers(segs, C.LOYALTY_TIERS),
        strategy.product_affinity(segs, orders, k=1),
    )
    return sinks.write_version(table, sinks.output_path(spark, "customer_360", out_dir))


# --- campaigns ----------------------------------------------------------

def campaign_schedule_job(spark: SparkSession, data_dir: str, start: dt.date = C.CAMPAIGN_START) -> DataFrame:
    segs = build_model(spark, data_dir).segments
    return campaigns.campaign_schedule(segs, tables.read_campaign_steps(spark, data_dir), start)


def demote_non_responders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    segs = build_model(spark, data_dir).segments
    out = campaigns.demote_non_responders(segs, tables.read_responses(spark, data_dir))
    return out.select("customerid", "segment", "newsegment")


def suppression_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    segs = build_model(spark, data_dir).segments
    return campaigns.suppression_list(segs, tables.read_responses(spark, data_dir))


def winback_cycle_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply a win-back cycle: write the updated segment table and the
    suppression list, and return the updated table."""
    segs = build_model(spark, data_dir).segments
    responses = tables.read_responses(spark, data_dir)
    updated = campaigns.winback_cycle(segs, responses)
    table = sinks.write_version(updated, sinks.output_path(spark, "winback_segments", out_dir))
    sinks.write_version(
        campaigns.suppression_list(segs, responses), sinks.output_path(spark, "suppression_list", out_dir)
    )
    return table


def ab_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = model.rfm_snapshot(current_orders(spark, data_dir), C.SNAPSHOT_AS_OF)
    return campaigns.ab_assignment(snapshot, tables.read_ab_arms(spark, data_dir), C.AB_SALT)


def ab_readout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = merged_once(spark, data_dir)
    arms = tables.read_ab_arms(spark, data_dir)
    assignment = campaigns.ab_assignment(model.rfm_snapshot(orders, C.SNAPSHOT_AS_OF), arms, C.AB_SALT)
    return campaigns.ab_readout(assignment, orders, arms, C.FOLLOW_UP)


def response_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.response_funnel(tables.read_responses(spark, data_dir))


def campaign_audience_build_job(spark: SparkSession, data_dir: str, start: dt.date = C.CAMPAIGN_START,
                                out_dir: str | None = None) -> DataFrame:
    """Build the campaign audience and write it, partitioned by contact date,
    under a folder per campaign start (a rerun replaces that start's audience)."""
    segs = build_model(spark, data_dir).segments
    schedule = campaigns.campaign_schedule(segs, tables.read_campaign_steps(spark, data_dir), start)
    audience = campaigns.campaign_audience(schedule, tables.read_coupon_policy(spark, data_dir))
    path = sinks.output_path(spark, f"campaign_audience/start={start.isoformat()}", out_dir)
    return sinks.write_version(audience, path, partition_by=["contactdate"]).select(
        "customerid", "segment", "step", "contactdate", "offer", "couponcodes"
    )


# --- marketplace exports and the unified order table -------------------------

def _validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_exports.validate(csv_exports.parse_lines(tables.read_csv_lines(spark, data_dir)))


def marketplace_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid marketplace orders, one per order id."""
    return csv_exports.valid_orders(_validated_lines(spark, data_dir))


def ingest_order_csv_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse and validate the marketplace exports once; write the valid
    orders and the quarantine, and return the valid orders."""
    validated = materialize(_validated_lines(spark, data_dir))
    sinks.write_version(csv_exports.quarantine(validated), sinks.output_path(spark, "order_csv_quarantine", out_dir))
    table = sinks.write_version(
        csv_exports.valid_orders(validated), sinks.output_path(spark, "marketplace_orders", out_dir)
    )
    return table.select(*csv_exports.ORDER_COLUMNS)


def order_csv_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_exports.quarantine(_validated_lines(spark, data_dir))


def unified_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return unified.unify_order_sources(current_orders(spark, data_dir), marketplace_orders(spark, data_dir))


def unify_order_sources_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unified clean order table and return it."""
    table = sinks.write_version(unified_orders(spark, data_dir), sinks.output_path(spark, "unified_orders", out_dir))
    return table.select(*unified.UNIFIED_COLUMNS)


def rfm_segments_all_sources_job(spark: SparkSession, data_dir: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    orders = unified_orders(spark, data_dir)
    m = model.RfmModel(orders, as_of, customer="customerid", date="date", price="totalprice")
    return m.segments


def order_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = tables.read_feed(spark, data_dir)
    return unified.order_quality_report(feed, merge_order_feed(feed))


# --- incremental and streaming ------------------------------------------------

def stream_order_feed_merge_job(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Consume the order feed as a stream into the current-orders state and
    return the current-orders table."""
    source = tables.table_path(data_dir, "web_orders")
    state = state or order_feed.state_folder(spark, "order_feed", source)
    order_feed.run_order_feed_stream(spark, source, state)
    return order_feed.current_orders(spark, state)


def stream_rfm_base_job(spark: SparkSession, data_dir: str, state: str | None = None,
                        as_of: dt.date = C.AS_OF) -> DataFrame:
    """Consume the order feed as a stream and return the per-customer totals."""
    source = tables.table_path(data_dir, "web_orders")
    state = state or order_feed.state_folder(spark, "order_feed", source)
    order_feed.run_order_feed_stream(spark, source, state)
    return order_feed.customer_base(spark, state, as_of)


def stream_daily_revenue_job(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Consume the order feed as a stream and return orders and revenue per day."""
    source = tables.table_path(data_dir, "web_orders")
    state = state or order_feed.state_folder(spark, "order_feed", source)
    order_feed.run_order_feed_stream(spark, source, state)
    return order_feed.daily_revenue(spark, state)


def stream_campaign_responders_job(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Consume campaign responses as a stream and return the live counts."""
    source = tables.table_path(data_dir, "campaign_responses")
    state = state or order_feed.state_folder(spark, "responses", source)
    order_feed.run_response_stream(spark, source, state)
    return order_feed.response_counts(spark, state)


def stream_campaign_reactions_job(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Consume campaign responses as a stream and return them as single reactions."""
    source = tables.table_path(data_dir, "campaign_responses")
    state = state or order_feed.state_folder(spark, "reactions", source)
    reactions.run_reaction_stream(spark, source, state)
    return reactions.reactions(spark, state)


def rfm_base_incremental_job(spark: SparkSession, data_dir: str, state: str | None = None,
                             cutoff=C.INCREMENTAL_CUTOFF, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Build the base from the records produced before ``cutoff``, then fold
    in the remaining records as a second run, and return the updated base."""
    feed = tables.read_feed(spark, data_dir)
    source = tables.table_path(data_dir, "web_orders")
    state = state or order_feed.state_folder(spark, "incremental", source)
    order_feed.fold_order_records(spark, feed.where(F.col("updated_at") < F.lit(cutoff)), state, 0)
    order_feed.fold_order_records(spark, feed.where(F.col("updated_at") >= F.lit(cutoff)), state, 1)
    return order_feed.customer_base(spark, state, as_of)


# --- history ------------------------------------------------------------

def monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_history(current_orders(spark, data_dir))


def rfm_monthly_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the month-end history partitioned by month end and return it."""
    table = sinks.write_version(
        monthly_history(spark, data_dir), sinks.output_path(spark, "rfm_monthly_history", out_dir),
        partition_by=["monthend"],
    )
    return table.select(*history.HISTORY_COLUMNS)


def segment_transition_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.segment_transitions(monthly_history(spark, data_dir))


def segment_transition_matrix_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = merged_once(spark, data_dir, ["order_id", "customer_id", "order_date", "total_price", "referral_source"])
    return history.channel_transitions(history.monthly_history(orders), orders)


def segment_periods_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every customer's segment periods up to the last month end but one, extend them by the last one and return them."""
    months = monthly_history(spark, data_dir).select("customerid", "monthend", "segment")
    last = C.HISTORY_RANGE[1]
    before = last.replace(day=1) - dt.timedelta(days=1)
    stored = periods.SegmentPeriods.build(months, sinks.output_path(spark, "segment_periods", out_dir), before)
    return stored.extend(months.where(F.col("monthend") == F.lit(last)), last).table()


def orders_with_segment_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every order beside the segment its customer was in before it, and return the table."""
    orders = merged_once(spark, data_dir, ["order_id", *REPORT_COLUMNS])
    past = history.monthly_history(orders)
    return sinks.write_version(periods.orders_with_segment(orders, past), sinks.output_path(spark, "orders_with_segment", out_dir))


# --- approximate and learned variants -----------------------------------------

def approx_spend_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_spend_percentiles(build_model(spark, data_dir).segments)


def approx_rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rfm_scores(model.rfm_base(current_orders(spark, data_dir)))


def rfm_kmeans_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.rfm_kmeans_segments(model.rfm_base(current_orders(spark, data_dir)))


# --- whole-model jobs ---------------------------------------------------

EXPORTED_REPORTS = (
    "rfm_segments", "segment_overview", "segment_revenue", "segment_efficiency", "revenue_at_risk",
    "winback_list", "retention_action_list", "winback_potential",
)


def export_segment_reports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the segment table (partitioned by segment) and the decision
    reports as Parquet folders; return a manifest of rows and columns."""
    segs = materialize(build_model(spark, data_dir).segments)
    reports = {
        "rfm_segments": segs,
        "segment_overview": segments.segment_overview(segs),
        "segment_revenue": segments.segment_revenue(segs),
        "segment_efficiency": segments.segment_efficiency(segs),
        "revenue_at_risk": segments.revenue_at_risk(segs),
        "winback_list": retention.winback_list(segs),
        "retention_action_list": retention.retention_action_list(segs),
        "winback_potential": segments.winback_potential(segs),
    }
    root = out_dir or sinks.output_path(spark, "segment_reports")
    manifest = []
    for name in EXPORTED_REPORTS:
        df = reports[name]
        path = f"{root}/{name}"
        sinks.write_report(df, path, partition_by=["segment"] if name == "rfm_segments" else None)
        manifest.append((name, spark.read.parquet(path).count(), len(df.columns)))
    return spark.createDataFrame(manifest, "report string, rows bigint, columns int")


def rfm_catalog_refresh_job(spark: SparkSession, data_dir: str, table: str = "ecommerce.ecommerce",
                            cutoff=C.INCREMENTAL_CUTOFF) -> DataFrame:
    """Load the feed into a named orders table in two parts, split at ``cutoff``, and
    return the segments that the same views, defined once, show after each load."""
    feed = tables.read_feed(spark, data_dir)
    catalog.start_orders(spark, table)
    views.register_views_over(spark, table)
    shown = []
    for number, part in enumerate([F.col("updated_at") < F.lit(cutoff), F.col("updated_at") >= F.lit(cutoff)], 1):
        catalog.load_records(spark, table, feed.where(part))
        shown.append(materialize(spark.table("rfmsegments").select(F.lit(number).alias("load"), "*")))
    return shown[0].union(shown[1])


def rfm_segment_build_job(spark: SparkSession, data_dir: str, as_of: dt.date = C.AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """The whole scoring job: merge the feed, score and segment every
    customer with the distributed tiling, write the segment table and publish
    the model views.  Returns the written segment table."""
    segs = build_model(spark, data_dir, as_of).segments
    table = sinks.write_version(segs, sinks.output_path(spark, "rfm_segments", out_dir))
    views.register_model_views(spark, data_dir, as_of)
    return table.select(*model.SEGMENT_COLUMNS)
