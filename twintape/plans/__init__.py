"""Batch queries and jobs. Each takes a SparkSession and a data directory.

Jobs that write output take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Jobs that read landed pages quarantine malformed ones there, and with `strict=True` fail on the
first malformed page.
"""

from twintape.plans.anomalies import (
    approx_deviation_quantiles,
    deviation_stats,
    deviation_zscores,
    iterative_outlier_peeling,
    outlier_blame,
    repair_anomalies,
    repair_audit,
    repair_by_blame,
    repair_side_effects,
    repair_until_stable,
    robust_deviation_flags,
    session_offset_detection,
    threshold_sweep,
    trailing_deviation_flags,
    venue_incident_days,
)
from twintape.plans.backfill import (
    candle_backfill,
    gap_refetch_plan,
    merged_backfill_plan,
    plan_backfill_pages,
    window_backfill,
)
from twintape.plans.candles import (
    align_venues,
    align_venues_outer,
    bar_revisions,
    calendar_gaps,
    candle_quality_report,
    flat_candle_runs,
    resample_aligned,
    session_daily_candles,
    target_daily_candles,
)
from twintape.plans.exports import (
    anchor_trades_export,
    build_panel,
    common_pairs_export,
    declared_trades_export,
    full_history_export,
    reconciled_panel,
    target_trades_export,
)
from twintape.plans.learning import (
    bad_bar_classifier,
    market_factor,
    next_day_range_forecast,
    pair_quality_clusters,
    target_close_estimate,
    unsupervised_candle_anomalies,
)
from twintape.plans.market import (
    approx_correlated_pairs,
    asset_conversion_routes,
    asset_daily_values,
    comoving_pair_groups,
    consolidated_candles,
    cross_rate_check,
    most_divergent_pairs,
    returns_and_volatility,
    venue_return_regression,
    venue_volume_share,
)
from twintape.plans.store import (
    gap_filled_history,
    incremental_repair_refresh,
    merge_candle_pages,
    merge_trade_pages,
    repaired_history_table,
)
from twintape.plans.trades import (
    approx_busiest_pairs,
    approx_distinct_trades,
    approx_trade_size_quantiles,
    cross_venue_trade_deviation,
    latest_trades,
    off_market_trades,
    trade_id_gaps,
    trade_tape,
    trades_against_candles,
    trades_to_candles,
    venue_lead_lag,
)

__all__ = [
    "align_venues",
    "align_venues_outer",
    "anchor_trades_export",
    "approx_busiest_pairs",
    "approx_correlated_pairs",
    "approx_deviation_quantiles",
    "approx_distinct_trades",
    "approx_trade_size_quantiles",
    "asset_conversion_routes",
    "asset_daily_values",
    "bad_bar_classifier",
    "bar_revisions",
    "build_panel",
    "calendar_gaps",
    "candle_backfill",
    "candle_quality_report",
    "common_pairs_export",
    "comoving_pair_groups",
    "consolidated_candles",
    "cross_rate_check",
    "cross_venue_trade_deviation",
    "declared_trades_export",
    "deviation_stats",
    "deviation_zscores",
    "flat_candle_runs",
    "full_history_export",
    "gap_filled_history",
    "gap_refetch_plan",
    "incremental_repair_refresh",
    "iterative_outlier_peeling",
    "latest_trades",
    "market_factor",
    "merge_candle_pages",
    "merge_trade_pages",
    "merged_backfill_plan",
    "most_divergent_pairs",
    "next_day_range_forecast",
    "off_market_trades",
    "outlier_blame",
    "pair_quality_clusters",
    "plan_backfill_pages",
    "reconciled_panel",
    "repair_anomalies",
    "repair_audit",
    "repair_by_blame",
    "repair_side_effects",
    "repair_until_stable",
    "repaired_history_table",
    "resample_aligned",
    "returns_and_volatility",
    "robust_deviation_flags",
    "session_daily_candles",
    "session_offset_detection",
    "target_close_estimate",
    "target_daily_candles",
    "target_trades_export",
    "threshold_sweep",
    "trade_id_gaps",
    "trade_tape",
    "trades_against_candles",
    "trades_to_candles",
    "trailing_deviation_flags",
    "unsupervised_candle_anomalies",
    "venue_incident_days",
    "venue_lead_lag",
    "venue_return_regression",
    "venue_volume_share",
    "window_backfill",
]
