"""Ad clicks and app installs: ingestion, features, exports, reports and conversion models."""

from signalmill.plans.ads.exports import (
    conversion_field_export,
    hashed_click_features,
    one_hot_sparse_export,
)
from signalmill.plans.ads.feature_store import conversion_feature_table
from signalmill.plans.ads.ingest import click_enrichment, click_log_ingest
from signalmill.plans.ads.rate_store import history_rates
from signalmill.plans.ads.rates import (
    bayesian_smoothed_rates,
    conversion_delay,
    cross_target_encoding,
    leave_one_out_history,
    out_of_fold_counts,
)
from signalmill.plans.ads.reports import (
    approx_frequent_values,
    conversion_breakdown,
    feature_sparsity_profile,
    key_overlap_report,
)
from signalmill.plans.ads.samples import label_stratified_split, stratified_click_sample

__all__ = [
    "approx_frequent_values",
    "bayesian_smoothed_rates",
    "click_enrichment",
    "click_log_ingest",
    "conversion_breakdown",
    "conversion_delay",
    "conversion_feature_table",
    "conversion_field_export",
    "cross_target_encoding",
    "feature_sparsity_profile",
    "hashed_click_features",
    "history_rates",
    "key_overlap_report",
    "label_stratified_split",
    "leave_one_out_history",
    "one_hot_sparse_export",
    "out_of_fold_counts",
    "stratified_click_sample",
]
