"""Loan application jobs: profiling, cleaning, binning, feature selection and default prediction models."""

from signalmill.plans.credit.activity import (
    loan_lookback_features,
    loan_model_table,
    log_gap_histogram,
)
from signalmill.plans.credit.bins import (
    category_woe_table,
    chimerge_bins,
    monotone_bins,
    tree_bins,
    woe_bin_revision,
    woe_encoding,
)
from signalmill.plans.credit.default_models import (
    loan_default_search,
    loan_vote_ensemble,
)
from signalmill.plans.credit.exploration import (
    column_summary,
    correlation_matrix,
    distant_loans,
    outlier_flags,
    value_kind_profile,
)
from signalmill.plans.credit.preparation import (
    auto_feature_matrix,
    capped_and_random_fill,
    derived_numeric_features,
    loan_auto_clean,
    ordinal_scale_encoding,
    scaled_polynomial_features,
    sparse_row_filter,
    wide_deep_inputs,
)
from signalmill.plans.credit.scorecard import credit_scorecard
from signalmill.plans.credit.selection import (
    iv_correlation_selection,
    model_feature_ranking,
    stepwise_logit,
    univariate_feature_scores,
    vif_elimination,
)
from signalmill.plans.credit.similar_loans import (
    edited_oversampling,
    minority_oversampling,
    neighbour_vote_classifier,
)

__all__ = [
    "auto_feature_matrix",
    "capped_and_random_fill",
    "category_woe_table",
    "chimerge_bins",
    "column_summary",
    "correlation_matrix",
    "credit_scorecard",
    "derived_numeric_features",
    "distant_loans",
    "edited_oversampling",
    "iv_correlation_selection",
    "loan_auto_clean",
    "loan_default_search",
    "loan_lookback_features",
    "loan_model_table",
    "loan_vote_ensemble",
    "log_gap_histogram",
    "minority_oversampling",
    "model_feature_ranking",
    "monotone_bins",
    "neighbour_vote_classifier",
    "ordinal_scale_encoding",
    "outlier_flags",
    "scaled_polynomial_features",
    "sparse_row_filter",
    "stepwise_logit",
    "tree_bins",
    "univariate_feature_scores",
    "value_kind_profile",
    "vif_elimination",
    "wide_deep_inputs",
    "woe_bin_revision",
    "woe_encoding",
]
