"""Customer targeting based on shopping activity."""

from signalmill.plans.targeting.audience import churn_segment_models, targeting_audience
from signalmill.plans.targeting.behaviour import (
    ab_test,
    action_log_cleanup,
    approx_quantile_bins,
    maturing_purchase_totals,
    preference_flatten,
    product_group_windows,
    recent_hour_activity,
    targeting_snapshots,
    user_activity_profile,
)
from signalmill.plans.targeting.churn_search import churn_grid_search
from signalmill.plans.targeting.offers import (
    next_category_model,
    product_recommendations,
)

__all__ = [
    "ab_test",
    "action_log_cleanup",
    "approx_quantile_bins",
    "churn_grid_search",
    "churn_segment_models",
    "maturing_purchase_totals",
    "next_category_model",
    "preference_flatten",
    "product_group_windows",
    "product_recommendations",
    "recent_hour_activity",
    "targeting_audience",
    "targeting_snapshots",
    "user_activity_profile",
]
