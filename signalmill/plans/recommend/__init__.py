"""Product similarity, nearest-neighbour tables and recommenders."""

from signalmill.plans.recommend.interactions import (
    interaction_sequences,
    interaction_splits,
    latest_rating_merge,
)
from signalmill.plans.recommend.next_product import next_product_model

__all__ = [
    "interaction_sequences",
    "interaction_splits",
    "latest_rating_merge",
    "next_product_model",
]
