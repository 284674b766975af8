"""Jobs on review and product text: corpora, term weights, topics and text models."""

from signalmill.plans.text.categories import product_category_trees
from signalmill.plans.text.prices import listing_price_model, listing_price_stack

__all__ = [
    "listing_price_model",
    "listing_price_stack",
    "product_category_trees",
]
