"""Lookalike audiences from multi-valued user features."""

from signalmill.plans.lookalike.pairs import lookalike_field_export, lookalike_scores
from signalmill.plans.lookalike.profiles import (
    interest_embeddings,
    lookalike_profile_parse,
    profile_token_counts,
)

__all__ = [
    "interest_embeddings",
    "lookalike_field_export",
    "lookalike_profile_parse",
    "lookalike_scores",
    "profile_token_counts",
]
