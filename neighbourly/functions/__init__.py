"""Reusable column expressions (cleaning, labels, ordering, rounding)."""

from neighbourly.functions.columns import (
    clean_rating,
    fold_of,
    item_order_key,
    label_item_id,
    label_title,
    round3,
    similarity_weight,
    strip_space,
)

__all__ = [
    "clean_rating",
    "fold_of",
    "item_order_key",
    "label_item_id",
    "label_title",
    "round3",
    "similarity_weight",
    "strip_space",
]
