"""Column builders for the reconciliation rules."""

from timeweave.functions.columns import (
    any_changed,
    donor_modality,
    fill_time,
    label_allowed,
    last_touched,
    max_open_ended,
    order_key,
    ranges_near,
    source_rank,
    value_changed,
)

__all__ = [
    "any_changed",
    "donor_modality",
    "fill_time",
    "label_allowed",
    "last_touched",
    "max_open_ended",
    "order_key",
    "ranges_near",
    "source_rank",
    "value_changed",
]
