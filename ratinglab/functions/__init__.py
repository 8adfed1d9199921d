"""Column expressions shared by the jobs."""

from ratinglab.functions.columns import (
    RATING_GRID,
    digits_to_long,
    epoch_day,
    epoch_year,
    ntz_epoch_micros,
    is_on_grid,
    md5_order_key,
    round_half_even,
    trim_chars,
)

__all__ = [
    "RATING_GRID",
    "digits_to_long",
    "epoch_day",
    "epoch_year",
    "ntz_epoch_micros",
    "is_on_grid",
    "md5_order_key",
    "round_half_even",
    "trim_chars",
]
