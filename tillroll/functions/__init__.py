"""Column expressions: exact money rounding, calendar labels, predicates, hashed draws."""

from tillroll.functions.dates import days_between, month_index, month_label, month_offset
from tillroll.functions.money import line_amount, mean_money, money, percent, round_ratio
from tillroll.functions.predicates import is_completed, segment_label

__all__ = [
    "days_between",
    "is_completed",
    "line_amount",
    "mean_money",
    "money",
    "month_index",
    "month_label",
    "month_offset",
    "percent",
    "round_ratio",
    "segment_label",
]
