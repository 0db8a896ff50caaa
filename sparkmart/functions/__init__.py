"""Column expressions shared by the operators (all JVM-side built-ins)."""

from sparkmart.functions.columns import (
    fill_anonymous, is_weekend, month_diff, month_start, normalize_region, parse_order_date,
    trim_spaces, utc_date, valid_order_date, weekday_name,
)
from sparkmart.functions.money import (
    exact_mean, money, money_double, net_revenue, ratio_half_up, revenue_mismatch,
)

__all__ = [
    "exact_mean", "fill_anonymous", "is_weekend", "money", "money_double", "month_diff",
    "month_start", "net_revenue", "normalize_region", "parse_order_date", "ratio_half_up",
    "revenue_mismatch", "trim_spaces", "utc_date", "valid_order_date", "weekday_name",
]
