"""Customer metrics over a sales frame in the canonical shape.

The canonical sales frame has the columns

    customer_id (any type), transaction_date DATE, product STRING, units INT

Adapters in ``streakwise.sources`` bring extracts, till files and other
tables into that shape.  All operators keep NULL keys as values of their own.
"""

from streakwise.operators.totals import (
    favourite_first,
    favourite_products,
    product_ranks,
    product_totals,
    sales_with_totals,
    top_k_products,
)
from streakwise.operators.streaks import (
    current_streaks,
    day_numbers,
    longest_streaks,
    purchase_days,
    streak_runs,
)
from streakwise.operators.summary import customer_summary, top_streaks

__all__ = [
    "current_streaks",
    "customer_summary",
    "day_numbers",
    "favourite_first",
    "favourite_products",
    "longest_streaks",
    "product_ranks",
    "product_totals",
    "purchase_days",
    "sales_with_totals",
    "streak_runs",
    "top_k_products",
    "top_streaks",
]
