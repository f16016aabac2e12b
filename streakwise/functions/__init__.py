"""Column expressions: lenient casts and customer id printing."""

from streakwise.functions.lenient import (
    lenient_date,
    lenient_units,
    null_if_empty,
    pad_customer_text,
    pad_customer_number,
    sale_day,
)

__all__ = [
    "lenient_date",
    "lenient_units",
    "null_if_empty",
    "pad_customer_text",
    "pad_customer_number",
    "sale_day",
]
