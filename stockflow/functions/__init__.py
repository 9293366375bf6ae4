"""Column expressions: day keys, date ranges, 64-bit stock arithmetic and
spelling keys."""

from stockflow.functions.columns import (
    as_date,
    closing_quantity,
    closing_value,
    day_key,
    day_start,
    in_date_range,
    null_safe_equal,
)
from stockflow.functions.text import item_key, warehouse_key

__all__ = [
    "as_date",
    "closing_quantity",
    "closing_value",
    "day_key",
    "day_start",
    "in_date_range",
    "item_key",
    "null_safe_equal",
    "warehouse_key",
]
