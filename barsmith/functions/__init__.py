"""Column expressions shared by the operators."""

from barsmith.functions.columns import (
    ascii_upper,
    calendar_day,
    is_valid_close,
    safe_ratio,
)
from barsmith.functions.ordering import dense_index

__all__ = ["ascii_upper", "calendar_day", "dense_index", "is_valid_close", "safe_ratio"]
