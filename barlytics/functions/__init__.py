"""Column expressions shared by the operators."""

from barlytics.functions.keys import strip_space, symbol_key, ticker_key
from barlytics.functions.labels import gain_loss, month_label, month_name, month_of, month_start, percent_text

__all__ = [
    "strip_space",
    "symbol_key",
    "ticker_key",
    "month_of",
    "month_start",
    "month_label",
    "month_name",
    "percent_text",
    "gain_loss",
]
