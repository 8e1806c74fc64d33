"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from tillroll.functions.lines import (
    elapsed_days,
    is_cancelled,
    is_invoice_number,
    line_amount,
    money,
    month_text,
    wall_clock_micros,
)

__all__ = [
    "elapsed_days",
    "is_cancelled",
    "is_invoice_number",
    "line_amount",
    "money",
    "month_text",
    "wall_clock_micros",
]
