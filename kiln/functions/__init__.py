"""Column expressions shared by the operators (all JVM-side built-ins)."""

from kiln.functions.columns import (
    clipped_log_loss,
    md5_order_key,
    safe_div,
    sigmoid,
    utc_day,
)

__all__ = ["clipped_log_loss", "md5_order_key", "safe_div", "sigmoid", "utc_day"]
