"""Missing-value handling and power transforms for labels and features."""

from __future__ import annotations

from lintel.functions.sql import literal


def to_nullable_double(x: str) -> str:
    """Cast to double and replace NaN with null, since Spark orders NaN above all numbers."""
    return f"nanvl(CAST({x} AS DOUBLE), NULL)"


def log_label(target: str) -> str:
    """Compute ln(1 + target), or null where the target is missing or at most -1."""
    return f"log1p({to_nullable_double(target)})"


def from_log_label(label: str) -> str:
    """Invert `log_label` to convert a prediction back to the target's scale."""
    return f"expm1({label})"


def box_cox(x: str, power: float) -> str:
    """Compute ((1 + x)^power - 1) / power, or ln(1 + x) at power 0. Null where undefined."""
    if power == 0:
        return f"log1p({to_nullable_double(x)})"
    is_defined = f"{x} >= -1" if power > 0 else f"{x} > -1"
    exponent = literal(float(power))
    return f"IF({is_defined}, nanvl((pow(1D + {x}, {exponent}) - 1) / {exponent}, NULL), NULL)"
