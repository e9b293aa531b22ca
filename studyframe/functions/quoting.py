"""Quoting and escaping for identifiers and literals in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone
from decimal import Decimal
from numbers import Integral, Real

# "$" is escaped because Spark substitutes ${...} in SQL text before parsing it.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal. Datetimes become ``TIMESTAMP_NTZ`` values in UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, (Integral, Decimal)):
        return str(value)
    if isinstance(value, Real):
        return f"CAST('{float(value)}' AS DOUBLE)"
    if isinstance(value, datetime):
        utc = value.astimezone(timezone.utc) if value.tzinfo else value
        return f"TIMESTAMP_NTZ '{utc.replace(tzinfo=None)}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    raise TypeError(f"{type(value).__name__} values cannot be used in an expression")


def literals(values: Iterable[object]) -> str:
    """Format values as comma-separated SQL literals, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def is_in(value: str, allowed_values: Iterable[object]) -> str:
    """Build an ``IN`` predicate, or ``FALSE`` if ``allowed_values`` is empty."""
    in_list = literals(allowed_values)
    return f"{value} IN ({in_list})" if in_list else "FALSE"


def identifier(name: str) -> str:
    """Quote a column or table name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
