"""Conversions between the service's camelCase names and the tables' snake_case names."""

from __future__ import annotations

import re


def camel_case(name: str) -> str:
    """Convert a name to camelCase, e.g. ``parent_record_id`` to ``parentRecordId``."""
    return re.sub(r"_([a-z0-9])", lambda match: match[1].upper(), name)


def snake_case(name: str) -> str:
    """Convert a name to snake_case, e.g. ``parentRecordId`` to ``parent_record_id``."""
    return re.sub(r"(?<=[a-z0-9])[A-Z]", lambda match: "_" + match[0].lower(), name)
