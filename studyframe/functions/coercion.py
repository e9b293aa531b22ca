"""Lenient type coercion from the service's JSON tokens to column values.

The service's responses are loosely typed: ids can arrive as strings, booleans as numbers and lists as
single objects. These rules coerce every token to its declared type. Only timestamps can fail.
"""

from __future__ import annotations

from datetime import datetime

from studyframe.functions import json_text, timestamps
from studyframe.functions.naming import camel_case
from studyframe.functions.quoting import literal

# Strings that parse as true, and the sentinel stored when a required timestamp is empty.
TRUE_STRINGS = ("true", "1", "yes", "y", "t")
EMPTY_TIMESTAMP = datetime(1969, 4, 20, 16, 20)


def field_token(fields: str, name: str) -> str:
    """Look up a field's token by its camelCase key, falling back to its snake_case ``name``."""
    keys = dict.fromkeys((camel_case(name), name))
    return f"coalesce({', '.join(json_text.member(fields, key) for key in keys)})"


def optional_text(token: str) -> str:
    """Coerce to an untrimmed string. Booleans become ``True`` or ``False``; null or missing values stay null."""
    return f"CASE {token} WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE {json_text.text(token)} END"


def text(token: str) -> str:
    """Like ``optional_text``, but null or missing values become the empty string."""
    return f"coalesce({optional_text(token)}, '')"


def integer(token: str, default: int = 0, strict: bool = False) -> str:
    """Coerce to an integer, falling back to ``default``.

    Numbers are truncated, integer strings are parsed ignoring surrounding whitespace, and booleans become 1 or 0.
    With ``strict``, only null, missing and ``""`` use the default, and unparseable values become null.
    """
    fallback = (
        f"""IF(coalesce({token}, 'null') IN ('null', '""'), {default:d}, NULL)"""
        if strict
        else f"{default:d}"
    )
    return (
        f"coalesce(CASE WHEN {json_text.is_number(token)}"
        f" THEN try_cast(try_cast({token} AS DECIMAL(38, 19)) AS BIGINT)"
        f" WHEN {json_text.is_string(token)} THEN try_cast(try_parse_json({token}) AS BIGINT)"
        f" ELSE int({json_text.boolean(token)}) END, {fallback})"
    )


def optional_integer(token: str) -> str:
    """Like ``integer``, but null or missing values stay null."""
    return f"IF({token} <> 'null', {integer(token)}, NULL)"


def flag(token: str) -> str:
    """Coerce to a boolean: true for ``true``, non-zero numbers and ``TRUE_STRINGS`` (trimmed, case-insensitive)."""
    true_pattern = "|".join(TRUE_STRINGS)
    return (
        f"CASE WHEN {json_text.is_string(token)}"
        rf" THEN lower({json_text.text(token)}) RLIKE r'(?U)^\s*({true_pattern})\s*$'"
        f" WHEN {json_text.is_number(token)} THEN try_cast({token} AS DOUBLE) <> 0"
        f" ELSE {token} <=> 'true' END"
    )


def is_empty_timestamp(token: str) -> str:
    """Check whether a timestamp token is missing, null, ``""`` or zero."""
    return f"""({token} IS NULL OR {token} IN ('null', '""') OR {json_text.number(token)} <=> 0)"""


def optional_timestamp(token: str) -> str:
    """Parse an ISO string or epoch seconds as a UTC timestamp; null if the token is empty or unparseable."""
    seconds = f"try_cast({token} AS DOUBLE)"
    return (
        f"CASE WHEN NOT {json_text.is_number(token)} THEN {timestamps.from_iso_token(token)}"
        f" WHEN {seconds} <> 0 THEN {timestamps.from_epoch_seconds(seconds)} END"
    )


def timestamp(token: str, if_absent: str) -> str:
    """Like ``optional_timestamp``, but use ``if_absent`` for missing tokens and ``EMPTY_TIMESTAMP`` for empty ones.

    Unparseable tokens still become null.
    """
    return (
        f"CASE WHEN {token} IS NULL THEN {if_absent}"
        f" WHEN {is_empty_timestamp(token)} THEN {literal(EMPTY_TIMESTAMP)}"
        f" ELSE {optional_timestamp(token)} END"
    )


def payload(token: str) -> str:
    """Return an object token unchanged, or an empty object for any other token."""
    return f"IF({json_text.is_object(token)}, {token}, '{{}}')"


def list_tokens(token: str) -> str:
    """Return a list field's element tokens. A single object is wrapped in an array; null becomes an empty array."""
    return (
        f"IF({json_text.is_object(token)}, array({token}), {json_text.elements(token)})"
    )
