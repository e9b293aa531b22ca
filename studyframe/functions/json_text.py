"""Lossless access to JSON text.

Clinical values must keep their type and formatting: ``72``, ``72.0``, ``"72"``, ``null`` and a
missing key are five distinct values, and a lab result of ``0.00050`` must not be exported as
``5.0E-4``. Spark's JSON readers reformat numbers, so they are only used to validate the text and
decode keys and strings. Values are extracted as *tokens*: the raw JSON text of a single value.
A token's first character determines its type, and SQL null represents a missing value.

Spark's parser rejects very long strings and very deep nesting, and the regexes only match to a
fixed depth. The rare inputs that exceed either limit use a slower fallback with the same result.

An argument can appear several times in the generated expression: pass a column, or use ``evaluate_once``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

from studyframe.functions.quoting import literal, literals

# Options that disable the size limits of Spark's JSON readers.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)

# Containers nested deeper than this use the slower fallback.
_MAX_REGEX_DEPTH = 12

# An arbitrary integer that is unlikely to appear in the input.
_END_SENTINEL = 735731842619307
_WHITESPACE = r"' \t\r\n'"

_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'


def _container_pattern(depth: int) -> str:
    inner = f"|{_container_pattern(depth - 1)}" if depth > 1 else ""
    return r'[\[{](?:[^\[\]{}"]+|' + _STRING + inner + r")*+[\]}]"


_VALUE = f"{_STRING}|{_container_pattern(_MAX_REGEX_DEPTH)}|" + r"[-\w][-+.\w]*"
_MEMBER_VALUE = rf"\G\s*[{{,]\s*{_STRING}\s*:\s*({_VALUE}|)"
_ELEMENT = rf"\G\s*[\[,](?!\s*\])\s*({_VALUE}|)"

# JSON grammar. Validation reduces the input to an outline in which S is a string and 0 is any other complete value.
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_VALID_SCALAR = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null"
_FLAT_CONTAINER_PATTERN = r"\[(?:[0S](?:,[0S])*+)?\]|\{(?:S:[0S](?:,S:[0S])*+)?\}"
_ONLY_LEXEMES = rf"^(?:[\[\]{{}},: \t\r\n]++|{_VALID_STRING}|{_VALID_SCALAR})*+\z"


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(token: str, build_expr: Callable[[str], str]) -> str:
    """Apply ``build_expr`` to a token expression, evaluating the token only once.

    This also prevents a projection with many conversions from being generated as a single method,
    which would exceed the JVM's method size limit for compilation.
    """
    return _let("_token", token, build_expr("_token"))


def parse_json(source: str, sql_type: str) -> str:
    """Call Spark's ``from_json`` with its size limits disabled."""
    return f"from_json({source}, '{sql_type}', map({literals(chain.from_iterable(UNLIMITED_JSON_OPTIONS.items()))}))"


def _is_single_value(source: str) -> str:
    """Check whether repeatedly collapsing the innermost containers reduces the input's outline to a single value."""
    masked = f"regexp_replace(regexp_replace({source}, r'{_VALID_STRING}', 'S'), r'{_VALID_SCALAR}', '0')"
    reduced = f"""aggregate(
        regexp_extract_all(_outline, r'[\\[{{]', 0),
        _outline,
        (_left, _bracket) -> IF(_left = '0', _left, nullif(regexp_replace(_left, r'{_FLAT_CONTAINER_PATTERN}', '0'), _left)))"""
    outline = f"translate({masked}, {_WHITESPACE}, '')"
    return f"({source} RLIKE r'{_ONLY_LEXEMES}' AND {_let('_outline', outline, reduced)} = '0')"


def is_valid_object(source: str) -> str:
    """Check whether untrusted text is exactly one well-formed JSON object, of any size and depth. Never null.

    Spark's parser stops after the first value. To detect trailing content, append a sentinel integer: the
    whole input was consumed if the sentinel is the next value parsed and does not occur in the input.
    """
    next_value = f"try_variant_get(try_parse_json(concat('[', {source}, ',{_END_SENTINEL}]')), '$[1]')"
    is_fully_parsed = f"to_json({next_value}) = '{_END_SENTINEL}' AND NOT contains({source}, '{_END_SENTINEL}')"
    starts_with_brace = f"startswith(TRIM(LEADING {_WHITESPACE} FROM {source}), '{{')"
    return f"(({starts_with_brace} AND ({is_fully_parsed} OR {_is_single_value(source)})) IS TRUE)"


def object_or_empty(source: str) -> str:
    """Return untrusted text unchanged if it is a valid JSON object, otherwise ``{}``."""
    return f"IF({is_valid_object(source)}, {source}, '{{}}')"


def checked_members(source: str) -> str:
    """Like ``members``, but for untrusted text. Null, malformed or non-object input returns an empty map."""
    return f"IF({is_valid_object(source)}, {object_members(source)}, map())"


def members(token: str) -> str:
    """Map an object's keys to their value tokens, in source order; empty for other tokens.

    For duplicate keys, the last value is used.
    """
    return f"IF({is_object(token)}, {object_members(token)}, map())"


def _top_level_tokens(token: str) -> str:
    """Split a non-empty object into keys and values, or an array into elements, by tracking bracket depth."""
    lexemes = rf"""regexp_extract_all({token}, r'{_STRING}|[^\[\]{{}},:"]+|.', 0)"""
    delimiter_positions = f"""aggregate(
        {lexemes},
        struct(0 AS depth, 0 AS at, CAST(array() AS ARRAY<INT>) AS cuts),
        (_scan, _next) -> struct(
            _scan.depth + int(_next IN ('[', '{{')) - int(_next IN (']', '}}')),
            _scan.at + length(_next),
            IF(contains(CASE _scan.depth WHEN 0 THEN '[{{' WHEN 1 THEN ',:]}}' END, _next),
               concat(_scan.cuts, array(_scan.at + 1)), _scan.cuts))).cuts"""
    segment = (
        f"btrim(substring({token}, _cuts[_n] + 1, _cut - _cuts[_n] - 1), {_WHITESPACE})"
    )
    return _let(
        "_cuts",
        delimiter_positions,
        f"transform(slice(_cuts, 2, size(_cuts)), (_cut, _n) -> {segment})",
    )


def object_members(token: str) -> str:
    """Like ``members``, but assume the input is a well-formed object. Surrounding whitespace is allowed."""
    keys = f"transform(filter(_parts, (_part, _n) -> _n % 2 = 0), _key -> {_unescape('_key')})"
    entries = "transform(_keys, (_key, _n) -> struct(_key, _parts[2 * _n + 1]))"
    deduplicated = f"filter({entries}, (_entry, _n) -> NOT array_contains(slice(_keys, _n + 2, size(_keys)), _keys[_n]))"
    fallback = _let(
        "_parts",
        _top_level_tokens(token),
        _let("_keys", keys, f"map_from_entries({deduplicated})"),
    )
    extracted = (
        f"struct(array_distinct(json_object_keys({token})) AS keys,"
        f" regexp_extract_all({token}, r'{_MEMBER_VALUE}', 1) AS tokens)"
    )
    is_complete = "array_size(_sliced.keys) = size(_sliced.tokens) AND NOT array_contains(_sliced.tokens, '')"
    return _let(
        "_sliced",
        extracted,
        f"IF({is_complete}, map_from_arrays(_sliced.keys, _sliced.tokens), {fallback})",
    )


def elements(token: str) -> str:
    """Return an array's element tokens in order; empty for other tokens."""
    extracted = f"regexp_extract_all({token}, r'{_ELEMENT}', 1)"
    element_tokens = _let(
        "_sliced",
        extracted,
        f"IF(array_contains(_sliced, ''), {_top_level_tokens(token)}, _sliced)",
    )
    return f"IF(startswith({token}, '['), {element_tokens}, array())"


def member(fields: str, key: str) -> str:
    """Look up a token by exact key in a ``members`` map."""
    return f"{fields}[{literal(key)}]"


def key_count(token: str) -> str:
    """Count an object's keys; 0 for other tokens."""
    fallback = (
        rf"IF({token} RLIKE r'^\s*\{{', size({_top_level_tokens(token)}) DIV 2, 0)"
    )
    return f"coalesce(bigint(array_size(json_object_keys({token}))), {fallback})"


def depth_bound(source: str) -> str:
    """Return an upper bound on the object nesting depth of JSON text. The bound is small for most inputs."""
    brace_count = f"octet_length({source}) - octet_length(replace({source}, '{{'))"
    is_shallow = rf"{source} RLIKE r'^\s*{_container_pattern(_MAX_REGEX_DEPTH)}'"
    return f"IF({brace_count} > {_MAX_REGEX_DEPTH} AND {is_shallow}, {_MAX_REGEX_DEPTH}, coalesce({brace_count}, 0))"


def is_object(token: str) -> str:
    """Check whether a token is an object."""
    return f"startswith({token}, '{{')"


def is_string(token: str) -> str:
    """Check whether a token is a string."""
    return f"""startswith({token}, '"')"""


def is_boolean(token: str) -> str:
    """Check whether a token is ``true`` or ``false``."""
    return f"{token} IN ('true', 'false')"


def is_number(token: str) -> str:
    """Check whether a token is a number. Only numbers start with a character in the ASCII range "-" to "9"."""
    return f"({token} >= '-' AND {token} < ':')"


def is_integer(token: str) -> str:
    """Check whether a token is a number with no fractional part or exponent."""
    return f"{token} RLIKE '^-?[0-9]+$'"


def is_blank(token: str) -> str:
    """Check whether a token is a string that is empty or contains only spaces."""
    return f"({is_string(token)} AND trim({text(token)}) = '')"


def _unescape(token: str) -> str:
    return parse_json(f"concat('[', {token}, ']')", "array<string>") + "[0]"


def normalize_escapes(token: str) -> str:
    """Decode all string escapes except those JSON requires, so the token can be matched with a regex."""
    return rf"IF(contains({token}, '\\'), to_json(try_parse_json({token})), {token})"


def text(token: str) -> str:
    """Convert a token to text: strings are unquoted, JSON null becomes SQL null and other values are unchanged."""
    return (
        f"CASE WHEN NOT {is_string(token)} THEN IF({token} = 'null', NULL, {token})"
        rf" WHEN contains({token}, '\\') THEN {_unescape(token)}"
        f" ELSE substring({token}, 2, length({token}) - 2) END"
    )


def string(token: str) -> str:
    """Decode a string token; null for other types."""
    return f"IF({is_string(token)}, {text(token)}, NULL)"


def number(token: str) -> str:
    """Cast a number token to a double; null for other types, including numeric strings."""
    return f"IF({is_number(token)}, try_cast({token} AS DOUBLE), NULL)"


def whole_number(token: str) -> str:
    """Cast a whole-number token, such as ``72`` or ``72.0``, to an integer; null for anything else."""
    decimal_value = f"try_cast({token} AS DECIMAL(38, 19))"
    return f"IF({is_number(token)} AND {decimal_value} % 1 = 0, try_cast({decimal_value} AS BIGINT), NULL)"


def boolean(token: str) -> str:
    """Convert a boolean token to a SQL boolean; null for other types."""
    return f"CASE {token} WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"


def calendar_date(token: str) -> str:
    """Parse a string token as a ``YYYY-MM-DD`` date; null for invalid dates and other types."""
    normalized = normalize_escapes(token)
    matches_format = (
        f"""{normalized} RLIKE '^"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"$'"""
    )
    return (
        f"IF({matches_format}, try_cast(substring({normalized}, 2, 10) AS DATE), NULL)"
    )


def _normalize_number(token: str) -> str:
    """Format a number as a plain decimal without redundant zeros, or in canonical exponent form beyond 38 places."""
    digits = f"replace(regexp_extract({token}, '[0-9.]+', 0), '.')"
    exponent = f"coalesce(try_cast(regexp_extract({token}, '[eE](.+)') AS INT), 0L)"
    trailing_zeros = f"length({digits}) - length(TRIM(TRAILING '0' FROM {digits}))"
    power = rf"{exponent} + {trailing_zeros} - length(regexp_extract({token}, r'\.([0-9]+)'))"
    formatted = """CASE
        WHEN _n.digits = '' THEN '0'
        WHEN abs(_n.power) > 38 THEN concat(_n.digits, 'e', _n.power)
        WHEN _n.power >= 0 THEN concat(_n.digits, repeat('0', _n.power))
        WHEN -_n.power >= length(_n.digits) THEN concat('0.', lpad(_n.digits, -_n.power, '0'))
        ELSE overlay(_n.digits, '.', length(_n.digits) + _n.power + 1, 0) END"""
    magnitude = _let(
        "_n", f"struct(btrim({digits}, '0') AS digits, {power} AS power)", formatted
    )
    return f"concat(IF(startswith({token}, '-'), '-', ''), {magnitude})"


def canonical(token: str) -> str:
    """Canonicalize a JSON value by normalizing key order, whitespace, escapes and number formatting.

    Numbers are exact up to 38 digits and use double precision beyond that. Values that Spark's parser
    rejects are returned unchanged.
    """
    lexemes = (
        f"""regexp_extract_all({token}, r'{_STRING}|[-0-9][-+.0-9eE]*|[^-0-9"]+', 0)"""
    )
    normalized_lexeme = (
        f"IF({is_number('_lexeme')}, {_normalize_number('_lexeme')}, _lexeme)"
    )
    reformatted = (
        f"array_join(transform({lexemes}, _lexeme -> {normalized_lexeme}), '')"
    )
    normalized = (
        f"IF({token} RLIKE '[0-9](?:[eE][-+0-9]|[0-9.]{{38}})', {reformatted}, {token})"
    )
    return f"coalesce(to_json(try_parse_json({normalized})), {token})"


def type_placeholder(token: str) -> str:
    """Return a fixed placeholder for the token's JSON type, distinguishing integers from other numbers."""
    return (
        f"""CASE WHEN {is_string(token)} THEN '""'"""
        f" WHEN {is_number(token)} THEN IF({is_integer(token)}, '0', '0.5')"
        f" WHEN {is_boolean(token)} THEN 'true' WHEN {token} = 'null' THEN 'null'"
        f" WHEN {is_object(token)} THEN '{{}}' ELSE '[]' END"
    )


def with_member(json_object: str, key: str, token: str) -> str:
    """Append a member to a non-empty JSON object string, inserting its token verbatim."""
    prefix = f"regexp_replace({json_object}, '[}}]$', '')"
    key_literal = literal(f',"{key}":')
    return f"concat({prefix}, {key_literal}, {token}, '}}')"
