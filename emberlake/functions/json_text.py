"""Strict JSON parsing that preserves the original formatting of numbers.

``from_json`` ignores trailing content after the first value, and returns a row of nulls for both ``{}`` and malformed
input. To validate in one pass, the text is wrapped in an array and followed by a sentinel. The array's key and the
sentinel contain a random token, so the input cannot close the array and forge the sentinel: the text is a single
complete JSON value if and only if the sentinel is parsed as the second element.

``from_json`` also reformats decimals that are read into string fields, e.g. ``23012345.0`` becomes ``2.3012345E7``.
The few inputs with such numbers take a slower path that encodes their numbers as marked strings.

These two safeguards cost more than the parsing itself. A task that holds the input in Arrow can rule out both
problems much more cheaply by matching it against ``PLAIN_OBJECT_PATTERN``.
"""

import json
import uuid
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from emberlake.functions.binding import let
from emberlake.schema import build_struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_ANY_OBJECT_SCHEMA = build_struct(any=StringType())
_MEMBERS_SCHEMA = MapType(StringType(), StringType())
_SECRET, _OPEN, _CLOSE, _BACKSLASH, _QUOTE = (f"x{uuid.uuid4().hex}" for _ in range(5))

_VALUE_END = r"\s*+[,\]}]"
# Captures everything before the next number outside a string, then the number itself.
_NEXT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    rf"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?={_VALUE_END})"
)
# Integers round-trip unchanged, as do short decimals from 0.001 to 9999999 without redundant zeros.
_ROUND_TRIP_NUMBER = (
    r"0|-?[1-9]\d*+|-?(?![\d.]{16})(?:[1-9]\d{0,6}|0(?!\.000))\.(?:0|\d*[1-9])"
)
_NON_ROUND_TRIP_NUMBER = rf"[:,\[]\s*+(?=[-\d][-+.\deE]*+{_VALUE_END})(?!(?:{_ROUND_TRIP_NUMBER}){_VALUE_END})"


def _build_shallow_object_pattern(number_pattern: str) -> str:
    """Build an RE2 pattern for a valid JSON object, up to three levels deep, whose numbers match ``number_pattern``."""
    space = r"[ \t\r\n]*"
    string = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'

    def comma_separated(item: str) -> str:
        return f"{space}(?:{item}{space}(?:,{space}{item}{space})*)?"

    def object_pattern(value: str) -> str:
        return r"\{" + comma_separated(f"{string}{space}:{space}{value}") + r"\}"

    value = scalar = f"(?:{string}|{number_pattern}|true|false|null)"
    for _ in range(2):
        value = rf"(?:{scalar}|\[{comma_separated(value)}\]|{object_pattern(value)})"
    return rf"\A{object_pattern(value)}\z"


# RE2 has no lookahead, so decimals that round-trip are enumerated by the length of their integer part.
_SHORT_DECIMAL = "|".join(
    rf"[1-9]\d{{{n_extra}}}\.(?:0|\d{{0,{12 - n_extra}}}[1-9])" for n_extra in range(7)
)
SHALLOW_OBJECT_PATTERN = _build_shallow_object_pattern(
    r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
)
PLAIN_OBJECT_PATTERN = _build_shallow_object_pattern(
    rf"0|-?(?:[1-9]\d{{0,17}}|{_SHORT_DECIMAL})"
)


def is_json_object(text: Column) -> Column:
    return _parse_strict(text, _ANY_OBJECT_SCHEMA).isNotNull()


def parse_json_object(
    text: Column, schema: StructType, is_plain: Column | None = None
) -> Column:
    """Parse ``text`` into a struct, or return null if it is not a single valid JSON object.

    Keys must match exactly and unknown keys are ignored. A non-string value is read into a string field as JSON
    text, and a type mismatch in a nested field leaves that field null. ``is_plain`` optionally flags rows known
    to match ``PLAIN_OBJECT_PATTERN``, which take a fast path with the same result.
    """

    def parse(text: Column) -> Column:
        fallback = when(is_json_object(text), from_json(text, schema))
        return coalesce(_parse_strict(text, schema), fallback)

    validated = _parse_preserving_numbers(text, parse, schema)
    return (
        validated
        if is_plain is None
        else when(is_plain, from_json(text, schema)).otherwise(validated)
    )


def json_array_size(text: Column) -> Column:
    """Return the number of elements, or null if ``text`` is not a single valid JSON array."""
    return array_size(_parse_strict(text, ArrayType(StringType())))


def parse_json_array(text: Column, schema: StructType) -> Column:
    """Parse a single valid JSON array into structs, or return null. Non-object elements become null."""

    def parse(text: Column) -> Column:
        per_element = zip_with(
            from_json(text, "array<string>"),
            from_json(_mark_strings(text), "array<string>"),
            lambda element, marked: when(
                marked.startswith("{"), from_json(element, schema)
            ),
        )
        return coalesce(
            _parse_strict(text, ArrayType(schema)),
            when(json_array_size(text) > 0, per_element),
        )

    return _parse_preserving_numbers(text, parse, ArrayType(schema))


def extract_unknown_members(
    valid_object: Column, known_keys: Collection[str]
) -> Column:
    """Return a map of the top-level members not in ``known_keys``, or null if there are none.

    For duplicate keys, the last value is kept. Strings yield their content. Other non-null values yield their
    original JSON text, with escapes and number formatting preserved and whitespace outside strings removed.
    """
    masked = _replace_all(
        valid_object,
        {"\\\\": _BACKSLASH * 2, '\\"': _BACKSLASH + _QUOTE, "\\": _BACKSLASH},
    )
    literals = map_values(
        from_json(_mark_numbers(_mark_strings(masked)), _MEMBERS_SCHEMA)
    )

    def restore_member(member: Column, literal: Column) -> Column:
        unmarked = _replace_all(
            literal, dict.fromkeys([f'"{_OPEN}', f'{_CLOSE}"', _OPEN, _CLOSE], "")
        )
        restored = _replace_all(unmarked, {'" ': '"', _QUOTE: '"', _BACKSLASH: "\\"})
        value = when(json_value_type(literal) == "string", member.value).otherwise(
            restored
        )
        return struct(member.key.alias("key"), value.alias("value"))

    def is_unknown(member: Column) -> Column:
        return ~member.key.isin(*known_keys)

    def select_unknown(members: Column) -> Column:
        return when(
            exists(members, is_unknown),
            F.filter(zip_with(members, literals, restore_member), is_unknown),
        )

    return map_from_entries(
        let(
            let(map_entries(from_json(valid_object, _MEMBERS_SCHEMA)), select_unknown),
            _deduplicate_keys,
        )
    )


def parse_marked_members(text: Column) -> Column:
    """Return the top-level ``(key, value)`` pairs, or null if ``text`` is not a single valid JSON object.

    For duplicate keys, the last value is kept. Read the pairs with :func:`unmark_key` and :func:`json_value_type`.
    """
    return let(
        map_entries(_parse_strict(_mark_strings(text), _MEMBERS_SCHEMA)),
        _deduplicate_keys,
    )


def unmark_key(key: Column | str) -> Column:
    """Restore a key from :func:`parse_marked_members` to its original form."""
    return replace(substr(key, lit(2)), lit('" '), lit('"'))


def json_value_type(value: Column | str) -> Column:
    """Classify a value from :func:`parse_marked_members` as ``string``, ``number``, ``null`` or ``other``."""
    first_char = substring(value, 1, 1)
    return (
        when(first_char == " ", "string")
        .when(first_char.isNull(), "null")
        .when(first_char.isin("{", "[", "t", "f"), "other")
        .otherwise("number")
    )


def _parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse ``text``, or return null unless it is exactly one valid JSON value matching ``data_type``."""
    sentinel, get_token = _build_sentinel(data_type)
    envelope = concat(lit(f'{{"{_SECRET}":['), text, lit(f",{json.dumps(sentinel)}]}}"))

    def unwrap(parsed: Column) -> Column:
        has_sentinel = get_token(get(parsed[_SECRET], 1)) == _SECRET
        return when(parsed.error.isNull() & has_sentinel, parsed[_SECRET][0])

    return let(
        from_json(
            envelope,
            build_struct(**{_SECRET: ArrayType(data_type)}, error=StringType()),
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def _build_sentinel(data_type: DataType) -> tuple[object, Callable[[Column], Column]]:
    """Return a ``data_type`` value whose first string is the random token, and a function to extract it once parsed."""
    if isinstance(data_type, StringType):
        return _SECRET, lambda value: value
    if isinstance(data_type, ArrayType):
        sentinel, get_token = _build_sentinel(data_type.elementType)
        return [sentinel], lambda value: get_token(get(value, 0))
    name, inner_type = (
        ("seal", data_type.valueType)
        if isinstance(data_type, MapType)
        else (data_type[0].name, data_type[0].dataType)
    )
    sentinel, get_token = _build_sentinel(inner_type)
    return {name: sentinel}, lambda value: get_token(value[name])


def _parse_preserving_numbers(
    text: Column, parse: Callable[[Column], Column], data_type: DataType
) -> Column:
    """Apply ``parse`` to ``text`` without reformatting numbers.

    A marked number stays a string when it is a field's value, and is unquoted again inside nested JSON text.
    """
    marked = to_json(struct(parse(_mark_numbers(text)).alias("value")))
    unmarked = _replace_all(
        marked, dict.fromkeys([f'\\"{_OPEN}', f'{_CLOSE}\\"', _OPEN, _CLOSE], "")
    )
    return when(
        text.rlike(_NON_ROUND_TRIP_NUMBER),
        from_json(unmarked, build_struct(value=data_type)).value,
    ).otherwise(parse(text))


def _mark_numbers(text: Column) -> Column:
    return regexp_replace(text, _NEXT_NUMBER, f'$1"{_OPEN}$2{_CLOSE}"')


def _mark_strings(text: Column) -> Column:
    """Prefix the content of each JSON string with a space, so that ``"7"`` and ``7`` differ when read as strings.

    This also adds a space after each closing quote, which JSON ignores.
    """
    return _replace_all(text, {'"': '" '})


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), replacements.items(), text
    )


def _deduplicate_keys(members: Column) -> Column:
    reversed_members = reverse(members)
    deduplicated = F.filter(
        reversed_members,
        lambda member, index: array_position(reversed_members.key, member.key)
        == index + 1,
    )
    return when(size(array_distinct(members.key)) == size(members), members).otherwise(
        deduplicated
    )
