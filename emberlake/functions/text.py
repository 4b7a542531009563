"""String functions for coded descriptions, addresses and partition paths."""

import re
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    char,
    col,
    concat,
    conv,
    get,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    upper,
    url_decode,
    when,
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def extract_code(text: Column | str) -> Column:
    """Extract the code (first word) from a description like ``'705 Panel fault'``; null if it is blank or ``'-'``."""
    code = substring_index(trim(text), " ", 1)
    return when(~code.isin("", "-"), code)


def extract_label(text: Column | str) -> Column:
    """Extract the label after a description's code and any hyphens, or null if there is none."""
    return nullif(regexp_replace(trim(text), "^[^ ]*[ -]*", ""), lit(""))


def is_fire() -> Column:
    """Return whether a record's situation code is in the fire category."""
    return col("primary_situation").startswith("1")


def normal_address(text: Column | str = "address") -> Column:
    """Normalize an address by trimming and collapsing spaces and uppercasing a-z. Blank addresses become null."""
    trimmed = trim(text)
    collapsed = when(
        trimmed.contains("  "), regexp_replace(trimmed, " +", " ")
    ).otherwise(trimmed)
    # upper() is several times faster than translate(), but would also change non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    uppercased = when(is_ascii, upper(collapsed)).otherwise(
        translate(collapsed, ascii_lowercase, ascii_uppercase)
    )
    return when(trimmed != "", uppercased)


def percent_decode(text: Column) -> Column:
    """Decode a well-formed URI path. Unlike in a query string, ``+`` is treated as a literal."""
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)


def extract_path_segment(path: Column, key: str) -> Column:
    """Extract the escaped value of the last ``key=value`` directory in a file path, or null if there is none."""
    marker = f"/{key}="
    suffix = substring_index(path, marker, -1)
    # The slower regex is only needed when the file name itself has the form key=value.
    earlier_dir_value = get(
        regexp_extract_all(path, lit(f"(?s)^.*{re.escape(marker)}([^/]*)/")), 0
    )
    last_dir_value = when(suffix.contains("/"), substring_index(suffix, "/", 1))
    return when(path.contains(marker), last_dir_value.otherwise(earlier_dir_value))


def unescape_path_name(name: str) -> str:
    """Unescape a partition key or value on the driver, using the same decoding as :func:`decode_partition_value`."""
    return unquote(name, encoding="latin-1")


def decode_partition_value(escaped: Column) -> Column:
    """Decode each ``%XX`` escape in a partition value, leaving all other characters unchanged."""

    def decode_part(part: Column) -> Column:
        character = char(conv(substring(part, 2, 2), 16, 10).cast("int"))
        return when(
            part.rlike(r"^%\p{XDigit}{2}"), concat(character, substr(part, lit(4)))
        ).otherwise(part)

    fallback = array_join(transform(split(escaped, "(?=%)"), decode_part), "")
    # Spark itself escapes only ASCII characters, and the built-in decoder handles those much faster.
    needs_fallback = escaped.contains("%") & escaped.rlike(r"%(?![0-7]\p{XDigit})")
    decoded = when(needs_fallback, fallback).otherwise(percent_decode(escaped))
    return when(~escaped.isin("", NULL_PARTITION), decoded)
