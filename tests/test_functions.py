"""Tests for parsing and casting the feed's dirty strings. Malformed values are synthetic."""

import json
import random
import re
from datetime import date, datetime
from itertools import product

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, inline, lit, struct

from emberlake.functions.casts import finite_double, quoted, sql_text
from emberlake.functions.comparing import row_hash
from emberlake.functions.json_text import (
    PLAIN_OBJECT_PATTERN,
    is_json_object,
    parse_json_array,
    json_array_size,
    parse_json_object,
    json_value_type,
    parse_marked_members,
    unmark_key,
)
from emberlake.functions.text import (
    extract_code,
    extract_label,
    normal_address,
    decode_partition_value,
    extract_path_segment,
)
from emberlake.functions.times import (
    day_of,
    days_in_range,
    from_seconds,
    parse_day,
    period_start,
    parse_epoch_seconds,
    time_of,
)
from emberlake.operators.records import cast_integers, located, parse_records
from emberlake.schema import INTEGER_FIELDS, RAW_SCHEMA, STORED_SCHEMA
from emberlake.session import overriding
from tests.building import (
    make_df_from_columns,
    point,
    make_raw_df,
    record,
    make_typed_df,
)

INTEGERS = {
    **dict.fromkeys(["7", "007", " 7 ", "\t7\n", "+7", "7.", "7.99"], 7),
    **dict.fromkeys([".5", "-.5", ".", "-0"], 0),
    "-1.9": -1,
    "2147483647": 2**31 - 1,
    "-2147483648": -(2**31),
    **dict.fromkeys(
        [
            "2147483648",
            "+",
            "1e3",
            "1,000",
            "1.2.3",
            "7L",
            "1 2",
            "٧",
            "NA",
            "",
            " ",
            None,
        ]
    ),
}


def apply_to_texts(spark, column_fn, texts) -> dict:
    return dict(
        make_df_from_columns(spark, text=list(texts))
        .select("text", column_fn(col("text")))
        .collect()
    )


def test_declared_schema_matches_feed(spark, sample_dir):
    assert (
        spark.read.parquet(f"{sample_dir}/source_incidents.parquet").schema
        == RAW_SCHEMA
    )
    assert (len(RAW_SCHEMA), len(INTEGER_FIELDS)) == (62, 19)
    assert make_typed_df(spark).schema == STORED_SCHEMA


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_integers_is_lenient_regardless_of_ansi_mode(spark, ansi):
    with overriding(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = make_df_from_columns(
            spark, text=list(INTEGERS), value=list(INTEGERS)
        ).repartition(2)
        assert dict(cast_integers(input_df, ["value"]).collect()) == INTEGERS


def test_cast_integers_does_not_modify_spark_config(spark, monkeypatch):
    raw_df = make_raw_df(spark, record("a", ems_units="2.9"))
    monkeypatch.setattr(type(spark.conf), "set", pytest.fail)
    assert cast_integers(raw_df).first().ems_units == 2


def test_cast_integers_matches_reference_parser_on_short_strings(spark):
    def parse_expected_int(text: str) -> int | None:
        match = re.fullmatch(r"[ \n]*([+-]?)(?=[0-9.])([0-9]*)(\.[0-9]*)?[ \n]*", text)
        return match and int(f"{match[1]}0{match[2]}")

    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("07.+-e \n", repeat=length)
    ]
    cast_df = cast_integers(
        make_df_from_columns(spark, text=texts, value=texts), ["value"]
    )
    assert dict(cast_df.collect()) == {text: parse_expected_int(text) for text in texts}


def test_day_of_parses_first_ten_characters_or_returns_null(spark):
    expected = {
        **dict.fromkeys(
            ["2024-02-29", "2024-02-29T23:59:59.999-08:00", "2024-02-291"],
            date(2024, 2, 29),
        ),
        **dict.fromkeys(
            [
                "2024",
                "2024-1-5",
                "2023-02-29T0",
                " 2024-02-29",
                "0000-01-01",
                "02/29/2024",
                "",
                None,
            ]
        ),
    }
    assert apply_to_texts(spark, day_of, expected) == expected


def test_timestamp_parsing_ignores_time_zones_and_dst(spark):
    expected = {
        "2024-03-10T02:30:00.000": datetime(2024, 3, 10, 2, 30),
        "2023-11-05T01:30:00Z": datetime(2023, 11, 5, 1, 30),
        "1969-12-31T23:59:59": datetime(1969, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [
                "2024-01-01T24:00:00",
                "2024-01-01 10:00:00",
                "2023-11-31T10:00:00",
                "2024-01-01",
                None,
            ]
        ),
    }
    assert apply_to_texts(spark, time_of, expected) == expected
    assert (
        apply_to_texts(
            spark, lambda text: from_seconds(parse_epoch_seconds(text)), expected
        )
        == expected
    )


def test_period_start_truncates_date_to_grain(spark):
    expected = {
        "day": "08-18",
        "week": "08-12",
        "month": "08-01",
        "quarter": "07-01",
        "year": "01-01",
    }
    sunday = lit(date(2024, 8, 18))
    row = (
        spark.range(1)
        .select(*(period_start(sunday, grain) for grain in expected))
        .first()
    )
    assert [f"{start:%m-%d}" for start in row] == list(expected.values())
    with pytest.raises(ValueError, match="unknown grain"):
        period_start(sunday, "fortnight")


@pytest.mark.parametrize(
    "text", ["2023-11-31", "2023-1-5", "20231105", "2023-11-05T00", "2023-11-05\n", ""]
)
def test_parse_day_rejects_malformed_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_days_in_range_is_inclusive_and_rejects_reversed_bounds():
    assert [day.day for day in days_in_range("2024-02-28", "2024-03-01")] == [28, 29, 1]
    with pytest.raises(ValueError, match="after the last"):
        days_in_range("2024-03-01", "2024-02-28")


def test_extracts_codes_and_labels(spark):
    expected = {
        **dict.fromkeys(
            ["705 Panel - fault", " 705 - Panel - fault "], ("705", "Panel - fault")
        ),
        **dict.fromkeys(["uU", "uU -"], ("uU", None)),
        **dict.fromkeys(["-", "", "  ", None], (None, None)),
    }
    assert (
        apply_to_texts(
            spark,
            lambda text: struct(extract_code(text), extract_label(text)),
            expected,
        )
        == expected
    )


def test_address_normalization_changes_only_spaces_and_ascii_case(spark):
    expected = {
        " 1  main   st ": "1 MAIN ST",
        "2 peña\tstraße": "2 PEñA\tSTRAßE",
        "  ": None,
        "": None,
        None: None,
    }
    assert apply_to_texts(spark, normal_address, expected) == expected


def test_partition_values_are_decoded_once(spark):
    expected = {
        "/k=A%2FB%3dC+D/x": "A/B=C+D",
        "/k=%2541/x": "%41",
        "/k=9% %zz %F1 ñ/x": "9% %zz ñ ñ",
        "/k=first/k=a=b/k=file": "a=b",
        **dict.fromkeys(["/k=/x", "/k=__HIVE_DEFAULT_PARTITION__/x", "/other_k=1/x"]),
    }
    assert (
        apply_to_texts(
            spark,
            lambda path: decode_partition_value(extract_path_segment(path, "k")),
            expected,
        )
        == expected
    )


def test_finite_double_returns_null_for_non_finite_or_invalid_input(spark):
    expected = {
        "-1.5": -1.5,
        "1E-4": 0.0001,
        ".5": 0.5,
        **dict.fromkeys(["NaN", "Infinity", "1e999", "1d", "", None]),
    }
    assert apply_to_texts(spark, finite_double, expected) == expected


def test_located_keeps_only_records_with_valid_coordinates(spark):
    valid = [point(-180, 90), point(0, 1), {"type": None, "coordinates": ["1", "2"]}]
    invalid = [
        None,
        point(),
        point(1),
        point(1, 2, 3),
        point(0, 0),
        point(31, -140),
        point("NaN", 1),
        point(None, 1),
    ]
    raw_df = make_raw_df(
        spark,
        *(record("good", point=p) for p in valid),
        *(record("bad", point=p) for p in invalid),
    )
    assert [row.id for row in located(raw_df).collect()] == ["good"] * len(valid)


def test_is_json_object_requires_single_well_formed_object(spark):
    valid = [
        "{}",
        ' \t{"a": [1, {"b": null}]}\r',
        '{"any": {"x": 1}}',
        '{"error": 1, "sealed": 2}',
    ]
    invalid = [
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[{}]",
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{} {}",
        "{},{}",
        "{},",
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "line\nbreak"}',
        "{a: 1}",
        None,
    ]
    assert apply_to_texts(spark, is_json_object, valid + invalid) == {
        text: text in valid for text in valid + invalid
    }


def test_injected_json_cannot_escape_parsing_envelope(spark):
    suffixes = [
        ',null],"x":[0',
        ',null],"sealed":true} junk',
        ',null],"enclosed":[{}',
        ',{"any":"x"}]}',
        "]}",
        ",[[0]",
    ]
    texts = [
        value + suffix
        for value in ('{"id":"a"}', '[{"id":"a"}]', "[]")
        for suffix in suffixes
    ]

    def apply_parsers(text):
        return struct(
            is_json_object(text),
            json_array_size(text),
            parse_json_array(text, RAW_SCHEMA[:1]),
        )

    assert set(apply_to_texts(spark, apply_parsers, texts).values()) == {
        (False, None, None)
    }


def test_parse_records_preserves_number_literals_in_string_fields(spark):
    parts = (
        ["", "-"],
        ["0", "7", "10", "9999999", "23012345", "1" * 25],
        ["", ".0", ".5", ".50", ".001", ".0001"],
    )
    numbers = ["".join(number) for number in product(*parts, ["", "e3", "E-2"])]
    numbers += ["0." + "3" * n_digits for n_digits in range(9, 22)]
    template = r'{"address": "1.50, \"x\": 2.50, \\", "id" : @ , "city":{"a": [@, "@"]}, "point":{"coordinates":[@]}}'
    expected = {
        template.replace("@", n): (
            '1.50, "x": 2.50, \\',
            n,
            f'{{"a":[{n},"{n}"]}}',
            (None, [n]),
        )
        for n in numbers
    }
    expected |= dict.fromkeys(
        [
            '{"id": 01.50}',
            '{"id": 1.50, 2.50: 1}',
            '{"id": 1.50, "city": 1.}',
            '{"id": 1.50}}',
        ]
    )
    expected[json.dumps({"address": '\\"' * 100_000, "id": 1e30})] = (
        '\\"' * 100_000,
        "1e+30",
        None,
        None,
    )
    parsed_df = parse_records(
        make_df_from_columns(spark, text=list(expected)),
        "text",
        ["address", "id", "city", "point"],
    )
    assert dict(parsed_df.collect()) == expected


def test_plain_object_fast_path_matches_validated_parse(spark):
    rng = random.Random(0)
    values = [
        "0",
        "-0",
        "1e3",
        "01",
        "1.",
        "true",
        "null",
        '"ñ\\ud83d\\udd25"',
        '"a:1.50,"',
    ]
    for integer_digits, scale, _ in product(range(20), range(18), range(3)):
        fraction = "".join(rng.choices("0123456789", k=scale))
        values.append(
            f"{rng.choice(['', '-'])}{rng.randrange(10**integer_digits)}{fraction and '.'}{fraction}"
        )
    templates = [
        '{"id": @}',
        '{"id": 1, "id": {"a": [@]}}',
        '{"point": @, "id": "7"}',
        '{"point":{"coordinates":[@]}}',
    ]
    templates += [
        '{"point": {"coordinates": @, "type": "x"}, "city": "y"}',
        '{"id": @} x',
        '{"id": @},{}',
        "{'id': @}",
    ]
    texts = [
        template.replace("@", value) for template, value in product(templates, values)
    ]
    plain_json = pc.filter(
        texts, pc.match_substring_regex(texts, PLAIN_OBJECT_PATTERN)
    ).to_pylist()

    def results_match(text):
        return parse_json_object(
            text, RAW_SCHEMA, is_plain=lit(True)
        ) == parse_json_object(text, RAW_SCHEMA)

    assert len(plain_json) > 1000 and apply_to_texts(
        spark, results_match, plain_json
    ) == dict.fromkeys(plain_json, True)


def test_json_validation_matches_stdlib_on_fuzzed_input(spark):
    def classify_with_stdlib(text: str) -> tuple[bool, int | None]:
        try:
            value = json.loads(text)
        except ValueError:
            value = None
        return isinstance(value, dict), len(value) if isinstance(value, list) else None

    rng = random.Random(0)
    valid_json = (
        r'{"id": "a\"b", "n": -1.5e3, "point": {"coordinates": [1, null, true]}}'
    )
    texts = []
    for text in rng.choices([valid_json, f"[{valid_json}, {{}}, 7]"], k=3000):
        start = rng.randrange(len(text) + 1)
        inserted = rng.choice([*'{}[]",:\\ 0', "", "", "null"])
        texts.append(
            text[:start] + inserted + text[start + rng.choice([0, 1, 1, 9, 99]) :]
        )
    actual = apply_to_texts(
        spark, lambda text: struct(is_json_object(text), json_array_size(text)), texts
    )
    assert actual == {text: classify_with_stdlib(text) for text in texts}


def test_parse_records_matches_keys_case_sensitively_and_reads_values_as_strings(spark):
    expected = {
        '{"id": 7, "city": {"a": [true]}, "other": 1}': ("7", '{"a":[true]}', None),
        '{"ID": "7", "city": null, "point": {"coordinates": [-1.5, "2"]}}': (
            None,
            None,
            (None, ["-1.5", "2"]),
        ),
        '{"point": "here", "id": "first", "id": "last"}': ("last", None, None),
        '{"point": [{"city": "inside"}], "id": "7"}': ("7", None, None),
        "{}": (None, None, None),
        "[]": None,
    }
    parsed_df = parse_records(
        make_df_from_columns(spark, text=list(expected)),
        "text",
        ["id", "city", "point"],
    )
    assert dict(parsed_df.collect()) == expected


def test_json_arrays_preserve_positions_of_non_object_elements(spark):
    mixed = '[{"incident_number": 1}, "{}", 7, null, [{}], {}]'
    sizes = {
        "[]": 0,
        " [ {} ] ": 1,
        mixed: 6,
        **dict.fromkeys(["", "{}", "[{}", "[] x", "[1,]", "null", None]),
    }
    assert apply_to_texts(spark, json_array_size, sizes) == sizes
    elements = apply_to_texts(
        spark, lambda text: parse_json_array(text, RAW_SCHEMA[:1]), [mixed]
    )
    assert elements[mixed] == [("1",), None, None, None, None, (None,)]


def test_json_members_report_value_type_and_keep_last_duplicate_key(spark):
    text = r'{"a": "1", "b": 1, "c": null, "d": "", "e": ["x"], "f": false, "g": "{", " \"h\" \\": -2e3, "a": 2}'
    members_df = make_df_from_columns(spark, text=[text, "[1]", "{"]).select(
        inline(parse_marked_members(col("text")))
    )
    assert sorted(
        members_df.select(unmark_key("key"), json_value_type("value")).collect()
    ) == [
        (' "h" \\', "number"),
        ("a", "number"),
        ("b", "number"),
        ("c", "null"),
        ("d", "string"),
        ("e", "other"),
        ("f", "other"),
        ("g", "string"),
    ]


def test_row_hash_distinguishes_nulls_empty_strings_and_positions(spark):
    rows = [
        {},
        {"city": ""},
        {"city": "x"},
        {"zipcode": "x"},
        {"city": "x", "zipcode": ""},
    ]
    rows += [
        {"point": p} for p in ({}, point(), point(None), point(1, None), point(None, 1))
    ]
    assert len(
        set(make_raw_df(spark, *rows, *rows).select(row_hash(RAW_SCHEMA)).collect())
    ) == len(rows)


def test_sql_identifiers_and_string_literals_are_escaped(spark):
    text = "it's a \\ `name`"
    assert spark.sql(f"SELECT {sql_text(text)} AS {quoted(text)}").first().asDict() == {
        text: text
    }
