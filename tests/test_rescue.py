"""Tests for parsing JSON lines with a rescued data column. All corrupt lines are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest

from tests.comparison import assert_matches_sql, run_sql
from tillworks.feeds import FEEDS
from tillworks.operators.frames import create_local_df
from tillworks.operators.rescue import RESCUED_DATA_COLUMN, parse_lines, promote_rescued
from tillworks.queries import sql
from tillworks.queries.catalog import QUERIES

FIELDS = {"id": "string", "units": "int", "price": "double", "at": "timestamp"}


def parse_and_collect(spark, lines: list[str], **options) -> list[dict]:
    lines_df = create_local_df(
        spark, enumerate(lines), "number int, line string"
    ).repartition(1)
    return (
        parse_lines(lines_df, FIELDS, **options)
        .sort("number")
        .drop("number")
        .toArrow()
        .to_pylist()
    )


def test_values_matching_schema_are_parsed_without_rescue(spark):
    noon = datetime(2025, 6, 1, 12, tzinfo=UTC)
    cases = [
        ("id", '" a,}\\u00e9 "', " a,}é "),
        ("id", "true", "true"),
        ("id", '{"x": [1]}', '{"x":[1]}'),
        ("id", "null", None),
        ("id", "12345678901234567890.123", "12345678901234567890.123"),
        ("id", "1e999", "1e999"),
        ("id", '"1.50"', "1.50"),
        ("id", '[1.50, true, "2.0"]', '[1.50,true,"2.0"]'),
        ("units", "-2147483648", -(2**31)),
        ("price", "3", 3.0),
        ("price", "-1.5e2", -150.0),
        ("at", '"2025-06-01T12:00:00Z"', noon),
        ("at", '"2025-06-01T12:00:00"', noon),
        ("at", '"2025-06-01T12:00Z"', noon),
        ("at", '"20250601T120000Z"', noon),
        ("at", '"20250601T1400+0200"', noon),
        ("at", '"2025-06-01T12:00:00,5Z"', noon.replace(microsecond=500_000)),
        ("at", '"2025-06-01T07:00:00.000001-05:00"', noon.replace(microsecond=1)),
    ]
    rows = parse_and_collect(
        spark, [f'{{"{name}": {raw_json}}}' for name, raw_json, _ in cases]
    )
    assert [row[name] for row, (name, _, _) in zip(rows, cases, strict=True)] == [
        value for _, _, value in cases
    ]
    assert {
        (row["rescued_fields"], row["malformed"], row[RESCUED_DATA_COLUMN])
        for row in rows
    } == {(None, False, None)}


def test_schema_mismatch_is_rescued_without_affecting_other_fields(spark):
    mismatches = {
        "units": ["2", "", 2.0, 1.5, 2**31, True, [1], {"id": "inner"}],
        "price": ["1.50", "NaN", "", False, {"units": 7}],
        "at": [
            "2025-02-30T10:00:00Z",
            "2025-06-01",
            "2025-06-01T25:00:00Z",
            "now",
            "",
            1748779200,
        ],
        "Units": [2],
        "extra": [{"deep": [None]}],
    }
    cases = [(name, value) for name, values in mismatches.items() for value in values]
    rows = parse_and_collect(
        spark, [json.dumps({name: value, "id": "a"}) for name, value in cases]
    )
    for row, (name, value) in zip(rows, cases, strict=True):
        assert json.loads(row.pop(RESCUED_DATA_COLUMN)) == {name: value}
        assert row == {
            **dict.fromkeys(FIELDS),
            "id": "a",
            "rescued_fields": name,
            "malformed": False,
        }


def test_rescued_numbers_preserve_original_formatting(spark):
    lines = [
        '{"units":2.0}',
        '{"units":1' + "0" * 40 + "}",
        '{"x":[1e999,-0,{"y":0.10}],"z":"\\"1, true"}',
    ]
    assert [
        row[RESCUED_DATA_COLUMN] for row in parse_and_collect(spark, lines)
    ] == lines
    [duplicate_key_row] = parse_and_collect(
        spark, ['{"x":{"a":1,"a":2},"y":7,"z":true}']
    )
    assert json.loads(duplicate_key_row[RESCUED_DATA_COLUMN]) == {
        "x": '{"a":1,"a":2}',
        "y": 7,
        "z": True,
    }


def test_promoting_rescued_fields_matches_parsing_with_extended_schema(spark):
    lines = [
        '{"id":"a","grams":5,"wrap":true}',
        '{"grams":5.0,"wrap":"true","units":"x"}',
        '{"Grams":1,"wrap":0}',
    ]
    lines_df = create_local_df(
        spark, enumerate([*lines, "{}", '{"grams":1']), "number int, line string"
    )
    new_fields = {"grams": "int", "wrap": "boolean"}
    promoted_rows = promote_rescued(parse_lines(lines_df, FIELDS), new_fields).collect()
    assert promoted_rows == parse_lines(lines_df, FIELDS | new_fields).collect()
    assert [(row.grams, row.wrap) for row in promoted_rows] == [(5, True)] + [
        (None, None)
    ] * 4


def test_rescued_fields_are_sorted_by_code_point_and_exclude_nulls(spark):
    [row] = parse_and_collect(
        spark, ['{"🌿": 1, "z": 1, "Ｚ": 1, "Z": 1, "nothing": null, "units": null}']
    )
    assert row["rescued_fields"] == "Z,z,Ｚ,🌿"


def test_lines_other_than_single_json_object_are_preserved_as_malformed(spark):
    valid = '{"id":"a"}'
    lines = [
        "null",
        "7",
        f"[{valid}]",
        valid[:-1],
        valid * 2,
        f"{valid},{valid}",
        f"{valid} x",
        f"{valid}]",
    ]
    lines += [
        "{'id':'a'}",
        '{"id":"a",}',
        '{"id":"a" "units":1}',
        '{"price":NaN}',
        '{"id":"a","units":01}',
    ]
    expected = [
        {
            **dict.fromkeys(FIELDS),
            "rescued_fields": None,
            "malformed": True,
            RESCUED_DATA_COLUMN: x,
        }
        for x in lines
    ]
    assert parse_and_collect(spark, lines) == expected


def test_lines_exceeding_parser_limits_are_rescued_without_failing(spark):
    lines = [
        "[" * 100_000,
        '{"x":' + "[" * 5000 + "]" * 5000 + "}",
        '{"x":' + "9" * 2000 + "}",
    ]
    assert [
        row[RESCUED_DATA_COLUMN] for row in parse_and_collect(spark, lines)
    ] == lines


def test_parsing_fuzzed_lines_matches_python_json_parser(spark):
    rng = random.Random(1)
    seed_lines = [
        '{"id":"a\\n","units":10,"price":1.5}',
        '{"units":{"id":"b"},"x":[1,"]"],"id":"c"}',
        '{"id":"d"}',
    ]
    seed_lines += [
        '{"units":null,"id":"e","x":null}',
        '{"id":"null,","price":[null,2],"units":null}',
    ]

    def mutate_line(line: str) -> str:
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(line))
            line = (
                line[:index]
                + rng.choice(["", *'{}[]",:\\\t .-e0', "null"])
                + line[index + rng.randint(0, 2) :]
            )
        return line

    def parse_with_python(line: str) -> tuple:
        try:
            fields = dict(json.loads(line).items())
        except (ValueError, AttributeError):
            return True, None, None, None
        field_types = {"id": object, "units": int, "price": (int, float)}
        valid_fields = {
            name: value
            for name, value in fields.items()
            if isinstance(value, field_types.get(name, ()))
        }
        mismatches = sorted(
            name
            for name, value in fields.items()
            if value is not None and name not in valid_fields
        )
        return (
            False,
            ",".join(mismatches) if mismatches else None,
            valid_fields.get("units"),
            valid_fields.get("price"),
        )

    lines = sorted({mutate_line(rng.choice(seed_lines)) for _ in range(20_000)})
    for line, row in zip(lines, parse_and_collect(spark, lines), strict=True):
        assert (
            row["malformed"],
            row["rescued_fields"],
            row["units"],
            row["price"],
        ) == parse_with_python(line), line


def test_skips_blank_lines_but_keeps_empty_objects(spark):
    assert [
        row["malformed"] for row in parse_and_collect(spark, ["", " \t ", " {} "])
    ] == [False]


def test_non_finite_doubles_can_be_allowed(spark):
    rows = parse_and_collect(spark, ['{"price":"-Infinity"}'], allow_non_finite=True)
    assert [(row["price"], row["rescued_fields"]) for row in rows] == [
        (float("-inf"), None)
    ]


@pytest.mark.parametrize("feeds", ["sample", "awkward"])
@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_bronze_matches_reference_sql_without_data_loss(
    spark, sample_dir, awkward_dir, side_by_side, feed, feeds
):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    bronze_df = side_by_side(
        lambda feed, feeds: QUERIES[f"bronze_{feed.name}"](spark, data_dirs[feeds])
    )
    expected_sql = f"SELECT * EXCLUDE (record_id, landed_at) FROM ({sql.statement(f'parsed_{feed.name}')})"
    assert_matches_sql(
        bronze_df.drop(RESCUED_DATA_COLUMN), expected_sql, data_dirs[feeds]
    )

    mismatches = run_sql(
        f"""SELECT line, list(name) AS names
            FROM ({sql.statement("json_fields")}) f JOIN landing_lines USING (record_id)
            WHERE NOT fits AND f.entity = '{feed.name}' GROUP BY record_id, line""",
        data_dirs[feeds],
    ).to_pylist()
    expected = [
        {name: json.loads(row["line"], parse_int=float)[name] for name in row["names"]}
        for row in mismatches
    ]
    rescued = [
        json.loads(row[RESCUED_DATA_COLUMN], parse_int=float)
        for row in bronze_df.dropna(subset="rescued_fields").collect()
    ]
    assert len(rescued) == len(expected) and all(
        values in rescued for values in expected
    )
