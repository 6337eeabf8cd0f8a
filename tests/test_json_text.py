"""Tests for the single-pass JSON fast path and its parity with the level-by-level fallback parser."""

import random

from pyspark.sql.functions import col, inline, lit, raise_error

from duebook.functions import json_text
from duebook.functions.json_text import parse_json_member
from tests.helpers import collect_tuples

SCHEMA = "struct<rows: array<struct<id: string, ref: struct<value: string>>>>"


def test_json_matching_schema_is_parsed_in_single_pass(spark, monkeypatch):
    monkeypatch.setattr(
        json_text, "_only_value", lambda json_col: raise_error(json_col).cast("string")
    )
    payload = '{"x": [1, "a"], "m": {"rows": [{"id" :\n 1.50 , "ref": {"value": ":1,"}}, {"i\\u0064": -2E+400}]}}'
    json_df = spark.createDataFrame([(payload,)], "text string")
    parsed_df = json_df.select(
        inline(parse_json_member(col("text"), "m", SCHEMA)["rows"])
    )
    assert collect_tuples(parsed_df, "id", "ref.value") == [
        ("-2E+400", None),
        ("1.50", ":1,"),
    ]


def test_numeric_literal_is_preserved_when_field_name_has_special_characters(spark):
    rate_col = parse_json_member(
        lit('{"m": {"rate %": 1.50}}'), "m", "struct<`rate %`: string>"
    )["rate %"]
    assert collect_tuples(spark.range(1).select(rate_col.alias("rate"))) == [("1.50",)]


def test_fast_path_matches_fallback_on_fuzzed_json(spark, monkeypatch):
    # Synthetic data: fuzz one JSON document by randomly replacing, inserting and deleting tokens.
    tokens = '{ "m" : { "rows" : [ { "id" : 1.50 , "ref" : { "value" : 7 } , "x" : [ "a" ] } , { "id" : "b" } ] } }'
    replacements = r'null true "" {} [] [1.10,"a"] {"id":2.0} 01 1e999 NaN "a\":1.0," ":1}" "\x" " \ "id":3.0, "m":null,'
    replacements = [
        *replacements.split(),
        *tokens.split(),
        " ",
        "",
        '"rows":[null],',
        '"ref":5,',
        '"corrupt":1,',
    ]
    rng = random.Random(3)
    payloads = [None, "", "null", "[]", "1"]
    for _ in range(20_000):
        mutated_tokens = tokens.split()
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(mutated_tokens) + 1)
            mutated_tokens[index : index + rng.choice((0, 0, 1, 1, 5))] = [
                rng.choice(replacements)
            ]
        payloads.append("".join(mutated_tokens))

    actual = parse_json_member(col("text"), "m", SCHEMA).alias("found")
    monkeypatch.setattr(json_text, "_has_plain_names", lambda data_type: False)
    expected = parse_json_member(col("text"), "m", SCHEMA).alias("expected")
    rows = (
        spark.createDataFrame([(payload,) for payload in payloads], "text string")
        .select("text", actual, expected)
        .collect()
    )
    assert [row for row in rows if row.found != row.expected] == []
    assert sum(row.expected is not None for row in rows) > 500
