"""Tests for tool-call linking on synthetic conversations."""

import json
import random

import pytest
from pyspark.sql import functions as F

from hazemill.llm import chats
from hazemill.llm.json_schema import matches_schema
from tests.llm.corpora import sort_rows, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CALLS_SCHEMA = "conv_id long, turn int, call_id string, name string, arguments string, after array<string>"
RESULTS_SCHEMA = "conv_id long, call_id string, content string"

WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "tags": {"type": "array", "items": {"enum": ["a", 1]}, "maxItems": 2},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_TOOL_SCHEMA, "any": {}}


def table(spark, rows, schema):
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))


def run_link_calls(spark, calls, results):
    return chats.link_calls(
        table(spark, calls, CALLS_SCHEMA), table(spark, results, RESULTS_SCHEMA), TOOLS
    )


def test_validates_arguments_against_schema(spark):
    valid = [
        {},
        {"days": 7},
        {"days": None},
        {"days": 2.0},
        {"tags": ["a", 1]},
        {"tags": []},
    ]
    invalid = [
        {"days": 8},
        {"days": "3"},
        {"days": 1.5},
        {"days": True},
        {"tags": ["1"]},
        {"x": 1},
    ]
    invalid += [
        {"tags": [1, 1, 1]},
        {"tags": [None]},
        {"city": "oslo"},
        {"city": "O"},
        {"city": None},
    ]
    cases = {
        json.dumps({"city": "Oslo"} | overrides): overrides in valid
        for overrides in valid + invalid
    }
    cases |= {"{}": False, "[]": False, "null": False, '"Oslo"': False}
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            df.select(
                "text", matches_schema(F.parse_json("text"), WEATHER_TOOL_SCHEMA)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        matches_schema(F.col("text"), {"oneOf": []})


def test_assigns_status_for_each_error_type(spark):
    cases = [
        ("fine", "weather", '{"city": "Oslo"}', None, "ok"),
        (None, "any", "{}", None, "bad_id"),
        ("twice", "any", "{}", None, "bad_id"),
        ("twice", "any", "[]", None, "bad_id"),
        ("tool", None, "{}", None, "unknown_tool"),
        ("json", "any", "{", None, "bad_json"),
        ("tail", "any", "{} x", None, "bad_json"),
        ("null", "any", None, [None], "bad_json"),
        ("args", "weather", "{}", [], "bad_arguments"),
        ("lost", "any", "{}", ["nowhere"], "missing_dependency"),
        ("ping", "any", "{}", ["pong"], "cycle"),
        ("pong", "any", "{}", ["ping", "fine"], "cycle"),
        ("behind", "any", "{}", ["pong"], "cycle"),
        ("silent", "any", "{}", ["fine"], "no_result"),
        ("torn", "any", "{}", None, "conflicting_results"),
    ]
    calls = [(1, 1, *case[:-1]) for case in cases]
    results = [(1, "fine", None), (1, "fine", None), (1, "torn", "a"), (1, "torn", "b")]
    results += [(2, "fine", "of another conversation"), (1, None, "unnamed")]
    actual = (
        run_link_calls(spark, calls + calls[:1], results)
        .select("call_id", "status")
        .collect()
    )
    expected = [(case[0], case[-1]) for case in cases] + [
        ("fine", "no_call"),
        (None, "no_call"),
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_transcript_is_canonical_json_in_dependency_order(spark):
    dependencies = {"a": ["b", "d"], "b": ["c"], "c": ["d"], "d": ["early"]}
    calls = [
        (
            1,
            2,
            call_id,
            "any",
            '{"z": 1, "a": {"y": [2], "b": "é"}}',
            dependencies[call_id],
        )
        for call_id in dependencies
    ]
    calls.append((1, 1, "early", "any", "{}", None))
    results = [(1, call[2], f"result {call[2]}") for call in calls]
    turns = [
        (1, 3, "user", "thanks"),
        (1, 2, "assistant", 'say "hi"\n'),
        (1, 0, "user", None),
    ]
    (row,) = chats.build_transcripts(
        table(spark, turns, TURNS_SCHEMA), run_link_calls(spark, calls, results)
    ).collect()
    parsed = json.loads(row.json)
    assert row.json == json.dumps(
        parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    messages = parsed["messages"]
    actual_order = [
        m["tool_calls"][0]["id"] if "tool_calls" in m else m["content"]
        for m in messages
    ]
    expected_steps = [
        text for call_id in "dcba" for text in (call_id, f"result {call_id}")
    ]
    assert actual_order == [
        None,
        "early",
        "result early",
        'say "hi"\n',
        *expected_steps,
        "thanks",
    ]
    arguments = messages[4]["tool_calls"][0]["function"]["arguments"]
    assert arguments == '{"a":{"b":"é","y":[2]},"z":1}'
    assert (row.n_messages, row.n_calls, row.problems) == (13, 5, [])


def test_depth_is_longest_dependency_chain_in_small_and_large_turns(spark, any_limits):
    rng, calls, expected = random.Random(0), [], {}
    for conv_id, n_calls in ((1, 8), (None, 60)):
        depths = []
        for i in range(n_calls):
            dependencies = rng.sample(range(i // 3), min(i // 3, 2))
            depths.append(max((depths[dep] + 1 for dep in dependencies), default=0))
            calls.append(
                (conv_id, None, str(i), "any", "{}", list(map(str, dependencies)))
            )
            expected[conv_id, str(i)] = depths[i]
        for call_id in ("loop", "behind"):
            calls.append((conv_id, None, call_id, "any", "{}", ["loop", "7"]))
            expected[conv_id, call_id] = None
    actual = {
        (row.conv_id, row.call_id): None if row.status == "cycle" else row.depth
        for row in run_link_calls(spark, calls, []).collect()
    }
    assert actual == expected


def test_orders_long_dependency_chain(spark):
    calls = [
        (1, 1, str(i), "any", "{}", [str(i - 1)] if i else []) for i in range(1000)
    ]
    result = run_link_calls(spark, calls[::-1], []).select("call_id", "depth")
    assert dict(result.collect()) == {str(i): i for i in range(1000)}


def test_splits_long_conversations_and_preserves_edge_case_turns(spark, tight_limits):
    turns = [(1, i // 2, "user", str(i // 2)) for i in range(250)]
    turns += [
        (None, None, None, "last"),
        (None, 5, "user", "x" * 200_000),
        (None, 5, "user", ""),
    ]
    transcripts = chats.build_transcripts(
        table(spark, turns[::-1], TURNS_SCHEMA), run_link_calls(spark, [], []), 100
    )
    parts = {
        (row.conv_id, row.part): [
            message["content"] for message in json.loads(row.json)["messages"]
        ]
        for row in transcripts.collect()
    }
    assert [len(parts[1, part]) for part in range(3)] == [100, 100, 50]
    assert parts[1, 0] + parts[1, 1] + parts[1, 2] == [turn[3] for turn in turns[:250]]
    assert (sorted(parts[None, 0][:2]), parts[None, 0][2]) == (
        ["", "x" * 200_000],
        "last",
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        chats.build_transcripts(
            table(spark, [], TURNS_SCHEMA), run_link_calls(spark, [], [])
        ).collect()
        == []
    )
