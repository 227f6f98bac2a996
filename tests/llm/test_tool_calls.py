"""Tests for tool-call linking. All chat turns, tools and malformed arguments are synthetic."""

import json
import random
from graphlib import TopologicalSorter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.json_values import parse_document
from tallyhouse.llm import dependencies
from tallyhouse.llm.tool_calls import CALLS_TYPE, link_tool_calls, build_transcripts
from tallyhouse.llm.tool_schemas import violations
from tests.helpers import largest_task_share, count_shuffled_rows, table, values
from tests.llm import brute_force
from tests.llm.corpus import with_clashing_columns

MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
FORECAST_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 14},
        "unit": {"enum": ["C", 1, None]},
        "stops": {
            "type": ["array", "null"],
            "maxItems": 2,
            "items": {"type": "object", "required": ["at"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"forecast": FORECAST_SCHEMA, "echo": {}}


def call(call_id, *depends_on, name="echo", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_message(conv_id, turn, *calls):
    return (conv_id, turn, "assistant", None, list(calls), None)


def make_tool_response(conv_id, turn, call_id):
    return (conv_id, turn, "tool", "ok", None, call_id)


def run_link_tool_calls(spark, rows):
    messages = with_clashing_columns(table(spark, MESSAGES_SCHEMA, rows))
    return link_tool_calls(messages, TOOLS).orderBy("conv_id", "position")


def test_arguments_are_validated_against_schema(spark):
    cases = {
        '{"city": "Oslo", "days": 1.4e1, "unit": 1e0, "stops": null}': [],
        '{"city": "Oslo", "unit": null, "stops": [{"at": null}]}': [],
        "[]": ["$: type"],
        '{"town": "Oslo"}': ["$: additionalProperties", "$.city: required"],
        '{"city": "o", "days": 0.5}': [
            "$.city: pattern",
            "$.city: minLength",
            "$.days: type",
            "$.days: minimum",
        ],
        '{"city": null, "days": "3", "unit": "1"}': [
            "$.city: type",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"city": 1e5, "days": 1e400}': ["$.city: type", "$.days: maximum"],
        '{"city": "Oslo", "stops": [1, {}, {}]}': [
            "$.stops: maxItems",
            "$.stops[]: type",
            "$.stops[].at: required",
        ],
    }
    texts = table(spark, "text string", [(text,) for text in cases])
    assert (
        dict(
            zip(
                cases,
                values(
                    texts.select(violations(parse_document("text"), FORECAST_SCHEMA))
                ),
            )
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        violations(col("value"), {"oneOf": []})


def test_numbers_are_compared_at_full_precision(spark):
    schema = {"type": "integer", "minimum": 0, "maximum": 9007199254740992}
    cases = {
        "9007199254740992": [],
        "9007199254740993": ["$: maximum"],
        "900719925474099.20e1": [],
        "-0.0": [],
    }
    cases |= {
        "1.00000000000000001": ["$: type"],
        "-1e-400": ["$: type", "$: minimum"],
        "1e-400": ["$: type"],
    }
    texts = table(spark, "text string", zip(cases))
    assert (
        dict(
            zip(cases, values(texts.select(violations(parse_document("text"), schema))))
        )
        == cases
    )


def test_arguments_exceeding_parser_limits_flag_only_their_message(spark):
    arguments = json.dumps({"k" * 60_000: 1})
    call_message, response = run_link_tool_calls(
        spark,
        [
            make_tool_call_message(1, 0, call("a", arguments=arguments)),
            make_tool_response(1, 1, "a"),
        ],
    ).collect()
    assert (call_message.issues, response.issues) == (["malformed_arguments"], [])
    assert json.loads(call_message.json)["tool_calls"][0]["arguments"] == arguments


def test_conversation_is_serialized_to_canonical_json(spark):
    arguments = ' {"days": 1.0e1, "city":"\\u00d8 \\"x\\"", "z": {"b": 1, "a": [0.50, 12345678901234567890123]}} '
    rows = [
        make_tool_response(1, 2, "late"),
        (1, 3, "user", "Still there?", None, None),
        make_tool_response(1, 4, "early"),
        make_tool_call_message(
            1, 1, call("late", "early", "early"), call("early", arguments=arguments)
        ),
        (1, 0, "user", 'Say "hi"\n🌶', None, None),
    ]
    parsed = {
        "city": 'Ø "x"',
        "days": 10,
        "z": {"a": [0.5, 12345678901234567890123], "b": 1},
    }
    calls = [
        {"arguments": parsed, "id": "early", "name": "echo"},
        {"arguments": {}, "depends_on": ["early"], "id": "late", "name": "echo"},
    ]
    expected = [
        {"role": "user", "content": 'Say "hi"\n🌶'},
        {"role": "assistant", "tool_calls": calls},
        *(
            {"role": "tool", "content": "ok", "tool_call_id": call_id}
            for call_id in ("early", "late")
        ),
        {"role": "user", "content": "Still there?"},
    ]
    expected_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert build_transcripts(run_link_tool_calls(spark, rows)).collect() == [
        (1, 0, 5, 2, [], expected_json)
    ]


def test_random_dependencies_are_sorted_topologically(spark):
    rng, rows, expected = random.Random(15), [], []
    for conv_id in range(30):
        ids = [f"c{i}" for i in range(rng.randint(1, 9))]
        depends_on = {
            call_id: rng.sample(ids[:i], rng.randint(0, min(i, 2)))
            for i, call_id in enumerate(ids)
        }
        rng.shuffle(ids)
        rows += [
            make_tool_call_message(
                conv_id, 0, *(call(call_id, *depends_on[call_id]) for call_id in ids)
            )
        ]
        rows += [
            make_tool_response(conv_id, rng.randint(1, 3), call_id) for call_id in ids
        ]
        sorter = TopologicalSorter(depends_on)
        sorter.prepare()
        while ready := sorted(sorter.get_ready(), key=ids.index):
            expected += ready
            sorter.done(*ready)
    messages = run_link_tool_calls(spark, rows).collect()
    parsed = [json.loads(message.json) for message in messages]
    assert [
        tool_call["id"]
        for message in parsed
        for tool_call in message.get("tool_calls", [])
    ] == expected
    assert [
        message["tool_call_id"] for message in parsed if message["role"] == "tool"
    ] == expected
    assert not any(message.issues for message in messages)


def test_random_conversations_match_brute_force_linker(spark, many_tasks):
    rng, rows = random.Random(16), []
    for conv_id in range(60):
        ids = [None, *(f"c{i}" for i in range(rng.randint(2, 14)))]
        for turn in range(rng.randint(1, 12)):
            calls = [
                call(*rng.choices(ids, k=rng.choice([1, 2, 2, 3])))
                for _ in range(rng.randint(1, 4))
            ]
            rows.append(
                rng.choice(
                    [
                        make_tool_call_message(conv_id, turn, *calls),
                        make_tool_response(conv_id, turn, rng.choice(ids)),
                    ]
                )
            )
    actual = link_tool_calls(
        table(spark, MESSAGES_SCHEMA, rows + rows[::7]), TOOLS, part_messages=6
    ).collect()
    expected = [(*row, row[1] // 6) for row in brute_force.link_messages(rows)]
    assert sorted(map(tuple, actual)) == expected
    assert len({issue for row in actual for issue in row.issues}) == 8


def test_long_dependency_chain_resolves_in_logarithmic_iterations(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "store", Mock(wraps=dependencies.store))
    chain = [call("0"), *(call(str(i + 1), str(i)) for i in range(10_000))]
    [message] = run_link_tool_calls(
        spark,
        [make_tool_call_message(1, 0, *random.Random(17).sample(chain, len(chain)))],
    ).collect()
    assert [
        tool_call["id"] for tool_call in json.loads(message.json)["tool_calls"]
    ] == [tool_call["id"] for tool_call in chain]
    assert message.issues == ["missing_result"] and dependencies.store.call_count <= 16


def test_build_transcripts_adds_no_shuffle(spark, many_tasks):
    messages = link_tool_calls(
        table(
            spark,
            MESSAGES_SCHEMA,
            [make_tool_call_message(1, 0, call("a")), make_tool_response(1, 1, "a")],
        ),
        TOOLS,
    )
    assert count_shuffled_rows(build_transcripts(messages)) == count_shuffled_rows(
        messages
    )


def test_reports_all_issues_without_dropping_messages(spark):
    cases = [
        (
            make_tool_call_message(1, 0, call("a", name="fly")),
            ["missing_result", "unknown_tool"],
        ),
        (
            make_tool_call_message(2, 0, call("a", name="forecast")),
            ["invalid_arguments $.city: required", "missing_result"],
        ),
        (
            make_tool_call_message(3, 0, call(None, arguments='{"cut')),
            ["malformed_arguments", "missing_call_id"],
        ),
        (
            make_tool_call_message(4, 0, call("a", "b"), call("b", "a")),
            ["circular_dependency", "missing_result"],
        ),
        (
            make_tool_call_message(5, 0, call("a", "b", "nobody")),
            ["circular_dependency", "later_dependency", "unknown_dependency"],
        ),
        (make_tool_response(5, 1, "a"), []),
        (make_tool_response(5, 2, "a"), ["duplicate_result"]),
        (
            make_tool_call_message(5, 3, call("b", "a")),
            ["circular_dependency", "missing_result"],
        ),
        (make_tool_call_message(5, 4, call("a")), ["duplicate_call_id"]),
        (make_tool_response(6, 0, "a"), ["orphan_result"]),
        (make_tool_response(6, 1, None), ["orphan_result"]),
        (
            make_tool_call_message(7, 0, call("a", "b")),
            ["later_dependency", "missing_result"],
        ),
        (make_tool_call_message(7, 1, call("b")), ["missing_result"]),
    ]
    assert values(
        run_link_tool_calls(spark, [row for row, _ in cases]).select("issues")
    ) == [issues for _, issues in cases]


def test_link_tool_calls_handles_edge_case_rows(spark):
    same_turn_rows = [
        (1, 0, "user", text, None, None) for text in ("", "x" * 2_000_000)
    ]
    null_calls_row = (1, None, "assistant", None, [None, {"depends_on": [None]}], None)
    messages = run_link_tool_calls(
        spark,
        [(None,) * 6, (None,) * 6, null_calls_row, *same_turn_rows, *same_turn_rows],
    ).collect()
    assert [message[:3] for message in messages] == [
        (None, 0, None),
        (1, 0, 0),
        (1, 1, 0),
        (1, 2, None),
    ]
    assert (messages[0].json, messages[3].json) == (
        "{}",
        '{"role":"assistant","tool_calls":[{}]}',
    )
    assert {json.loads(message.json)["content"] for message in messages[1:3]} == {
        row[3] for row in same_turn_rows
    }
    assert build_transcripts(run_link_tool_calls(spark, [])).collect() == []


def test_large_conversation_is_split_across_tasks_and_parts(spark, many_tasks):
    messages = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS conv_id", "id AS turn"
    )
    ordered = link_tool_calls(
        messages.selectExpr("*", "'user' AS role", "'' AS text"), {}, part_messages=10
    )
    assert ordered.filter("conv_id = 0 AND turn = 3 * position").count() == 3000
    parts = build_transcripts(ordered).filter("conv_id = 0")
    assert (
        values(parts.select("n_messages")) == [10] * 300
        and largest_task_share(parts) < 0.25
    )
