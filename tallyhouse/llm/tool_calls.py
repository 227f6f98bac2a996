"""Chat formatting: link tool calls to their results, order and validate them, and serialize to canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may contain ``tool_calls`` (see ``CALLS_TYPE``;
``arguments`` is a JSON string and ``depends_on`` lists the ids of prerequisite calls) or, with the role ``tool``, hold
the result of the call ``tool_call_id``. Ids are scoped to a conversation. Only Spark expressions are used, and a long
conversation is never held in a single row or task.

Links, order and positions are computed on a narrow projection of the messages. Texts and arguments are never
materialized: they are re-read and sent directly to the task that serializes their part of the conversation.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    array_sort,
    asc_nulls_last,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    first,
    lit,
    size,
    struct,
    to_json,
    when,
    zip_with,
)

from tallyhouse.functions.json_values import (
    ESCAPED_DIGEST_MARKER,
    canonical_sql,
    parse_document_sql,
)
from tallyhouse.functions.sql import sql_let
from tallyhouse.llm.dependencies import CYCLE_LEVEL, compute_dependency_levels
from tallyhouse.llm.tool_schemas import violations
from tallyhouse.operators.joins import broadcast_if_small, join_lookup
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.updates import first_rejection_reason, union_all
from tallyhouse.session import configure_session, store

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
CALL_KEY = ["conversation", "call_id"]
PART_KEY = ["conv_id", "part"]


def link_tool_calls(
    messages: DataFrame, tools: Mapping[str, Mapping], part_messages: int = 256
) -> DataFrame:
    """Link tool calls to their results and return one validated, serialized row per message.

    The columns are ``conv_id``, a zero-based ``position``, ``turn``, ``role``, ``n_calls``, ``json``, ``issues`` and
    ``part``.

    ``tools`` maps each tool to the JSON Schema of its arguments. A message's calls are sorted by their longest
    dependency chain, which may span other messages, then by input order; calls in or downstream of a cycle come last.
    Results are moved directly after the calling message, in the same order. ``json`` is compact, has sorted keys
    (including within arguments) and omits null fields. Each conversation is split into parts of ``part_messages``
    messages, numbered from 0. ``messages`` is scanned more than once.

    Exact duplicate rows are removed; nothing else is dropped. If calls or results share an id, the first is linked.
    Problems are reported in ``issues``: ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments`` with the
    violated rule, ``missing_call_id``, ``duplicate_call_id``, ``missing_result``, ``unknown_dependency``,
    ``later_dependency``, ``circular_dependency``, ``orphan_result`` and ``duplicate_result``. Rows with a null
    ``conv_id`` form one conversation, null turns sort last, and ties are broken by content hash. Arguments exceeding
    the limits of Spark's JSON parser (16 MB, or a 50,000-character key) are kept as a string and flagged as malformed.
    """
    if part_messages < 1:
        raise ValueError("part_messages must be at least 1")
    messages = _with_digest(messages)
    message_ids = _extract_message_ids(messages)
    positions = _resolve_message_order(message_ids).withColumn(
        "part", expr(f"position DIV {part_messages}")
    )

    long_convs = (
        message_ids.groupBy("conv_id")
        .agg(F.sum("copies").alias("n_rows"))
        .filter(f"n_rows > {part_messages}")
    )
    long_convs = broadcast_if_small(long_convs.select("conv_id"))
    single_part, multi_part = (
        join_lookup(messages, long_convs, ["conv_id"], how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    multi_part = multi_part.dropDuplicates(["digest"]).join(
        positions.select("digest", "part"), "digest"
    )
    # Unlike a join, grouping messages with their positions preserves the partitioning by part,
    # which ``build_transcripts`` reuses.
    combined = union_all(
        [single_part.withColumn("part", lit(0)), multi_part, positions]
    ).repartition(*PART_KEY)
    agg_exprs = (
        first(name, ignorenulls=True).alias(name)
        for name in combined.drop(*PART_KEY, "digest").columns
    )
    return _serialize_messages(
        combined.groupBy(*PART_KEY, "digest").agg(*agg_exprs), tools
    )


def build_transcripts(linked_messages: DataFrame) -> DataFrame:
    """Aggregate linked messages into one JSON array per conversation part.

    The columns are ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``issues`` and ``json``.
    """
    return linked_messages.groupBy(PART_KEY).agg(
        count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        expr("array_sort(array_distinct(flatten(collect_set(issues)))) AS issues"),
        expr(
            "concat('[', array_join(sort_array(collect_list(struct(position, json))).json, ','), ']') AS json"
        ),
    )


def _with_digest(messages: DataFrame) -> DataFrame:
    """Select the message columns, add a ``digest`` that identifies exact duplicates, and remove null calls."""
    configure_session(messages.sparkSession)
    optional_columns = {"tool_calls": CALLS_TYPE, "tool_call_id": "string"}
    defaults = {
        name: lit(None).cast(dtype)
        for name, dtype in optional_columns.items()
        if name not in messages.columns
    }
    return (
        messages.withColumns(defaults)
        .select("conv_id", "turn", "role", "text", *optional_columns)
        .withColumn("digest", expr("unhex(md5(to_json(struct(*))))"))
        .withColumn("tool_calls", expr("array_compact(coalesce(tool_calls, array()))"))
    )


def _extract_message_ids(messages: DataFrame) -> DataFrame:
    """Return the ids in each distinct message, with ``place`` as a global row number by conversation and turn."""
    ids = messages.selectExpr(
        "conv_id",
        "turn",
        "digest",
        "role <=> 'tool' AS is_result",
        "tool_call_id AS call_id",
        "transform(tool_calls, call -> struct(call.id AS id, call.depends_on AS depends_on)) AS calls",
    )
    distinct = ids.groupBy(ids.columns).agg(count("*").alias("copies"))
    numbered = with_row_number(
        distinct, "place", ["conv_id", asc_nulls_last("turn"), "digest"], wide=True
    )
    return numbered.withColumn("conversation", struct("conv_id"))


def _resolve_message_order(message_ids: DataFrame) -> DataFrame:
    """Return each message's ``position``, ``call_order`` (call indices) and ``link_issues``, keyed by ``digest``."""
    results = message_ids.filter("is_result").select(*CALL_KEY, "place")
    calls = message_ids.selectExpr(
        "conversation", "place", "posexplode(calls) AS (given, call)"
    ).selectExpr(
        "conversation",
        "call.id AS call_id",
        "call.depends_on AS depends_on",
        "place",
        "struct(place, given) AS site",
    )
    first_calls = (
        calls.filter("call_id IS NOT NULL")
        .groupBy(CALL_KEY)
        .agg(F.min("site").alias("caller"))
    )
    first_results = results.groupBy(CALL_KEY).agg(F.min("place").alias("answer"))
    links = store(
        first_calls.join(first_results.hint("shuffle_hash"), CALL_KEY, "left")
    )

    dependencies = calls.selectExpr(
        "conversation", "place", "site", "explode(array_compact(depends_on)) AS call_id"
    )
    dependencies = store(
        join_lookup(dependencies, links, CALL_KEY).select("place", "site", "caller")
    )
    levels = compute_dependency_levels(
        dependencies.selectExpr("site AS node", "caller AS needed")
    ).toDF("site", "level")
    calls = join_lookup(
        join_lookup(calls.drop("depends_on"), links, CALL_KEY), levels, ["site"]
    ).fillna({"level": 0})

    attribute_dfs = [
        message_ids.select("place", "conv_id", "digest"),
        calls.selectExpr("place", "struct(level, site.given) AS call"),
        calls.filter("caller = site AND answer IS NOT NULL").selectExpr(
            "answer AS place", "struct(site.place, level, site.given) AS behind"
        ),
        _find_link_issues(calls, dependencies, join_lookup(results, links, CALL_KEY)),
    ]
    by_message = union_all(attribute_dfs).groupBy("place")
    message_attributes = by_message.agg(
        F.max("conv_id").alias("conv_id"),
        F.max("digest").alias("digest"),
        expr(
            "coalesce(max(behind), struct(place, -1L AS level, 0 AS given)) AS behind"
        ),
        expr("sort_array(collect_list(call)).given AS call_order"),
        collect_set("issue").alias("link_issues"),
    )
    ordered = with_row_number(
        message_attributes.drop("place"), "serial", ["behind"], wide=True
    )
    conv_offsets = broadcast_if_small(
        message_ids.groupBy("conv_id").agg(F.min("place").alias("first"))
    )
    return join_lookup(
        ordered, conv_offsets, ["conv_id"], how="inner", nulls_match=True
    ).selectExpr(
        "conv_id", "digest", "serial - first AS position", "call_order", "link_issues"
    )


def _find_link_issues(
    calls: DataFrame, dependencies: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each link ``issue`` with its message's ``place``. All inputs must already be joined to their links."""
    call_rules = {
        "missing_call_id": "call_id IS NULL",
        "duplicate_call_id": "caller != site",
        "missing_result": "answer IS NULL",
    }
    checks = [
        (calls, call_rules),
        (calls, {"circular_dependency": f"level = {CYCLE_LEVEL}"}),
        (
            dependencies,
            {
                "unknown_dependency": "caller IS NULL",
                "later_dependency": "caller.place > place",
            },
        ),
        (
            results,
            {"orphan_result": "caller IS NULL", "duplicate_result": "answer != place"},
        ),
    ]
    return union_all(
        df.select("place", first_rejection_reason(rules).alias("issue"))
        for df, rules in checks
    ).dropna()


def _serialize_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Serialize messages with resolved positions to JSON, validating their calls and sorting them by ``call_order``."""
    value_sql = parse_document_sql("call.arguments", raises=False)
    arguments_sql = sql_let(
        "value", value_sql, f"struct(value, {canonical_sql('value')} AS json)"
    )
    parsed_args = expr(f"transform(calls, call -> {arguments_sql})")
    serialized = zip_with(
        "calls",
        parsed_args,
        lambda call, args: _validate_and_serialize_call(call, args, tools),
    )
    ordered = messages.withColumn(
        "calls", expr("transform(call_order, given -> tool_calls[given])")
    )
    return ordered.withColumn("read", serialized).select(
        "conv_id",
        "position",
        "turn",
        "role",
        size("calls").alias("n_calls"),
        _json_object(
            content=_to_json(col("text")),
            role=_to_json(col("role")),
            tool_call_id=_to_json(col("tool_call_id")),
            tool_calls=expr(
                "IF(size(read) > 0, concat('[', array_join(read.json, ','), ']'), NULL)"
            ),
        ).alias("json"),
        expr("array_sort(array_union(flatten(read.issues), link_issues)) AS issues"),
        "part",
    )


def _validate_and_serialize_call(
    call: Column, arguments: Column, tools: Mapping[str, Mapping]
) -> Column:
    """Return a struct of the call's ``json`` and ``issues``.

    Arguments that are invalid JSON, or too deeply nested to canonicalize, are kept as a string.
    """
    schema_issues = when(
        call["name"].isNull() | ~call["name"].isin(list(tools)), lit(["unknown_tool"])
    )
    for name, schema in tools.items():
        schema_issues = schema_issues.when(
            call["name"] == name,
            violations(arguments["value"], schema, "invalid_arguments $"),
        )
    parse_issues = array(when(arguments["value"].isNull(), "malformed_arguments"))

    is_canonicalized = ~arguments["json"].contains(f'"{ESCAPED_DIGEST_MARKER}')
    dependencies = array_sort(array_distinct(array_compact(call["depends_on"])))
    call_json = _json_object(
        arguments=when(is_canonicalized, arguments["json"]).otherwise(
            _to_json(call["arguments"])
        ),
        depends_on=when(array_size(dependencies) > 0, to_json(dependencies)),
        id=_to_json(call["id"]),
        name=_to_json(call["name"]),
    )
    return struct(
        call_json.alias("json"),
        concat(schema_issues, array_compact(parse_issues)).alias("issues"),
    )


def _to_json(text: Column) -> Column:
    return to_json(text.cast("variant"))


def _json_object(**members: Column) -> Column:
    """Build a JSON object with sorted keys from JSON-encoded member values."""
    pairs = [concat(lit(f'"{key}":'), members[key]) for key in sorted(members)]
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))
