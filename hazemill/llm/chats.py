"""Serialize conversations with tool calls to canonical JSON using only DataFrame functions.

Agent logs store turns, tool calls and tool results separately and unordered. Each call is joined
to its result, ordered after its dependencies, and validated against its tool's schema. Canonical
JSON has sorted keys and no extra whitespace, so equal conversations serialize identically.
"""

from collections.abc import Iterator
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.values import case_when
from hazemill.llm.columns import bind_once
from hazemill.llm.json_schema import matches_schema
from hazemill.operators.joins import join_lookup
from hazemill.operators.series import with_row_number
from hazemill.session import allow_duplicate_json_keys, max_group_rows
from hazemill.sources.scratch import spool

OK = "ok"

_MESSAGE_ORDER = ("no_turn", "turn", "step", "tie")
_KEEP_NULLS = {"ignoreNullFields": "false"}
# Sentinel depth: calls that cannot be topologically sorted come last in their turn.
_MAX_DEPTH = 2**29
# Turns with at most this many dependencies are sorted within a single row, at quadratic cost.
_MAX_DEPENDENCIES_PER_ROW = 1024


def link_calls(
    calls_df: DataFrame, results_df: DataFrame, schemas: dict[str, dict[str, Any]]
) -> DataFrame:
    """Join each distinct call to its result's ``content`` and compute its ``depth`` and ``status``.

    ``calls_df`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (a JSON string) and
    ``after`` (the ids of the calls it depends on); ``results_df`` has ``conv_id``, ``call_id`` and
    ``content``. Depth is the length of the call's longest dependency chain within the turn.

    The status is the first match among: bad_id (null, or shared by different calls), unknown_tool,
    bad_json, bad_arguments, missing_dependency (unknown, or in a later turn), cycle (in or
    downstream of one), no_result, conflicting_results (the minimum content is returned) and ok.
    A result with no matching call gets a row with status no_call.

    Duplicate rows count once, duplicate JSON keys take the last value, and other columns are
    ignored.
    """
    allow_duplicate_json_keys(calls_df.sparkSession)
    columns = ("conv_id", "turn", "call_id", "name", "arguments", "after")
    calls_df = spool(
        calls_df.select(*columns).distinct().withColumn("key", _key("call_id"))
    )
    ids_df = calls_df.groupBy("key").agg(
        F.count("*").alias("uses"), F.min("turn").alias("issued")
    )
    deduped_results_df = results_df.groupBy(_key("call_id").alias("key")).agg(
        F.min("content").alias("content"),
        (F.min(F.struct("content")) != F.max(F.struct("content"))).alias("conflicting"),
    )
    joined_df = reduce(
        lambda left_df, right_df: left_df.join(
            right_df.hint("shuffle_hash"), "key", "left"
        ),
        (ids_df, deduped_results_df, _resolve_dependencies(calls_df, ids_df)),
        calls_df.withColumn("parsed", _parsed("arguments")),
    )

    name, parsed = F.col("name"), F.col("parsed")
    is_valid = case_when(
        (name == tool, matches_schema(parsed, schema))
        for tool, schema in schemas.items()
    )
    error_conditions = {
        "bad_id": F.isnull("call_id") | (F.col("uses") > 1),
        "unknown_tool": name.isNull() | ~name.isin(list(schemas)),
        "bad_json": parsed.isNull(),
        "bad_arguments": ~is_valid.cast("boolean"),
        "missing_dependency": F.col("unmet"),
        "cycle": F.col("depth") == _MAX_DEPTH,
        "no_result": F.isnull("conflicting"),
        "conflicting_results": F.col("conflicting"),
    }
    linked_df = joined_df.select(
        *("conv_id", "turn", "call_id", "name", "content"),
        F.coalesce(F.to_json(parsed), "arguments").alias("arguments"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        (F.isnotnull("call_id") & F.isnotnull("conflicting")).alias("answered"),
        case_when((cond, label) for label, cond in error_conditions.items())
        .otherwise(OK)
        .alias("status"),
    )
    call_keys_df = calls_df.filter("call_id IS NOT NULL").select("key")
    unmatched_df = deduped_results_df.join(call_keys_df, "key", "anti").select(
        "key.*",
        "content",
        F.lit(True).alias("answered"),
        F.lit("no_call").alias("status"),
    )
    return spool(linked_df.unionByName(unmatched_df, allowMissingColumns=True))


def build_transcripts(
    turns_df: DataFrame, linked_df: DataFrame, max_messages: int = 10_000
) -> DataFrame:
    """Build the canonical ``json`` and the message and call counts per ``conv_id`` and ``part``.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``linked_df`` is the output of
    ``link_calls``. A turn's text comes first, followed by its calls and their results in depth
    order. Null turn numbers and unmatched results sort last, and ties are broken by message hash.
    Conversations longer than ``max_messages`` are split into parts to bound row size.

    Null roles and texts become JSON nulls, null ids form one conversation, duplicate turns are
    kept, and texts are never truncated. ``problems`` lists the statuses other than ok. Other
    columns are ignored, and empty input produces empty output.
    """
    messages_df = _build_messages(turns_df, linked_df)
    counts_df = messages_df.groupBy("conversation").count()
    oversized_df = spool(
        counts_df.filter(F.col("count") > max_messages).select("conversation")
    )
    parts_df = join_lookup(
        messages_df, oversized_df, ["conversation"], "anti"
    ).withColumn("part", F.lit(0))
    if not oversized_df.isEmpty():
        to_split_df = join_lookup(messages_df, oversized_df, ["conversation"], "semi")
        parts_df = parts_df.unionByName(_assign_parts(to_split_df, max_messages))

    sorted_messages = F.sort_array(F.collect_list(F.struct(*_MESSAGE_ORDER, "json")))[
        "json"
    ]
    transcript = F.concat(
        F.lit('{"messages":['), F.array_join(sorted_messages, ","), F.lit("]}")
    )
    error_status = F.nullif(F.col("status"), F.lit(OK))
    return parts_df.groupBy(
        "conversation.conv_id", F.col("part").cast("long").alias("part")
    ).agg(
        transcript.alias("json"),
        F.count("*").alias("n_messages"),
        F.count_if(F.col("status") != "no_call").alias("n_calls"),
        F.sort_array(F.collect_set(error_status)).alias("problems"),
    )


def _key(call_id_col: str) -> Column:
    """Build the (conv_id, call_id) join key. Using a struct makes the join null-safe."""
    return F.struct("conv_id", F.col(call_id_col).alias("call_id"))


def _parsed(json_col: str) -> Column:
    """Parse JSON to a variant, or null if invalid. Wrapping in an array detects trailing data."""
    as_array = F.try_parse_json(F.concat(F.lit("["), json_col, F.lit("]"))).cast(
        "array<variant>"
    )
    return F.when(F.array_size(as_array) == 1, F.try_parse_json(json_col))


def _resolve_dependencies(calls_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Compute the ``depth`` and the ``unmet`` dependency flag for calls with dependencies.

    Calls are topologically sorted within their turn. This takes one shuffle regardless of chain
    length, except for turns with too many dependencies to collect into a single row.
    """
    deps_df = calls_df.select(
        "key", "conv_id", "turn", F.explode(F.array_compact("after")).alias("id")
    )
    issued_df = ids_df.select(
        F.col("key").alias("needs"), "issued", F.lit(True).alias("exists")
    )
    edges_df = spool(
        deps_df.withColumn("needs", _key("id")).join(issued_df, "needs", "left")
    )
    is_unmet = F.isnull("exists") | (F.col("issued") > F.col("turn"))

    scope = F.struct("conv_id", "turn").alias("scope")
    turn_edges_df = edges_df.filter("exists AND issued <=> turn").select(
        scope, "key", "needs"
    )
    limit = min(_MAX_DEPENDENCIES_PER_ROW, max_group_rows(calls_df.sparkSession))
    large_turns_df = spool(
        turn_edges_df.groupBy("scope")
        .count()
        .filter(F.col("count") > limit)
        .select("scope")
    )
    depths_df = reduce(
        DataFrame.union,
        _compute_depths_with_joins(
            join_lookup(turn_edges_df, large_turns_df, ["scope"], "semi").drop("scope")
        ),
        _compute_depths_with_arrays(
            join_lookup(turn_edges_df, large_turns_df, ["scope"], "anti")
        ),
    )
    unmet_df = edges_df.filter(is_unmet).select("key", F.lit(True).alias("unmet"))
    grouped = depths_df.unionByName(unmet_df, allowMissingColumns=True).groupBy("key")
    return grouped.agg(F.max("depth").alias("depth"), F.max("unmet").alias("unmet"))


def _compute_depths_with_arrays(edges_df: DataFrame) -> DataFrame:
    """Compute call depths by running Kahn's algorithm on each turn's dependency array.

    Each call starts at ``_MAX_DEPTH`` and is resolved once all its dependencies are. Unresolved
    calls are in or downstream of a cycle. Index 0 represents calls with no dependencies.
    """
    # Wrap ids in structs for null-safe equality.
    endpoints = (F.struct(f"{name}.call_id").alias(name) for name in ("key", "needs"))
    turns_df = edges_df.groupBy("scope").agg(
        F.collect_list(F.struct(*endpoints)).alias("edges")
    )
    callers = F.col("callers")
    root_depth = F.array(F.lit(0))

    def find_dependency_indices(caller: Column) -> Column:
        edges = F.filter("edges", lambda edge: edge["key"] == caller)
        return F.transform(
            edges, lambda edge: F.array_position(callers, edge["needs"]).cast("int")
        )

    def resolve_depths(dependencies: Column) -> Column:
        def update_depths(depths: Column, _: Column) -> Column:
            def compute_depth(indices: Column) -> Column:
                max_parent_depth = F.array_max(
                    F.transform(indices, lambda i: F.get(depths, i))
                )
                return F.least(max_parent_depth + 1, F.lit(_MAX_DEPTH))

            return F.concat(root_depth, F.transform(dependencies, compute_depth))

        initial = F.concat(
            root_depth, F.array_repeat(F.lit(_MAX_DEPTH), F.size(dependencies))
        )
        return F.slice(
            F.aggregate(dependencies, initial, update_depths), 2, F.size(dependencies)
        )

    depths = bind_once(
        F.transform(callers, find_dependency_indices), resolve_depths
    ).alias("depth")
    depths_df = turns_df.withColumn("callers", F.array_distinct("edges.key")).select(
        "scope.conv_id", F.inline(F.arrays_zip(callers, depths))
    )
    return depths_df.select(_key("callers.call_id").alias("key"), "depth")


def _compute_depths_with_joins(edges_df: DataFrame) -> Iterator[DataFrame]:
    """Run Kahn's algorithm with iterative joins, for turns of any size.

    A call's depth is the maximum yielded for it. Each iteration removes edges to calls with no
    remaining dependencies; edges that are never removed are in or downstream of a cycle.
    """
    depth, prev_count = 0, None
    while count := edges_df.count():
        depth = _MAX_DEPTH if count == prev_count else depth + 1
        yield edges_df.select("key", F.lit(depth).alias("depth"))
        if count == prev_count:
            return
        blocked_df = edges_df.select(F.col("key").alias("needs")).distinct()
        edges_df = spool(edges_df.join(blocked_df, "needs", "semi"))
        prev_count = count


def _build_messages(turns_df: DataFrame, linked_df: DataFrame) -> DataFrame:
    """Serialize each turn, call and result as a JSON message. Fields are listed in sorted order."""

    def to_messages(
        df: DataFrame, step: Column, status: Column, *fields: Column
    ) -> DataFrame:
        return df.select(
            F.struct("conv_id").alias("conversation"),
            F.isnull("turn").alias("no_turn"),
            "turn",
            step.alias("step"),
            status.cast("string").alias("status"),
            F.to_json(F.struct(*fields), _KEEP_NULLS).alias("json"),
        )

    step = 2 * F.coalesce("depth", F.lit(_MAX_DEPTH))
    status = F.col("status")
    function = F.struct("arguments", "name").alias("function")
    call = F.struct(
        function, F.col("call_id").alias("id"), F.lit("function").alias("type")
    )
    texts_df = to_messages(
        turns_df, F.lit(0), F.lit(None), F.col("text").alias("content"), F.col("role")
    )
    calls_df = to_messages(
        linked_df.filter(status != "no_call"),
        step + 1,
        status,
        F.lit("assistant").alias("role"),
        F.array(call).alias("tool_calls"),
    )
    results_df = to_messages(
        linked_df.filter("answered"),
        step + 2,
        F.when(status == "no_call", status),
        F.col("content"),
        F.lit("tool").alias("role"),
        F.col("call_id").alias("tool_call_id"),
    )
    return (
        texts_df.union(calls_df).union(results_df).withColumn("tie", F.xxhash64("json"))
    )


def _assign_parts(messages_df: DataFrame, max_messages: int) -> DataFrame:
    """Assign each message a ``part`` number without shuffling a whole conversation to one task."""
    with_ids_df = spool(messages_df.withColumn("row", F.monotonically_increasing_id()))
    numbered_df = spool(
        with_row_number(with_ids_df, ["conversation", *_MESSAGE_ORDER, "row"], "number")
    )
    offsets_df = numbered_df.groupBy("conversation").agg(F.min("number").alias("first"))
    part = F.floor((F.col("number") - F.col("first")) / max_messages)
    return join_lookup(numbered_df, offsets_df, ["conversation"]).select(
        *messages_df.columns, part.alias("part")
    )
