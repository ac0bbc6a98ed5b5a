"""Format chats with tool calls: link, order, validate and serialise.

Calls find their results by identifier, are ordered so that each one comes after the calls
whose results it uses, and are checked against the schemas of their tools.  Each becomes
one line of canonical JSON: sorted keys, no spare white space, numbers in one form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.frames import cut_lineage

KEY = ["conv_id", "call_id"]
ROW_CHARS = 4_000_000  # results of a call that are longer together are split over rows

# First words of Spark's names for the types of parsed values, and the types of a JSON schema.
TYPES = {"STRING": "string", "BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number", "BOOLEAN": "boolean",
         "ARRAY": "array", "OBJECT": "object", "VOID": "null"}
CHECKED = ("type", "enum", "properties", "required", "additionalProperties", "items")
REMARKS = ("title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "$schema", "$id", "$comment")
FIELDS, ITEMS, NAMES = "map<string, variant>", "array<variant>", "array<string>"
NODE = "struct<path: string, value: variant, schema: variant>"


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step``: 0 without needs, else one more than the last call needed.

    ``calls`` has the array ``needs`` of call ids of the same chat; unknown ones don't count.
    Calls that wait for each other in a circle, and those behind them, have no step.  There
    is one pass for each step of the longest chain.
    """
    known = calls.select(KEY).distinct()
    needs = calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct()
    needs = cut_lineage(needs.join(known.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_semi"))
    waiting, steps, step = cut_lineage(known), None, 0
    while not waiting.isEmpty():
        ready = waiting.join(needs, KEY, "left_anti")
        placed = cut_lineage(ready.withColumn("step", F.lit(step)))
        if placed.isEmpty():
            placed = waiting.withColumn("step", F.lit(None).cast("int"))
            return placed if steps is None else steps.union(placed)
        steps = placed if steps is None else steps.union(placed)
        waiting = cut_lineage(waiting.join(needs, KEY, "left_semi"))
        needs = cut_lineage(needs.join(placed.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_anti"))
        step += 1
    return known.withColumn("step", F.lit(0)) if steps is None else steps


def _value_errors(node: Column) -> Column:
    """What is wrong with one value under its own schema, without the values inside it."""
    path, value, schema = node["path"], node["value"], node["schema"]
    none = F.array().cast(NAMES)
    rules = F.map_keys(F.try_variant_get(schema, "$", FIELDS))

    def has(rule: str) -> Column:
        return F.coalesce(F.array_contains(rules, rule), F.lit(False))

    def fault(kind: str, found: Column) -> Column:
        return F.when(found, F.array(F.concat_ws(": ", F.lit(kind), path))).otherwise(none)

    def faults(kind: str, names: Column) -> Column:
        return F.transform(F.coalesce(names, none), lambda name: F.concat(F.lit(f"{kind}: "), F.concat_ws(".", path, name)))

    spark_type = F.schema_of_variant(value)
    kind = F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair))[F.regexp_extract(spark_type, "^[A-Z]+", 0)]
    whole = spark_type.rlike(r"^BIGINT$|^DECIMAL\(\d+,0\)$") | (
        (spark_type == "DOUBLE") & (F.try_variant_get(value, "$", "double") % 1 == 0))
    types = F.coalesce(F.try_variant_get(schema, "$.type", NAMES), F.array(F.try_variant_get(schema, "$.type", "string")))
    fits = F.exists(types, lambda t: F.coalesce((t == kind) | ((t == "integer") & whole), F.lit(False)))
    listed = F.array_contains(F.transform(F.try_variant_get(schema, "$.enum", ITEMS), lambda v: F.to_json(v)), F.to_json(value))
    names = F.map_keys(F.try_variant_get(value, "$", FIELDS))
    known = F.map_keys(F.try_variant_get(schema, "$.properties", FIELDS))
    closed = F.when(has("additionalProperties"), F.to_json(F.try_variant_get(schema, "$.additionalProperties", "variant")) == "false"
                    ).otherwise(path.isNull() | known.isNotNull())
    return F.concat(
        fault("type", has("type") & ~fits),
        fault("enum", has("enum") & ~F.coalesce(listed, F.lit(False))),
        faults("missing", F.array_except(F.try_variant_get(schema, "$.required", NAMES), names)),
        faults("unknown", F.when(closed, F.array_except(names, F.coalesce(known, none)))),
        faults("unsupported", F.array_except(rules, F.lit([*CHECKED, *REMARKS]))),
        fault("unsupported", rules.isNull() & (F.to_json(schema) != "true")))


def _inner_values(node: Column) -> Column:
    """The fields or items of a value that have a schema, with their paths."""
    path, value, schema = node["path"], node["value"], node["schema"]
    known = F.try_variant_get(schema, "$.properties", FIELDS)
    others = F.try_variant_get(schema, "$.additionalProperties", "variant")
    others = F.when(F.to_json(others) != "false", others)
    items = F.try_variant_get(schema, "$.items", "variant")
    fields = F.transform(F.map_entries(F.try_variant_get(value, "$", FIELDS)), lambda field: F.struct(
        F.concat_ws(".", path, field["key"]).alias("path"), field["value"].alias("value"),
        F.coalesce(known[field["key"]], others).alias("schema")))
    elements = F.transform(F.try_variant_get(value, "$", ITEMS), lambda item, i: F.struct(
        F.concat(path, F.lit("["), i, F.lit("]")).alias("path"), item.alias("value"), items.alias("schema")))
    return F.filter(F.coalesce(fields, elements, F.array().cast(f"array<{NODE}>")), lambda inner: inner["schema"].isNotNull())


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with JSON arguments under a JSON schema; empty if nothing is.

    Checked are types, listed values (``enum``), required and unknown fields, at every depth
    of the schema; an error names the path of its value.  Unknown fields are wrong unless
    ``additionalProperties`` allows them or an inner object lists no properties.  Other
    keywords that restrict a value aren't checked, and are the error ``unsupported``.
    """
    value, schema = F.try_parse_json(arguments), F.try_parse_json(parameters)
    root = F.struct(F.lit(None).cast("string").alias("path"), value.alias("value"), schema.alias("schema"))
    depths = F.sequence(F.lit(0), F.char_length(F.regexp_replace(parameters, r"[^{]", "")))  # an inner schema has a brace of its own
    errors = F.aggregate(
        depths, F.struct(F.array(root).alias("nodes"), F.array().cast(NAMES).alias("errors")),
        lambda state, _: F.struct(
            F.flatten(F.transform(state["nodes"], _inner_values)).alias("nodes"),
            F.concat(state["errors"], F.flatten(F.transform(state["nodes"], _value_errors))).alias("errors")),
        lambda state: F.array_sort(state["errors"]))
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(
        F.try_variant_get(value, "$", FIELDS).isNull(), F.array(F.lit("not a JSON object"))).when(
        schema.isNull(), F.array(F.lit("unsupported"))).otherwise(errors)


def results_by_call(results: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and the sorted array ``results`` of all distinct contents.

    A call whose results are longer than ``ROW_CHARS`` together has several rows, each with
    other results.  Results without an id are left out.
    """
    results = results.select(*KEY, "content").where("call_id IS NOT NULL")
    lengths = results.groupBy(*KEY, F.xxhash64("content")).agg(
        F.max(F.coalesce(F.char_length("content"), F.lit(0)) + 16).alias("length"))  # 16: what an element takes besides its text
    long = lengths.groupBy(KEY).agg(F.ceil(F.sum("length") / ROW_CHARS).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("content"), F.coalesce("parts", F.lit(1)))
    return results.join(long, KEY, "left").groupBy(*KEY, part.alias("part")).agg(
        F.array_sort(F.collect_set(F.struct("content")))["content"].alias("results")).drop("part")


def format_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each call, and for each result without a call.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text), needs (array of call ids);
    ``results``: conv_id, call_id, content; ``tools``: name, parameters (JSON schema as text).
    Other columns are left out.  Returned are ``conv_id``, ``step`` and ``turn`` (which
    order a chat), ``call_id``, ``errors`` and the JSON line ``message``.

    Exact copies of a call count once, as do those of a result with an id.  A message holds
    all results of its call, in order; if they are too long for one row, the call is repeated
    with the others.  Without a result, or without an id, the error is ``no result``.  A
    result whose call is missing has the error ``no call``.  Arguments that aren't JSON stay
    as text.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", "needs").distinct()
    answers = results_by_call(results)
    tools = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    linked = calls.join(call_steps(calls), KEY, "left").join(answers, KEY, "left").join(tools, "name", "left")
    errors = F.concat(
        argument_errors(F.col("arguments"), F.col("parameters")),
        F.when(F.col("results").isNull(), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("step").isNull() & F.col("call_id").isNotNull(), F.array(F.lit("circular needs"))).otherwise(
            F.array().cast("array<string>")))
    value = F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.array("arguments")))
    message = F.to_json(F.struct(value.alias("arguments"), "call_id", "name", "results"))
    formatted = linked.select("conv_id", "step", "turn", "call_id", errors.alias("errors"), message.alias("message"))
    lone = answers.join(calls, KEY, "left_anti").select(*KEY, F.explode("results").alias("content")).union(
        results.where("call_id IS NULL").select(*KEY, "content")).select(
        "conv_id", F.lit(None).cast("int").alias("step"), F.lit(None).cast("long").alias("turn"), "call_id",
        F.array(F.lit("no call")).alias("errors"), F.to_json(F.struct("call_id", F.array("content").alias("results"))).alias("message"))
    return formatted.unionByName(lone)
