"""Mixing, nearest neighbours and tool chats on small tables built here."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import mixture, neighbours, tool_chats


def test_targets_stop_at_twice_the_size():
    targets = mixture.share_out({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 315)
    assert targets["a"] == 20 and targets["b"] == pytest.approx(295 * 2 / 3) and targets["c"] == pytest.approx(295 / 3)


def test_flow_repeats_only_when_fresh_words_run_out():
    taken = mixture.route({("a",): 100, ("a", "b"): 100, ("b",): 100}, {"a": 150.0, "b": 100.0})
    assert sum(taken.values()) == pytest.approx(250) and max(taken.values()) <= 100 + 1e-6
    taken = mixture.route({("a",): 100, ("a", "b"): 50}, {"a": 230.0, "b": 50.0})
    assert taken[("a",)] == pytest.approx(180, abs=20.1) and sum(taken.values()) == pytest.approx(280)


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 30).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.concat(F.lit("s"), F.col("id") % 4)).alias("source"),
        F.lit(0).alias("members"), F.lit(0).alias("place"))
    rows = mixture.mix_by_source(docs).collect()
    assert len(rows) == 6000 and rows[0].asDict().keys() == {*docs.columns, "mix"}
    taken, target = {}, {}
    for r in rows:
        assert r.mix.copies in (0, 1, 2) and r.mix.size == r.doc_id % 30
        taken[r.source] = taken.get(r.source, 0) + r.mix.size * r.mix.copies
        target[r.source] = r.mix.targets[0]
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.mix.size for r in rows))
    assert mixture.mixed_documents(docs).columns == docs.columns
    assert sorted(map(str, rows)) == sorted(map(str, mixture.mix_by_source(docs.repartition(3)).collect()))


def test_large_documents_and_repeated_ids_keep_the_mix_on_target(spark, data_root):
    def gaps(docs):
        taken, rows = {}, mixture.mix_by_source(docs).collect()
        for r in rows:
            size, target, words = taken.get(r.source, (0, 0, 0))
            taken[r.source] = r.mix.source_sizes[0], r.mix.targets[0], words + r.mix.size * r.mix.copies
        return [abs(words - target) / target for _, target, words in taken.values() if target]

    assert max(gaps(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))) < 0.02
    sizes = [5000, 900, 70, 8, 1] * 40
    rows = [(None if k % 3 else 7, f"{k} " + "w " * size, "ab"[k % 2]) for k, size in enumerate(sizes)]
    assert max(gaps(spark.createDataFrame(rows, "doc_id long, text string, source string"))) < 0.001


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a"), (3, "a b c", "a"), (3, "a b c", "a")], "doc_id long, text string, source string")
    assert {(r.doc_id, r.mix.size) for r in mixture.mix_by_source(docs).collect()} == {(1, 0), (2, 0), (3, 3)}
    assert mixture.mix_by_source(docs.where("false")).collect() == []


def plain_nearest(vectors: dict, query: int, k: int) -> list[int]:
    others = [(math.dist(vectors[query], v), i) for i, v in vectors.items() if i != query]
    return [i for _, i in sorted(others)[:k]]


def test_neighbours_against_all_distances(spark, monkeypatch):
    """Clustered vectors, a third of them equal; lists are small and split, and few are searched."""
    monkeypatch.setattr(neighbours, "ROWS_OF_A_LIST", 40)
    monkeypatch.setattr(neighbours, "ROWS_AT_ONCE", 50)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    data = {i: [float(x) for x in np.float32(centres[i % 12] + 0.4 * rng.normal(size=24))] for i in range(2000)}
    data |= {i: data[1] for i in range(0, 2000, 3)}
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [1.0, None] * 12), (5004, [float("inf")] * 24), (5010, [1.0])]
    table = spark.createDataFrame([*data.items(), *odd], "vec_id long, embedding array<float>").withColumn("list", F.lit(1))
    found = {}
    for r in neighbours.nearest(table, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id]) and r.score == pytest.approx(math.dist(data[r.query_id], data[r.vec_id]))
    assert found.keys() == {i for i in data if i % 20 == 0}
    right = sum(len(set(ids) & set(plain_nearest(data, q, 10))) for q, ids in found.items())
    assert right >= 0.95 * 10 * len(found)
    assert found[0] == plain_nearest(data, 0, 10)  # ties go to the smallest ids


def test_neighbours_in_tiny_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 3.0])], "vec_id long, embedding array<float>")
    rows = neighbours.nearest(table, F.col("id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in rows] == [(1, 1.0), (2, 3.0)]
    assert neighbours.nearest(table.where("false"), F.lit(True)).collect() == []


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """Made-up calls of two tools."""
    calls = spark.createDataFrame([
        (1, 1, "a", "add", '{"y": 2.50, "x": 1}', []),
        (1, 1, "a", "add", '{"y": 2.50, "x": 1}', []),
        (1, 2, "b", "add", '{"x": "one"}', ["a", "unknown"]),
        (1, 3, "c", "find", '{"z": 1}', ["b", "a"]),
        (1, 4, "d", "none", "{}", ["e"]),
        (1, 5, "e", "find", "not json", ["d"]),
        (2, 1, "a", "find", None, None),
        (2, 2, None, "find", '{}', None)],
        "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", "3.5"), (1, "a", "9"), (1, "b", None), (2, "x", "lost")], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([
        ("add", '{"properties":{"x":{"type":"number"},"y":{"type":"number"}},"required":["x","y"]}'), ("find", "{}")],
        "name string, parameters string")
    rows = {(r.conv_id, r.call_id): r for r in tool_chats.format_tool_calls(calls, results, tools).collect()}
    assert len(rows) == 8
    assert rows[1, "a"].message == '{"arguments":{"x":1,"y":2.5},"call_id":"a","name":"add","results":["3.5","9"]}'
    steps = {key: r.step for key, r in rows.items()}
    assert [steps[1, c] for c in "abcde"] == [0, 1, 2, None, None]
    assert rows[1, "a"].errors == [] and rows[1, "b"].errors == ["missing: y", "type: x"]
    assert rows[1, "c"].errors == ["unknown: z", "no result"]
    assert rows[1, "d"].errors == ["unknown tool", "no result", "circular needs"]
    assert rows[1, "e"].errors[0] == "not a JSON object" and json.loads(rows[1, "e"].message)["arguments"] == ["not json"]
    assert rows[2, "a"].errors == ["not a JSON object", "no result"] and rows[2, None].errors == ["no result"]
    assert rows[2, "x"].errors == ["no call"]
    assert tool_chats.format_tool_calls(calls.where("false"), results.where("false"), tools).collect() == []


def test_every_result_is_kept(spark, monkeypatch):
    """Made-up results: several of one call, without an id, and of a missing call."""
    calls = spark.createDataFrame([(1, 1, "a", "f", "{}", None), (1, 2, "b", "f", "{}", None)],
                                  "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    many = [f"part {k:03}" for k in range(200)]
    results = spark.createDataFrame(
        [(1, "a", text) for text in ("two", "one", "two", None)] + [(1, "b", text) for text in many]
        + [(1, None, text) for text in ("x", "y", "y")] + [(1, "c", text) for text in ("x", "y", "y")],
        "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("f", "{}")], "name string, parameters string")

    def found():
        rows = {}
        for r in tool_chats.format_tool_calls(calls, results, tools).collect():
            rows.setdefault(r.call_id, []).append(json.loads(r.message)["results"])
            assert r.errors == ([] if r.call_id in ("a", "b") else ["no call"])
        return rows

    rows = found()
    assert rows["a"] == [[None, "one", "two"]] and rows["b"] == [many]
    assert sorted(rows[None]) == [["x"], ["y"], ["y"]] and sorted(rows["c"]) == [["x"], ["y"]]
    monkeypatch.setattr(tool_chats, "ROW_CHARS", 500)
    rows = found()
    assert len(rows["b"]) > 3 and max(map(len, rows["b"])) < 60 and sorted(sum(rows["b"], [])) == many


def test_arguments_are_checked_at_every_depth(spark):
    """A made-up schema with lists of types, listed values, items and inner objects."""
    place = {"type": "object", "properties": {"city": {"type": "string"}, "floor": {"type": "integer"}}, "required": ["city"]}
    schema = {"type": "object", "required": ["unit"], "properties": {
        "unit": {"enum": ["m", "km", 1.0, None], "description": "of length"}, "note": {"type": ["string", "null"]},
        "places": {"type": "array", "items": place}, "near": {"type": "object", "properties": {"place": place}},
        "free": {"type": "object"}, "counts": {"type": "object", "additionalProperties": {"type": "integer"}},
        "code": {"type": "string", "pattern": "^a"}, "any": True}}
    cases = [
        ({"unit": "m", "note": None, "places": [{"city": "A", "floor": 2.0}], "near": {}, "free": {"x": [1]}, "any": [1]}, []),
        ({"unit": 1, "note": "text", "counts": {"a": 1}}, []),
        ({"unit": None}, []),
        ({"unit": "mile", "note": 5}, ["enum: unit", "type: note"]),
        ({"unit": "m", "places": [{"city": "A"}, {"floor": 1.5}, 3]},
         ["missing: places[1].city", "type: places[1].floor", "type: places[2]"]),
        ({"unit": "m", "near": {"place": {"city": 1, "street": "x"}}}, ["type: near.place.city", "unknown: near.place.street"]),
        ({"counts": {"a": "one"}}, ["missing: unit", "type: counts.a"]),
        ({"unit": "m", "code": "b"}, ["unsupported: code.pattern"])]
    rows = spark.createDataFrame([(k, json.dumps(a), json.dumps(schema)) for k, (a, _) in enumerate(cases)], "k int, a string, s string")
    found = rows.select("k", tool_chats.argument_errors(F.col("a"), F.col("s")).alias("errors")).orderBy("k").collect()
    assert [r.errors for r in found] == [errors for _, errors in cases]
