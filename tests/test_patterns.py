"""Sequences, column groups and rank separation against plain Python on small made-up tables."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from clientela.operators.column_groups import missing_column_groups
from clientela.operators import profiling
from clientela.operators.profiling import describe, rank_separation
from clientela.operators.quantiles import in_intervals, split_points, stack_numbers
from clientela.operators.sequences import frequent_sequences
from clientela.workspace import saved


def test_frequent_sequences_equal_brute_force(spark):
    chosen, items = random.Random(1), "abcde"
    people = [[(chosen.randrange(7), i, chosen.random() < 0.5) for i in items if chosen.random() < 0.7] for _ in range(60)] + [[]]
    docs = spark.createDataFrame([(p,) for p in people], "events array<struct<at:int, item:string, mark:boolean>>")
    expected, before = {}, {(): len(people)}
    for size in range(1, 6):
        for order in itertools.permutations(items, size):
            own = [{i: (at, mark) for at, i, mark in p} for p in people]
            own = [o for o in own if all(i in o for i in order) and all(o[a][0] < o[b][0] for a, b in zip(order, order[1:]))]
            before[order] = len(own)
            if own and len(own) / len(people) >= 0.03:
                expected[order] = (len(own), len(own) / before[order[:-1]], sum(o[order[-1]][1] for o in own))
    found = {tuple(r.sequence): (r.followers, r.confidence, r.marked) for r in frequent_sequences(docs, 0.03).collect()}
    assert found == expected and max(map(len, found)) > 2
    assert frequent_sequences(docs.limit(0), 0.03).count() == 0


def test_column_groups_equal_brute_force(spark):
    chosen, columns = random.Random(2), [f"c{i}" for i in range(70)]
    rows = []
    for number in range(240):
        # The first and last columns lie in different words of the bit sets.
        nulls = {"c7"} | {c for group in (("c0", "c69"), ("c1", "c68", "c2"), ("c61", "c62")) if chosen.random() < 0.4 for c in group}
        nulls |= {c for c in ("c3", "c65", "c0") if chosen.random() < 0.1}
        rows.append(("xy"[number % 2], *(None if c in nulls else 1 for c in columns)))
    df = spark.createDataFrame(rows, "g string, " + ", ".join(f"{c} int" for c in columns))
    expected = set()
    for g in "xy":
        sets = [frozenset(c for c, v in zip(columns, row[1:]) if v is None) for row in rows if row[0] == g]
        complete = set(sets)
        while more := {a & b for a in complete for b in set(sets)} - complete:
            complete |= more
        for group in complete - {frozenset()}:
            n = sum(group <= s for s in sets)
            if n / len(sets) >= 0.05:
                expected.add((g, tuple(c for c in columns if c in group), n))
    found = missing_column_groups(df, "g", columns, 0.05).collect()
    assert {(r.g, tuple(r["columns"]), r.rows) for r in found} == expected and len(found) == len(expected) > 20
    assert missing_column_groups(df.limit(0), "g", columns, 0.05).count() == 0


def test_separation_equals_plain_ranks(spark):
    chosen = random.Random(3)
    rows = [(chosen.choice(["A", "B", "C", None]), chosen.choice([None, *range(30)]), 7.0, None) for _ in range(400)]
    rows = [(code, None if v is None else float(v + 5 * (code == "A")), same, none) for code, v, same, none in rows]
    df = spark.createDataFrame([("x", *r) for r in rows], "g string, code string, v double, same double, none double")
    found = {r.columna: r for r in rank_separation(df, ["g"], "code", ["v", "same", "none"]).collect()}
    kept = sorted((v, code) for code, v, _, _ in rows if code and v is not None)
    values = [v for v, _ in kept]
    rank = {v: values.index(v) + (values.count(v) + 1) / 2 for v in set(values)}
    n, middle = len(kept), (len(kept) + 1) / 2
    by_code = {c: [rank[v] for v, code in kept if code == c] for c in "ABC"}
    between = sum(len(r) * (sum(r) / len(r) - middle) ** 2 for r in by_code.values())
    separation = between / sum((rank[v] - middle) ** 2 for v in values)
    assert (found["v"].n, found["v"].codigos) == (n, 3)
    assert found["v"].separacion == pytest.approx(separation) and found["v"].h == pytest.approx((n - 1) * separation)
    assert found["same"].separacion is None and found["same"].codigos == 3
    assert (found["none"].n, found["none"].codigos, found["none"].h) == (0, 0, None)
    # A strictly increasing change of the values changes nothing.
    stretched = rank_separation(df.selectExpr("g", "code", "exp(v) v"), ["g"], "code", ["v"]).first()
    assert stretched.separacion == pytest.approx(separation)


def test_describe_scans_its_input_three_times(spark):
    df = saved(spark.range(500).selectExpr("id % 3 AS g", "id * 1.5D AS measured_value"))
    plan = describe(df, ["g"], ["measured_value"])._jdf.queryExecution().optimizedPlan().toString()
    # Two scans have ended when the split points and the counts between them are written.
    assert sum("Relation" in line and "measured_value" in line for line in plan.splitlines()) == 1


def test_describe_sketches_every_column_of_a_group_in_one_row(spark):
    df = spark.range(500).selectExpr("id % 3 AS g", *(f"nullif(id * {i}, 0) AS c{i}" for i in range(1, 60)))
    found = {(r.g, r.columna): r for r in describe(df, ["g"], df.columns[1:]).collect()}
    assert len(found) == 3 * 59
    assert (found[0, "c7"].n, found[0, "c7"].orden, found[0, "c7"].minimo, found[0, "c7"].p50, found[0, "c7"].maximo) == (166, 7, 21.0, 1753.5, 3486.0)
    columns = [F.col(c).cast("double") for c in df.columns[1:]]
    stacked = stack_numbers(df, ["g"], columns)
    assert "Generate" not in stacked._jdf.queryExecution().toString() and stacked.count() == 500 * 59
    assert split_points(df, ["g"], columns).count() == 3 * 59


def test_rank_separation_stores_few_rows_of_many_values(spark, monkeypatch):
    stored = []

    def recorded(df):
        stored.append(saved(df))
        return stored[-1]

    monkeypatch.setattr(profiling, "saved", recorded)
    df = spark.range(6000).selectExpr("1 g", "id % 2 code", "id * 1.5D v")
    row = rank_separation(df, ["g"], "code", ["v"]).first()
    assert (row.n, row.codigos) == (6000, 2) and row.separacion < 1e-6
    assert stored and all(table.count() <= 2 * 511 for table in stored)


def test_values_find_their_interval_without_moving(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(100).selectExpr("id % 3 g", "double(id) __v")
        plan = in_intervals(rows, split_points(rows, ["g"], [F.col("__v")]), ["g"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
