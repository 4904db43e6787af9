"""The distributed rank, exact quantiles, sample and split against brute-force results."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clientela.operators.ordering import global_rank, top_k
from clientela.operators.consolidate import latest_delivery, latest_delivery_in_order
from clientela.operators.quantiles import exact_quantiles, group_medians
from clientela.workspace import materialized


def skewed(spark, n=5000):
    # One group holds most rows and one value repeats a third of the time.
    return spark.range(n).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 3).cast("string")).alias("g"),
        F.when(F.col("id") % 3 == 0, F.lit(0.0)).otherwise(F.sin(F.col("id")) * 1000).alias("v"),
        F.col("id"),
    )


def test_global_rank_equals_row_number(spark):
    df = skewed(spark)
    ranked = global_rank(df, ["g"], ["v", "id"], "r", size_col="n", num_partitions=7).collect()
    by_group = {}
    for row in df.collect():
        by_group.setdefault(row.g, []).append((row.v, row.id))
    expected = {}
    for g, items in by_group.items():
        for i, (_, ident) in enumerate(sorted(items)):
            expected[ident] = (i + 1, len(items))
    assert {r.id: (r.r, r.n) for r in ranked} == expected


def test_exact_quantiles_match_numpy(spark):
    df = skewed(spark).union(spark.createDataFrame([("hot", None, -1)], "g string, v double, id long"))
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r.g, r.q): r.v for r in exact_quantiles(df, ["g"], "v", probs, buckets=16, accuracy=200).collect()}
    values = {}
    for row in df.collect():
        if row.v is not None:
            values.setdefault(row.g, []).append(row.v)
    for g, vs in values.items():
        for q in probs:
            assert np.isclose(got[(g, q)], np.quantile(np.array(vs), q, method="linear"), rtol=1e-12, atol=1e-9)


def test_medians_of_all_null_column_stay_null(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("a", None, 3.0)], "g string, x double, y double")
    row = group_medians(df, ["g"], ["x", "y"]).first()
    assert row.x is None and row.y == 2.0


def test_top_k_limits_each_group(spark):
    df = skewed(spark)
    top = top_k(df, ["g"], ["v", "id"], 10, "pos").collect()
    counts = {}
    for r in top:
        counts[r.g] = counts.get(r.g, 0) + 1
    assert set(counts.values()) == {10}


def test_current_table_merge_order_does_not_matter(spark):
    from clientela.plans.snapshots import merge_current

    rows = spark.createDataFrame(
        [(1, "2025-01-31", "a"), (1, "2025-02-28", "b"), (2, "2025-01-31", "c"), (3, "2025-03-31", "d"),
         (2, "2025-03-31", "e"), (1, "2025-03-31", "f")],
        "id_cliente long, fecha_corte string, archivo string",
    ).withColumn("fecha_corte", F.col("fecha_corte").cast("date"))
    at_once = sorted(tuple(r) for r in merge_current(None, rows).collect())
    cuts = [r.fecha_corte for r in rows.select("fecha_corte").distinct().collect()]
    for order in (sorted(cuts), sorted(cuts, reverse=True), [cuts[1], cuts[0], cuts[2]] if len(cuts) == 3 else cuts):
        current = None
        for cut in order:
            current = merge_current(current, rows.where(F.col("fecha_corte") == cut))
        assert sorted(tuple(r) for r in current.collect()) == at_once


def test_pair_statistics_match_brute_force(spark):
    from itertools import combinations

    from clientela.operators.products import pair_statistics

    # Invented holdings: 0/1 flags with nulls and an out-of-range 2, in two groups.
    rows = [
        ("a", 1, 1, 0), ("a", 1, None, 1), ("a", 2, 1, 1), ("a", 0, 0, 0),
        ("b", 1, 1, 1), ("b", None, 1, 1), ("b", 1, 0, None),
    ]
    df = spark.createDataFrame(rows, "g string, x int, y int, z int").repartition(3)
    got = {(r.g, r.producto_a, r.producto_b): (r.ambos, r.na, r.nb, r.lift) for r in pair_statistics(df, ["g"], ["x", "y", "z"]).collect()}
    expected = {}
    for g in ("a", "b"):
        part = [r for r in rows if r[0] == g]
        n = len(part)
        holds = {c: [row[i + 1] == 1 for row in part] for i, c in enumerate(["x", "y", "z"])}
        for a, b in combinations(["x", "y", "z"], 2):
            both = sum(1 for p, q in zip(holds[a], holds[b]) if p and q)
            if both:
                na, nb = sum(holds[a]), sum(holds[b])
                expected[(g, a, b)] = (both, na, nb, both * n / (na * nb))
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][:3] == v[:3] and abs(got[k][3] - v[3]) < 1e-12


def test_a_consolidated_snapshot_moves_its_rows_once(spark, scratch_dir):
    rows = spark.range(900).selectExpr(
        "date_add(date'2024-01-31', cast(id % 3 AS int)) fecha_corte", "nullif(id % 100, 7) id_cliente",
        "timestamp_seconds(id) recibido_en", "'a' archivo", "id fila",
    )
    kept = latest_delivery_in_order(rows)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Sort") < plan.index("Exchange")
    assert sorted(kept.collect()) == sorted(latest_delivery(rows).collect()) and kept.count() == 297
    table = materialized(spark, f"{scratch_dir}/one_move", "kept", lambda: kept, partition_by=["fecha_corte"], in_order=True)
    assert sorted(table.collect()) == sorted(kept.collect())
