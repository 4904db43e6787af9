"""The current-customer table and the customer master: merging what is new equals building them anew."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clientela.plans import master, snapshots


@pytest.fixture(scope="module")
def source():
    from compare import data_root

    return os.path.join(data_root(), "sf0.001")


def test_cuts_are_merged_into_the_stored_customers(spark, source, scratch_dir):
    rows = spark.read.parquet(f"{source}/cartera.parquet")
    folder = f"{scratch_dir}/customers"
    cuts = sorted(r[0] for r in rows.select("fecha_corte").distinct().collect())
    merged, merge = [], snapshots.merge_current
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(snapshots, "merge_current", lambda current, new: merged.append(current is not None) or merge(current, new))
        for first, last in ((0, 5), (5, 11), (11, 12)):
            rows.where(F.col("fecha_corte").isin(cuts[first:last])).write.mode("append").parquet(f"{folder}/cartera.parquet")
            found = snapshots.current_customers(spark, folder)
        assert merged == [False, True, True]
        # A correction of a merged cut takes a row back, so the table is built anew; unchanged input does nothing.
        late = rows.where(F.col("fecha_corte") == cuts[0]).withColumns({"archivo": F.lit("late.xlsx"), "recibido_en": F.lit("2030-01-01").cast("timestamp")})
        assert sorted(found.collect()) == sorted(snapshots.current_customers(spark, source).collect())
        late.write.mode("append").parquet(f"{folder}/cartera.parquet")
        snapshots.current_customers(spark, folder)
        assert merged == [False, True, True, False, False]
        snapshots.current_customers(spark.newSession(), folder)
        assert len(merged) == 5


def test_changes_are_merged_into_the_stored_master(spark, source, scratch_dir):
    changes = spark.read.parquet(f"{source}/novedades.parquet")
    folder = f"{scratch_dir}/changes"
    # The second part has a removal and repeats changes of the first.
    removal = changes.where(F.upper(F.trim("operacion")) == "BAJA").agg(F.min("recibido_en")).first()[0]
    changes.where(F.col("recibido_en") < removal).write.parquet(f"{folder}/novedades.parquet")
    before = master.apply_customer_changes(spark, folder)
    changes.write.mode("append").parquet(f"{folder}/novedades.parquet")
    after = master.apply_customer_changes(spark, folder)
    whole = sorted(master.apply_customer_changes(spark, source).collect())
    assert sorted(after.collect()) == whole and before.count() > 0
    assert sorted(master.apply_customer_changes(spark.newSession(), folder).collect()) == whole
    # Changes taken back out of the feed no longer count.
    changes.where(F.col("recibido_en") < removal).write.mode("overwrite").parquet(f"{folder}/novedades.parquet")
    assert sorted(master.apply_customer_changes(spark, folder).collect()) == sorted(before.collect())
