"""Whole-warehouse runs: resume after a stop equals one uninterrupted build; rebuild is stable."""

from __future__ import annotations

from screentick.plans import warehouse
from screentick.plans.ingest import warehouse_store
from tests.oracle import sorted_rows


def _table_rows(store, name):
    return sorted_rows(store.read(name).toPandas())


def test_resume_after_stop_equals_full_build(spark, odd):
    full = warehouse_store(spark)
    warehouse.build_into(full, spark, odd)
    stopped = warehouse_store(spark)
    # a stop after the three staging tables, with a half-written fourth (not yet described)
    builders = warehouse._staging_builders(spark, odd)
    for name in warehouse.STAGING_TABLES:
        stopped.replace(builders[name](), name)
    spark.createDataFrame([(1,)], "x int").write.parquet(stopped.root + "/Dim_Movie/v-00000000000000000001-half/data")
    actions = {r.Table_Name: r.Action for r in warehouse.resume_into(stopped, spark, odd).collect()}
    assert [actions[n] for n in warehouse.STAGING_TABLES] == ["kept"] * 3
    assert all(actions[n] == "built" for n in warehouse.DERIVED_TABLES)
    for name in warehouse.WAREHOUSE_TABLES:
        if name != "movies":
            assert _table_rows(stopped, name) == _table_rows(full, name), name
    again = {r.Action for r in warehouse.resume_into(stopped, spark, odd).collect()}
    assert again == {"kept"}


def test_rebuild_twice_is_identical(spark, odd):
    store = warehouse_store(spark)
    warehouse.build_into(store, spark, odd)
    first = warehouse.rebuild_derived(store)
    snapshot = {n: _table_rows(store, n) for n in warehouse.DERIVED_TABLES if n != "Fact_Movie_Impact"}
    second = warehouse.rebuild_derived(store)
    assert first == second
    assert snapshot == {n: _table_rows(store, n) for n in snapshot}


def test_cleanup_reports_what_it_frees(spark, odd):
    freed = warehouse.warehouse_cleanup(spark, odd).collect()
    assert sorted(r.Table_Name for r in freed) == sorted(warehouse.DERIVED_TABLES)
    assert all(r.Removed and r.Bytes > 0 for r in freed)
