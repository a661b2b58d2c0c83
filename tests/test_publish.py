"""Published databases: read by name from another session, publish twice, follow a rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hailyard.operators.ingest import ingest_trips
from hailyard.plans import build
from hailyard.plans.publish import publish_warehouse
from hailyard.plans.views import register_views
from hailyard.sources.warehouse import fresh_warehouse


def test_published_names(spark):
    sf = data_dir("sf0.001")
    wh = fresh_warehouse(spark, "test-publish")
    sizes = {r.table_name: r.row_count for r in build.monthly_build(
        spark, f"{sf}/trip_records.parquet", f"{sf}/zone_lookup.parquet", "trip_records.parquet", wh).collect()}
    found = {r.object_name: r for r in publish_warehouse(spark, wh, "first_").collect()}
    assert len(found) == 17
    names = {"staging": "trip_raw", "clean": "trip_clean"}
    assert {names.get(name, name): count for name, count in sizes.items()} == {
        name: row.row_count for name, row in found.items() if row.object_type == "table"}
    reader = spark.newSession()
    for view in register_views(spark, wh).collect():
        assert found[view.view_name].row_count == view.row_count
        assert reader.table(f"first_analytics.{view.view_name}").collect() == spark.table(view.view_name).collect()

    ingest_trips(spark, f"{sf}/trip_records_late.parquet", wh)
    build.clean_trips(spark, wh)
    build.build_star(spark, wh)
    rebuilt = reader.table("first_analytics.v_daily_demand").agg(F.sum("total_trips")).first()[0]
    assert rebuilt == build.read_fact(spark, wh).count() > sizes["fact_trip"]
    again = {r.object_name: r.row_count for r in publish_warehouse(spark, wh, "first_").collect()}
    assert again.keys() == found.keys() and again["run_log"] == 2
    assert again["trip_raw"] > sizes["staging"] and again["fact_trip"] == again["trip_clean"] > sizes["clean"]
    assert spark.sql("SHOW TABLES IN first_analytics").where("NOT isTemporary").count() == 14
    with pytest.raises(ValueError, match="another prefix"):
        publish_warehouse(spark, fresh_warehouse(spark, "test-other"), "first_")
