"""Work that must not grow with months or tenants: what the occupancy and component jobs move between tasks."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from nightledger.operators import graph, insights, intervals, occupancy
from nightledger.plans import build

ROOMS, YEARS = 60, 20
MOST = ROOMS * YEARS * 12 // 3


def shuffled_rows(plan, metric: str = "shuffleRecordsWritten") -> int:
    own = plan.metrics().get(metric)
    children = plan.children()
    return (own.get().value() if own.isDefined() else 0) + sum(shuffled_rows(children.apply(k), metric) for k in range(children.size()))


@pytest.fixture()
def fixed_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _changed_leases(rooms, stays):
    """Months affected by leases that end a day earlier."""
    shorter = rooms.withColumn("last_available_date", F.date_sub("last_available_date", 1))
    return build._months_affected(*(SimpleNamespace(inventory=x, stays=stays.drop("tenancy_id", "tenant_id")) for x in (rooms, shorter)))


@pytest.mark.parametrize("job", [
    _changed_leases, intervals.match_stays, occupancy.monthly_occupancy, occupancy.room_day_status_from_masks, occupancy.distinct_tenants_by_property_month,
    lambda rooms, stays: insights.occupancy_by_tenant_segment(rooms, stays, "a")])
def test_rooms_are_shuffled_and_not_their_months(fixed_plans, job):
    first, last = dt.date(2001, 1, 1), dt.date(2000 + YEARS, 12, 31)
    rooms = fixed_plans.range(ROOMS).select(
        F.lit("p").alias("property_id"), F.lit("P").alias("property_name"), F.lit("C").alias("city"), F.lit(first).alias("lease_start_date"),
        F.lit(last).alias("last_available_date"), F.col("id").cast("string").alias("room_id"), F.lit(None).cast("timestamp").alias("room_deleted_at"))
    stays = fixed_plans.createDataFrame([("1", "t", "a", first, dt.date(2001, 3, 5))], "room_id string, tenancy_id string, tenant_id string, check_in_date date, check_out_date date")
    found = job(rooms, stays)
    assert len(found.collect()) > 0
    assert shuffled_rows(found._jdf.queryExecution().executedPlan()) < MOST


def test_tenants_of_one_property_are_no_nodes(spark, monkeypatch):
    seen, label = [], graph.component_labels
    monkeypatch.setattr(graph, "component_labels", lambda edges, a, b: seen.append(edges.count()) or label(edges, a, b))
    edges = spark.range(500).selectExpr("cast(id as string) tenant_id", "'p' property_id").union(spark.createDataFrame([("0", "q"), ("x", "r")], "a string, b string"))
    rows = {tuple(r) for r in graph.connected_components(edges).collect()}
    assert rows == {("p", "p", 2), ("q", "p", 2), ("r", "r", 1)} and seen == [2]


def test_days_of_rooms_from_one_file_are_made_by_several_tasks(spark):
    rooms = spark.range(ROOMS).coalesce(1).selectExpr(
        "'p' property_id", "'P' property_name", "'C' city", "date'2001-01-01' lease_start_date", "date'2001-01-10' last_available_date",
        "cast(id as string) room_id", "cast(null as timestamp) room_deleted_at")
    tasks = intervals.available_room_days(rooms).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 10 * ROOMS and max(r["count"] for r in tasks) < 5 * ROOMS
