"""Strict validation, complete results and checks that must catch broken input. All input is made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nightledger.operators import graph, models, quality, reports
from nightledger.sources import exports

MART = "month date, property_id string, property_name string, city string, available_room_nights long, occupied_room_nights long, vacant_room_nights long, occupancy_rate double"


@pytest.mark.parametrize(("line", "reason"), [
    ('{"_id":"a"}', None), ('  {"_id":"a"} ', None), ('{"_id":"a","name":"x","name":"y"}', None),
    ('{"_id":"a"}{"_id":"b"}', "malformed_json"), ('{"_id":"a"} x}', "malformed_json"), ('[1] junk', "malformed_json"), ('1,2', "malformed_json"),
    ('{"_id":"a"', "malformed_json"), ("[1]", "not_an_object"), ("null", "not_an_object"), ('{"_id":null}', "missing_id"), ('{"_id":"a","x":1}', "unknown_field"),
])
def test_line_reasons(spark, line, reason):
    lines = spark.createDataFrame([("exports/2026-07-01/properties-1.jsonl", 1, line, dt.datetime(2026, 7, 1))], "file_name string, line_no long, line string, file_time timestamp")
    assert exports.classify_lines(lines).first()["reason"] == reason


def test_files_outside_a_date_folder_have_no_export_day(spark):
    assert spark.createDataFrame([("x/properties.jsonl",)], "f string").select(exports.export_day("f").alias("d")).first()["d"] is None


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("p"), F.col("id").cast("string").alias("tenant_id")).select(
        "tenant_id", F.lpad(F.col("p").cast("string"), 3, "0").alias("property_id"))
    rows = graph.connected_components(edges).collect()
    assert len(rows) == 301 and {(r["component_id"], r["component_size"]) for r in rows} == {("000", 301)}


def mart(spark, rows):
    return spark.createDataFrame([(dt.date(2025, month, 1), *rest) for month, *rest in rows], MART)


def test_checks_return_exactly_the_broken_rows(spark):
    broken = mart(spark, [
        (1, "good", "n", "c", 10, 5, 5, 0.5), (1, "high", "n", "c", 10, 12, -2, 1.2), (2, "low", "n", "c", 10, 5, 5, -0.1),
        (2, "unbalanced", "n", "c", 10, 5, 4, 0.5), (3, None, "n", "c", 10, 5, 5, None)])
    ids = lambda df: sorted(str(r["property_id"]) for r in df.collect())
    assert ids(quality.rate_out_of_range(broken)) == ["high", "low"]
    assert ids(quality.occupied_exceeds_available(broken)) == ["high"]
    assert ids(quality.accounting_identity(broken)) == ["high", "low", "unbalanced"]
    assert sorted(r["column_name"] for r in quality.mart_null_fields(broken).collect()) == ["occupancy_rate", "property_id"]


def test_coverage_finds_lost_months_and_an_empty_mart(spark):
    expected = spark.createDataFrame([(dt.date(2025, 1, 1), dt.date(2025, 3, 1))], "expected_min_month date, expected_max_month date")
    whole = mart(spark, [(1, "p", "n", "c", 1, 1, 0, 1.0), (3, "p", "n", "c", 1, 1, 0, 1.0)])
    find = lambda df, **more: quality.period_coverage(expected, quality.actual_month_bounds(df), **more).count()
    assert (find(whole), find(whole.where("month < '2025-03-01'")), find(whole.limit(0)), find(whole.limit(0), strict=True)) == (0, 1, 0, 1)


def test_idle_properties_get_a_forecast(spark):
    rows = models.occupancy_forecast(mart(spark, [(1, "p", "n", "c", 10, 5, 5, 0.5)]), dt.date(2027, 6, 1)).collect()
    assert [(r["horizon"], r["forecast_rate"]) for r in rows] == [(1, 0.5), (2, 0.5), (3, 0.5)]


def test_lease_expiry_counts_lost_nights(spark):
    day = lambda text: dt.date.fromisoformat(text)
    properties = spark.createDataFrame([
        ("a", "A", "c", day("2025-01-01"), day("2027-06-20"), None), ("b", "B", "c", day("2025-01-01"), day("2029-01-01"), dt.datetime(2027, 6, 2)),
        ("c", "C", "c", day("2025-01-01"), day("2028-01-01"), None), ("d", "D", "c", day("2025-01-01"), day("2027-06-30"), None)],
        "property_id string, property_name string, city string, lease_start_date date, lease_end_date date, deleted_at timestamp")
    rooms = spark.createDataFrame([("1", "a", None), ("1", "a", dt.datetime(2027, 1, 1)), ("2", "a", dt.datetime(2027, 6, 24)), ("3", "a", dt.datetime(2026, 1, 1)), ("4", "b", None)],
                                  "room_id string, property_id string, deleted_at timestamp")
    rows = reports.lease_expiry_schedule(properties, rooms, day("2026-07-01"), day("2027-06-30")).collect()
    assert {(r["property_id"], str(r["last_available_date"]), r["ended_by"], r["rooms"], r["lost_room_nights"]) for r in rows} == {
        ("a", "2027-06-20", "lease", 2, 13), ("b", "2027-06-01", "deletion", 1, 29), ("d", "2027-06-30", "lease", 0, 0)}


def test_text_after_a_json_value_is_malformed(spark):
    # Made-up lines that try to close the line themselves.
    ends = ['{"_id":"a"},"end of the export line"] x', '{"_id":"a"},"x"]', '{"_id":"a"} {}', '{"_id":"a"}']
    lines = spark.createDataFrame([(x,) for x in ends], "line string")
    assert [r[0] for r in lines.select(exports.parse_json_line().isNull()).collect()] == [True, True, True, False]
