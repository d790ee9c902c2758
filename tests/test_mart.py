"""The monthly mart: the room-month mask plan against day-grain definitions."""

from nightledger.operators import intervals, occupancy, staging
from nightledger.plans.relations import Relations

from .oracle import assert_matches_sql, assert_same_rows, rows_of_spark


def test_staging_matches_sql(spark, sf001):
    r = Relations.from_folder(spark, sf001)
    assert_matches_sql(r.properties, sf001, staging.STAGE_PROPERTIES_SQL)
    assert_matches_sql(r.rooms, sf001, staging.STAGE_ROOMS_SQL)
    assert_matches_sql(r.tenancies, sf001, staging.STAGE_TENANCIES_SQL)


def test_mart_matches_day_grain_sql(spark, sf001):
    r = Relations.from_folder(spark, sf001)
    assert_matches_sql(r.mart, sf001, occupancy.MONTHLY_OCCUPANCY_MART_SQL)


def test_mask_plan_equals_spark_day_grain(spark, sf0001):
    r = Relations.from_folder(spark, sf0001)
    status = intervals.room_day_status(intervals.match_stays(r.inventory, r.stays))
    by_days = occupancy.monthly_occupancy_from_days(status)
    assert_same_rows(rows_of_spark(r.mart), rows_of_spark(by_days))
