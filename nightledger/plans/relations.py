"""The staged relations and derived frames every job starts from.

``Relations`` reads the three raw tables of a folder once and exposes the
staged views, availability windows, room inventory, active stays and the
monthly mart as lazily-built DataFrames. Nothing is cached or collected: each
job's plan is one Catalyst plan from the Parquet scans to its result, so
column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators import intervals, occupancy, staging
from nightledger.session import ensure_utc
from nightledger.sources import tables


class Relations:
    """Raw, staged and derived relations over raw tables."""

    def __init__(self, raw_properties: DataFrame, raw_rooms: DataFrame, raw_tenancies: DataFrame):
        self.raw_properties = raw_properties
        self.raw_rooms = raw_rooms
        self.raw_tenancies = raw_tenancies

    @classmethod
    def from_folder(cls, spark: SparkSession, tables_dir: str) -> "Relations":
        ensure_utc(spark)
        return cls(*tables.read_raw_tables(spark, tables_dir))

    @property
    def raw(self) -> dict[str, DataFrame]:
        return {
            "raw_properties": self.raw_properties,
            "raw_rooms": self.raw_rooms,
            "raw_tenancies": self.raw_tenancies,
        }

    @cached_property
    def properties(self) -> DataFrame:
        return staging.stage_properties(self.raw_properties)

    @cached_property
    def rooms(self) -> DataFrame:
        return staging.stage_rooms(self.raw_rooms)

    @cached_property
    def tenancies(self) -> DataFrame:
        return staging.stage_tenancies(self.raw_tenancies)

    @property
    def staged(self) -> dict[str, DataFrame]:
        return {"stg_properties": self.properties, "stg_rooms": self.rooms, "stg_tenancies": self.tenancies}

    @cached_property
    def windows(self) -> DataFrame:
        return intervals.availability_windows(self.properties)

    @cached_property
    def inventory(self) -> DataFrame:
        return intervals.room_inventory(self.windows, self.rooms)

    @cached_property
    def stays(self) -> DataFrame:
        return intervals.active_stays(self.tenancies)

    @cached_property
    def tenant_stays(self) -> DataFrame:
        return intervals.tenant_stays(self.tenancies)

    @cached_property
    def mart(self) -> DataFrame:
        return occupancy.monthly_occupancy(self.inventory, self.stays)
