"""Publishing round trips: atomic replace, reruns, retention, resumable backfill, strict load."""

import collections
import datetime as dt
import os

import pytest
from nightledger.plans import build, jobs
from nightledger.plans.relations import Relations
from nightledger.sources import exports
from nightledger.sources.tables import entity_schema, read_export_lines


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _files(store, month):
    version = store.current_version(build.MART_TABLE)
    root = store.location.replace("file:", "")
    part = os.path.join(root, version.lower(), f"month={month}")
    return sorted(os.listdir(part)) if os.path.isdir(part) else []


def test_export_files_round_trip(spark, folder, tmp_path):
    # Lines of the stored batch written back out as files, then read as export lines.
    lines = read_export_lines(spark, folder)
    root = tmp_path / "landing"
    expected = {}
    for row in lines.orderBy("file_name", "line_no").collect():
        expected.setdefault(row["file_name"], []).append(row["line"])
    for name, file_lines in expected.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(x + "\n" for x in file_lines), encoding="utf-8")
    got = exports.read_export_files(spark, str(root)).select("file_name", "line_no", "line").collect()
    assert sorted(tuple(r) for r in got) == sorted(
        (name, i + 1, text) for name, file_lines in expected.items() for i, text in enumerate(file_lines)
    )


def test_mart_expires_at_the_end_of_its_lifetime(spark, folder):
    rows = jobs.expire_mart_table(spark, folder).orderBy("as_of").collect()
    count = build.build_mart(Relations.from_folder(spark, folder)).count()
    assert [(r["table_exists"], r["row_count"]) for r in rows] == [(True, count), (False, 0), (False, 0)]


def test_restatement_lists_exactly_the_figures_that_change(spark, folder):
    r = Relations.from_folder(spark, folder)
    total = {}
    for side, mart in enumerate((build.build_mart(r), jobs.incremental_mart_refresh(spark, folder))):
        for x in mart.collect():
            entry = total.setdefault((x["month"], x["property_id"]), [[0, 0], [0, 0]])[side]
            entry[0] += x["available_room_nights"]
            entry[1] += x["occupied_room_nights"]
    rate = lambda x: x[1] / x[0] if x[0] else None
    want = {(*key, a[0], b[0], a[1], b[1], rate(a), rate(b)) for key, (a, b) in total.items() if a != b}
    assert {tuple(x) for x in jobs.mart_restatement_report(spark, folder).collect()} == want and want


def test_a_finished_backfill_is_found_again(spark, folder, monkeypatch):
    first = _rows(jobs.backfill_mart_months(spark, folder))
    monkeypatch.setattr(build, "mart_of_months", None)
    assert _rows(jobs.backfill_mart_months(spark, folder)) == first


def test_a_longer_lease_affects_only_the_months_added(spark):
    def relations(lease_end, check_out):
        rows = {
            "properties": [("p1", "P", "X", "2030-01-01", lease_end, None, None)],
            "rooms": [("r1", "p1", "1", "standard", None, None)] * 2,
            "tenancies": [("s1", "r1", "u1", "2030-02-03", check_out, "active", None)],
        }
        return Relations(*(spark.createDataFrame(r, entity_schema(e)) for e, r in rows.items()))

    old = relations("2030-03-31", "2030-02-10")
    assert build.affected_months(old, old) == []
    assert build.affected_months(old, relations("2030-05-10", "2030-02-10")) == [dt.date(2030, 4, 1), dt.date(2030, 5, 1)]
    assert build.affected_months(old, relations("2030-03-31", "9999-12-31")) == [dt.date(2030, 2, 1), dt.date(2030, 3, 1)]


def test_large_export_files_are_read_in_splits_with_right_line_numbers(spark, tmp_path):
    want = set()
    for name, count in (("rooms-0", 5000), ("rooms-1", 3), ("rooms-2", 0)):
        path = tmp_path / "exports" / "2030-01-01" / f"{name}.jsonl"
        path.parent.mkdir(parents=True, exist_ok=True)
        lines = ["" if k % 7 == 0 else f"{k}\r" if k % 5 == 0 else "\u00e9" * (k % 90) + str(k) for k in range(count)]
        path.write_bytes("\n".join(lines).encode() + (b"\n" if count == 3 else b""))
        want |= {(f"exports/2030-01-01/{name}.jsonl", k + 1, line) for k, line in enumerate(lines)}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert exports.file_lines(spark.read, str(tmp_path)).rdd.getNumPartitions() > 5
        got = exports.read_export_files(spark, str(tmp_path)).select("file_name", "line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
