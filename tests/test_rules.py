"""Occupancy rules on small inputs built here, against hand-worked and brute-force answers.

All ids, names and dates below are made up for the tests.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from nightledger.operators import intervals, occupancy, quality, reports, spells, stays
from nightledger.plans.relations import Relations
from nightledger.sources.tables import PROPERTY_COLUMNS, ROOM_COLUMNS, TENANCY_COLUMNS, raw_schema

D = dt.date


def relations(spark, props, rooms, tenancies) -> Relations:
    return Relations(
        spark.createDataFrame(props, raw_schema(PROPERTY_COLUMNS)),
        spark.createDataFrame(rooms, raw_schema(ROOM_COLUMNS)),
        spark.createDataFrame(tenancies, raw_schema(TENANCY_COLUMNS)),
    )


TS = "2025-01-01T00:00:00Z"

SAMPLE_PROPERTIES = [
    ("p_001", "Harbour View", "Porto", "2025-01-01", "2026-03-31", TS, None),
    ("p_002", "Garden Court", "Lisbon", "2025-03-01", "2026-06-30", TS, None),
    ("p_003", "River House", "Braga", "2025-06-01", "2026-12-31", TS, "2025-12-01 00:00:00"),
]
SAMPLE_ROOMS = [
    ("r_101", "p_001", "01-01", "standard", TS, None),
    ("r_102", "p_001", "01-02", "master", TS, None),
    ("r_201", "p_002", "02-01", "standard", TS, "2025-12-31 00:00:00"),
    ("r_202", "p_002", "02-02", "standard", TS, None),
    ("r_301", "p_003", "03-01", "master", TS, None),
    ("r_302", "p_003", "03-02", "standard", TS, None),
]
_STAYS = [
    ("r_101", "2025-01-10", "2025-03-15"), ("r_101", "2025-03-15", "2025-06-30"), ("r_101", "2025-07-15", "2025-12-31"),
    ("r_102", "2025-02-01", "2025-05-01"), ("r_102", "2025-05-01", "2025-09-30"), ("r_102", "2025-10-10", "2026-04-15"),
    ("r_201", "2025-03-10", "2025-06-01"), ("r_201", "2025-06-05", "2025-10-15"), ("r_201", "2025-11-01", "2026-02-28"),
    ("r_202", "2025-04-01", "2025-07-01"), ("r_202", "2025-06-25", "2025-12-01"), ("r_202", "2026-01-01", "2026-04-30"),
    ("r_301", "2025-06-10", "2025-09-01"), ("r_301", "2025-09-10", "2025-11-30"),
    ("r_302", "2025-07-01", "2025-07-15"), ("r_302", "2025-07-05", "2026-01-31"),
]
SAMPLE_TENANCIES = [
    (f"t_{i:03d}", room, f"u_{i:03d}", cin, cout, "cancelled" if i == 15 else "active", TS)
    for i, (room, cin, cout) in enumerate(_STAYS, start=1)
]

# Occupied/available nights per month and property, worked out by hand; '-' is no row.
EXPECTED_SAMPLE_MART = """
2025-01 22/62 - -
2025-02 56/56 - -
2025-03 62/62 22/62 -
2025-04 60/60 60/60 -
2025-05 62/62 62/62 -
2025-06 59/60 56/60 21/60
2025-07 48/62 62/62 58/62
2025-08 62/62 62/62 62/62
2025-09 59/60 60/60 51/60
2025-10 53/62 45/62 62/62
2025-11 60/60 60/60 59/60
2025-12 61/62 30/61 -
2026-01 31/62 31/31 -
2026-02 28/56 28/28 -
2026-03 31/62 31/31 -
2026-04 - 29/30 -
2026-05 - 0/31 -
2026-06 - 0/30 -
"""


def _expected_sample():
    out = {}
    for line in EXPECTED_SAMPLE_MART.strip().splitlines():
        month, *cells = line.split()
        for pid, cell in zip(["p_001", "p_002", "p_003"], cells):
            if cell != "-":
                occ, avail = map(int, cell.split("/"))
                out[(D.fromisoformat(month + "-01"), pid)] = (avail, occ)
    return out


def test_sample_scenario_mart(spark):
    r = relations(spark, SAMPLE_PROPERTIES, SAMPLE_ROOMS, SAMPLE_TENANCIES)
    got = {
        (row["month"], row["property_id"]): (row["available_room_nights"], row["occupied_room_nights"])
        for row in r.mart.collect()
    }
    assert got == _expected_sample()
    assert len(got) == 37
    assert sum(a for a, _ in got.values()) == 2068 and sum(o for _, o in got.values()) == 1705


def test_sample_scenario_checks_and_reports(spark):
    r = relations(spark, SAMPLE_PROPERTIES, SAMPLE_ROOMS, SAMPLE_TENANCIES)
    checks = quality.run_checks(r.staged, r.mart, intervals.expected_month_bounds(r.windows)).collect()
    assert len(checks) == 22 and all(c["passed"] for c in checks)
    overlaps = [tuple(x) for x in stays.overlapping_tenancies(r.tenancies).collect()]
    assert overlaps == [("r_202", "t_010", "t_011", D(2025, 6, 25), D(2025, 7, 1))]
    assert [x["tenancy_id"] for x in reports.cancelled_tenancies(r.tenancies).collect()] == ["t_015"]
    deleted = {(x["entity_type"], x["entity_id"]) for x in reports.soft_deleted_entities(r.properties, r.rooms).collect()}
    assert deleted == {("property", "p_003"), ("room", "r_201")}
    counts = {x["relation_name"]: x["row_count"] for x in reports.reconcile_row_counts({**r.raw, **r.staged}).collect()}
    assert counts == {"raw_properties": 3, "raw_rooms": 6, "raw_tenancies": 16,
                      "stg_properties": 3, "stg_rooms": 6, "stg_tenancies": 16}


def test_day_grain_and_spells_agree_with_sample(spark):
    r = relations(spark, SAMPLE_PROPERTIES, SAMPLE_ROOMS, SAMPLE_TENANCIES)
    status = intervals.room_day_status(intervals.match_stays(r.inventory, r.stays))
    from_masks = occupancy.room_day_status_from_masks(r.inventory, r.stays)
    assert sorted(status.collect()) == sorted(from_masks.collect())
    occ = spells.spells(r.inventory, r.stays, occupied=True)
    # r_202 stays overlap and then leave December vacant: one merged spell from April to November.
    r202 = sorted((x["spell_start"], x["spell_end"]) for x in occ.where(F.col("room_id") == "r_202").collect())
    assert r202[0] == (D(2025, 4, 1), D(2025, 11, 30))


def test_lease_and_deletion_edges(spark):
    props = [
        ("a", "No end", "X", "2030-01-01", None, TS, "2030-06-01 00:00:00"),
        ("b", "Inverted", "X", "2030-05-01", "2030-04-01", TS, None),
        ("c", "Deleted at start", "X", "2030-05-01", "2030-12-31", TS, "2030-05-01 00:00:00"),
        ("d", "Mid month", "X", "2030-01-15", "2030-02-10", TS, None),
        ("e", "One day leap", "X", "2032-02-29", "2032-02-29", TS, None),
        ("f", "Offset deletion", "X", "2031-02-01", "2031-12-31", TS, "2031-03-01T01:00:00+08:00"),
        ("g", "No rooms", "X", "2030-01-01", "2030-12-31", TS, None),
    ]
    rooms = [
        ("ra", "a", "1", "standard", TS, None), ("rb", "b", "1", "standard", TS, None),
        ("rc", "c", "1", "standard", TS, None), ("rd", "d", "1", "standard", TS, None),
        ("rd2", "d", "2", "standard", TS, "2030-01-15 10:00:00"),
        ("re", "e", "1", "standard", TS, None), ("rf", "f", "1", "standard", TS, None),
    ]
    r = relations(spark, props, rooms, [])
    windows = {x["property_id"]: x["last_available_date"] for x in r.windows.collect()}
    assert "a" not in windows and windows["f"] == D(2031, 2, 27)
    got = {(x["property_id"], x["month"]): x["available_room_nights"] for x in r.mart.collect()}
    assert got == {
        ("d", D(2030, 1, 1)): 17, ("d", D(2030, 2, 1)): 10,
        ("e", D(2032, 2, 1)): 1,
        ("f", D(2031, 2, 1)): 27,
    }


def test_status_dates_and_overlap_edges(spark):
    props = [("p", "P", "X", "2030-01-01", "2030-12-31", TS, None)]
    rooms = [("r1", "p", "1", "standard", TS, None), ("r2", "p", "2", "standard", TS, None),
             ("r1", "p", "1", "standard", TS, "2030-03-01 00:00:00")]
    ts = [
        ("s1", "r1", "u", "2030-01-01", "2030-01-03", " Active ", TS),
        ("s2", "r1", "u", "2030-01-05", "2030-01-06", "\tACTIVE\n", TS),
        ("s3", "r1", "u", "2030-01-10", "2030-01-20", "pending", TS),
        ("s4", "r1", "u", "2030-01-10", "2030-01-20", None, TS),
        ("s5", "r2", "u", "2030-02-01", "2030-02-10", "active", TS),
        ("s6", "r2", "u", "2030-02-01", "2030-02-10", "active", TS),
        ("s7", "r2", "u", "2030-02-03", "2030-02-05", "active", TS),
        ("s8", "r2", "u", "2030-02-10", "2030-02-12", "active", TS),
        ("s9", "r2", "u", "2030-02-04", "2030-02-04", "active", TS),
        ("s10", "r2", "u", "2030-03-10", "2030-03-01", "active", TS),
        ("s11", "r2", "u", "2030-12-20", "9999-12-31", "active", TS),
        ("s12", "r2", "u", "2031", "2031-03", "active", TS),
        ("s13", "r9", "u", "2030-01-01", "2030-01-05", "active", TS),
    ]
    r = relations(spark, props, rooms, ts)
    got = {x["month"]: (x["available_room_nights"], x["occupied_room_nights"]) for x in r.mart.collect()}
    assert got[D(2030, 1, 1)] == (62, 3)
    assert got[D(2030, 2, 1)] == (56, 11)
    assert got[D(2030, 12, 1)] == (62, 12)
    bad = {x["status"]: x["n_records"] for x in quality.unexpected_status_values(r.tenancies).collect()}
    assert bad == {"pending": 1}
    pairs = {(x["tenancy_id_a"], x["tenancy_id_b"]) for x in stays.overlapping_tenancies(r.tenancies).collect()}
    assert ("s5", "s9") in pairs and ("s5", "s6") in pairs and ("s6", "s7") in pairs
    assert not any("s8" in p for p in pairs)
    orphans = {(x["relation"], x["record_id"]) for x in quality.orphan_references(r.staged).collect()}
    assert orphans == {("stg_tenancies", "s13")}
    dupes = {(x["relation"], x["key_value"], x["n_records"]) for x in quality.duplicate_keys(r.staged).collect()}
    assert ("stg_rooms", "r1", 2) in dupes


def _brute_force_mart(props, rooms, ts):
    """Plain Python sets of (room, day) per group, following the written rules."""

    def date(s):
        try:
            if s is None or len(s.split("-")) != 3 or not s[:4].isdigit():
                return None
            y, m, d = s.split("-")
            if not (m.isdigit() and d.isdigit() and len(m) <= 2 and len(d) <= 2 and y != "0000"):
                return None
            return D(int(y), int(m), int(d))
        except ValueError:
            return None

    def deleted_day(s):
        return date(s[:10]) if s else None

    avail = {}
    for pid, name, city, ls, le, _, pdel in props:
        start, end = date(ls), date(le)
        if start is None or end is None:
            continue
        if deleted_day(pdel):
            end = min(end, deleted_day(pdel) - dt.timedelta(days=1))
        for rid, rpid, _, _, _, rdel in rooms:
            if rpid != pid:
                continue
            last = end if not deleted_day(rdel) else min(end, deleted_day(rdel) - dt.timedelta(days=1))
            d = start
            while d <= last:
                avail.setdefault((pid, name, city), set()).add((rid, d))
                d += dt.timedelta(days=1)
    occupied_days = set()
    for _, rid, _, cin, cout, status, _ in ts:
        a, b = date(cin), date(cout)
        if status is None or status.strip().lower() != "active" or a is None or b is None or b <= a:
            continue
        d = a
        while d < b:
            occupied_days.add((rid, d))
            d += dt.timedelta(days=1)
    out = {}
    for (pid, name, city), days in avail.items():
        for rid, d in days:
            key = (d.replace(day=1), pid, name, city)
            av, oc = out.get(key, (0, 0))
            out[key] = (av + 1, oc + ((rid, d) in occupied_days))
    return out


def test_mask_plan_matches_brute_force_on_random_rows(spark):
    rng = random.Random(7)
    base = D(2029, 11, 1)

    def day(offset):
        return (base + dt.timedelta(days=offset)).isoformat()

    props, rooms, ts = [], [], []
    for p in range(6):
        start = rng.randint(0, 120)
        props.append((f"p{p}", rng.choice(["A", "B", None]), rng.choice(["X", None]), day(start),
                      day(start + rng.randint(-5, 200)), TS,
                      rng.choice([None, None, f"{day(start + rng.randint(0, 150))} 0{rng.randint(0, 9)}:00:00"])))
    props.append(props[0][:1] + ("Renamed",) + props[0][2:])
    props.append(props[1])
    for k in range(25):
        pid = f"p{rng.randint(0, 7)}"
        rooms.append((f"r{k}", pid, str(k), "standard", TS,
                      rng.choice([None, None, f"{day(rng.randint(0, 250))} 12:00:00", "9999-99-99 00:00:00"])))
    rooms.append(rooms[3][:5] + (f"{day(60)} 00:00:00",))
    for s in range(200):
        a = rng.randint(-20, 300)
        b = a + rng.choice([rng.randint(1, 40), 0, -3, 5000])
        ts.append((f"s{s}", f"r{rng.randint(0, 27)}", "u", day(a), day(b) if b < 5000 else "9999-12-31",
                   rng.choice(["active", " Active ", "cancelled", None]), TS))
    r = relations(spark, props, rooms, ts)
    got = {
        (x["month"], x["property_id"], x["property_name"], x["city"]): (x["available_room_nights"],
                                                                         x["occupied_room_nights"])
        for x in r.mart.collect()
    }
    assert got == _brute_force_mart(props, rooms, ts)


def test_generic_not_null_check(spark):
    r = relations(spark, SAMPLE_PROPERTIES + [("p_009", "No lease", "X", None, "junk", TS, None)], SAMPLE_ROOMS, [])
    missing = quality.check_not_null(r.properties, "lease_start_date").select("property_id").collect()
    assert [x["property_id"] for x in missing] == ["p_009"]
    assert quality.check_not_null(r.properties, "lease_end_date").count() == 1
