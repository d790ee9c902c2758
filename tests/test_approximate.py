"""Approximate and graph jobs against exact or brute-force answers at sf0.01."""

import os

import pytest

from nightledger.operators import stays
from nightledger.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _key(row):
    return (row["month"], row["property_id"], row["property_name"], row["city"])


def test_approx_distinct_tenants_within_five_percent(spark, folder):
    exact = {_key(r): r["tenants"] for r in jobs.distinct_tenants_by_property_month(spark, folder).collect()}
    approx = {_key(r): r["approx_tenants"] for r in jobs.approx_distinct_tenants_by_property_month(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        if n == 0:
            assert approx[k] == 0
        else:
            assert abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])


def test_approx_quantiles_within_rank_error(spark, folder):
    r = jobs._r(spark, folder)
    lengths = {}
    for row in stays.stays_by_property(r.stays, r.rooms).select("property_id", "check_in_date", "check_out_date").collect():
        lengths.setdefault(row["property_id"], []).append((row["check_out_date"] - row["check_in_date"]).days)
    got = {row["property_id"]: row for row in jobs.approx_stay_length_quantiles(spark, folder).collect()}
    assert got.keys() == lengths.keys()
    for pid, values in lengths.items():
        n = len(values)
        assert got[pid]["stays"] == n
        for q, col in ((0.5, "p50_nights"), (0.9, "p90_nights"), (0.99, "p99_nights")):
            v = got[pid][col]
            assert v in values
            assert sum(x < v for x in values) / n <= q + 0.01
            assert sum(x <= v for x in values) / n >= q - 0.01


def test_heavy_tenants_bounds(spark, folder):
    exact = {r["tenant_id"]: r["nights"] for r in jobs.tenant_stay_history(spark, folder).collect()}
    total = sum(exact.values())
    got = {r["tenant_id"]: r["approx_nights"] for r in jobs.approx_top_tenants_by_nights(spark, folder).collect()}
    for t, n in exact.items():
        if n > 0.01 * total:
            assert t in got
        if n < 0.005 * total:
            assert t not in got
    for t, n in got.items():
        assert abs(n - exact[t]) <= 0.001 * total


def test_components_match_union_find(spark, folder):
    r = jobs._r(spark, folder)
    room_props = {}
    for row in stays.room_properties(r.rooms).collect():
        room_props.setdefault(row["room_id"], set()).add(row["property_id"])
    by_tenant = {}
    for row in r.tenant_stays.where("tenant_id IS NOT NULL").select("tenant_id", "room_id").collect():
        by_tenant.setdefault(row["tenant_id"], set()).update(room_props.get(row["room_id"], set()))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for props in by_tenant.values():
        props = sorted(props)
        for p in props:
            find(p)
        for p in props[1:]:
            a, b = find(props[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    expected = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {row["property_id"]: (row["component_id"], row["component_size"])
           for row in jobs.tenant_property_components(spark, folder).collect()}
    assert got == expected
