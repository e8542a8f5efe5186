"""Estimated positions and nearest neighbours against brute force, over made-up positions."""

from __future__ import annotations

import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from stratum.jobs import places
from stratum.operators import geography

from tests.conftest import data_dir


def _km(a, b):
    la, lb = math.radians(a[0]), math.radians(b[0])
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _check_nearest(found, rows, k=5):
    """Every rank has the distance that brute force finds; equal positions are in order of id."""
    at = {i: (lat, lon) for i, lat, lon in rows}
    got = {}
    for r in found:
        got.setdefault(r.id, {})[r["rank"]] = (r.distance_km, r.neighbour_id)
    assert got.keys() == (at.keys() if len(at) > 1 else set())
    for i, near in got.items():
        wanted = sorted((_km(at[i], at[j]), j) for j in at if j != i)[:k]
        mine = [near[n + 1] for n in range(len(wanted))]
        assert len(near) == len(wanted)
        assert [d for d, _ in mine] == pytest.approx([d for d, _ in wanted], abs=1e-5)
        assert all(d == pytest.approx(_km(at[i], at[j]), abs=1e-5) for d, j in mine)
        assert [j for d, j in mine if d == 0] == [j for d, j in wanted if d == 0]


def _cloud():
    rng = random.Random(4)
    spots = [(rng.gauss(40, 0.01), rng.gauss(-100, 0.01)) for _ in range(400)]  # a dense city
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]  # remote listings
    spots += [(rng.gauss(-17, 0.3), s * 180 - s * abs(rng.gauss(0, 0.3))) for s in (1, -1) for _ in range(40)]
    spots += [(s * 90.0, lon) for s in (1, -1) for lon in (-180.0, 0.0, 77.0)] + [(0.0, 180.0), (0.0, -180.0)]
    spots += [(51.5, 0.25)] * 60 + [(-0.0, 0.0), (0.0, -0.0)]  # many at one position
    return [(f"{n * 7919 % 10007:05d}", *spot) for n, spot in enumerate(spots)]


def test_nearest_equals_brute_force(spark):
    rows = _cloud()
    df = spark.createDataFrame(rows, "id string, latitude double, longitude double")
    df = df.select("id", *(F.col(c) + 0.0 for c in ("latitude", "longitude"))).toDF("id", "latitude", "longitude")
    _check_nearest(geography.nearest(df.repartition(5)).collect(), rows)
    for few in (0, 1, 2, 4, 6):
        _check_nearest(geography.nearest(df.limit(few).checkpoint()).collect(), rows[:few])


def test_nearest_of_current_listings(spark):
    for name in ("sf0.001", "odd"):
        rows = places._positions(spark, data_dir(name)).where("latitude IS NOT NULL").collect()
        _check_nearest(places.nearest_listings(spark, data_dir(name)).collect(), [tuple(r) for r in rows])


def _by_definition(rows):
    out = {}
    for i, lat, lon, city, state in rows:
        basis, at = "own", (lat, lon)
        if lat is None:
            same_state = [r for r in rows if r[1] is not None and r[4] is not None and r[4] == state]
            same_city = [r for r in same_state if r[3] is not None and r[3] == city]
            basis, near = ("city", same_city) if same_city else ("state", same_state) if same_state else ("none", [])
            at = (median(r[1] for r in near), median(r[2] for r in near)) if near else (None, None)
        out[i] = (*at, basis)
    return out


def test_estimated_positions(spark):
    rng, rows = random.Random(9), []
    for n in range(900):
        known = rng.random() < 0.7
        state = rng.choice(["s1", "s2", "s3", "s4", None])
        known &= state != "s4"  # a state without any position
        city = rng.choice(["a", "b", "c", None, f"only {n}"])
        at = (rng.choice([12.5, 12.5625, -0.03, rng.uniform(-90, 90)]), rng.uniform(-180, 180)) if known else (None, None)
        rows.append((str(n), *at, city, state))
    df = spark.createDataFrame(rows, "id string, latitude double, longitude double, city string, state string")
    got = {r.id: tuple(r)[1:] for r in geography.fill_positions(df).collect()}
    assert got == _by_definition(rows)
    assert {basis for *_, basis in got.values()} == {"own", "city", "state", "none"}
    assert geography.fill_positions(df.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_current_listing_gets_a_position(spark, name):
    rows = places._positions(spark, data_dir(name), "city", "state").select("id", "latitude", "longitude", "city", "state")
    got = {r.id: tuple(r)[1:] for r in places.fill_coordinates(spark, data_dir(name)).collect()}
    assert got == _by_definition([tuple(r) for r in rows.collect()])
