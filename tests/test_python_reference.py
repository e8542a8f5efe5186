"""Silver, gold and the jobs built on them, against a plain-Python version of the cleansing run
over the collected raw rows (Python's str.lower applies the same full Unicode mapping as Spark)."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from stratum.jobs import analysis, checks, common, extraction, transforms
from stratum.schemas import ACCEPTED_COUNTRIES, ACCEPTED_TYPES, RAW_FIELDS
from stratum.sources import inputs, tables
from stratum.workspace import job_root
from tests.conftest import data_dir

_WS = "[ \t\n\x0b\f\r]*"
_NUM = re.compile(rf"^{_WS}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity){_WS}$")


def lower_trim(s):
    return None if s is None else s.lower().strip(" ")


def fold(s):
    return None if s is None else s.lower()


def address(a1, a2, a3):
    joined = "|".join(x if x is not None else "" for x in (a1, a2, a3))
    return None if joined == "||" else joined.replace("||", "").lower().strip(" ")


def parse(s):
    if s is None:
        return None
    t = s.replace(",", ".")
    if not _NUM.match(t):
        return None
    return float(np.float32(float(t.strip(" \t\n\x0b\f\r"))))


def reset(v, lo, hi):
    if v is None:
        return None
    return 0.0 if math.isnan(v) or v < lo or v > hi else v


def silver_row(r):
    return (
        r["id"], lower_trim(r["name"]), fold(r["brewery_type"]), fold(r["city"]), r["postal_code"],
        lower_trim(r["country"]), reset(parse(r["longitude"]), -180, 180),
        reset(parse(r["latitude"]), -90, 90), r["phone"],
        r["website_url"] if r["website_url"] is not None and r["website_url"].startswith("http") else "",
        lower_trim(r["state"]), lower_trim(r["street"]), address(r["address_1"], r["address_2"], r["address_3"]),
    )


def key(t):
    return tuple((x is None, str(x)) for x in t)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    d = data_dir(request.param)
    raw = [r.asDict() for r in common.bronze_rows(spark, d).collect()]
    silver = [silver_row(r) for r in raw]
    gold = Counter((s[3] if s[3] != "" else None, s[2]) for s in silver)
    return d, raw, silver, gold


def test_checks_on_raw_rows_match_python(spark, case):
    d, raw, _, _ = case
    types = {fold(r["brewery_type"]) for r in raw} - set(ACCEPTED_TYPES)
    assert {r.brewery_type for r in checks.check_accepted_values(spark, d).collect()} == types
    countries = {lower_trim(r["country"]) for r in raw} - set(ACCEPTED_COUNTRIES)
    assert {r.country for r in checks.check_accepted_normalized(spark, d).collect()} == countries
    beyond = []
    for r in raw:
        for c, (lo, hi) in (("longitude", (-180, 180)), ("latitude", (-90, 90))):
            v = parse(r[c])
            if v is not None and (math.isnan(v) or v < lo or v > hi):
                beyond.append((r["id"], c, "NaN" if math.isnan(v) else v))
    got = [(r.id, r.coordinate, "NaN" if math.isnan(r.value) else r.value) for r in checks.check_range(spark, d).collect()]
    assert sorted(got, key=key) == sorted(beyond, key=key)


def layers_top(spark, d):
    return sorted(analysis.top_cities(spark, d).collect(), key=lambda r: r["rank"])


def test_rollup_grid_profile_match_python(spark, case):
    d, _, silver, _ = case
    want = Counter()
    for s in silver:
        country, state, typ = s[5], s[10], s[2]
        want[(3, country, state, typ)] += 1
        want[(2, country, state, None)] += 1
        want[(1, country, None, None)] += 1
        want[(0, None, None, None)] += 1
    got = {(r.level, r.country, r.state, r.brewery_type): r["count"]
           for r in analysis.type_by_state_rollup(spark, d).collect()}
    assert got == dict(want)
    grid = Counter((math.floor(s[7]), math.floor(s[6])) for s in silver if s[6] is not None and s[7] is not None)
    assert {(r.lat_cell, r.lon_cell): r.listings for r in analysis.geo_grid_counts(spark, d).collect()} == dict(grid)
    prof = {r.column_name: (r.nulls, r.empties, r.distinct_values) for r in analysis.profile_columns(spark, d).collect()}
    names = ["id", "name", "brewery_type", "city", "postal_code", "country", "longitude", "latitude",
             "phone", "website_url", "state", "street", "address"]
    for i, name in enumerate(names):
        vals = [s[i] for s in silver]
        nulls = sum(v is None for v in vals)
        empties = sum(v == "" for v in vals) if name not in ("longitude", "latitude") else 0
        distinct = len({v for v in vals if v is not None})
        assert prof[name] == (nulls, empties, distinct), name


def test_history_and_type_share_match_python(spark, case):
    d = case[0]
    recs = [r.asDict() for r in extraction.json_scan(spark, d).collect()]
    committed = {r.run_id for r in inputs.runs(spark, d).where("committed").collect()}
    hist = Counter()
    share = Counter()
    for r in recs:
        if r["run_id"] in committed:
            city = fold(r["city"])
            hist[(r["run_id"], city if city != "" else None, fold(r["brewery_type"]))] += 1
            share[(r["run_id"], fold(r["brewery_type"]))] += 1
    got = {(r.run_id, r.city, r.brewery_type): r["count"] for r in extraction.gold_history(spark, d).collect()}
    assert got == dict(hist)
    totals = Counter()
    for (run, _), v in share.items():
        totals[run] += v
    got_share = {(r.run_id, r.brewery_type): (r.records, r.share) for r in extraction.type_share_trend(spark, d).collect()}
    assert {k: v[0] for k, v in got_share.items()} == dict(share)
    assert all(abs(v[1] - share[k] / totals[k[0]]) < 1e-12 for k, v in got_share.items())


def test_raw_field_names_are_the_sixteen(spark):
    assert len(RAW_FIELDS) == 16 and len(set(RAW_FIELDS)) == 16


def test_check_silver_matches_python(spark, case):
    d, _, silver, _ = case
    ids = Counter(s[0] for s in silver)
    countries = {lower_trim(s[5]) for s in silver} - set(ACCEPTED_COUNTRIES)
    types = {s[2] for s in silver} - set(ACCEPTED_TYPES)
    masks = ("DDDDD", "DDDDD-DDDD")

    def mask(p):
        return re.sub(r"[0-9]", "D", p)

    def beyond(v, lim):
        return v is not None and (math.isnan(v) or abs(v) > lim)

    want = {
        "unique_id": sum(1 for n in ids.values() if n > 1),
        "not_null_id": sum(1 for s in silver if s[0] is None),
        "accepted_country": len(countries),
        "longitude_comma": 0,
        "latitude_comma": 0,
        "longitude_range": sum(beyond(s[6], 180) for s in silver),
        "latitude_range": sum(beyond(s[7], 90) for s in silver),
        "url_prefix": sum(1 for s in silver if s[9] not in ("",) and not s[9].startswith("http")),
        "accepted_type": len(types),
        "postal_mask": sum(1 for s in silver if s[4] is not None and mask(s[4]) not in masks),
    }
    got = {r.rule: r.violations for r in checks.check_silver(spark, d).collect()}
    assert got == want


def test_quarantine_rows_match_python(spark, case):
    d, raw, _, _ = case
    ids = Counter(r["id"] for r in raw)
    want = []
    for r in raw:
        reasons = set()
        if r["id"] is None:
            reasons.add("null_id")
        if ids[r["id"]] > 1:
            reasons.add("duplicate_id")
        if fold(r["brewery_type"]) not in ACCEPTED_TYPES:
            reasons.add("bad_type")
        if lower_trim(r["country"]) not in ACCEPTED_COUNTRIES:
            reasons.add("bad_country")
        p = r["postal_code"]
        if p is not None and re.sub(r"[0-9]", "D", p) not in ("DDDDD", "DDDDD-DDDD"):
            reasons.add("bad_postal")
        for c, lim in (("longitude", 180), ("latitude", 90)):
            if r[c] is not None and "," in r[c]:
                reasons.add("comma_" + c)
            v = parse(r[c])
            if v is not None and (math.isnan(v) or abs(v) > lim):
                reasons.add("range_" + c)
        u = r["website_url"]
        if u is not None and u != "" and not u.startswith("http"):
            reasons.add("bad_url")
        if reasons:
            want.append((r["id"], tuple(sorted(reasons))))
    got = [(r.id, tuple(r.reasons)) for r in analysis.quarantine_rows(spark, d).collect()]
    assert sorted(got, key=key) == sorted(want, key=key)
    clean = tables.read(spark, f"{job_root(spark, d, 'quarantine_rows')}/clean")
    assert Counter(r.id for r in clean.collect()) == ids - Counter(i for i, _ in want)


def test_city_variants_and_top_cities_match_python(spark, case):
    from stratum.jobs import feed

    d = case[0]
    rows = inputs.listing_changes(spark, d).select("op", "city", "id", "changed_at", "change_id").collect()
    spellings, counts = {}, Counter()
    for r in rows:
        if r.op != "delete" and r.city is not None:
            k = lower_trim(r.city)
            spellings.setdefault(k, set()).add(r.city)
            counts[k] += 1
    want = {k: (sorted(v, key=lambda s: s.encode("utf-8")), counts[k]) for k, v in spellings.items() if len(v) >= 2}
    got = {r.city_key: (list(r.spellings), r.rows) for r in transforms.city_variants(spark, d).collect()}
    assert got == want
    newest = {}
    for r in rows:
        best = newest.get(r.id)
        if best is None or (r.changed_at, r.change_id) > (best.changed_at, best.change_id):
            newest[r.id] = r
    live = [r for r in newest.values() if r.op != "delete"]
    n = len(live)
    per_city = Counter(lower_trim(r.city) for r in live if r.city is not None and lower_trim(r.city) != "")
    got_top = {r.city: r.listings for r in feed.approx_top_cities(spark, d).collect()}
    assert {c for c, v in per_city.items() if v >= 0.05 * n} <= set(got_top)
    assert all(per_city[c] >= 0.04 * n and abs(v - per_city[c]) <= 0.01 * n for c, v in got_top.items())


def test_extract_run_and_landed_files(spark, case):
    import os

    import duckdb

    d = case[0]
    con = duckdb.connect()
    for t in ("extraction_runs", "meta_calls", "page_responses"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    planned = con.execute(extraction.PLANNED_PAGES_SQL).fetchall()
    ok = {(r[0], r[1], r[2]) for r in con.execute(
        "SELECT run_id, shard, page FROM page_responses WHERE status = 200").fetchall()}
    outcomes = con.execute(extraction.META_OUTCOMES_SQL).fetchall()
    failed_runs = set()
    latest = {}
    for call_id, run, shard, outcome, _ in outcomes:
        at = con.execute(f"SELECT called_at FROM meta_calls WHERE call_id = {call_id}").fetchone()[0]
        if (run, shard) not in latest or (at, call_id) > latest[(run, shard)][:2]:
            latest[(run, shard)] = (at, call_id, outcome)
    for (run, _), (_, _, outcome) in latest.items():
        if outcome != "ok":
            failed_runs.add(run)
    report = {r.run_id: (r.planned_pages, r.landed_pages, r.complete, r.failed)
              for r in extraction.extract_run(spark, d).collect()}
    for (run,) in con.execute("SELECT run_id FROM extraction_runs").fetchall():
        p = [x for x in planned if x[0] == run]
        landed = [x for x in p if (x[0], x[1], x[2]) in ok]
        complete = bool(p) and len(landed) == len(p) and run not in failed_runs
        assert report[run] == (len(p), len(landed), complete, run in failed_runs), run


def test_gold_diff_matches_python(spark, case):
    d = case[0]
    runs = sorted((r.snapshot_id, r.run_id) for r in inputs.runs(spark, d).where("committed").collect())
    per_run = {}
    for r in extraction.json_scan(spark, d).collect():
        city = fold(r.city)
        k = (city if city != "" else None, fold(r.brewery_type))
        per_run.setdefault(r.run_id, Counter())[k] += 1
    want = set()
    for (_, prev), (_, run) in zip(runs, runs[1:]):
        a, b = per_run.get(prev, Counter()), per_run.get(run, Counter())
        for k in set(a) | set(b):
            if a[k] != b[k]:
                want.add((run, prev, k[0], k[1], a[k], b[k]))
    got = {tuple(r) for r in extraction.gold_diff(spark, d).collect()}
    assert got == want


def test_text_jobs_on_the_feed_match_python(spark, case):
    d = case[0]
    rows = inputs.listing_changes(spark, d).collect()
    want = sorted(((r.change_id, lower_trim(r.name), lower_trim(r.country), lower_trim(r.state),
                    lower_trim(r.street)) for r in rows), key=key)
    got = sorted((tuple(r) for r in transforms.normalize_text(spark, d).collect()), key=key)
    assert got == want
    want_fold = sorted(((r.change_id, fold(r.brewery_type), fold(r.city)) for r in rows), key=key)
    assert sorted((tuple(r) for r in transforms.fold_case(spark, d).collect()), key=key) == want_fold


def test_land_snapshot_rows_and_files(spark, case):
    import os

    import duckdb

    from stratum.sources import landing
    from stratum.workspace import job_root

    d = case[0]
    con = duckdb.connect()
    for t in ("extraction_runs", "meta_calls", "page_responses"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    want = set(con.execute(f"""
        WITH planned AS ({extraction.PLANNED_PAGES_SQL}),
        chosen AS (SELECT * FROM (SELECT run_id, shard, page, response_id, row_number() OVER (
                     PARTITION BY run_id, shard, page ORDER BY fetched_at DESC, response_id DESC) AS rn
                   FROM page_responses WHERE status = 200) WHERE rn = 1)
        SELECT p.run_id, r.snapshot_id, p.shard, p.page, c.response_id
        FROM planned p JOIN chosen c USING (run_id, shard, page) JOIN extraction_runs r USING (run_id)
    """).fetchall())
    got = {tuple(r) for r in extraction.land_snapshot(spark, d).collect()}
    assert got == want
    root = f"{job_root(spark, d, 'land_snapshot')}/landing"
    complete = set(landing.complete_snapshots(spark, root))
    report = {r.run_id: r.complete for r in extraction.extract_run(spark, d).collect()}
    snaps = {r.run_id: r.snapshot_id for r in inputs.runs(spark, d).collect()}
    assert complete == {snaps[run] for run, ok in report.items() if ok}
    for snap in {w[1] for w in want}:
        lines = spark.read.text(f"{root}/snapshot={snap}").count()
        assert lines == sum(1 for w in want if w[1] == snap)


def test_listing_moves_match_python(spark, case):
    from stratum.jobs import feed

    d = case[0]
    versions = {}
    for r in inputs.listing_changes(spark, d).where("op <> 'delete'").collect():
        versions[r.change_id] = r
    by_id = {}
    for r in versions.values():
        by_id.setdefault(r.id, []).append(r)
    want = set()
    for rows in by_id.values():
        rows.sort(key=lambda r: (r.changed_at, r.change_id))
        for prev, cur in zip(rows, rows[1:]):
            a = (lower_trim(prev.city), lower_trim(prev.state))
            b = (lower_trim(cur.city), lower_trim(cur.state))
            if a != b:
                want.add((cur.id, cur.change_id, a[0], b[0], a[1], b[1]))
    got = {(r.id, r.change_id, r.previous_city, r.city, r.previous_state, r.state)
           for r in feed.listing_moves(spark, d).collect()}
    assert got == want
