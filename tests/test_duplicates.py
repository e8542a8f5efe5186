"""Similar listings and master records against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from stratum.jobs import duplicates
from stratum.operators import similar
from stratum.operators.changes import current_listings
from stratum.schemas import RAW_FIELDS
from stratum.sources import inputs, tables
from stratum.workspace import job_root

from tests.conftest import data_dir


def _pairs(sets):
    """(smaller id, larger id): similarity of all similar pairs."""
    found, listed = {}, sorted(sets.items())
    for n, (a, first) in enumerate(listed):
        for b, second in listed[n + 1 :]:
            both, every = len(first & second), len(first | second)
            if every and both * 10 >= every * 7:
                found[a, b] = both / every
    return found


def _words(*texts):
    return {w for t in texts for w in (t or "").lower().split(" ")} - {""}


def _rows(df):
    rows = [((r.id, r.other_id), r.similarity) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_all_pairs_among_common_words(spark):
    rng = random.Random(8)
    rows = [("none", None), ("empty", "  "), *((f"copy{n}", "The  Old Mill") for n in range(12))]
    for n in range(900):  # a dozen words, so that each is common
        rows.append((f"{n:03d}", " ".join(rng.choices("a b c d e f G g h i j old mill".split(), k=rng.randint(0, 11)))))
    base = " ".join(f"w{k}" for k in range(60))
    rows += [("long1", base), ("long2", base.replace("w5", "v5")), ("long3", base + " more")]
    keys = spark.createDataFrame(rows, "id string, name string").select("id", similar.word_key(["name"]).alias("key"))
    assert _rows(similar.similar_rows(keys)) == _pairs({i: _words(t) for i, t in rows})
    assert similar.similar_rows(keys.limit(0)).count() == 0


def _components(nodes, pairs):
    """The smallest node that each node reaches over the pairs."""
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {n: find(n) for n in nodes}


def test_pairs_and_links_of_any_size(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(40)]
    rows = []
    for size in range(1, 31):
        for _ in range(4):
            base = rng.sample(vocabulary, size)
            for _ in range(5):  # the same words with some left out, and others added
                kept = [w for w in base if rng.random() > 0.12] + rng.sample(vocabulary, rng.randint(0, 2 + size // 10))
                rows.append((f"{len(rows):04d}", " ".join(kept)))
    keys = spark.createDataFrame(rows, "id string, name string").select("id", similar.word_key(["name"]).alias("key"))
    sets = similar.word_sets(keys).checkpoint()
    wanted = _pairs({r.set_id: set(r.key.split(" ")) for r in sets.collect()})
    sizes = {r.set_id: r.size for r in sets.collect()}
    assert {min(sizes[i] for i in pair) > similar.SHORT for pair in wanted} == {True, False}
    found = [(tuple(sorted((r.a, r.b))), r.similarity) for r in similar.similar_sets(sets).collect()]
    assert len(found) == len(wanted) and dict(found) == wanted
    links = {tuple(sorted((r.a, r.b))) for r in similar.similar_links(sets).collect()}
    assert links <= set(wanted)
    assert _components(sizes, links) == _components(sizes, wanted)


def test_many_near_copies_need_few_links(spark):
    rows = [(f"{n:04d}", f"old mill brewing company {n} main st alder") for n in range(600)]
    keys = spark.createDataFrame(rows, "id string, name string").select("id", similar.word_key(["name"]).alias("key"))
    links = similar.similar_links(similar.word_sets(keys).checkpoint()).collect()
    assert len(links) == 599  # not one for each of the 179,700 pairs
    assert set(_components([i for i, _ in rows], [(r.a, r.b) for r in links]).values()) == {"0000"}


def test_parts_of_sets_are_shuffled_once(spark):
    rows = [("1", "old mill brewing"), ("2", "Old Mill  brewing"), ("3", "old mill brewing co"), ("4", None), ("5", " ")]
    keys = spark.createDataFrame(rows, "id string, name string").select("id", similar.word_key(["name"]).alias("key"))
    links = similar.similar_links(similar.word_sets(keys).checkpoint())
    assert links._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(h#") == 1
    assert [tuple(r) for r in links.collect()] == [("1", "3")]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_master_records(spark, name):
    rows = current_listings(inputs.listing_changes(spark, data_dir(name))).collect()
    pairs = _pairs({r.id: _words(r.name, r.address_1, r.city) for r in rows})
    assert _rows(duplicates.similar_listings(spark, data_dir(name))) == pairs
    owner = {r.id: r.id for r in rows}

    def top(i):
        while owner[i] != i:
            i = owner[i]
        return i

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        owner[b] = a
    groups = {}
    for r in rows:
        groups.setdefault(top(r.id), []).append(r)
    wanted = {}
    for master, own in groups.items():
        own.sort(key=lambda r: (r.changed_at, r.change_id), reverse=True)
        fields = [
            next((r[f] for r in own if r[f]), None) if f in duplicates.FILLED else own[0][f] for f in RAW_FIELDS if f != "id"
        ]
        wanted[master] = (len(own), *fields)
    assert {r.master_id: tuple(r)[1:] for r in duplicates.master_listings(spark, data_dir(name)).collect()} == wanted
    stored = tables.read(spark, f"{job_root(spark, data_dir(name), 'master_listings')}/owners").collect()
    assert {r.id: r.master_id for r in stored} == {i: top(i) for i in owner}
