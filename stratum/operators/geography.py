"""Positions of listings: exact estimates for missing ones, and the nearest neighbours on a sphere.

Medians need no group in one place: values are first counted in cells of a sixteenth of a degree, which
tells in which cell the middle of a group lies, and only that cell is sorted.

Neighbours are searched in cells of space around the unit sphere, so poles and the 180th meridian need no
special care. Sorted along a curve that fills the space, positions that stand close in the order are
close on the ground. The fifth nearest of a few of these bounds the distance that has to be searched, and
the cells are as large as that distance: small where listings crowd together, large around remote ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import in_range, parse_decimal_comma

RADIUS_KM = 6371.0
#: Bits of a coordinate in the finest cells, whose sides are 6 metres long.
BITS = 21
#: Neighbours in the order, on each side, that bound the distance to search.
LOOK_AROUND = 8


def positions(listings: DataFrame, *keep: str) -> DataFrame:
    """The columns to keep, with latitude and longitude as numbers; both are NULL if either is invalid."""
    lat, lon = parse_decimal_comma("latitude"), parse_decimal_comma("longitude")
    valid = in_range(lat, -90, 90) & in_range(lon, -180, 180)
    # Adding zero turns -0.0 into 0.0, the same position.
    parsed = [F.when(valid, c.cast("double") + 0.0).alias(n) for c, n in ((lat, "latitude"), (lon, "longitude"))]
    return listings.select(*keep, *parsed)


def medians(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The exact median of each value column per group: a row per group, with ``keys`` and ``values``.

    Values must not be NULL. The median of an even number is the mean of the middle two.
    """
    each = F.array(*(F.struct(F.lit(v).alias("name"), F.col(v).alias("value")) for v in values))
    group = [*keys, "name"]
    counted = rows.select(*keys, F.inline(each)).groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("cell", F.floor(F.col("value") * 16))
    cells = counted.groupBy(*group, "cell").agg(F.sum("n").alias("held"))
    every = Window.partitionBy(*group)
    cells = cells.select(
        *group,
        "cell",
        F.sum("held").over(every).alias("total"),
        F.sum("held").over(every.orderBy("cell")).alias("upto"),
        "held",
    )
    low, high = F.expr("(total + 1) div 2"), F.expr("(total + 2) div 2")  # places of the middle two, from 1
    middle = cells.where((F.col("upto") >= low) & (F.col("upto") - F.col("held") < high))
    place = F.col("upto") - F.col("held") + F.sum("n").over(Window.partitionBy(*group, "cell").orderBy("value"))
    placed = counted.join(middle, [*group, "cell"]).withColumn("place", place)
    found = placed.groupBy(*group).agg(
        ((F.min(F.when(F.col("place") >= low, F.col("value"))) + F.min(F.when(F.col("place") >= high, F.col("value")))) / 2).alias("m")
    )
    return found.groupBy(*keys).agg(*(F.max(F.when(F.col("name") == v, F.col("m"))).alias(v) for v in values))


def fill_positions(rows: DataFrame) -> DataFrame:
    """id, latitude, longitude and basis of every row of (id, latitude, longitude, city, state).

    A position stays as it is ('own'). A missing one becomes the median of the positions in the same city
    and state ('city'), else of those in the same state ('state'), else NULL ('none'). A NULL city or
    state equals no other. ``rows`` is read several times and should be stored.
    """
    axes = ["latitude", "longitude"]
    known, missing = rows.where(F.col("latitude").isNotNull()), rows.where(F.col("latitude").isNull()).drop(*axes)
    found = missing
    for basis, keys in (("city", ["city", "state"]), ("state", ["state"])):
        # Only places that lack a position somewhere need a median.
        asked = known.join(missing.select(*keys).distinct(), keys, "left_semi")
        middle = medians(asked, keys, axes).withColumnsRenamed({a: f"{basis}_{a}" for a in axes})
        found = found.join(middle, keys, "left")
    basis = F.when(F.col("city_latitude").isNotNull(), "city").when(F.col("state_latitude").isNotNull(), "state")
    estimated = [F.coalesce(f"city_{a}", f"state_{a}").alias(a) for a in axes]
    return known.select("id", *axes, F.lit("own").alias("basis")).unionByName(
        found.select("id", *estimated, F.coalesce(basis, F.lit("none")).alias("basis"))
    )


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon - other_lon) / 2), 2)
    return 2 * RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _spread(number: Column) -> Column:
    """The bits of a number of 21 bits, with two zeros before each."""
    for shift, mask in ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)):
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
    return number


def _spots(rows: DataFrame, ids: int) -> DataFrame:
    """A row per position: its first ``ids`` ids, its point on the unit sphere, and that point's cell."""
    first = Window.partitionBy("latitude", "longitude").orderBy("id")
    few = rows.withColumn("k", F.row_number().over(first)).where(F.col("k") <= ids)
    spots = few.groupBy("latitude", "longitude").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    spots = spots.withColumns(point)
    cells = {f"i{a}": F.floor((F.col(a) + 1) * (1 << BITS - 1)) for a in "xyz"}
    return spots.withColumns(cells)


def _search_cells(k: int):
    """For sorted spots: the cells that hold all positions up to an upper bound of the k-th distance."""
    offsets = np.stack(np.meshgrid(*[np.arange(3)] * 3, indexing="ij"), -1).reshape(-1, 3)

    def bound(points: np.ndarray, own: int) -> np.ndarray:
        """Distance to the k-th nearest of the points around each of the last ``own`` in the order."""
        n = len(points)
        near = np.full((2 * LOOK_AROUND, n), 4.0)  # the square of the longest distance in the sphere
        for shift in range(1, min(LOOK_AROUND, n - 1) + 1):
            apart = ((points[shift:] - points[:-shift]) ** 2).sum(1)
            near[2 * shift - 2, shift:] = near[2 * shift - 1, : n - shift] = apart
        return np.sqrt(np.partition(near, k - 1, axis=0)[k - 1, n - own :])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.zeros((0, 3))
        for batch in batches:
            points = np.stack([batch.column(a).to_numpy() for a in "xyz"], 1)
            reach = bound(np.concatenate([before, points]), len(points)) * (1 + 1e-9) + 1e-12
            before = np.concatenate([before, points])[-LOOK_AROUND:]
            level = np.clip(np.ceil(np.log2(reach)).astype(int) + BITS - 1, 0, BITS)
            side = np.exp2(level - (BITS - 1.0))[:, None]
            first, last = (np.floor((points + s * reach[:, None] + 1) / side) for s in (-1, 1))
            cells = first[:, None, :] + offsets
            low = cells * side[:, None] - 1
            high = low + side[:, None]
            gap = np.maximum(0, np.maximum(low - points[:, None], points[:, None] - high))
            inner = np.maximum(0, np.maximum(low, -high))
            outer = np.maximum(np.abs(low), np.abs(high))
            there = (
                (cells <= last[:, None]).all(2)
                & ((gap**2).sum(2) <= reach[:, None] ** 2)
                & ((inner**2).sum(2) <= 1 + 1e-9)  # cells that the sphere does not cross are empty
                & ((outer**2).sum(2) >= 1 - 1e-9)
            )
            spot, which = np.nonzero(there)
            found = cells[spot, which].astype("i8")
            rows = batch.select(["latitude", "longitude", "x", "y", "z"]).take(pa.array(spot))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *map(pa.array, (reach[spot], level[spot].astype("i4"), *found.T))],
                ["latitude", "longitude", "x", "y", "z", "reach", "level", "cx", "cy", "cz"],
            )

    return run


def nearest(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of each row of (id, latitude, longitude), fewer if there are fewer.

    Gives id, rank (from 1), neighbour_id and distance_km; equal distances are in order of id. Positions
    must be valid and not NULL. ``rows`` is read several times and should be stored. Rows at one position
    are searched for together, so any number may share it.
    """
    spots = _spots(rows, k + 1).checkpoint()
    curve = _spread(F.col("ix")).bitwiseOR(F.shiftleft(_spread(F.col("iy")), 1)).bitwiseOR(F.shiftleft(_spread(F.col("iz")), 2))
    ordered = spots.withColumn("curve", curve).repartitionByRange("curve").sortWithinPartitions("curve")
    columns = "latitude double, longitude double, x double, y double, z double, reach double, level int, cx long, cy long, cz long"
    asked = ordered.select("latitude", "longitude", "x", "y", "z").mapInArrow(_search_cells(k), columns).checkpoint()
    levels = [r.level for r in asked.select("level").distinct().collect()]  # 22 at most
    level = F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level")
    held = spots.select(level, "ids", *(F.col(c).alias(f"o_{c}") for c in ("latitude", "longitude", "x", "y", "z", "ix", "iy", "iz")))
    held = held.withColumns({f"c{a}": F.expr(f"shiftright(o_i{a}, level)") for a in "xyz"}).drop("o_ix", "o_iy", "o_iz")
    apart = sum((F.pow(F.col(a) - F.col(f"o_{a}"), 2) for a in "xyz"), F.lit(0.0))
    pairs = asked.join(held, ["level", "cx", "cy", "cz"]).where(apart <= F.pow("reach", 2))
    distance = distance_km(*map(F.col, ("latitude", "longitude", "o_latitude", "o_longitude")))
    near = pairs.select("latitude", "longitude", distance.alias("distance_km"), F.explode("ids").alias("neighbour_id"))
    closest = Window.partitionBy("latitude", "longitude").orderBy("distance_km", "neighbour_id")
    near = near.withColumn("k", F.row_number().over(closest)).where(F.col("k") <= k + 1)
    lists = near.groupBy("latitude", "longitude").agg(F.sort_array(F.collect_list(F.struct("distance_km", "neighbour_id"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n.neighbour_id != F.col("id")), 1, k)
    found = rows.join(lists, ["latitude", "longitude"]).select("id", F.posexplode(others).alias("place", "n"))
    return found.select("id", (F.col("place") + 1).alias("rank"), "n.neighbour_id", "n.distance_km")
