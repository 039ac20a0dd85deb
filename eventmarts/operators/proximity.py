"""Tornadoes near places: a map of tornado days on a grid, and the tornadoes nearest to each report."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.storage import checkpointed

EARTH_RADIUS_KM = 6371.0088
KM_PER_MILE = 1.609344
GRID_STEPS = 4  # grid points per degree
CELL_LEVELS = 6  # each level cuts the cells of the one before into 4 x 4 x 4; the last are about 3 km wide
ROUNDING = 1e-9  # degrees added to search ranges, so that rounding never leaves out a point


def located(fact: DataFrame) -> Column:
    """Whether a fact row has a begin point on the globe."""
    return F.col("begin_latitude").between(-90, 90) & F.col("begin_longitude").between(-180, 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points in degrees (haversine formula)."""
    across = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    along = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2) * F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(across + along, F.lit(1.0))))


def tornado_day_map(fact: DataFrame, miles: float = 25) -> DataFrame:
    """Days with a confirmed tornado within `miles` of every grid point that had one.

    Each tornado is sent to the few grid points around it, and days are
    deduplicated per point before they are counted, in tasks as well as after the
    shuffle. Near a pole, all longitudes are searched.
    """
    reach = miles * KM_PER_MILE / EARTH_RADIUS_KM
    lat, lon = F.col("begin_latitude"), F.col("begin_longitude")
    days = fact.where((F.col("record_status") == "confirmed") & F.col("occurred_at").isNotNull() & located(fact)).groupBy(
        lat.alias("lat"), lon.alias("lon"), F.to_date("occurred_at").alias("day"),
    ).agg(F.max(F.coalesce(F.col("rating_value") >= 2, F.lit(False))).alias("significant"))

    half_height = math.degrees(reach) + ROUNDING
    half_width = F.degrees(F.asin(math.sin(reach) / F.cos(F.radians("lat")))) + ROUNDING
    rows = F.sequence(F.greatest(F.ceil((F.col("lat") - half_height) * GRID_STEPS), F.lit(-90 * GRID_STEPS)),
                      F.least(F.floor((F.col("lat") + half_height) * GRID_STEPS), F.lit(90 * GRID_STEPS)))
    first = F.ceil((F.col("lon") - half_width) * GRID_STEPS)
    last = F.floor((F.col("lon") + half_width) * GRID_STEPS)
    half_turn = 180 * GRID_STEPS
    columns = (
        F.when(F.abs("lat") + half_height >= 90, F.sequence(F.lit(-half_turn).cast("long"), F.lit(half_turn - 1).cast("long")))
        .when(first <= last, F.sequence(first, last))
    )
    points = days.select("*", F.explode(rows).alias("row")).select("*", F.explode(columns).alias("column")).select(
        "lat", "lon", "day", "significant", (F.col("row") / GRID_STEPS).alias("latitude"),
        ((F.pmod(F.col("column") + half_turn, F.lit(2 * half_turn)) - half_turn) / GRID_STEPS).alias("longitude"))
    near = distance_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")) <= miles * KM_PER_MILE
    return (
        points.where(near).groupBy("latitude", "longitude", "day").agg(F.max("significant").alias("significant"))
        .groupBy("latitude", "longitude").agg(
            F.count(F.lit(1)).alias("tornado_days"), F.count_if("significant").alias("significant_days"),
            F.max("day").alias("last_day"))
    )


def _cell(level: int, name: str) -> list[Column]:
    """The cube at `level` that holds a row's finest cube x, y, z."""
    return [F.shiftright(axis, 2 * (CELL_LEVELS - level)).alias(f"{name}_{axis}") for axis in "xyz"]


def _places(rows: DataFrame) -> DataFrame:
    """Located rows as event_key, lat, lon and the finest cube of the globe x, y, z around the point, once each.

    Cubes in space have no poles and no date line.
    """
    lat = F.col("begin_latitude") + F.lit(0.0)
    lon = F.when(F.col("begin_longitude") == 180, F.lit(-180.0)).otherwise(F.col("begin_longitude") + F.lit(0.0))
    points = rows.where(located(rows)).select("event_key", lat.alias("lat"), lon.alias("lon")).distinct()
    across = F.cos(F.radians("lat"))
    axes = {"x": across * F.cos(F.radians("lon")), "y": across * F.sin(F.radians("lon")), "z": F.sin(F.radians("lat"))}
    side = 4 ** CELL_LEVELS
    return points.withColumns({
        axis: F.least(F.floor((value + 1) / 2 * side), F.lit(side - 1)).cast("int") for axis, value in axes.items()})


def _near_cells(wanted: DataFrame, occupied: DataFrame, count: int) -> DataFrame:
    """Pairs of finest cubes: one of `wanted`, and one that may hold a `count` nearest key of a point in it.

    The search descends from one cube around the globe. At each level the pairs
    kept are cut into their smaller cubes; for each wanted cube, the distance
    within which `count` keys lie for certain rules out all cubes beyond it. So a
    cube keeps a few dozen partners, however many events there are and however far
    away they lie.
    """
    pairs = wanted.sparkSession.range(1).select(*[F.lit(0).alias(f"{side}_{axis}") for side in "qc" for axis in "xyz"])
    for level in range(1, CELL_LEVELS + 1):
        q, c = ([f"{side}_{axis}" for axis in "xyz"] for side in "qc")
        smaller_q = wanted.select(*_cell(level - 1, "q"), *_cell(level, "sub_q")).distinct()
        smaller_c = occupied.groupBy(*_cell(level - 1, "c"), *_cell(level, "sub_c")).agg(F.sum("keys").alias("keys"))
        apart = [F.abs(F.col(f"sub_q_{axis}") - F.col(f"sub_c_{axis}")).cast("long") for axis in "xyz"]
        least = sum(F.pow(F.greatest(gap - 1, F.lit(0)), 2) for gap in apart)
        most = sum(F.pow(gap + 1, 2) for gap in apart)
        of_q = Window.partitionBy(*[f"sub_{name}" for name in q])
        certain = F.sum("keys").over(of_q.orderBy("most"))
        cut = pairs.join(smaller_q, q).join(smaller_c, c).withColumns({"least": least, "most": most})
        kept = cut.withColumn("enough", F.when(certain >= count, F.col("most"))).withColumn(
            "limit", F.min("enough").over(of_q)).where(F.col("limit").isNull() | (F.col("least") <= F.col("limit")))
        pairs = checkpointed(kept.select(*[F.col(f"sub_{name}").alias(name) for name in q + c]))
    return pairs


def nearest_past_tornadoes(fact: DataFrame, count: int = 5) -> DataFrame:
    """The `count` confirmed tornadoes that began nearest to each preliminary report, at any distance.

    Reports and tornadoes at one place are searched once: of those at one place only
    the `count` smallest keys can be among the nearest. A tornado with several
    rows counts where it is nearest.
    """
    reports = checkpointed(_places(fact.where("record_status = 'preliminary'")))
    here = Window.partitionBy("lat", "lon").orderBy("event_key")
    tornadoes = _places(fact.where("record_status = 'confirmed'")).withColumn("n", F.row_number().over(here)).where(
        F.col("n") <= count).drop("n")
    one_place = Window.partitionBy("event_key").orderBy("lat", "lon")
    tornadoes = checkpointed(tornadoes.withColumn("keys", (F.row_number().over(one_place) == 1).cast("int")))

    cells = _near_cells(reports.select("x", "y", "z").distinct(), tornadoes, count)
    spots = reports.select(F.col("lat").alias("at_lat"), F.col("lon").alias("at_lon"), *_cell(CELL_LEVELS, "q")).distinct()
    events = tornadoes.select("event_key", "lat", "lon", *_cell(CELL_LEVELS, "c"))
    miles = distance_km(F.col("at_lat"), F.col("at_lon"), F.col("lat"), F.col("lon")) / KM_PER_MILE
    by_distance = Window.partitionBy("at_lat", "at_lon").orderBy("distance_miles", "tornado_key")
    nearest = (
        spots.join(cells, ["q_x", "q_y", "q_z"]).join(events, ["c_x", "c_y", "c_z"])
        .groupBy("at_lat", "at_lon", F.col("event_key").alias("tornado_key")).agg(F.min(miles).alias("distance_miles"))
        .withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= count)
    )
    at_spot = (reports.lat == nearest.at_lat) & (reports.lon == nearest.at_lon)
    found = reports.join(nearest, at_spot).select(
        F.col("event_key").alias("report_key"), "rank", "tornado_key", "distance_miles")
    return found
