"""Doctors near a place, as equality joins on cells of the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.operators.arrivals import max_before
from carespark.plans.sizing import broadcast_catalog

EARTH_KM = 6371.0
#: Cell heights are 2**level degrees: from 3.5 km to the whole globe.
LEVELS = range(-5, 9)
#: A cube around the globe is halved this often, down to sides of some 800 m, and so often in each step.
HALVINGS, STEP = 14, 2
AXES = ("x", "y", "z")


def _usable(lat: str, lon: str) -> Column:
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def _columns(row: Column, size: Column) -> Column:
    """Cells around the globe in a row of cells: about as wide as high where the row is narrowest."""
    edge = F.greatest(F.abs(row * size - 90), F.abs((row + 1) * size - 90))
    return F.greatest(F.floor(360 / size * F.cos(F.radians(F.least(edge, F.lit(90.0))))), F.lit(1))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    h = F.least(h, F.lit(1.0))
    return 2 * EARTH_KM * F.atan2(F.sqrt(h), F.sqrt(1 - h))


def doctor_location_search(searches: DataFrame, doctors: DataFrame) -> DataFrame:
    """Every doctor within each search's radius, with the distance.

    A search meets doctors on cells at least as high as its radius, so it
    reaches three rows of cells and few cells in each, also near the poles
    and across the 180th meridian; doctors stand in one cell of every height.
    Searches and doctors without a usable point find nothing.
    """
    wide = F.least(F.degrees(F.col("radius_km") / EARTH_KM), F.lit(180.0)) + 1e-9
    asked = (searches.where(_usable("latitude", "longitude") & (F.col("radius_km") >= 0)
                            & ~F.isnan("radius_km"))
             .select("search_id", "latitude", "longitude", "radius_km", wide.alias("wide"))
             .withColumn("level", F.greatest(F.ceil(F.log2("wide")), F.lit(LEVELS[0])).cast("int"))
             .withColumn("size", F.pow(F.lit(2.0), F.col("level")))
             # How far east and west the circle reaches; all around if it holds a pole.
             .withColumn("reach", F.when(F.abs("latitude") + F.col("wide") >= 90, 180.0).otherwise(
                 F.degrees(F.asin(F.least(F.sin(F.radians("wide")) / F.cos(F.radians("latitude")), F.lit(1.0))))
                 + 1e-9)))
    row = lambda lat, size: F.floor((lat + 90) / size)
    rows = asked.withColumn("row", F.explode(F.sequence(
        row(F.greatest(F.col("latitude") - F.col("wide"), F.lit(-90.0)), F.col("size")),
        row(F.least(F.col("latitude") + F.col("wide"), F.lit(90.0)), F.col("size")))))
    count = _columns(F.col("row"), F.col("size"))
    column = lambda lon, n: F.floor((lon + 180) / 360 * n)
    first, last = (column(F.col("longitude") + sign * F.col("reach"), F.col("count")) for sign in (-1, 1))
    cells = (rows.withColumn("count", count)
             .withColumn("column", F.explode(F.array_distinct(F.transform(
                 F.sequence(first, F.least(last, first + F.col("count") - 1)), lambda c: F.pmod(c, F.col("count"))))))
             .drop("count", "size", "reach", "wide"))
    size = F.pow(F.lit(2.0), F.col("level"))
    standing = (doctors.where(_usable("location_lat", "location_lon"))
                .select("doctor_id", "name", "specialty_id", "rating", "availability", "location_lat",
                        "location_lon", F.explode(F.array(*map(F.lit, LEVELS))).alias("level"))
                .withColumn("row", row(F.col("location_lat"), size))
                .withColumn("column", F.pmod(column(F.col("location_lon"), _columns(F.col("row"), size)),
                                             _columns(F.col("row"), size))))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("location_lat"), F.col("location_lon"))
    return (cells.join(standing, ["level", "row", "column"]).withColumn("distance_km", distance)
            .where(F.col("distance_km") <= F.col("radius_km"))
            .select("search_id", "doctor_id", "distance_km", "name", "specialty_id", "rating", "availability"))


def _on_unit_globe(lat: str, lon: str) -> list[Column]:
    a, b = F.radians(lat), F.radians(lon)
    return [F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)]


def _length(sides: list[Column]) -> Column:
    return F.sqrt(sum(s * s for s in sides))


def nearest_doctors(asked: DataFrame, doctors: DataFrame) -> DataFrame:
    """The nearest doctor of ``specialty_id`` for each row of ``asked``, however far away.

    ``asked`` holds search_id, request_id, specialty_id, latitude and
    longitude.  The cube around the globe is halved step by step.  Of its
    parts a search keeps those that can still hold the nearest doctor: parts
    no farther away than a doctor already seen, one of whom stands for each
    part.  So a search meets a few parts of every size, in a crowded city as
    in the open sea, and doctors at one address count as one.  Equally near
    doctors go by the smaller id; a specialty without a usable doctor has no rows.
    """
    points = [f"at_{a}" for a in AXES]
    standing = (doctors.where(_usable("location_lat", "location_lon"))
                .groupBy("specialty_id", "location_lat", "location_lon").agg(F.min("doctor_id").alias("doctor_id"))
                .withColumns(dict(zip(points, _on_unit_globe("location_lat", "location_lon"))))
                .withColumns({a: F.least(F.floor((F.col(p) + 1) * 2 ** (HALVINGS - 1)), F.lit(2 ** HALVINGS - 1))
                              for a, p in zip(AXES, points)}))
    here = [f"from_{a}" for a in AXES]
    each = Window.partitionBy("search_id", "specialty_id")
    left = (asked.withColumns(dict(zip(here, _on_unit_globe("latitude", "longitude"))))
            .withColumns({a: F.lit(0).cast("bigint") for a in AXES}).withColumn("seen", F.lit(2.0)))
    kept = left.columns
    for level in range(STEP, HALVINGS + 1, STEP):
        side = 2.0 ** (1 - level)
        parts = (standing.groupBy("specialty_id", *[F.shiftright(a, HALVINGS - level).alias(f"part_{a}") for a in AXES])
                 .agg(F.min(F.struct(*points)).alias("someone"))
                 .withColumns({a: F.shiftright(f"part_{a}", STEP) for a in AXES}))
        low = [F.col(f"part_{a}") * side - 1 for a in AXES]
        gap = _length([F.greatest(lo - F.col(h), F.col(h) - lo - side, F.lit(0.0)) for lo, h in zip(low, here)])
        # Rounding may put equally near doctors a hair apart.
        near = F.col("gap") <= F.col("seen") + 1e-12
        left = (left.join(parts, ["specialty_id", *AXES]).withColumn("gap", gap).where(near)
                .withColumn("seen", F.least("seen", F.min(_length(
                    [F.col(h) - F.col("someone")[p] for h, p in zip(here, points)])).over(each)))
                .where(near).withColumns({a: F.col(f"part_{a}") for a in AXES}).select(*kept))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("location_lat"), F.col("location_lon"))
    return (left.join(standing, ["specialty_id", *AXES])
            .groupBy("search_id", "specialty_id", "request_id")
            .agg(F.min(F.struct(distance.alias("distance_km"), "doctor_id")).alias("nearest"))
            .select("search_id", "specialty_id", "request_id", "nearest.doctor_id", "nearest.distance_km"))


def nearest_specialists(searches: DataFrame, checks: DataFrame, specialties: DataFrame, doctors: DataFrame) -> DataFrame:
    """For each search, the nearest doctor of every specialty that the patient's last symptom check calls for.

    ``checks`` holds request_id, user_id, ts and the kept symptoms of
    successful checks, ``specialties`` the (symptom_id, specialty_id) links.
    The last check not after a search is a running maximum over checks and
    searches in the order of patient and time, so one busy account spreads
    over many tasks.  Searches without a patient, time, usable point or
    earlier check have no rows.
    """
    check = F.struct("user_id", "ts", "request_id", F.col("kept.symptom_id").alias("symptoms"))
    place = F.struct("search_id", "latitude", "longitude")
    events = (checks.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
              .select(F.struct("user_id", "ts", F.lit(0).alias("kind"), F.col("request_id").alias("id")).alias("moment"),
                      check.alias("check"))
              .unionByName(searches.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                                          & _usable("latitude", "longitude"))
                           .select(F.struct("user_id", "ts", F.lit(1).alias("kind"), F.col("search_id").alias("id"))
                                   .alias("moment"), place.alias("place")), allowMissingColumns=True))
    followed = (max_before(events, "moment", "check", "last")
                .where(F.col("place").isNotNull() & (F.col("last.user_id") == F.col("moment.user_id"))))
    asked = (followed.select("place.*", "last.request_id", F.explode("last.symptoms").alias("symptom_id"))
             .join(broadcast_catalog(specialties), "symptom_id").drop("symptom_id").distinct())
    return nearest_doctors(asked, doctors)
