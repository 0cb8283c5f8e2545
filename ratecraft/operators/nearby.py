"""Nearest places on a sphere, found by descending a tree of cells.

Points on the sphere lie in cubic cells, each cut into 64 on the next level.
Every location starts at the root and keeps the cells that may hold one of its
nearest places: as soon as some cells surely hold enough places within a
distance, cells farther away are dropped.  Nothing nearer is left outside, however
remote a location is, and the date line and the poles are ordinary places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize, run_dir

EARTH_KM = 6371.0
#: Levels of cells; the finest are 0.8 m wide.
LEVELS = 12
#: The surface passes through fewer than 2,000 cells of this level: small enough to broadcast.
COARSE = 2
#: More than the rounding of distances, in radii of the sphere.
SLACK = 1e-9
AXES = ("x", "y", "z")


def located(places: DataFrame) -> DataFrame:
    """Those of ``places`` with finite ``latitude`` and ``longitude``."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("latitude", "longitude")]
    return places.filter(finite[0] & finite[1])


def distance_km(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Great-circle distance of two (latitude, longitude) in degrees."""
    (lat1, lon1), (lat2, lon2) = ([F.radians(c) for c in p] for p in (a, b))
    h = F.sin((lat2 - lat1) / 2) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def with_position(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def cell(level: int) -> Column:
    """The number of a position's cell; level 0 is one cell for all."""
    parts = [F.least(F.floor((F.col(c) + 1) / 2 * 4**level), F.lit(4**level - 1)) for c in AXES]
    # Two bits an axis and level would pass 64 bits, so deep cells are told apart by a pair.
    return F.struct((parts[0] * 4**LEVELS + parts[1]).alias("xy"), parts[2].alias("z"))


def cell_table(spots: DataFrame, level: int) -> DataFrame:
    """Each cell with spots: its parent, number of places, and the box around them."""
    box = [f(c).alias(f"{n}_{c}") for c in AXES for n, f in (("min", F.min), ("max", F.max))]
    return spots.groupBy(cell(level - 1).alias("parent"), cell(level).alias("cell")).agg(F.sum("n").alias("n"), *box)


def nearest_places(places: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of ``targets`` to each of ``places``, itself left out.

    Both have business_id, latitude and longitude.  Returns business_id, rank,
    neighbour_id and distance_km; distances equal to 6 decimals go by neighbour_id.
    Places at the same spot are searched once, and of targets at one spot only
    the k + 1 smallest ids matter, so crowded spots cost no more than others.
    """
    spark, folder = places.sparkSession, run_dir(places.sparkSession, "nearby")
    spot = ["latitude", "longitude"]
    places, targets = (located(t).select("business_id", *spot) for t in (places, targets))
    first = Window.partitionBy(*spot).orderBy("business_id")
    spots = targets.withColumn("i", F.row_number().over(first)).filter(F.col("i") <= k + 1)
    spots = spots.groupBy(*spot).agg(F.collect_list("business_id").alias("ids"), F.count("*").alias("n"))
    spots = materialize(spark, with_position(spots), f"{folder}/spots")
    asked = with_position(places.select(*spot).distinct())
    open_cells = asked.withColumn("cell", cell(0))
    found = None
    for level in range(1, LEVELS + 1):
        cells = cell_table(spots, level)
        cells = F.broadcast(cells) if level <= COARSE else cells
        near = far = F.lit(0.0)
        for c in AXES:
            low, high = F.col(f"min_{c}") - F.col(c), F.col(c) - F.col(f"max_{c}")
            near += F.greatest(low, high, F.lit(0.0)) ** 2
            far += F.greatest(F.abs(low), F.abs(high)) ** 2
        inner = open_cells.withColumnRenamed("cell", "parent").join(cells, "parent")
        inner = inner.select(*spot, *AXES, inner["cell"], "n", F.sqrt(near).alias("near"), F.sqrt(far).alias("far"))
        by_far = Window.partitionBy(*spot).orderBy("far", "cell").rowsBetween(Window.unboundedPreceding, 0)
        inner = inner.withColumn("enough", F.when(F.sum("n").over(by_far) > k, F.col("far")))
        inner = inner.withColumn("reach", F.min("enough").over(Window.partitionBy(*spot)))
        inner = inner.filter(F.col("reach").isNull() | (F.col("near") <= F.col("reach") + SLACK))
        # A cell with few places is searched as it is.
        inner = materialize(spark, inner.select(*spot, *AXES, "cell", "n"), f"{folder}/{level}")
        done = inner if level == LEVELS else inner.filter(F.col("n") <= 2 * k)
        there = spots.select(cell(level).alias("cell"), *[F.col(c).alias(f"there_{c}") for c in spot], "ids")
        met = done.join(there, "cell").select(*spot, "there_latitude", "there_longitude", "ids")
        found = met if found is None else found.union(met)
        open_cells = inner.filter(F.col("n") > 2 * k).drop("n")
        if level == LEVELS or open_cells.isEmpty():
            break
    away = distance_km((F.col("latitude"), F.col("longitude")), (F.col("there_latitude"), F.col("there_longitude")))
    found = found.select(*spot, away.alias("distance_km"), F.explode("ids").alias("neighbour_id"))
    order = [F.round("distance_km", 6), F.col("neighbour_id")]
    found = found.withColumn("i", F.row_number().over(Window.partitionBy(*spot).orderBy(*order))).filter(F.col("i") <= k + 1)
    own = places.join(found, spot).filter("business_id != neighbour_id")
    own = own.withColumn("rank", F.row_number().over(Window.partitionBy("business_id").orderBy(*order)))
    return own.filter(F.col("rank") <= k).select("business_id", "rank", "neighbour_id", "distance_km")
