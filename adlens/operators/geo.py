"""Location enrichment: bounds, geohash cells, the business-area cache and
geocoder replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.geohash import with_geohash
from adlens.functions.text import is_blank, lenient_double, nonblank, split_keep_empties
from adlens.operators.joins import lookup_join

# The bounding box that gates business-area lookups, as (min, max) degrees.
LONGITUDE_BOUNDS = (73.0, 135.0)
LATITUDE_BOUNDS = (3.0, 54.0)

GEO_PRECISION = 8


def parsed_point(long_col: str = "long", lat_col: str = "lat") -> tuple[Column, Column]:
    """Longitude and latitude texts parsed as numbers; unparsable is 0."""
    return lenient_double(F.col(long_col)), lenient_double(F.col(lat_col))


def in_bounds(longitude: Column, latitude: Column) -> Column:
    """True when the point lies in the box, ends included."""
    return longitude.between(*LONGITUDE_BOUNDS) & latitude.between(*LATITUDE_BOUNDS)


def with_point_cell(log: DataFrame, out: str = "geohash") -> DataFrame:
    """Add ``out``: the cell of the row's point when it is in bounds, else NULL."""
    lon, lat = parsed_point()
    staged = log.withColumns({"__lon": lon, "__lat": lat})
    inside = in_bounds(F.col("__lon"), F.col("__lat"))
    staged = staged.withColumns({"__lon": F.when(inside, F.col("__lon")), "__lat": F.when(inside, F.col("__lat"))})
    return with_geohash(staged, "__lon", "__lat", out, GEO_PRECISION).drop("__lon", "__lat")


def assign_geo_cells(log: DataFrame) -> DataFrame:
    """One row per distinct in-bounds ``(long, lat)`` text pair with its parsed
    values and geohash cell.  Distinct pairs are found first, so the cell is
    computed once per point."""
    lon, lat = parsed_point()
    points = log.select("long", "lat").distinct()
    points = points.withColumns({"longitude": lon, "latitude": lat}).filter(
        in_bounds(F.col("longitude"), F.col("latitude"))
    )
    return with_geohash(points, "longitude", "latitude", "geohash", GEO_PRECISION)


def lookup_point_areas(points: DataFrame, cache_areas: DataFrame) -> DataFrame:
    """Attach each point's cache entry: ``areas`` is NULL when the cell is not cached."""
    return lookup_join(points, cache_areas, "geohash", "left")


def occupied_cells(log: DataFrame) -> DataFrame:
    """Cells that hold an in-bounds log row: ``geohash``, the number of rows
    (``points``) and one of their coordinates (``pick``).

    Rows are reduced to distinct points with row counts before the cell is
    computed, then summed per cell."""
    points = log.groupBy("long", "lat").agg(F.count(F.lit(1)).alias("n"))
    lon, lat = parsed_point()
    points = points.withColumns({"longitude": lon, "latitude": lat}).filter(
        in_bounds(F.col("longitude"), F.col("latitude"))
    )
    points = with_geohash(points, "longitude", "latitude", "geohash", GEO_PRECISION)
    return points.groupBy("geohash").agg(
        F.sum("n").alias("points"),
        F.min(F.struct("long", "lat")).alias("pick"),
    )


def unresolved_geo_cells(log: DataFrame, cache: DataFrame) -> DataFrame:
    """Occupied cells whose cache entry is missing or blank, with the number of
    rows in the cell and one of their coordinates to geocode."""
    cells = occupied_cells(log)
    answered = cache.filter(nonblank(F.col("areas"))).select("geohash")
    open_cells = lookup_join(cells, answered, "geohash", "left_anti")
    return open_cells.select(
        "geohash",
        F.concat_ws(",", F.col("pick.long"), F.col("pick.lat")).alias("location"),
        F.col("points").cast("long").alias("points"),
    )


# ---------------------------------------------------------------- geocoder replies



def reply_lines(spark: SparkSession, path: str) -> DataFrame:
    """Replies from text files, one per line, as ``body``."""
    return spark.read.text(path).withColumnRenamed("value", "body")


def _is(kind: str, value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith(kind), F.lit(False))


def valid_replies(responses: DataFrame) -> DataFrame:
    """Replies that are JSON objects with a non-zero integer status and an
    object ``regeocode``; truncated and non-JSON bodies are dropped, and so are
    those with text after the object or a key that occurs twice in one object.

    Adds ``reply`` (the object's ``regeocode``) and ``status_code``."""
    # A parser may stop after the first value.  With the body as the first of two elements, it has to end where its object does.
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(",{}]")))
    parsed = responses.withColumn("_reply", framed)
    part = lambda path, kind="variant": F.try_variant_get("_reply", path, kind)
    whole = _is("OBJECT", part("$[0]")) & (part("$[1]", "string") == "{}") & part("$[2]").isNull()
    status = part("$[0].status", "string").try_cast("decimal(38,10)")
    code = F.when(status == F.floor(status), status.try_cast("int"))
    good = whole & (code != 0) & _is("OBJECT", part("$[0].regeocode"))
    # A filter would be moved below the parse and repeat it; one on an exploded column stays here.
    found = F.explode_outer(F.when(good, F.array(F.struct(part("$[0].regeocode").alias("reply"), code.alias("status_code"))))).alias("_found")
    kept = parsed.select(*responses.columns, found).filter(F.col("_found").isNotNull())
    return kept.select(*responses.columns, "_found.*")


def _objects(path: str) -> Column:
    """The elements of an array in a reply; none if there is no array."""
    return F.coalesce(F.try_variant_get("reply", path, "array<variant>"), F.array().cast("array<variant>"))


def _string_field(element: Column, name: str) -> Column:
    """A field of an element if that is an object and the field a string; else null."""
    return F.when(_is("STRING", F.try_variant_get(element, f"$.{name}", "variant")), F.try_variant_get(element, f"$.{name}", "string"))


def reply_areas() -> Column:
    """Business-area names of a valid reply in array order: the non-empty
    string ``name`` of each object element; other elements are skipped."""
    names = F.transform(_objects("$.addressComponent.businessAreas"), lambda e: _string_field(e, "name"))
    return F.filter(names, lambda n: n.isNotNull() & (n != F.lit("")))


def reply_pois() -> Column:
    """The elements of ``regeocode.pois`` as ``struct<type, businessarea>``, null for what is not a string."""
    return F.transform(_objects("$.pois"), lambda e: F.struct(*(_string_field(e, f).alias(f) for f in ("type", "businessarea"))))


def reply_area_lists(responses: DataFrame) -> DataFrame:
    """``(response_id, geohash, fetched_at, areas)`` for every valid reply."""
    return valid_replies(responses).select("response_id", "geohash", "fetched_at", reply_areas().alias("areas"))


def _pois(responses: DataFrame) -> DataFrame:
    """``(type, businessarea)`` of every POI of every valid reply."""
    return valid_replies(responses).select(F.explode(reply_pois()).alias("poi")).select("poi.*")


def _names_area() -> Column:
    """True for POIs with a business area: neither empty nor holding '[]'."""
    area = F.col("businessarea")
    return area.isNotNull() & (area != "") & ~area.contains("[]")


def _categories(pois: DataFrame) -> DataFrame:
    """One row per non-empty ';'-separated category of each POI."""
    pieces = pois.select("businessarea", F.explode(split_keep_empties(F.col("type"), ";")).alias("poi_type"))
    return pieces.filter(F.col("poi_type") != "")


def poi_type_counts(responses: DataFrame) -> DataFrame:
    """Count every non-empty ';'-separated POI category over all valid replies."""
    return _categories(_pois(responses)).groupBy("poi_type").agg(F.count(F.lit(1)).alias("ct"))


def poi_area_counts(responses: DataFrame) -> DataFrame:
    """Count POIs per business area over all valid replies; empty values and
    values containing '[]' are skipped."""
    return _pois(responses).filter(_names_area()).groupBy("businessarea").agg(F.count(F.lit(1)).alias("ct"))


def business_area_categories(responses: DataFrame) -> DataFrame:
    """Count the POI categories of each business area over all valid replies."""
    return _categories(_pois(responses).filter(_names_area())).groupBy("businessarea", "poi_type").agg(F.count(F.lit(1)).alias("ct"))


def latest_reply_areas(responses: DataFrame) -> DataFrame:
    """Per cell, the comma-joined areas of its latest valid reply (greatest
    ``fetched_at``, then greatest ``response_id``).  ``max`` over a struct is
    an ordinary combinable aggregate, so each task sends one row per cell."""
    lists = reply_area_lists(responses)
    latest = lists.groupBy("geohash").agg(
        F.max(F.struct("fetched_at", "response_id", F.array_join("areas", ",").alias("areas"))).alias("latest")
    )
    return latest.select("geohash", F.col("latest.areas").alias("areas"))


def merge_geo_cache(cache: DataFrame, fresh: DataFrame) -> DataFrame:
    """The cache after adding ``fresh`` ``(geohash, areas)`` answers: a
    non-blank entry is never replaced; a blank or missing one takes the fresh
    answer when there is one."""
    kept = cache.filter(nonblank(F.col("areas"))).select("geohash", "areas")
    blank = cache.filter(is_blank(F.col("areas"))).select("geohash", "areas")
    answers = fresh.select("geohash", "areas").join(kept.select("geohash"), "geohash", "left_anti")
    unanswered = blank.join(answers.select("geohash"), "geohash", "left_anti")
    return kept.unionByName(answers).unionByName(unanswered)


def refresh_geo_cache(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the latest valid reply's areas to every cell the cache cannot answer."""
    return merge_geo_cache(cache, latest_reply_areas(responses))
