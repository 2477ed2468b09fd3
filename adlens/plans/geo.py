"""Location jobs: geohash cells of log points, cache lookups, unresolved
cells, geocoder-reply parsing and cache refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import nonblank
from adlens.operators import geo
from adlens.plans.lookups import versioned_lookup
from adlens.plans.reference_sql import cache_areas_sql, geohash_sql, lenient_double_sql, nonblank_sql
from adlens.sources.lookups import geo_cache_areas
from adlens.sources.tables import read_table


def geo_cells_for_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct in-bounds log coordinate with its parsed values and cell."""
    return geo.assign_geo_cells(read_table(spark, data_dir, "adlog")).select(
        "long", "lat", "longitude", "latitude", "geohash"
    )


def point_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct in-bounds log coordinate with its cell's cached areas
    (NULL when the cell is not cached)."""
    points = geo.assign_geo_cells(read_table(spark, data_dir, "adlog")).select("long", "lat", "geohash")
    cache = geo_cache_areas(read_table(spark, data_dir, "geo_cache"))
    return geo.lookup_point_areas(points, cache).select("long", "lat", "geohash", "areas")


def unresolved_geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of in-bounds log points the cache cannot answer, one point each."""
    return geo.unresolved_geo_cells(read_table(spark, data_dir, "adlog"), read_table(spark, data_dir, "geo_cache"))


def valid_geo_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoder replies that are usable, with their integer status."""
    return geo.valid_replies(read_table(spark, data_dir, "geo_responses")).select(
        "response_id", "geohash", "fetched_at", F.col("status_code").alias("status")
    )


def geo_response_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered business-area names of every valid reply."""
    return geo.reply_area_lists(read_table(spark, data_dir, "geo_responses")).select("response_id", "geohash", "areas")


def refresh_geo_cache(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The cache after adding the replies' areas, written as a new version;
    a non-blank entry is never replaced."""
    cache = versioned_lookup(spark, data_dir, "geo_cache", store_root)
    return cache.commit(geo.refresh_geo_cache(cache.current(), read_table(spark, data_dir, "geo_responses")))


def resolve_new_geo_cells(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Refresh the cache with newly fetched replies and show, for every cell that
    holds log rows, its areas and whether they were cached before, resolved
    now, are empty, or are still open."""
    cache = versioned_lookup(spark, data_dir, "geo_cache", store_root)
    before = cache.current()
    after = cache.commit(geo.refresh_geo_cache(before, read_table(spark, data_dir, "geo_new_responses")))
    known = before.filter(nonblank(F.col("areas"))).select("geohash", F.lit(True).alias("known")).distinct()
    # An entry may hold NULL, so finding one is marked apart from its value.
    entries = after.select("geohash", "areas", F.lit(True).alias("found"))
    cells = geo.occupied_cells(read_table(spark, data_dir, "adlog")).select("geohash", "points")
    state = (
        F.when(F.col("known"), "cached").when(nonblank(F.col("areas")), "resolved").when(F.col("found"), "empty").otherwise("open")
    )
    joined = cells.join(entries, "geohash", "left").join(known, "geohash", "left")
    return joined.select("geohash", "points", "areas", state.alias("state"))


def poi_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-of-interest categories counted over all valid replies."""
    return geo.poi_type_counts(read_table(spark, data_dir, "geo_responses"))


def poi_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of interest per business area over all valid replies."""
    return geo.poi_area_counts(read_table(spark, data_dir, "geo_responses"))


# ---------------------------------------------------------------- reference SQL


POINTS_SQL = f"""
SELECT long, lat, lon AS longitude, la AS latitude, {geohash_sql('lon', 'la')} AS geohash FROM (
  SELECT long, lat, {lenient_double_sql('long')} AS lon, {lenient_double_sql('lat')} AS la
  FROM (SELECT DISTINCT long, lat FROM adlog)
) WHERE lon BETWEEN 73 AND 135 AND la BETWEEN 3 AND 54
"""

VALID_REPLIES_SQL = """
SELECT * FROM (
  SELECT *, TRY_CAST(json_extract_string(body, '$.status') AS DECIMAL(38,10)) AS s FROM geo_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.regeocode') = 'OBJECT'
) WHERE s IS NOT NULL AND s = floor(s) AND s <> 0
"""

REPLY_AREAS_SQL = f"""
SELECT response_id, geohash, fetched_at,
  CASE WHEN json_type(body, '$.regeocode.addressComponent.businessAreas') = 'ARRAY' THEN
    list_transform(
      list_filter(json_extract(body, '$.regeocode.addressComponent.businessAreas[*]'),
                  lambda e: json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR' AND json_extract_string(e, '$.name') <> ''),
      lambda e: json_extract_string(e, '$.name'))
  ELSE []::VARCHAR[] END AS areas
FROM ({VALID_REPLIES_SQL})
"""

REFRESH_GEO_CACHE_SQL = f"""
WITH ranked AS (
  SELECT geohash, array_to_string(areas, ',') AS areas,
         row_number() OVER (PARTITION BY geohash ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM ({REPLY_AREAS_SQL})
), kept AS (SELECT geohash, areas FROM geo_cache WHERE {nonblank_sql('areas')}),
answers AS (SELECT geohash, areas FROM ranked WHERE rn = 1 AND geohash NOT IN (SELECT geohash FROM kept)),
unanswered AS (SELECT geohash, areas FROM geo_cache WHERE NOT {nonblank_sql('areas')} AND geohash NOT IN (SELECT geohash FROM answers))
SELECT * FROM kept UNION ALL SELECT * FROM answers UNION ALL SELECT * FROM unanswered
"""

POIS_SQL = f"""
SELECT unnest(json_extract(body, '$.regeocode.pois[*]')) AS poi FROM ({VALID_REPLIES_SQL})
WHERE json_type(body, '$.regeocode.pois') = 'ARRAY'
"""


def geo_reference_sql() -> dict[str, str]:
    return {
        "geo_cells_for_points": POINTS_SQL,
        "point_business_areas": f"""
SELECT p.long, p.lat, p.geohash, CASE WHEN c.geohash IS NULL THEN NULL ELSE {cache_areas_sql('c.areas')} END AS areas
FROM ({POINTS_SQL}) p LEFT JOIN geo_cache c ON p.geohash = c.geohash
""",
        "unresolved_geo_cells": f"""
WITH rows AS (
  SELECT long, lat, {lenient_double_sql('long')} AS lon, {lenient_double_sql('lat')} AS la FROM adlog
), cells AS (
  SELECT {geohash_sql('lon', 'la')} AS geohash, long, lat FROM rows WHERE lon BETWEEN 73 AND 135 AND la BETWEEN 3 AND 54
)
SELECT geohash, min({{'long': long, 'lat': lat}}).long || ',' || min({{'long': long, 'lat': lat}}).lat AS location,
       CAST(count(*) AS BIGINT) AS points
FROM cells WHERE geohash NOT IN (SELECT geohash FROM geo_cache WHERE {nonblank_sql('areas')})
GROUP BY geohash
""",
        "valid_geo_responses": f"SELECT response_id, geohash, fetched_at, CAST(s AS INTEGER) AS status FROM ({VALID_REPLIES_SQL})",
        "geo_response_areas": f"SELECT response_id, geohash, areas FROM ({REPLY_AREAS_SQL})",
        "refresh_geo_cache": REFRESH_GEO_CACHE_SQL,
        "poi_type_counts": f"""
SELECT t AS poi_type, CAST(count(*) AS BIGINT) AS ct FROM (
  SELECT unnest(string_split(json_extract_string(poi, '$.type'), ';')) AS t FROM ({POIS_SQL})
  WHERE json_type(poi) = 'OBJECT' AND json_type(poi, '$.type') = 'VARCHAR'
) WHERE t <> '' GROUP BY t
""",
        "poi_area_counts": f"""
SELECT a AS businessarea, CAST(count(*) AS BIGINT) AS ct FROM (
  SELECT json_extract_string(poi, '$.businessarea') AS a FROM ({POIS_SQL})
  WHERE json_type(poi) = 'OBJECT' AND json_type(poi, '$.businessarea') = 'VARCHAR'
) WHERE a <> '' AND NOT contains(a, '[]') GROUP BY a
""",
    }
