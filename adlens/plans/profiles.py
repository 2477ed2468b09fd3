"""Audience profiles: weighted tags per device user, per day and per person.

A user is a row's first non-blank device id (see ``adlens.operators.ids``);
rows without one are skipped.  Each row adds weight 1 to each of its tags and
a profile sums them.  Unified profiles merge the users of one identity
component into one person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.operators.graph import component_members, identity_components
from adlens.operators.ids import with_user_id
from adlens.operators.joins import lookup_join
from adlens.operators.tags import (
    AS_WRITTEN,
    INTENDED,
    TagRules,
    Tagger,
    business_area_tagger,
    default_taggers,
    device_tagger,
    hour_tagger,
    row_tags,
    sum_tags,
)
from adlens.operators.geo import refresh_geo_cache
from adlens.plans.geo import REFRESH_GEO_CACHE_SQL, refresh_geo_cache as refresh_area_cache
from adlens.plans.identity import COMPONENTS_SQL
from adlens.plans.ingest import typed_log_sql
from adlens.plans.lookups import publish_app_dictionary, versioned_lookup
from adlens.plans.reference_sql import (
    APP_DICTIONARY_SQL,
    cache_areas_sql,
    geohash_sql,
    lenient_double_sql,
    nonblank_sql,
    user_id_sql,
    utf16_length_sql,
)
from adlens.sinks.files import preview, write_text
from adlens.sinks.stores import DailyProfileStore, profile_tag_text
from adlens.sources.log import ingest_log
from adlens.sources.lookups import app_dictionary, app_dictionary_lines, geo_cache_areas, stop_word_lines, stop_words
from adlens.sources.tables import read_table, table_path
from adlens.workspace import cut_lineage, new_run_folder

PROFILE_DAY = "2026-12-14"
RAW_PROFILE_DAY = "2026-12-15"


def profile_lookups(spark: SparkSession, data_dir: str, apps_table: str = "app_dict_lines", store_root: str | None = None):
    """The three lookups a profile run loads once: app names, stop list, area
    cache.  The shared app-name lookup and the area cache are read as last
    published in ``store_root``, if it is given."""
    if apps_table == "app_dict_lines":
        apps = app_dictionary(read_table(spark, data_dir, "app_dict_lines"))
    else:
        apps = versioned_lookup(spark, data_dir, apps_table, store_root).current().select("appid", "appname")
    words = stop_words(read_table(spark, data_dir, "stopwords"))
    cache = geo_cache_areas(versioned_lookup(spark, data_dir, "geo_cache", store_root).current())
    return apps, words, cache


def tag_weights(
    log: DataFrame, apps: DataFrame, words: DataFrame, cache_areas: DataFrame, rules: TagRules = AS_WRITTEN, own: Sequence[Tagger] = ()
) -> DataFrame:
    """``(user_id, tag, weight)`` summed over every identified log row.  The
    taggers in ``own`` add theirs to the standard tags, in the same pass."""
    return sum_tags(row_tags(with_user_id(log), [*default_taggers(apps, words, cache_areas, rules), *own]))


def user_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag weights per user with the tag rules as the profile jobs write them."""
    apps, words, cache = profile_lookups(spark, data_dir)
    return tag_weights(read_table(spark, data_dir, "adlog"), apps, words, cache, AS_WRITTEN)


def user_tag_weights_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag weights per user with zero-padded slot codes, at most one APP tag
    per row, and keywords that are not on the stop list."""
    apps, words, cache = profile_lookups(spark, data_dir)
    return tag_weights(read_table(spark, data_dir, "adlog"), apps, words, cache, INTENDED)


def profile_text_lines(weights: DataFrame) -> DataFrame:
    """One ``(user_id,List((tag,weight), ...))`` line per user, tags in order."""
    pairs = F.sort_array(F.collect_list(F.struct("tag", "weight")))
    body = F.array_join(
        F.transform(pairs, lambda p: F.concat(F.lit("("), p["tag"], F.lit(","), p["weight"].cast("string"), F.lit(")"))),
        ", ",
    )
    line = F.concat(F.lit("("), F.col("user_id"), F.lit(",List("), body, F.lit("))"))
    return weights.groupBy("user_id").agg(line.alias("value")).select("value")


def daily_profiles_lookup_text(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Tag weights per user with app names from the shared lookup (a missing
    id gives ``APPnull``), also exported as one text line per user."""
    apps, words, cache = profile_lookups(spark, data_dir, "app_lookup", store_root)
    rules = TagRules(app_missing="null")
    weights = tag_weights(read_table(spark, data_dir, "adlog"), apps, words, cache, rules)
    folder = new_run_folder(spark, "profiles_text")
    weights.write.parquet(f"{folder}/weights")
    stored = spark.read.parquet(f"{folder}/weights")
    write_text(profile_text_lines(stored), f"{folder}/text")
    return stored


def device_tag_weights(log: DataFrame, corrected: bool) -> DataFrame:
    rows = with_user_id(log)
    return sum_tags(row_tags(rows, [device_tagger(corrected)]))


def device_tags_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """OS, network and carrier tags per user with the codes as the tagger writes them."""
    return device_tag_weights(read_table(spark, data_dir, "adlog"), corrected=False)


def device_tags_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """OS, network and carrier tags per user with distinct, well-formed codes."""
    return device_tag_weights(read_table(spark, data_dir, "adlog"), corrected=True)


# ---------------------------------------------------------------- the per-day store


def upsert_daily_profiles(store: DailyProfileStore, weights: DataFrame, day: str) -> DataFrame:
    """Write this run's users' profiles for ``day`` into the store."""
    return store.upsert(profile_tag_text(weights), day)


def _store_profiles(spark: SparkSession, data_dir: str, log: DataFrame, day: str, store_root: str | None) -> DataFrame:
    weights = tag_weights(log, *profile_lookups(spark, data_dir, store_root=store_root))
    root = store_root or new_run_folder(spark, "stores")
    store = DailyProfileStore(spark, f"{root}/profile_store", seed_path=table_path(data_dir, "profile_store"))
    return upsert_daily_profiles(store, weights, day)


def daily_profiles_store(spark: SparkSession, data_dir: str, day: str = PROFILE_DAY, store_root: str | None = None) -> DataFrame:
    """Build the log's profiles and upsert them as day ``day`` of the profile
    store.  A store that does not exist yet starts from the given
    ``profile_store`` table."""
    return _store_profiles(spark, data_dir, read_table(spark, data_dir, "adlog"), day, store_root)


def raw_to_daily_profiles(spark: SparkSession, data_dir: str, day: str = RAW_PROFILE_DAY, store_root: str | None = None) -> DataFrame:
    """The daily run from raw landing lines: ingest, write the typed log, and
    upsert that day's profiles into the store."""
    folder = new_run_folder(spark, "raw_profiles")
    typed = ingest_log(read_table(spark, data_dir, "adlog_raw").select("value"))
    typed.write.parquet(f"{folder}/log")
    log = spark.read.parquet(f"{folder}/log")
    return _store_profiles(spark, data_dir, log, day, store_root)


def tag_weights_by_day(log: DataFrame, *lookups: DataFrame, rules: TagRules = AS_WRITTEN) -> DataFrame:
    """``(user_id, day, tag, weight)``; a row belongs to the day it is dated."""
    rows = with_user_id(log).withColumn("day", F.substring("requestdate", 1, 10))
    keys = ("user_id", "day")
    return sum_tags(row_tags(rows, default_taggers(*lookups, rules), keys), keys)


def user_tag_weights_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag weights per user and log day."""
    return tag_weights_by_day(read_table(spark, data_dir, "adlog"), *profile_lookups(spark, data_dir))


def profile_store_all_days(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Bring all lasting stores up to date: publish the app dictionary, refresh
    the area cache, and upsert the profiles of every log day built from both."""
    root = store_root or new_run_folder(spark, "stores")
    publish_app_dictionary(spark, data_dir, root)
    refresh_area_cache(spark, data_dir, root)
    lookups = profile_lookups(spark, data_dir, "app_lookup", root)
    weights = tag_weights_by_day(read_table(spark, data_dir, "adlog"), *lookups, rules=TagRules(app_missing="null"))
    profiles = cut_lineage(profile_tag_text(weights, "user_id", "day"), "profiles_by_day")
    return DailyProfileStore(spark, f"{root}/profile_store", seed_path=table_path(data_dir, "profile_store")).upsert_days(profiles)


# A tag and its weight in a stored profile.  A tag is one piece between commas,
# whatever it holds, and all further pieces up to one of 1 to 18 digits.
STORED_TAG = r"\G([^,]*+(?:,(?![0-9]{1,18}(?:,|\z))[^,]*+)*+),([0-9]{1,18})(?:,|\z)"


def stored_tag_weights(store: DataFrame) -> DataFrame:
    """Stored profiles in long form: ``(user_id, day, tag, weight)``."""
    tags, weights = (F.regexp_extract_all("tags", F.lit(STORED_TAG), F.lit(group)) for group in (1, 2))
    pairs = store.select("user_id", "day", F.explode(F.arrays_zip(tags.alias("tag"), weights.alias("weight"))).alias("pair"))
    return pairs.groupBy("user_id", "day", F.col("pair.tag").alias("tag")).agg(F.sum(F.col("pair.weight").cast("long")).alias("weight"))


def profile_history(store: DataFrame) -> DataFrame:
    """``(user_id, tag)`` over all stored days: the summed weight, the number of
    days with the tag, and the first and last of them."""
    return stored_tag_weights(store).groupBy("user_id", "tag").agg(
        F.sum("weight").alias("weight"), F.count("day").alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def stored_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per user over all days of the profile store."""
    return profile_history(read_table(spark, data_dir, "profile_store"))


# ---------------------------------------------------------------- business areas after a refresh


def user_business_areas_refreshed(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Business-area tags per user, computed after refreshing the cache with
    the fetched geocoder replies; the refreshed cache is written first."""
    cache = versioned_lookup(spark, data_dir, "geo_cache", store_root)
    refreshed = cache.commit(refresh_geo_cache(cache.current(), read_table(spark, data_dir, "geo_responses")))
    rows = with_user_id(read_table(spark, data_dir, "adlog"))
    tags = row_tags(rows, [business_area_tagger(geo_cache_areas(refreshed))])
    return sum_tags(tags).withColumnRenamed("tag", "area")


# ---------------------------------------------------------------- people


def unify_weights(weights: DataFrame, components: DataFrame) -> DataFrame:
    """Sum users' tag weights per identity component: ``(component, tag, weight)``.

    Users are mapped to components with a join on the user id, which has one
    row per tag on the left, and then summed on ``(component, tag)``."""
    labelled = weights.join(components.withColumnRenamed("id", "user_id"), "user_id")
    return labelled.groupBy("component", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def unified_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-level tag weights in long form."""
    log = read_table(spark, data_dir, "adlog")
    apps, words, cache = profile_lookups(spark, data_dir)
    return unify_weights(tag_weights(log, apps, words, cache), identity_components(log))


def tag_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users and persons each tag reaches, and its total weight."""
    log = read_table(spark, data_dir, "adlog")
    weights = tag_weights(log, *profile_lookups(spark, data_dir))
    labelled = weights.join(identity_components(log).withColumnRenamed("id", "user_id"), "user_id")
    # Users are distinct within a person and tag, so counting rows twice replaces two distinct counts.
    persons = labelled.groupBy("tag", "component").agg(F.count(F.lit(1)).alias("users"), F.sum("weight").alias("weight"))
    return persons.groupBy("tag").agg(
        F.sum("users").alias("users"), F.count(F.lit(1)).alias("persons"), F.sum("weight").alias("weight")
    )


def profile_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` heaviest persons with all their tags, to look a run over."""
    log = read_table(spark, data_dir, "adlog")
    weights = unify_weights(tag_weights(log, *profile_lookups(spark, data_dir)), identity_components(log))
    weights = cut_lineage(weights, "unified_weights")
    totals = weights.groupBy("component").agg(F.sum("weight").alias("total")).withColumn("lightness", -F.col("total"))
    heaviest = preview(totals, ["lightness", "component"], n)
    # Only these few persons' tags are gathered.
    tags = weights.join(F.broadcast(heaviest), "component").groupBy("component", F.col("total").alias("weight")).agg(
        F.sort_array(F.collect_list(F.struct("tag", "weight"))).alias("tags")
    )
    place = F.row_number().over(Window.orderBy(F.desc("weight"), "component"))
    return tags.select(place.alias("place"), "component", "weight", "tags")


def lookalike_scores(weights: DataFrame, seeds: DataFrame) -> DataFrame:
    """How much each user's tags resemble those of the ``seeds`` (``user_id``).

    A tag scores the log ratio of its share among the seeds to its share among
    the others, and a user the sum over its distinct tags (``weights``:
    ``user_id, tag``, distinct).  Seeds themselves are not returned."""
    marked = weights.select("user_id", "tag").join(seeds.distinct().withColumn("seed", F.lit(True)), "user_id", "left")
    marked = cut_lineage(marked.select("user_id", "tag", F.col("seed").isNotNull().alias("seed")), "marked_tags")
    users = marked.groupBy("user_id").agg(F.max("seed").alias("seed")).agg(F.count_if(F.col("seed")).alias("s"), F.count_if(~F.col("seed")).alias("o")).first()
    per_tag = marked.groupBy("tag").agg(F.count_if(F.col("seed")).alias("s"), F.count_if(~F.col("seed")).alias("o"))
    score = F.log((F.col("s") + 1) / (users["s"] + 2)) - F.log((F.col("o") + 1) / (users["o"] + 2))
    scored = lookup_join(marked.filter(~F.col("seed")), per_tag.select("tag", score.alias("score")), "tag", "inner")
    return scored.groupBy("user_id").agg(F.count(F.lit(1)).alias("tags"), F.sum("score").alias("score"))


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who have not clicked, scored by how much their tags resemble those of users who have."""
    log = read_table(spark, data_dir, "adlog")
    clicks = log.filter((F.col("requestmode") == 3) & (F.col("iseffective") == 1))
    return lookalike_scores(tag_weights(log, *profile_lookups(spark, data_dir)), with_user_id(clicks).select("user_id"))


def profiles_from_text(
    log: DataFrame, dictionary_path: str, words_path: str, cache_areas: DataFrame, own: Sequence[Tagger] = ()
) -> DataFrame:
    """``(user_id, tag, weight)`` with the app dictionary and the stop list read
    from text files, and the taggers in ``own`` beside the standard ones."""
    spark = log.sparkSession
    apps = cut_lineage(app_dictionary(app_dictionary_lines(spark, dictionary_path)), "app_names")
    return tag_weights(log, apps, stop_word_lines(spark, words_path), cache_areas, own=own)


def unified_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person: its device ids and its merged, tag-ordered tag weights."""
    log = read_table(spark, data_dir, "adlog")
    apps, words, cache = profile_lookups(spark, data_dir)
    components = identity_components(log)
    weights = unify_weights(tag_weights(log, apps, words, cache), components)
    tags = weights.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("tag", "weight"))).alias("tags")
    )
    members = component_members(components).select("component", F.col("members").alias("ids"))
    out = members.join(tags, "component", "left")
    empty = F.array().cast("array<struct<tag:string,weight:bigint>>")
    return out.select("component", "ids", F.coalesce("tags", empty).alias("tags"))


# ---------------------------------------------------------------- reference SQL


def tag_weights_reference_sql(source: str = "adlog", rules: TagRules = AS_WRITTEN, apps: str | None = None, cache: str = "geo_cache") -> str:
    """SQL for ``(user_id, tag, weight)`` over the log relation ``source``."""

    apps = apps or f"({APP_DICTIONARY_SQL})"
    fallback = f" AND NOT {nonblank_sql('i.appname')}" if rules.app_fallback_only else ""
    member = "" if rules.keywords == "listed" else "NOT "
    return f"""
WITH ident AS (
  SELECT * FROM (SELECT {user_id_sql()} AS user_id, * FROM {source}) WHERE user_id IS NOT NULL
), pts AS (
  SELECT user_id, {lenient_double_sql('long')} AS lon, {lenient_double_sql('lat')} AS la FROM ident
), cells AS (
  SELECT user_id, {geohash_sql('lon', 'la')} AS geohash FROM pts
  WHERE lon BETWEEN 73 AND 135 AND la BETWEEN 3 AND 54
), tags AS (
  SELECT user_id, 'LC' || CASE WHEN adspacetype > 9 THEN CAST(adspacetype AS VARCHAR)
                               ELSE '{rules.slot_pad}' || CAST(adspacetype AS VARCHAR) END AS tag FROM ident
  UNION ALL SELECT user_id, 'LN' || adspacetypename FROM ident WHERE {nonblank_sql('adspacetypename')}
  UNION ALL SELECT user_id, 'APP' || appname FROM ident WHERE {nonblank_sql('appname')}
  UNION ALL SELECT i.user_id, 'APP' || coalesce(d.appname, '{rules.app_missing}')
            FROM ident i LEFT JOIN {apps} d ON i.appid = d.appid WHERE {nonblank_sql('i.appid')}{fallback}
  UNION ALL SELECT user_id, 'CN' || CAST(adplatformproviderid AS VARCHAR) FROM ident
  UNION ALL SELECT user_id, 'ZP' || provincename FROM ident WHERE {nonblank_sql('provincename')}
  UNION ALL SELECT user_id, 'ZC' || cityname FROM ident WHERE {nonblank_sql('cityname')}
  UNION ALL SELECT user_id, 'K' || w FROM (SELECT user_id, unnest(string_split(keywords, '|')) AS w FROM ident)
            WHERE {utf16_length_sql('w')} BETWEEN 3 AND 8 AND {member}(w IN (SELECT word FROM stopwords))
  UNION ALL SELECT user_id, unnest(a) FROM (
            SELECT c.user_id, {cache_areas_sql('g.areas')} AS a FROM cells c JOIN {cache} g ON c.geohash = g.geohash)
)
SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM tags GROUP BY user_id, tag
"""


def device_tags_reference_sql(corrected: bool) -> str:

    os_tag = "CASE client WHEN 1 THEN 'Android D00010001' WHEN 2 THEN 'IOS D00010002' WHEN 3 THEN 'WinPhone  D00010003' ELSE '其他 D00010004' END"
    if corrected:
        net = "CASE networkmannername WHEN 'WIFI' THEN 'D00020001' WHEN '4G' THEN 'D00020002' WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END"
        other = "D00030004"
    else:
        net = "'D00020001 '"
        other = "D000300014"
    carrier = f"CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' WHEN '电信' THEN 'D00030003' ELSE '{other}' END"
    return f"""
WITH ident AS (SELECT * FROM (SELECT {user_id_sql()} AS user_id, * FROM adlog) WHERE user_id IS NOT NULL),
tags AS (SELECT user_id, {os_tag} AS tag FROM ident UNION ALL SELECT user_id, {net} FROM ident
         UNION ALL SELECT user_id, {carrier} FROM ident)
SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM tags GROUP BY user_id, tag
"""


def daily_store_reference_sql(weights_sql: str, day: str) -> str:
    return f"""
WITH w AS ({weights_sql}),
p AS (SELECT user_id, '{day}' AS day, string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag, weight) AS tags
      FROM w GROUP BY user_id)
SELECT user_id, day, tags FROM p
UNION ALL
SELECT user_id, day, tags FROM profile_store s WHERE NOT (s.day = '{day}' AND s.user_id IN (SELECT user_id FROM p))
"""


def refreshed_cache_reference_sql() -> str:

    return f"({REFRESH_GEO_CACHE_SQL})"


def profile_reference_sql() -> dict[str, str]:
    """Reference SQL of each profile job, by job name."""

    weights = tag_weights_reference_sql()
    unified = f"""
SELECT c.component, w.tag, CAST(sum(w.weight) AS BIGINT) AS weight
FROM ({weights}) w JOIN ({COMPONENTS_SQL}) c ON w.user_id = c.id GROUP BY c.component, w.tag
"""
    members = f"SELECT component, list(id ORDER BY id) AS ids FROM ({COMPONENTS_SQL}) GROUP BY component"
    return {
        "user_tag_weights": weights,
        "user_tag_weights_intended": tag_weights_reference_sql(rules=INTENDED),
        "daily_profiles_lookup_text": tag_weights_reference_sql(rules=TagRules(app_missing="null"), apps="app_lookup"),
        "device_tags_as_written": device_tags_reference_sql(False),
        "device_tags_corrected": device_tags_reference_sql(True),
        "daily_profiles_store": daily_store_reference_sql(weights, PROFILE_DAY),
        "raw_to_daily_profiles": daily_store_reference_sql(
            tag_weights_reference_sql(source=f"({typed_log_sql()})"), RAW_PROFILE_DAY
        ),
        "user_business_areas_refreshed": f"""
WITH t AS ({tag_weights_reference_sql(cache=refreshed_cache_reference_sql())})
SELECT user_id, tag AS area, weight FROM t
WHERE NOT (tag LIKE 'LC%' OR tag LIKE 'LN%' OR tag LIKE 'APP%' OR tag LIKE 'CN%' OR tag LIKE 'ZP%' OR tag LIKE 'ZC%' OR tag LIKE 'K%')
""",
        "unified_tag_weights": unified,
        "profile_preview": f"""
WITH u AS ({unified}),
t AS (SELECT component, CAST(sum(weight) AS BIGINT) AS weight, list({{'tag': tag, 'weight': weight}} ORDER BY tag) AS tags FROM u GROUP BY component)
SELECT CAST(row_number() OVER (ORDER BY weight DESC, component) AS INTEGER) AS place, * FROM t ORDER BY place LIMIT 20
""",
        "lookalike_audience": f"""
WITH w AS ({weights}),
seeds AS (SELECT DISTINCT {user_id_sql()} AS user_id FROM adlog WHERE requestmode = 3 AND iseffective = 1),
m AS (SELECT w.user_id, w.tag, s.user_id IS NOT NULL AS seed FROM w LEFT JOIN seeds s ON w.user_id = s.user_id),
c AS (SELECT count(DISTINCT user_id) AS n, count(DISTINCT user_id) FILTER (WHERE seed) AS s FROM m),
t AS (SELECT tag, count(*) AS n, count(*) FILTER (WHERE seed) AS s FROM m GROUP BY tag)
SELECT m.user_id, count(*) AS tags, sum(ln((t.s + 1) / (c.s + 2)) - ln((t.n - t.s + 1) / (c.n - c.s + 2))) AS score
FROM m JOIN t ON m.tag = t.tag, c WHERE NOT m.seed GROUP BY m.user_id
""",
        "unified_profiles": f"""
SELECT m.component, m.ids, coalesce(t.tags, []) AS tags FROM ({members}) m
LEFT JOIN (SELECT component, list({{'tag': tag, 'weight': weight}} ORDER BY tag) AS tags FROM ({unified}) GROUP BY component) t
ON m.component = t.component
""",
    }
