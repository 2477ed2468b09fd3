"""Funnel and count reports over the typed ad log.

Every report groups the log by one dimension and sums the nine funnel
measures (see ``adlens.operators.funnel``).  Region reports group by province
and city; the others by carrier name, network type name, device class, OS
label, channel id or app.  ``all_dimension_funnels`` produces all seven
exclusive-rule reports from a single scan with grouping sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import nonblank
from adlens.operators.funnel import funnel_aggregates, funnel_report
from adlens.operators.ids import with_user_id
from adlens.operators.joins import lookup_join
from adlens.operators.labels import device_label, os_label
from adlens.plans.reference_sql import APP_DICTIONARY_SQL, nonblank_sql
from adlens.schema import MEASURES, REGION_KEYS
from adlens.sinks.files import csv_line, report_csv_lines, report_tuple_lines, show_all, write_text
from adlens.sources.lookups import app_dictionary
from adlens.sources.tables import read_table
from adlens.workspace import new_run_folder

# ---------------------------------------------------------------- building blocks


def log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adlog")


def with_device_class(log: DataFrame) -> DataFrame:
    return log.withColumn("device_class", device_label())


def with_os(log: DataFrame) -> DataFrame:
    return log.withColumn("os", os_label())


def with_app(log: DataFrame, apps: DataFrame | None, backfill: bool = True, missing: str = "No") -> DataFrame:
    """Add ``app``: the logged app name when it is non-blank, else the
    dictionary's name for the row's app id, else ``missing``.  Without
    ``backfill`` the logged name is used as it is."""
    if not backfill or apps is None:
        return log.withColumn("app", F.col("appname"))
    names = apps.select("appid", F.col("appname").alias("dict_appname"))
    joined = lookup_join(log, names, "appid", "left")
    app = F.when(nonblank(F.col("appname")), F.col("appname")).otherwise(F.coalesce("dict_appname", F.lit(missing)))
    return joined.withColumn("app", app).drop("dict_appname")


def materialise(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a (small) result once and return it read back, so that its
    text exports and the caller reuse it instead of re-reading the log."""
    path = new_run_folder(spark, label) + "/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _with_text_export(spark: SparkSession, report: DataFrame, label: str, lines) -> DataFrame:
    stored = materialise(spark, report, label)
    write_text(lines(stored), new_run_folder(spark, label) + "/text")
    return stored


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_dictionary(read_table(spark, data_dir, "app_dict_lines"))


# ---------------------------------------------------------------- region reports

def money_sum_sql(cond: str, price: str) -> str:
    """SQL for the sum of ``price / 1000`` where ``cond`` holds; 0 for no rows."""
    return f"COALESCE(SUM(CASE WHEN {cond} THEN {price} / 1000 END), 0)"


_INDEPENDENT_PAID = "iseffective = 1 AND isbilling = 1 AND iswin = 1"
_EXCLUSIVE_PAID = "iseffective = 1 AND isbilling = 1 AND isbid <> 1 AND iswin = 1 AND adorderid = 0"

REGION_FUNNEL_SQL_TEMPLATE = """
SELECT provincename, cityname,
  COUNT_IF(requestmode = 1 AND processnode >= 1) AS raw_requests,
  COUNT_IF(requestmode = 1 AND processnode >= 2) AS valid_requests,
  COUNT_IF(requestmode = 1 AND processnode = 3) AS ad_requests,
  COUNT_IF(requestmode = 2 AND iseffective = 1) AS impressions,
  COUNT_IF(requestmode = 3 AND iseffective = 1) AS clicks,
  COUNT_IF(iseffective = 1 AND isbilling = 1 AND isbid = 1) AS bids,
  COUNT_IF(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS wins,
  {spend} AS ad_spend,
  {cost} AS ad_cost
FROM {view}
GROUP BY provincename, cityname
"""


def region_funnel_sql(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Independent-rule funnel per province and city, written in SQL over the
    log registered as the temporary view ``log``, and printed in full.  The
    report is stored once, so printing it does not scan the log again."""
    log_table(spark, data_dir).createOrReplaceTempView("log")
    report = spark.sql(
        REGION_FUNNEL_SQL_TEMPLATE.format(
            view="log",
            spend=money_sum_sql(_INDEPENDENT_PAID, "winprice"),
            cost=money_sum_sql(_INDEPENDENT_PAID, "adpayment"),
        )
    )
    if not show:
        return report
    stored = materialise(spark, report, "region_funnel_sql")
    show_all(stored)
    return stored


def region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule funnel per province and city, also written as text
    lines of the two keys and nine values joined by commas."""
    report = funnel_report(log_table(spark, data_dir), REGION_KEYS, "exclusive")
    return _with_text_export(spark, report, "region_funnel", lambda r: report_csv_lines(r, REGION_KEYS))


def region_funnel_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exclusive-rule funnel per province and city as the text lines that
    are handed on, next to their keys; the lines are also written as text files."""
    report = funnel_report(log_table(spark, data_dir), REGION_KEYS, "exclusive")
    lines = materialise(spark, report.select(*REGION_KEYS, csv_line(REGION_KEYS).alias("line")), "region_funnel_text")
    write_text(lines.select(F.col("line").alias("value")), new_run_folder(spark, "region_funnel_text") + "/text")
    return lines


def session_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each ad session was first requested, shown and clicked; NULL for a
    step that it lacks.  Times stay as logged, also where they are out of order."""
    mode, effective = F.col("requestmode"), F.col("iseffective") == 1

    def first(step: Column) -> Column:
        return F.min(F.when(step, F.col("requestdate")))

    return log_table(spark, data_dir).groupBy("sessionid").agg(
        first(mode == 1).alias("requested_at"),
        first((mode == 2) & effective).alias("shown_at"),
        first((mode == 3) & effective).alias("clicked_at"),
    )


# ---------------------------------------------------------------- one-dimension reports


def _dimension_report(
    spark: SparkSession, data_dir: str, key: str, rules: str, prepare=None, text: bool = False
) -> DataFrame:
    log = log_table(spark, data_dir)
    if prepare is not None:
        log = prepare(log)
    report = funnel_report(log, [key], rules)
    if text:
        return _with_text_export(spark, report, f"{key}_funnel", lambda r: report_tuple_lines(r, key))
    return report


def carrier_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule funnel per raw carrier name, exported as tuple lines."""
    return _dimension_report(spark, data_dir, "ispname", "exclusive", text=True)


def carrier_funnel_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent-rule funnel per raw carrier name."""
    return _dimension_report(spark, data_dir, "ispname", "independent")


def network_funnel(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Exclusive-rule funnel per raw network type name (case-sensitive),
    printed in full from a stored copy."""
    report = _dimension_report(spark, data_dir, "networkmannername", "exclusive")
    if not show:
        return report
    stored = materialise(spark, report, "network_funnel")
    show_all(stored)
    return stored


def network_funnel_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent-rule funnel per raw network type name."""
    return _dimension_report(spark, data_dir, "networkmannername", "independent")


def device_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule funnel per device class, exported as tuple lines."""
    return _dimension_report(spark, data_dir, "device_class", "exclusive", with_device_class, text=True)


def device_funnel_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent-rule funnel per device class."""
    return _dimension_report(spark, data_dir, "device_class", "independent", with_device_class)


def os_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule funnel per OS label, exported as tuple lines."""
    return _dimension_report(spark, data_dir, "os", "exclusive", with_os, text=True)


def os_funnel_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent-rule funnel per OS label."""
    return _dimension_report(spark, data_dir, "os", "independent", with_os)


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule funnel per raw channel id, exported as tuple lines."""
    return _dimension_report(spark, data_dir, "channelid", "exclusive", text=True)


def channel_funnel_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent-rule funnel per raw channel id."""
    return _dimension_report(spark, data_dir, "channelid", "independent")


def media_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule funnel per app, naming unnamed apps from the dictionary."""
    apps = _dictionary(spark, data_dir)
    return _dimension_report(spark, data_dir, "app", "exclusive", lambda log: with_app(log, apps))


def media_funnel_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent-rule funnel per app, dictionary-backfilled."""
    apps = _dictionary(spark, data_dir)
    return _dimension_report(spark, data_dir, "app", "independent", lambda log: with_app(log, apps))


def media_funnel_no_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule funnel per logged app name, blank names included."""
    return _dimension_report(spark, data_dir, "appname", "exclusive")


# ---------------------------------------------------------------- all dimensions at once

DIMENSIONS = [
    ("region", REGION_KEYS),
    ("carrier", ["ispname"]),
    ("network", ["networkmannername"]),
    ("device", ["device_class"]),
    ("os", ["os"]),
    ("channel", ["channelid"]),
    ("media", ["app"]),
]


def dimension_funnels(log: DataFrame, rules: str = "exclusive") -> DataFrame:
    """All seven reports in one long table from one scan of ``log``.

    ``log`` must carry ``device_class``, ``os`` and ``app``.  Grouping sets
    expand each row once per dimension before the partial aggregation, so the
    shuffle carries only partial sums."""
    grouping_cols = [c for _, keys in DIMENSIONS for c in keys]
    n = len(grouping_cols)
    gid_to_dim = {}
    for dim, keys in DIMENSIONS:
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(grouping_cols) if c not in keys)
        gid_to_dim[gid] = dim
    sets = [[F.col(c) for c in keys] for _, keys in DIMENSIONS]
    agg = log.groupingSets(sets, *grouping_cols).agg(*funnel_aggregates(rules), F.grouping_id().alias("_gid"))
    dim = None
    for gid, name in gid_to_dim.items():
        dim = F.when(F.col("_gid") == gid, F.lit(name)) if dim is None else dim.when(F.col("_gid") == gid, F.lit(name))
    value = None
    for name, keys in DIMENSIONS:
        if name == "region":
            continue
        cond = F.col("dimension") == name
        value = F.when(cond, F.col(keys[0])) if value is None else value.when(cond, F.col(keys[0]))
    return (
        agg.withColumn("dimension", dim)
        .withColumn("value", value.cast("string"))
        .select("dimension", *REGION_KEYS, "value", *MEASURES)
    )


def all_dimension_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven exclusive-rule reports (region, carrier, network, device, OS,
    channel, media) from a single pass over the log."""
    log = with_app(with_os(with_device_class(log_table(spark, data_dir))), _dictionary(spark, data_dir))
    return dimension_funnels(log, "exclusive")


# ---------------------------------------------------------------- counts and reach


def region_counts_of(log: DataFrame) -> DataFrame:
    """Rows per province and city, NULL keys being their own group."""
    return log.groupBy(*REGION_KEYS).agg(F.count(F.lit(1)).alias("ct"))


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of log rows per province and city."""
    return region_counts_of(log_table(spark, data_dir))


def region_reach(log: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct users and exact identified rows per province and
    city.  The estimate is a HyperLogLog++ sketch merged across tasks, so no
    task ever holds a group's user ids."""
    users = with_user_id(log)
    return users.groupBy(*REGION_KEYS).agg(
        F.approx_count_distinct("user_id", relative_error).alias("reach"),
        F.count(F.lit(1)).alias("rows"),
    )


def region_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users reached per province and city."""
    return region_reach(log_table(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
#
# Plain SQL statements of what each report returns, over tables registered as
# views under their own names.  The test suite runs them in DuckDB and
# compares the results with the Spark jobs.

INDEPENDENT_MEASURES_SQL = """
  CAST(COUNT_IF(requestmode = 1 AND processnode >= 1) AS BIGINT) AS raw_requests,
  CAST(COUNT_IF(requestmode = 1 AND processnode >= 2) AS BIGINT) AS valid_requests,
  CAST(COUNT_IF(requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests,
  CAST(COUNT_IF(requestmode = 2 AND iseffective = 1) AS BIGINT) AS impressions,
  CAST(COUNT_IF(requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks,
  CAST(COUNT_IF(iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS bids,
  CAST(COUNT_IF(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT) AS wins,
  {spend} AS ad_spend,
  {cost} AS ad_cost
"""

EXCLUSIVE_MEASURES_SQL = """
  CAST(COUNT_IF(requestmode = 1 AND processnode IN (1, 2, 3)) AS BIGINT) AS raw_requests,
  CAST(COUNT_IF(requestmode = 1 AND processnode IN (2, 3)) AS BIGINT) AS valid_requests,
  CAST(COUNT_IF(requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests,
  CAST(COUNT_IF(requestmode = 2 AND iseffective = 1) AS BIGINT) AS impressions,
  CAST(COUNT_IF(requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks,
  CAST(COUNT_IF(iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS bids,
  CAST(COUNT_IF(iseffective = 1 AND isbilling = 1 AND isbid <> 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT) AS wins,
  {spend} AS ad_spend,
  {cost} AS ad_cost
"""

DEVICE_CLASS_SQL = "CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END"
OS_LABEL_SQL = "CASE client WHEN 1 THEN 'android ' WHEN 2 THEN 'ios ' ELSE '其他' END"

MEDIA_APP_SQL = (
    "CASE WHEN " + nonblank_sql("l.appname") + " THEN l.appname "
    "ELSE coalesce(d.appname, 'No') END"
)


def funnel_sql(key_select: str, group_by: str, rules: str, source: str = "adlog") -> str:
    paid = _EXCLUSIVE_PAID if rules == "exclusive" else _INDEPENDENT_PAID
    template = EXCLUSIVE_MEASURES_SQL if rules == "exclusive" else INDEPENDENT_MEASURES_SQL
    measures = template.format(spend=money_sum_sql(paid, "winprice"), cost=money_sum_sql(paid, "adpayment"))
    return f"SELECT {key_select},{measures} FROM {source} GROUP BY {group_by}"


def media_funnel_reference_sql(rules: str) -> str:
    source = f"(SELECT l.*, {MEDIA_APP_SQL} AS app FROM adlog l LEFT JOIN ({APP_DICTIONARY_SQL}) d ON l.appid = d.appid)"
    return funnel_sql("app", "app", rules, source)


REGION_COUNTS_SQL = "SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS ct FROM adlog GROUP BY provincename, cityname"


def report_reference_sql() -> dict[str, str]:
    """Reference SQL of each report, by job name."""
    dims = {
        "carrier": ("ispname", "ispname"),
        "network": ("networkmannername", "networkmannername"),
        "device": (f"{DEVICE_CLASS_SQL} AS device_class", "device_class"),
        "os": (f"{OS_LABEL_SQL} AS os", "os"),
        "channel": ("channelid", "channelid"),
    }
    out = {
        "region_funnel_sql": funnel_sql("provincename, cityname", "provincename, cityname", "independent"),
        "region_funnel": funnel_sql("provincename, cityname", "provincename, cityname", "exclusive"),
        "media_funnel": media_funnel_reference_sql("exclusive"),
        "media_funnel_independent": media_funnel_reference_sql("independent"),
        "media_funnel_no_backfill": funnel_sql("appname", "appname", "exclusive"),
        "region_counts": REGION_COUNTS_SQL,
    }
    for name, (sel, grp) in dims.items():
        out[f"{name}_funnel"] = funnel_sql(sel, grp, "exclusive")
        out[f"{name}_funnel_independent"] = funnel_sql(sel, grp, "independent")
    parts = [
        "SELECT 'region' AS dimension, provincename, cityname, CAST(NULL AS VARCHAR) AS value, * EXCLUDE (provincename, cityname) FROM ("
        + funnel_sql("provincename, cityname", "provincename, cityname", "exclusive") + ")"
    ]
    for dim, name in [("carrier", "carrier"), ("network", "network"), ("device", "device"), ("os", "os"), ("channel", "channel")]:
        sel, grp = dims[name]
        parts.append(
            f"SELECT '{dim}' AS dimension, CAST(NULL AS VARCHAR) AS provincename, CAST(NULL AS VARCHAR) AS cityname, "
            f"CAST({grp} AS VARCHAR) AS value, * EXCLUDE ({grp}) FROM ({funnel_sql(sel, grp, 'exclusive')})"
        )
    parts.append(
        "SELECT 'media' AS dimension, CAST(NULL AS VARCHAR) AS provincename, CAST(NULL AS VARCHAR) AS cityname, "
        f"app AS value, * EXCLUDE (app) FROM ({media_funnel_reference_sql('exclusive')})"
    )
    out["all_dimension_funnels"] = " UNION ALL ".join(parts)
    return out
