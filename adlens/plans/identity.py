"""Identity resolution: device ids seen together on a log row are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import graph
from adlens.operators.ids import all_user_ids, identified_rows, with_user_id
from adlens.plans.reference_sql import id_list_sql, user_id_sql
from adlens.sinks.components import ComponentStore
from adlens.sources.tables import read_table
from adlens.workspace import new_run_folder


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star edges of the identity graph: each row's first id to its every id."""
    return graph.identity_edges(read_table(spark, data_dir, "adlog"))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex record per id per identified row; ``is_primary`` marks the
    row's first id, the one its tags are counted toward."""
    return graph.identity_vertices(read_table(spark, data_dir, "adlog"))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device id with its component, labelled by the component's smallest id."""
    return graph.identity_components(read_table(spark, data_dir, "adlog"))


def identity_component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every component with its ids in ascending order and their number."""
    return graph.component_members(graph.identity_components(read_table(spark, data_dir, "adlog")))


def identity_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every component's number of ids, of users (ids that come first on some
    row) and of log rows.  Large ones show which placeholder ids join devices
    of different people."""
    log = read_table(spark, data_dir, "adlog")
    rows = with_user_id(log).groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return graph.identity_components(log).join(rows, "id", "left").groupBy("component").agg(
        F.count(F.lit(1)).alias("size"), F.count("n").alias("users"), F.sum("n").alias("log_rows")
    )


def identity_merges_by_day(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Keep components current day by day, and list those that each day's log
    merged into others.  Days that ``store_root`` holds already are skipped."""
    root = store_root or new_run_folder(spark, "stores")
    log = identified_rows(read_table(spark, data_dir, "adlog"))
    # A letter before the day keeps a folder's name text, whatever the date holds.
    rows = log.select(F.concat(F.lit("d"), F.substring("requestdate", 1, 10)).alias("day"), all_user_ids().alias("ids"))
    edges = rows.select("day", F.get("ids", 0).alias("src"), F.explode("ids").alias("dst")).distinct()
    folder = new_run_folder(spark, "edges-by-day")
    edges.write.partitionBy("day").parquet(folder)
    by_day = spark.read.schema("src string, dst string, day string").parquet(folder)
    store = ComponentStore(spark, f"{root}/components")
    for day in sorted(r["day"] for r in by_day.select("day").distinct().collect()):
        store.add_day(day[1:], by_day.filter(F.col("day") == day).select("src", "dst"))
    return store.merges()


def advertiser_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many persons saw each advertiser's ads how often, and how many of them clicked."""
    log = read_table(spark, data_dir, "adlog")
    shown, clicked = ((F.col("requestmode") == mode) & (F.col("iseffective") == 1) for mode in (2, 3))
    events = with_user_id(log.filter(shown | clicked), "id").groupBy("id", "advertisersid").agg(
        F.count_if(shown).alias("impressions"), F.count_if(clicked).alias("clicks")
    )
    persons = events.join(graph.identity_components(log), "id").groupBy("component", "advertisersid").agg(
        F.sum("impressions").alias("frequency"), F.sum("clicks").alias("clicks")
    )
    return persons.groupBy("advertisersid", "frequency").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("clicks") > 0).alias("clickers")
    )


# ---------------------------------------------------------------- reference SQL


def _lists_sql() -> str:

    return f"SELECT ids FROM (SELECT {id_list_sql()} AS ids FROM adlog) WHERE len(ids) > 0"


def _edges_sql() -> str:
    return f"SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM ({_lists_sql()})"


# Components by plain reachability: every id reaches every id of its
# component through the undirected edges; the label is the smallest.
COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({_edges_sql()}),
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(id, comp) AS (SELECT DISTINCT dst, dst FROM e UNION SELECT u.b, reach.comp FROM reach JOIN u ON reach.id = u.a)
SELECT id, min(comp) AS component FROM reach GROUP BY id
"""


def identity_reference_sql() -> dict[str, str]:
    return {
        "identity_edges": _edges_sql(),
        "identity_vertices": (
            f"SELECT unnest(ids) AS id, unnest(generate_series(1, len(ids))) = 1 AS is_primary FROM ({_lists_sql()})"
        ),
        "identity_components": COMPONENTS_SQL,
        "identity_component_members": (
            "SELECT component, list(id ORDER BY id) AS members, CAST(count(*) AS BIGINT) AS size "
            f"FROM ({COMPONENTS_SQL}) GROUP BY component"
        ),
        "advertiser_reach_frequency": f"""
WITH e AS (SELECT {user_id_sql()} AS id, advertisersid, requestmode FROM adlog WHERE requestmode IN (2, 3) AND iseffective = 1),
p AS (SELECT c.component, e.advertisersid, count(*) FILTER (WHERE requestmode = 2) AS frequency, count(*) FILTER (WHERE requestmode = 3) AS clicks
      FROM e JOIN ({COMPONENTS_SQL}) c ON e.id = c.id GROUP BY ALL)
SELECT advertisersid, frequency, count(*) AS persons, count(*) FILTER (WHERE clicks > 0) AS clickers FROM p GROUP BY ALL
""",
    }
