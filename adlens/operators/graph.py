"""The device identity graph and its connected components.

Ids seen on one log row belong to one person.  Each row contributes a star:
an edge from its first id to every id it carries, which links the same ids as
a clique would with far fewer edges.  Components come from alternating
large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014), which finish in O(log^2 n) rounds
whatever the graph's diameter, and always end in one star per component.
Every round is a pair of combinable aggregations and joins; no task ever
gathers a component's members.  Minima and edges are written to the shared
folder, which cuts the lineage and lets adaptive execution split the edges of
a placeholder id shared by millions of devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.ids import all_user_ids, identified_rows
from adlens.workspace import cut_lineage


def identity_id_lists(log: DataFrame) -> DataFrame:
    """``ids``: every non-blank prefixed id of each identified row, in priority order."""
    return identified_rows(log).select(all_user_ids().alias("ids"))


def identity_vertices(log: DataFrame) -> DataFrame:
    """One vertex record per id per row; ``is_primary`` marks the row's first id."""
    return identity_id_lists(log).select(F.posexplode("ids").alias("pos", "id")).select(
        "id", (F.col("pos") == 0).alias("is_primary")
    )


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``: each row's first id to each of its ids, itself
    included, so that every id appears as some ``dst``."""
    lists = identity_id_lists(log)
    return lists.select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst")).distinct()


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as ``(u, v)`` with ``u > v``; self loops removed, repeats merged."""
    return (
        edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour
    (or itself)."""
    sym = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    smallest = cut_lineage(sym.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m")), "components")
    larger = sym.filter(F.col("y") > F.col("x"))
    return larger.join(smallest, "x").select(F.col("y").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    smallest = cut_lineage(e.groupBy("u").agg(F.min("v").alias("m")), "components")
    spokes = e.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter(F.col("u") != F.col("v"))
    hub = smallest.select("u", F.col("m").alias("v"))
    return spokes.unionByName(hub).distinct()


def _tangled_nodes(e: DataFrame) -> DataFrame:
    """``node``: every node that has several smaller neighbours, or both smaller
    and larger ones.  Every other node is the centre or a leaf of a star."""
    ends = e.select(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        e.select(F.col("v").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above"))
    )
    degrees = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return degrees.filter((F.col("below") > 1) | ((F.col("below") == 1) & (F.col("above") == 1))).select("node")


def _solved_stars(e: DataFrame) -> DataFrame:
    """``e`` (``u > v``, distinct, a written table) as one star per component
    around its smallest node.

    An edge without a tangled end leads from a leaf to the only node it is linked
    to, so the leaf shares that node's component and stays out of the rounds."""
    tangled = cut_lineage(_tangled_nodes(e), "components")
    if tangled.isEmpty():
        return e
    marked = e
    for end in ("u", "v"):
        marked = marked.join(tangled.select(F.col("node").alias(end), F.lit(True).alias(f"_{end}")), end, "left")
    marked = cut_lineage(marked.select("u", "v", F.coalesce("_u", "_v", F.lit(False)).alias("tangled")), "components")
    rest = marked.filter("tangled").select("u", "v")
    while not _tangled_nodes(rest).isEmpty():
        rest = cut_lineage(_large_star(rest), "components")
        rest = cut_lineage(_small_star(rest), "components")
    centres = rest.select(F.col("u").alias("v"), F.col("v").alias("centre"))
    leaves = marked.filter("not tangled").join(centres, "v", "left").select("u", F.coalesce("centre", "v").alias("v"))
    return leaves.unionByName(rest)


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Label every vertex with the smallest vertex it can reach, ignoring edge
    direction.  ``edges`` is ``(src, dst)``; ``vertices`` (``id``) adds
    isolated vertices, and defaults to every edge end.

    Each step's minima are written before they are joined back: a join of two
    stored tables is one whose oversized partitions adaptive execution can
    split, so the edges of a hub id spread over many tasks."""
    if vertices is None:
        vertices = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    vertices = vertices.select("id").distinct()
    stars = _solved_stars(cut_lineage(_undirected(edges), "components"))
    leaves = stars.select(F.col("u").alias("id"), F.col("v").alias("component"))
    labels = vertices.join(leaves, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    # The labels are the product of the whole iteration; they are written once
    # so that every later use reads them instead of joining again.
    return cut_lineage(labels, "components")


def star_components(edges: DataFrame) -> DataFrame:
    """Like ``connected_components``, for distinct edges that link every ``src``
    to itself too.

    Most ids of a log come with one ``src`` only and decide nothing.  Each ``dst``
    links its ``src`` ends to the smallest of them, so the rounds see only the
    ends that share a ``dst``; all other ids get their label by joins."""
    return _stored_star_components(cut_lineage(edges, "components"))


def _stored_star_components(edges: DataFrame) -> DataFrame:
    """``star_components`` for edges that are read from a written table."""
    hubs = cut_lineage(edges.groupBy("dst").agg(F.min("src").alias("hub"), F.max("src").alias("last")), "components")
    shared = cut_lineage(hubs.filter("hub <> last").select("dst", "hub"), "components")
    links = edges.join(shared, "dst").filter("src <> hub").select("src", F.col("hub").alias("dst")).distinct()
    solved = connected_components(cut_lineage(links, "components")).select(F.col("id").alias("hub"), "component")
    centred = hubs.join(solved, "hub", "left").select(F.col("dst").alias("id"), F.coalesce("component", "hub").alias("centre"))
    centred = cut_lineage(centred, "components")
    # The smallest id of a component may be one that the rounds did not see.
    smallest = cut_lineage(centred.groupBy("centre").agg(F.min("id").alias("component")).filter("centre <> component"), "components")
    return cut_lineage(centred.join(smallest, "centre", "left").select("id", F.coalesce("component", "centre").alias("component")), "components")


def identity_components(log: DataFrame) -> DataFrame:
    """``(id, component)`` for every device id of the log."""
    return star_components(identity_edges(log))


def component_members(components: DataFrame) -> DataFrame:
    """One row per component: its ids ascending in code-point order, and their number."""
    return components.groupBy("component").agg(
        F.sort_array(F.collect_list("id")).alias("members"),
        F.count(F.lit(1)).alias("size"),
    )


def merge_components(edges: DataFrame, known: DataFrame) -> DataFrame:
    """What new ``edges`` (``src``, ``dst``) do to components found before.

    ``known`` holds the stored label (``id``, ``component``) of every end that
    has one; other ends are new.  Edges are drawn between labels instead of ids,
    so only components that the new edges touch are solved again, however large
    they are, and ids that come with one label only stay out of the rounds.
    Returns ``id``, ``component`` and ``stored`` for every label met (``stored``)
    and every new id."""
    labelled = edges
    for end in ("src", "dst"):
        labels = known.select(F.col("id").alias(end), F.col("component").alias(f"_{end}"))
        labelled = labelled.join(labels, end, "left")
    a, b = (F.struct(F.coalesce(f"_{end}", end).alias("id"), F.col(f"_{end}").isNotNull().alias("stored")) for end in ("src", "dst"))
    # Every first end is linked to itself too.
    pairs = F.explode(F.array(F.struct(a.alias("a"), b.alias("b")), F.struct(a.alias("a"), a.alias("b"))))
    links = cut_lineage(labelled.select(pairs.alias("link")).select("link.*").distinct(), "components")
    solved = _stored_star_components(links.select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")))
    return links.select("b.*").distinct().join(solved, "id")
