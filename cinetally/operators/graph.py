"""Graph algorithms over group memberships, such as the lead actors of movies.

The input has one row per ``group`` and ``member``. Two members are neighbours if they share a group.
Groups are never expanded into all member pairs, so the work stays linear in the number of rows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.skew import skew_join
from cinetally.sources.filesystem import literal_path
from cinetally.store.scratch import materialize, scratch_path


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``component`` (the minimum member id) and the component's ``size``.

    ``memberships`` is read several times.
    """
    anchors = memberships.groupBy("group").agg(F.min("member").alias("anchor"))
    with_anchors = skew_join(memberships, anchors, "group")
    components = compute_component_labels(with_anchors.select("member", "anchor")).toDF(
        "member", "component"
    )
    members = memberships.select("member").distinct().join(components, "member", "left")
    labels = materialize(
        members.withColumn("component", F.coalesce("component", "member")), "components"
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return skew_join(labels, sizes, "component").select("member", "component", "size")


def compute_component_labels(pairs: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the minimum node of its component as its ``label``.

    Each iteration contracts the graph by mapping every node to the node with the minimum hash in its
    neighbourhood (based on Bögeholz, Brand and Todor, 2020). A hub and its neighbours contract in two
    iterations, and even a long path needs only a logarithmic number.
    """
    edges = materialize(_to_edges(pairs), "edges")
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_pick_representatives(edges), "representatives")
        mappings.append(mapping)
        remapped = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = materialize(
            _to_edges(remapped.select("new_a", "new_b")).distinct(), "edges"
        )
    if not mappings:
        return edges.toDF("node", "label")

    # Compose the mappings in reverse so each join is no larger than the graph at that iteration.
    labels = mappings.pop()
    while mappings:
        relabelled = mappings.pop().join(labels.toDF("label", "final"), "label", "left")
        labels = relabelled.select("node", F.coalesce("final", "label").alias("label"))
    min_nodes = labels.groupBy("label").agg(F.min("node").alias("least"))
    final_labels = skew_join(labels, min_nodes, "label").select(
        "node", F.col("least").alias("label")
    )
    return materialize(final_labels, "labels")


def compute_shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``member`` reachable from ``sources`` with its shortest distance in ``hops``.

    Runs a breadth-first search with one iteration per hop. Neighbours of the frontier are at most one
    level back, so only two levels are checked for visited members. ``memberships`` is read in every
    iteration.
    """
    spark = memberships.sparkSession
    root = scratch_path(spark, "levels")
    next_frontier = sources.select("member").distinct()
    reader = spark.read.schema(next_frontier.schema)
    previous_frontier = next_frontier.limit(0)
    for hops in count():
        path = f"{root}/hops={hops}"
        next_frontier.write.parquet(path)
        frontier = reader.parquet(literal_path(path))
        if frontier.isEmpty():
            break
        groups = memberships.join(frontier, "member").select("group").distinct()
        neighbours = skew_join(memberships, groups, "group").select("member").distinct()
        next_frontier = neighbours.join(
            frontier.union(previous_frontier), "member", "left_anti"
        )
        previous_frontier = frontier
    return spark.read.schema(f"{next_frontier.schema.toDDL()}, hops int").parquet(
        literal_path(root)
    )


def _to_edges(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        F.least(*pairs.columns).alias("a"), F.greatest(*pairs.columns).alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b"))


def _pick_representatives(edges: DataFrame) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    hash_a, hash_b = F.xxhash64("a"), F.xxhash64("b")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("offer"),
        F.least(hash_a, hash_b).alias("priority"),
    )
    return candidates.groupBy("node").agg(F.min_by("offer", "priority").alias("label"))
