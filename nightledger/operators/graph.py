"""Connected components, and properties linked by shared tenants.

Components are found by alternating star contraction: each node's larger
neighbours are linked to its least neighbour, then its smaller ones, until only
stars around the least node of each component are left. The number of rounds
grows with the logarithm of a component's size, not with its longest chain. Every
step is a minimum per node, combined before the shuffle, and a join, so a node
with very many neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.session import checkpoint_root


def tenant_property_edges(tenant_stays: DataFrame, room_properties: DataFrame) -> DataFrame:
    """Distinct (tenant_id, property_id) links from active stays with a tenant."""
    return (
        tenant_stays.where(F.col("tenant_id").isNotNull())
        .join(room_properties, "room_id", "inner")
        .select("tenant_id", "property_id")
        .distinct()
    )


def _towards_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) become (v, least neighbour of u), with u itself among the neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def component_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, label) for each node of ``edges`` that isn't the least of its component; ``label`` is the least.

    The two columns have one type. Repeated edges, loops and edges with a null
    do no harm. Each round is checkpointed in the shared checkpoint folder, so a
    lost executor costs one round.
    """
    checkpoint_root(edges.sparkSession)
    larger, smaller = F.greatest(left, right), F.least(left, right)
    edges = edges.where(F.col(left) != F.col(right)).select(larger.alias("u"), smaller.alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _towards_least(large)
        edges = (
            small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v")))
            .distinct().checkpoint()
        )
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if row == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
        state = row


def connected_components(edges: DataFrame) -> DataFrame:
    """(property_id, component_id, component_size): component_id is the least property id."""
    properties = edges.select("property_id").distinct()
    # Each tenant's properties are linked with the least of them, which connects the same ones: tenants themselves are no nodes, and
    # those of a single property, by far the most, add no link.
    least = edges.groupBy("tenant_id").agg(F.min("property_id").alias("least"), F.max("property_id").alias("most")).where("least < most")
    labels = component_labels(edges.join(least, "tenant_id"), "property_id", "least").select(
        F.col("node").alias("property_id"), F.col("label").alias("component_id"))
    labels = properties.join(labels, "property_id", "left").select("property_id", F.coalesce("component_id", "property_id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("property_id", "component_id", "component_size")
