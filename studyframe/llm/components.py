"""Connected components by repeated linking and shortcutting (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyframe.operators.frames import aggregate, with_columns, lookup_join
from studyframe.workspace import materialize


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("one", "other").where("one <> other")
    return materialize(
        endpoints.selectExpr(
            "greatest(one, other) AS id", "least(one, other) AS parent"
        ),
        "links",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and no children."""
    roles = edges.selectExpr("stack(2, id, TRUE, parent, FALSE) AS (node, is_child)")
    nodes = aggregate(roles, ["node"], is_child="bool_or(is_child)", edges="count(*)")
    return nodes.where("is_child AND edges > 1").isEmpty()


def _contract(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and link its other parents to its minimum parent.

    Both steps preserve the components. They use only a partial aggregation and joins that Spark can split
    on skew, so nodes may have any degree.
    """
    min_parents = aggregate(edges, ["id"], least="min(parent)")
    grandparents = min_parents.selectExpr("id AS parent", "least AS grandparent")
    joined = lookup_join(
        lookup_join(edges, min_parents, ["id"], "inner"), grandparents, ["parent"]
    )
    return joined.selectExpr(
        "IF(parent = least, id, least)", "coalesce(grandparent, parent)"
    ).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column edge list with its ``component``, the smallest id reachable from it.

    The smallest id of a component has no row. Every iteration is materialized in the shared folder.
    """
    edges = _materialize_edges(pairs)
    while not _is_star_forest(edges):
        edges = _materialize_edges(_contract(edges))
    return edges.withColumnRenamed("parent", "component")


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components.toDF(column, "label"), [column])
    return with_columns(joined, **{column: f"coalesce(label, {column})"}).select(
        *df.columns
    )


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Incrementally update a ``connected_components`` result, iterating only over ``new_edges``."""
    component_edges = _relabel(
        _relabel(new_edges.toDF("one", "other"), "one", components), "other", components
    )
    merged = connected_components(component_edges)
    return _relabel(components, "component", merged).union(merged)
