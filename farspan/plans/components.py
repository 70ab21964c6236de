"""Connected components by hooking and pointer jumping, in a logarithmic number of joins.

Components are represented as ``node, root`` rows, one for every node except the root itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from farspan.kernels.graphs import to_star_edges
from farspan.plans.arrow import map_tables, build_schema
from farspan.plans.cluster import materialize_with_metric
from farspan.plans.joins import Lookup


def connected_components(edges: DataFrame, components: Lookup | None = None) -> Lookup:
    """Find the components of the edges ``a, b``, each rooted at its smallest edge endpoint.

    The edges may connect the roots of existing ``components``. Each task first resolves its own
    edges locally. Then every node hooks onto its smallest neighbour, and the resulting trees are
    contracted to single nodes. The number of nodes with an edge at least halves every two steps.
    """
    edges, n_edges = _orient_edges(edges)
    while n_edges:
        roots = find_tree_roots(edges.groupBy("a").agg(F.min("b").alias("b")))
        if components is None:
            components = roots
        else:
            components = Lookup.store(
                replace_with_roots(components.table, "root", roots).union(roots.table)
            )
        edges, n_edges = _orient_edges(
            replace_with_roots(replace_with_roots(edges, "a", roots), "b", roots)
        )
    return components or Lookup(edges, 0).renamed("node", "root")


def find_tree_roots(forest: DataFrame) -> Lookup:
    """Map each non-root node to its root in a forest where ``b`` is the parent of ``a``."""
    pointers = Lookup.store(forest.select("a", "b")).renamed("node", "root")
    while True:
        updated = replace_with_roots(
            pointers.table.withColumn("before", col("root")), "root", pointers
        )
        updated, n_changed = materialize_with_metric(
            updated, count_if(col("root") != col("before"))
        )
        if not n_changed:
            return pointers
        pointers = Lookup(updated.drop("before"), pointers.n_bytes)


def replace_with_roots(df: DataFrame, column: str, roots: Lookup) -> DataFrame:
    """Replace each node in ``column`` with the root of its component."""
    joined = roots.renamed(column, "new_root").attach_to(df, [column], "left")
    return joined.withColumn(column, coalesce("new_root", column)).select(*df.columns)


def _orient_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return edges from larger to smaller nodes that preserve the components, and their count."""
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    deduped = edges.filter("a != b").select(*endpoints).distinct()
    return materialize_with_metric(
        map_tables(deduped, to_star_edges, build_schema(deduped, ["a", "b"])),
        count("*"),
    )
