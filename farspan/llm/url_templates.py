"""Learn each host's path templates from labelled pages, in built-in functions only.

All paths of a host begin in one node, as wildcards. The segments that a node has at one depth are
its *branches*; those with too few labels are pooled into one. Branches are ordered by smoothed
purity, and neighbours stay merged, with their subtrees pooled, unless a test tells them apart. A
node is cut at the first depth where one does, and both sides may be cut again. All depths are
tested at once, so the steps follow the cuts along a path and not its length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    get,
    lit,
    log,
    posexplode,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from farspan.limits import require_positive
from farspan.llm.text import digest
from farspan.plans.cluster import materialize_parquet
from farspan.plans.groups import union_all
from farspan.plans.joins import Lookup, lookup_join

#: Purities are compared in so many grades, which bounds what a task sorts of the widest node.
N_GRADES = 256
# The branch of the paths that end at a depth. No segment can be equal to it.
_END_MARKER = "/"
_NODE_COLUMNS = ["node", "node_n", "node_bad", "purity"]


@dataclass(frozen=True)
class TreeSettings:
    """How templates are grown and judged."""

    #: Labelled pages that a branch needs to be judged by itself.
    min_support: int = 5
    #: Standard errors by which two sides must differ, beyond what choosing among cuts explains.
    min_z_score: float = 3.0
    #: How many labelled pages the parent's purity is worth.
    smoothing: float = 5.0
    #: The smoothed share of bad pages above which a template is blocked.
    max_purity: float = 0.6

    def __post_init__(self) -> None:
        require_positive(min_support=self.min_support)
        if not self.smoothing > 0:
            raise ValueError(f"smoothing must be positive, got {self.smoothing}")

    def smoothed(self, n: str, n_bad: str) -> Column:
        """The share of bad pages, drawn towards the column ``purity``."""
        return (col(n_bad) + self.smoothing * col("purity")) / (col(n) + self.smoothing)


def learn_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """``leaf, template, purity`` per ``leaf``, a key of ``host, shape``, by the labels ``bad``.

    A template has a segment's own name, ``{name+3}`` for it and three that were merged with it, or
    ``*`` for all that no other template names.
    """
    leaves = materialize_parquet(
        pages.groupBy("leaf", digest("host").alias("node"), "shape")
        .agg(count("bad").alias("n"), count_if("bad").alias("n_bad"))
        .withColumn("segments", split(substr("shape", lit(2)), "/"))
        .drop("shape")
    )
    n, n_bad = leaves.agg(*_label_totals()).first()
    overall = ((n_bad or 0) + 1) / ((n or 0) + 2)
    wildcards = array_repeat(lit("*"), F.size("segments"))
    leaves = leaves.withColumns({"names": wildcards, "purity": lit(overall)})
    finished = []

    while True:
        totals = leaves.groupBy("node").agg(*_label_totals()).toDF(*_NODE_COLUMNS[:3])
        purity = settings.smoothed("node_n", "node_bad")
        at_node = materialize_parquet(
            lookup_join(leaves, totals, ["node"]).withColumn("purity", purity)
        )
        branches = _aggregate_branches(at_node, settings)
        cuts = Lookup.store(_find_best_splits(branches, settings))
        if not cuts.n_bytes:
            break
        finished.append(cuts.attach_to(at_node, ["node"], "left_anti"))
        descended = _descend(cuts.attach_to(at_node, ["node"]), branches)
        leaves = materialize_parquet(descended.select(leaves.columns))

    template = concat(lit("/"), array_join("names", "/")).alias("template")
    return union_all([*finished, at_node]).select("leaf", template, "purity")


def _aggregate_branches(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """The labels and ``grade`` of the supported branches of mixed nodes. A pool has no name."""
    is_supported = col("n") >= settings.min_support
    mixed = leaves.filter("n > 0 AND node_bad > 0 AND node_bad < node_n")
    steps = posexplode(array_append("segments", _END_MARKER)).alias("depth", "segment")
    counted = (
        mixed.select("*", steps)
        .groupBy(*_NODE_COLUMNS, "depth", "segment")
        .agg(*_label_totals())
    )
    named = materialize_parquet(counted.filter(is_supported))
    pools = named.groupBy(*_NODE_COLUMNS, "depth").agg(
        expr("node_n - sum(n) AS n"), expr("node_bad - sum(n_bad) AS n_bad")
    )
    both = named.unionByName(pools.filter(is_supported), allowMissingColumns=True)
    return both.withColumn("grade", floor(N_GRADES * settings.smoothed("n", "n_bad")))


def _find_best_splits(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """``node, depth, last_grade`` and the sides ``low`` and ``high``, for each node that is cut."""
    grades = branches.groupBy("node", "depth", "grade").agg(
        *_label_totals(),
        count("*").alias("n_branches"),
        count("segment").alias("n_named"),
        F.min("segment").alias("name"),
    )
    in_order = Window.partitionBy("node", "depth").orderBy("grade")

    def side(first: int, last: int) -> Column:
        rows = in_order.rowsBetween(first, last)
        counts = "n", "n_bad", "n_branches", "n_named"
        sums = (F.sum(name).over(rows).alias(name) for name in counts)
        return struct(*sums, F.min("name").over(rows).alias("name"))

    sides = {
        "low": side(Window.unboundedPreceding, 0),
        "high": side(1, Window.unboundedFollowing),
    }
    cuts = grades.withColumns(sides).withColumn(
        "evidence", _split_score(col("low"), col("high"))
    )
    weakness = -F.round("evidence", 6)
    cut = struct(
        "depth", weakness.alias("weakness"), col("grade").alias("last_grade"), *sides
    )
    telling = cuts.filter(col("evidence") > settings.min_z_score**2)
    return telling.groupBy("node").agg(F.min(cut).alias("cut")).select("node", "cut.*")


def _split_score(low: Column, high: Column) -> Column:
    """The squared z-score of two proportions, less what the freedom to group branches yields.

    That is twice the logarithm of the ways to deal them to the two sides (Kass, 1980).
    """
    pooled = (low["n_bad"] + high["n_bad"]) / (low["n"] + high["n"])
    gap = high["n_bad"] / high["n"] - low["n_bad"] / low["n"]
    z_squared = try_divide(
        gap * gap, pooled * (1 - pooled) * (1 / low["n"] + 1 / high["n"])
    )
    sizes = low["n_branches"], high["n_branches"]
    return z_squared - 2 * sum(size * log(sum(sizes) / size) for size in sizes)


def _descend(leaves: DataFrame, branches: DataFrame) -> DataFrame:
    """Move each leaf to the side of its node's cut that has its branch.

    Rare and unknown segments go to the *open* side, which keeps the wildcard: that with the pool,
    or else with more branches. Between two single names they form a third side.
    """
    branch = digest(F.hex("node"), "depth", "segment").alias("branch")
    graded = branches.filter("segment IS NOT NULL").select(branch, "grade")
    leaves = leaves.withColumn(
        "segment", coalesce(get("segments", "depth"), lit(_END_MARKER))
    )
    open_side = """CASE
        WHEN low.n_named < low.n_branches THEN 'low'
        WHEN high.n_named < high.n_branches OR high.n_named > low.n_named THEN 'high'
        WHEN low.n_named > 1 THEN 'low'
        ELSE 'third' END"""
    side = "CASE WHEN grade IS NULL THEN open WHEN grade > last_grade THEN 'high' ELSE 'low' END"
    sided = lookup_join(leaves.select("*", branch), graded, ["branch"], "left")
    sided = sided.withColumn("open", expr(open_side)).withColumn("side", expr(side))

    own = expr("if(side = 'low', low, high)")
    merged = concat(lit("{"), own["name"], lit("+"), own["n_named"] - 1, lit("}"))
    name = when(own["n_named"] > 1, merged).otherwise(own["name"])

    def renamed(before: Column, depth: Column) -> Column:
        return when((depth == col("depth")) & expr("side != open"), name).otherwise(
            before
        )

    child = {
        "names": transform("names", renamed),
        "node": digest(F.hex("node"), "side"),
    }
    return sided.withColumns(child)


def _label_totals() -> tuple[Column, Column]:
    return F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")
