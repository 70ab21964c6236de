"""Queries that score the diversity of point sets and select diverse subsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farspan.jobs.diversity import run_diversity
from farspan.operators import diversity, estimates, pairs, traversal
from farspan.plans.broadcast import materialize
from farspan.plans.cluster import cached, fresh_folder
from farspan.queries import inputs, sql
from farspan.sources.tables import read_table
from farspan.sources.text import write_lines

_ALL_POINTS = "SELECT 0 AS g, id, v FROM points"
_WHOLE_CORESET = "SELECT 0 AS g, id, v FROM coreset"
_THREE_BUCKETS = "SELECT (id % 3 + 3) % 3 AS g, id, v FROM points"


def diversity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the diversity job (10 points, 16 buckets) on ``vector_lines`` exported as text."""
    work_dir = fresh_folder(spark, "diversity")
    write_lines(
        read_table(spark, folder, "vector_lines"), f"{work_dir}/text", order="line_id"
    )
    return run_diversity(
        spark,
        f"{work_dir}/text",
        work_dir,
        k=10,
        n_buckets=16,
        dim=inputs.VECTOR_LINE_DIM,
    )


DIVERSITY_REPORT_SQL = f"""
WITH RECURSIVE {sql.parsed_lines_cte("vector_lines", 24)},
points AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY line_id) - 1 AS id, v
  FROM parsed WHERE line_text IS NOT NULL QUALIFY reason IS NULL),
{sql.traversal_cte("coreset", "SELECT id % 16 AS g, id, v FROM points", 10)},
{sql.matching("chosen", _WHOLE_CORESET, 10)}, {sql.spread("score", "FROM chosen")}
SELECT count(*) AS n_points, 10::BIGINT AS k, 16::BIGINT AS n_buckets,
       (SELECT avg_dist FROM score) AS avg_dist
FROM points"""


def diversity_maximize(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 diverse embeddings by greedy matching on the coresets of 3 buckets."""
    selected = diversity.diversity_maximize(
        inputs.embeddings(spark, folder), k=10, n_buckets=3
    )
    return selected.select("rnk", col("id").alias("vec_id"))


DIVERSITY_MAXIMIZE_SQL = f"""
WITH RECURSIVE {sql.EMBEDDINGS_CTE}, {sql.traversal_cte("coreset", _THREE_BUCKETS, 10)},
{sql.matching("chosen", _WHOLE_CORESET, 10)}
SELECT rnk, id AS vec_id FROM chosen"""


def greedy_diverse_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Select 11 feature vectors by greedily taking the farthest remaining pair in the full set."""
    selected = diversity.greedy_diverse_subset(inputs.read_features(spark, folder), 11)
    return selected.select("rnk", col("id").alias("vector_id"))


GREEDY_DIVERSE_SUBSET_SQL = f"""
WITH RECURSIVE {sql.FEATURES_CTE}, {sql.matching("chosen", _ALL_POINTS, 11)}
SELECT rnk, id AS vector_id FROM chosen"""


def diversity_any_split(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 diverse pickups using 64 hash partitions, which avoids skew from id patterns."""
    k = 10
    selected = materialize(
        diversity.diversity_maximize_hash_partitioned(
            inputs.read_pickup_vectors(spark, folder), k, 64
        )
    )
    score = pairs.avg_pairwise_distance(selected, at_most=k).select("avg_dist").scalar()
    return selected.select("rnk", *inputs.pickup_columns(), score.alias("avg_dist"))


def diversity_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Score the coreset selection over a grid of subset sizes and bucket counts, for tuning."""
    return diversity.diversity_sweep(
        inputs.read_features(spark, folder), [4, 10, 20], [1, 4, 16, 64]
    )


def _sweep_scores_sql(k: int) -> str:
    return f"""{sql.matching(f"chosen{k}", f"FROM coresets WHERE rnk < {k}", k)},
{sql.spread(f"spread{k}", f"FROM chosen{k}")},
scores{k} AS (
  SELECT {k}::BIGINT AS k, n AS n_buckets,
         (SELECT count(*) FROM coresets WHERE g = n AND rnk < {k}) AS n_coreset, avg_dist
  FROM splits LEFT JOIN spread{k} ON g = n)"""


DIVERSITY_PARAMETER_SWEEP_SQL = f"""
WITH RECURSIVE {sql.FEATURES_CTE},
splits AS (SELECT unnest([1, 4, 16, 64])::BIGINT AS n),
{sql.traversal_cte("centers", "SELECT [n, (id % n + n) % n] AS g, id, v FROM points, splits", 20)},
coresets AS (SELECT g[1] AS g, rnk, id, v FROM centers),
{_sweep_scores_sql(4)}, {_sweep_scores_sql(10)}, {_sweep_scores_sql(20)}
FROM scores4 UNION ALL FROM scores10 UNION ALL FROM scores20"""


def diversity_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the quality of coreset selection with full matching and farthest-first traversal."""
    return diversity.compare_diversity_methods(
        inputs.embeddings(spark, folder), k=10, n_buckets=3
    )


DIVERSITY_METHOD_COMPARISON_SQL = f"""
WITH RECURSIVE {sql.EMBEDDINGS_CTE}, {sql.traversal_cte("traversed", _ALL_POINTS, 10)},
{sql.traversal_cte("coreset", _THREE_BUCKETS, 10)},
{sql.matching("matched", _ALL_POINTS, 10)}, {sql.matching("from_coreset", _WHOLE_CORESET, 10)},
selections AS (
  SELECT 'k_center' AS g, id, v FROM traversed
  UNION ALL SELECT 'matching', id, v FROM matched
  UNION ALL SELECT 'coreset', id, v FROM from_coreset),
{sql.spread("scores", "FROM selections")}
SELECT g AS method, coalesce(n_points, 0) AS n_chosen, avg_dist, min_dist
FROM (SELECT unnest(['k_center', 'matching', 'coreset']) AS g) LEFT JOIN scores USING (g)"""


def diverse_subset_per_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Select 5 diverse vectors from each candidate set."""
    points = inputs.read_collections(spark, folder)
    selected = diversity.diverse_subset_per_group(points, ["collection_id"], 5)
    return selected.select("collection_id", "rnk", col("id").alias("vector_id"))


_COLLECTIONS = (
    "SELECT collection_id AS g, id, v FROM points WHERE collection_id IS NOT NULL"
)

DIVERSE_SUBSET_PER_COLLECTION_SQL = f"""
WITH RECURSIVE {sql.FEATURES_CTE}, {sql.matching("chosen", _COLLECTIONS, 5)}
SELECT g AS collection_id, rnk, id AS vector_id FROM chosen"""


def collection_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, minimum and maximum pairwise distance within each candidate set."""
    return pairs.pair_statistics(
        inputs.read_collections(spark, folder), ["collection_id"]
    )


COLLECTION_SPREAD_SQL = f"""
WITH {sql.FEATURES_CTE}, {sql.spread("scores", _COLLECTIONS)}
SELECT * RENAME (g AS collection_id) FROM scores"""


def diverse_subset_one_per_label(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 diverse feature vectors, with at most one per label."""
    selected = diversity.diverse_subset_one_per_label(
        inputs.read_features(spark, folder, "label"), 10
    )
    return selected.withColumnRenamed("id", "vector_id")


DIVERSE_SUBSET_ONE_PER_LABEL_SQL = f"""
WITH RECURSIVE {sql.FEATURES_CTE},
{sql.greedy_pairs_cte("chosen", "SELECT 0 AS g, id, v, label FROM points", 5, owner="label")}
SELECT rnk, id AS vector_id, label FROM chosen JOIN points USING (id)"""


def diversity_swap_refine(spark: SparkSession, folder: str) -> DataFrame:
    """Refine 10 farthest-first feature vectors by local search until no swap gains over 0.01%."""
    with cached(inputs.read_features(spark, folder)) as points:
        refined = diversity.refine_by_swaps(
            points, traversal.k_center(points, 10), min_gain=1e-4
        )
    return refined.drop("v").withColumnRenamed("id", "vector_id")


def avg_pairwise_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact mean distance over all pairs of embeddings."""
    return pairs.avg_pairwise_distance(inputs.embeddings(spark, folder))


AVG_PAIRWISE_DISTANCE_SQL = f"""
WITH {sql.EMBEDDINGS_CTE}
SELECT count(DISTINCT a.id) AS n_points, count(b.id) AS n_pairs,
       avg({sql.distance("a.v", "b.v")}) AS avg_dist
FROM points a LEFT JOIN points b ON a.id < b.id"""


def approx_avg_pairwise_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the mean distance over all pairs of feature vectors in linear time."""
    return estimates.approx_avg_pairwise_distance(
        inputs.read_features(spark, folder), inputs.SEED
    )
