"""Queries for label counts and label distribution across partitions and buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from farspan.jobs.class_count import run_class_count
from farspan.operators import frequency, parsing, partitioning
from farspan.plans.cluster import fresh_folder, spread
from farspan.plans.ranking import write_ranked
from farspan.queries import inputs, sql
from farspan.sources.sinks import replace_table
from farspan.sources.tables import read_table
from farspan.sources.text import write_lines

N_PARTS = 7


def class_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the class count job on ``class_lines`` as text. Return sorted counts and a summary."""
    work_dir = fresh_folder(spark, "class-count")
    write_lines(read_table(spark, folder, "class_lines"), f"{work_dir}/text")
    return run_class_count(spark, f"{work_dir}/text", work_dir, N_PARTS)


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each label in ``class_lines``."""
    return frequency.class_counts(inputs.read_line_labels(spark, folder))


def class_counts_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``class_counts`` by summing partial counts from each record id bucket."""
    return frequency.class_counts_bucketed(
        inputs.read_line_records(spark, folder), N_PARTS
    )


CLASS_COUNTS_SQL = f"""
WITH {sql.LINE_LABELS_CTE}
SELECT label, count(*) AS n FROM label_rows GROUP BY label"""


def bucket_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each label per record id bucket."""
    return frequency.bucket_class_counts(
        inputs.read_line_records(spark, folder), N_PARTS
    )


BUCKET_CLASS_COUNTS_SQL = f"""
WITH {sql.LINE_LABELS_CTE}
SELECT record_id % 7 AS bucket, label, count(*) AS n FROM label_rows GROUP BY ALL"""


def class_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each document into one row per label, with its index among the document's labels."""
    documents = spread(read_table(spark, folder, "documents"))
    tokens = parsing.class_tokens(documents, "text", numbered=True)
    return tokens.withColumn("pos", col("pos").cast("bigint"))


CLASS_TOKENS_SQL = f"""
WITH {sql.DOCUMENT_LABELS_CTE}
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY place) - 1 AS pos, label
FROM label_rows"""


def sorted_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the documents' label counts, globally ranked in ascending label order."""
    documents = spread(read_table(spark, folder, "documents").select("text"))
    counts = frequency.class_counts(parsing.class_tokens(documents, "text"))
    ranked = write_ranked(counts, ["label"], fresh_folder(spark, "vocabulary"), "pos")
    return ranked.select("label", "pos", "n")


SORTED_CLASS_COUNTS_SQL = f"""
WITH {sql.DOCUMENT_LABELS_CTE}
SELECT label, row_number() OVER (ORDER BY label) - 1 AS pos, count(*) AS n
FROM label_rows GROUP BY label"""


def most_frequent_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent event type for each user."""
    events = read_table(spark, folder, "events").withColumnRenamed(
        "event_type", "label"
    )
    counts = frequency.class_counts(
        events.filter(col("label").isNotNull()), ["user_id"]
    )
    return frequency.most_frequent_class(counts, ["user_id"])


MOST_FREQUENT_CLASS_SQL = """
SELECT user_id, event_type AS label, count(*) AS n,
       (sum(n) OVER (PARTITION BY user_id))::BIGINT AS n_total
FROM events WHERE event_type IS NOT NULL GROUP BY user_id, event_type
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, label) = 1"""


def filter_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Count labels containing ``a_``. Non-matching lines are filtered out before tokenizing."""
    substring = "a_"
    lines = read_table(spark, folder, "class_lines").filter(
        col("line_text").contains(substring)
    )
    return frequency.filter_labels(
        frequency.class_counts(parsing.class_tokens(lines)), substring
    )


FILTER_LABELS_SQL = f"{CLASS_COUNTS_SQL} HAVING contains(label, 'a_')"


def exclude_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return label counts, excluding the labels listed in ``blocked_labels``."""
    blocked_labels = read_table(spark, folder, "blocked_labels")
    return frequency.exclude_labels(class_counts(spark, folder), blocked_labels)


EXCLUDE_LABELS_SQL = (
    f"SELECT * FROM ({CLASS_COUNTS_SQL}) ANTI JOIN blocked_labels USING (label)"
)


def top_classes_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three labels per file and their shares, to detect unusual distributions."""
    counts = frequency.class_counts(
        inputs.read_line_labels(spark, folder), ["file_name"]
    )
    return frequency.top_classes(counts, ["file_name"], 3)


TOP_CLASSES_PER_FILE_SQL = f"""
WITH {sql.LINE_LABELS_CTE}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY n DESC, label) - 1 AS rnk,
       label, n, n / sum(n) OVER (PARTITION BY file_name) AS share
FROM (SELECT file_name, label, count(*) AS n FROM label_rows GROUP BY ALL) QUALIFY rnk < 3"""


def approx_frequent_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Find labels with at least 0.2% of all occurrences, without counting every rare label."""
    return frequency.approx_frequent_classes(
        inputs.read_line_labels(spark, folder), min_share=0.002
    )


def approx_distinct_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct labels."""
    labels = inputs.read_line_labels(spark, folder).withColumn(
        "landed_date", to_date("landed_at")
    )
    daily_counts = frequency.approx_distinct_classes(labels, "landed_date")
    return daily_counts.withColumnRenamed("distinct_in_period", "distinct_day")


def balanced_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each line to one of seven balanced partitions."""
    lines = read_table(spark, folder, "class_lines").select("line_id")
    return partitioning.balanced_partition(lines, N_PARTS)


def partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines and labels in each of seven balanced partitions."""
    return partitioning.partition_sizes(
        read_table(spark, folder, "class_lines"), N_PARTS
    )


def max_partition_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum label count across seven balanced partitions."""
    return partitioning.max_partition_size(
        read_table(spark, folder, "class_lines"), N_PARTS
    )


def modulo_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return events as labeled records, partitioned by record id modulo ``N_PARTS``."""
    records = read_table(spark, folder, "events").select(
        col("event_id").alias("record_id"), col("event_type").alias("label")
    )
    bucketed = partitioning.modulo_bucket(records, N_PARTS, "record_id")
    return replace_table(bucketed, fresh_folder(spark, "buckets"), folder_by="bucket")


MODULO_BUCKET_SQL = """
SELECT event_id AS record_id, event_type AS label, (event_id % 7 + 7) % 7 AS bucket FROM events"""


def bucket_skew_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the skew of bucketing labels by record id, to compare candidate bucket counts."""
    records = inputs.read_line_records(spark, folder)
    return partitioning.bucket_skew(records, [4, 7, 16, 64, 101], "record_id")


BUCKET_SKEW_SWEEP_SQL = f"""
WITH {sql.LINE_LABELS_CTE},
buckets AS (
  SELECT n_buckets, unnest(range(n_buckets)) AS bucket
  FROM (SELECT unnest([4, 7, 16, 64, 101])::BIGINT AS n_buckets)),
sizes AS (
  SELECT n_buckets, count(record_id) AS n
  FROM buckets LEFT JOIN label_rows ON record_id % n_buckets = bucket GROUP BY n_buckets, bucket)
SELECT n_buckets, count(*) FILTER (n > 0) AS n_used, min(n) AS min_size, max(n) AS max_size,
       max(n) / nullif(sum(n) / n_buckets, 0) AS skew
FROM sizes GROUP BY n_buckets"""
