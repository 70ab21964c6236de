"""Write results as Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from farspan.plans.cluster import materialize_with_metric
from farspan.sources.files import list_visible_names


def replace_table(df: DataFrame, path: str, folder_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table.

    Raises ``FileExistsError`` if ``path`` contains anything other than a table.
    If ``folder_by`` is set, the output is partitioned by that column. Rows are rebalanced first, so
    large partitions are written by multiple tasks and small ones do not produce many small files.
    """
    for name in list_visible_names(df.sparkSession, path):
        is_part_file = name.startswith("part-") and name.endswith(".parquet")
        if not (is_part_file or name.startswith(f"{folder_by}=")):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier result"
            )
    if folder_by is None:
        writer = df.write
    else:
        # Dynamic overwrite mode would keep stale partitions that have no rows in the new data.
        writer = df.hint("rebalance", folder_by).write.option(
            "partitionOverwriteMode", "static"
        )
    writer.parquet(path, mode="overwrite", partitionBy=folder_by)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df if folder_by is None else written_df.select(*df.columns)


def replace_and_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Call ``replace_table`` and return the written table and its row count."""
    return materialize_with_metric(
        df, count("*"), lambda out_df: replace_table(out_df, path)
    )
