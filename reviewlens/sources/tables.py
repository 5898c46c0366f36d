"""Table scans and sinks.

Scans stay lazy so Catalyst can push filters and column pruning into the Parquet reader.
Sinks replace their target; ``write_counted`` reports the rows written with an
``Observation`` gathered during the write itself, so counting costs no second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

INPUT_FILE = "_input_file"
INPUT_ROW = "_input_row"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Scan a stored table; ``schema`` fixes the columns instead of reading them from footers."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_if_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; other failures are raised."""
    try:
        return read_table(spark, path, "parquet", schema)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_with_input_position(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan a Parquet table adding its input position: file path and row index within file.

    Input order is files by name, then rows in file order. Both columns come from the
    Parquet reader's file metadata, so no shuffle or extra pass is needed to know them.
    """
    df = read_table(spark, path, "parquet", schema)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(INPUT_FILE),
        F.col("_metadata.row_index").alias(INPUT_ROW),
    )


def write_table(
    df: DataFrame,
    path: str,
    num_partitions: int | None = None,
    shuffle: bool = True,
    partition_by: tuple[str, ...] = (),
    mode: str = "overwrite",
) -> None:
    """Write Parquet, replacing the target by default.

    ``num_partitions`` with ``shuffle=True`` spreads rows evenly over that many files
    (round-robin exchange); with ``shuffle=False`` partitions are merged without a shuffle,
    which also narrows the stage that produces them. ``None`` keeps the input partitioning.
    """
    out = df
    if num_partitions is not None:
        out = out.repartition(num_partitions) if shuffle else out.coalesce(num_partitions)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_counted(
    df: DataFrame,
    path: str,
    num_partitions: int | None = None,
    shuffle: bool = True,
    partition_by: tuple[str, ...] = (),
    mode: str = "overwrite",
) -> int:
    """``write_table`` that returns the number of rows written, observed during the write."""
    observation = Observation("rows_written")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    write_table(observed, path, num_partitions, shuffle, partition_by, mode)
    return int(observation.get["rows"])


def preview_rows(df: DataFrame, order_by: tuple[str, ...], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a total order, so the preview is repeatable."""
    return df.orderBy(*order_by).limit(n)
