"""Tables and intermediate results of the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reviewlens.config import checkpoint_dir, new_run_dir


ARROW_ROWS, ARROW_BYTES = "1000", str(32 << 20)
# Folders stored by the running operator, if it removes them at its end.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def limit_batches(spark: SparkSession) -> None:
    """Hand Python workers fewer rows at a time, as texts can be long. A session's own limits stay."""
    for key, value in (("maxRecordsPerBatch", ARROW_ROWS), ("maxBytesPerBatch", ARROW_BYTES)):
        if spark.conf.get(f"spark.sql.execution.arrow.{key}", None) is None:
            spark.conf.set(f"spark.sql.execution.arrow.{key}", value)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of texts from a folder, to be read in limited batches."""
    limit_batches(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared output root and scan it from there.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    path = new_run_dir(df.sparkSession, job)
    if (made := _temporary.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    For narrow results that many small steps follow: cheaper to write than a table, and still
    dealt by the same keys.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def leaves_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store the result of ``operator``, then remove the tables that it stored on the way."""
    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        made: list[str] = []
        token = _temporary.set(made)
        try:
            result = operator(*args, **kwargs)
            _temporary.reset(token)
            token = None
            return stored(result, operator.__name__)
        finally:
            if token is not None:
                _temporary.reset(token)
            jvm = SparkSession.active()._jvm
            for path in map(jvm.org.apache.hadoop.fs.Path, made):
                path.getFileSystem(SparkSession.active()._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    return run
