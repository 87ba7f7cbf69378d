"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnvault.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive any executor, and every
    reader sees the same rows in the same partitions' order.
    """
    return StepTable(df, name).rows


class StepTable:
    """The stored result of one step of an iteration, which the next step replaces."""

    def __init__(self, df: DataFrame, name: str):
        self._folder = run_dir(df.sparkSession, name)
        path = f"{self._folder}/rows"
        df.write.parquet(path)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the files, once nothing that reads them will run again."""
        spark = self.rows.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
