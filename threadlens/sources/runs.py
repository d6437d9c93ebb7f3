"""Outputs of a job that appear together or not at all.

Each attempt of a run writes its outputs to new folders. A row in the output
folder's manifest then publishes them all at once, and readers take only what
the manifest names. So a job stopped between two outputs leaves none of them
visible, and its retry under the same name adds its rows once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from threadlens.sources.stores import read_json_store, read_parquet_or_empty, write_json_lines

PLACE = [StructField("run", StringType()), StructField("attempt", StringType())]


def _published(spark: SparkSession, out_dir: str) -> DataFrame:
    """One attempt of each published run; should two attempts have ended at once, always the same one."""
    return read_parquet_or_empty(spark, f"{out_dir}/manifest", StructType(PLACE)).groupBy("run").agg(F.min("attempt").alias("attempt"))


def read_published(spark: SparkSession, out_dir: str, output: str, schema: StructType, run: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Rows of ``output`` from all published runs, or from ``run`` alone; ``fmt`` is parquet or json."""
    placed = StructType([*schema.fields, *PLACE])
    path = f"{out_dir}/{output}"
    rows = read_json_store(spark, path, placed)[0] if fmt == "json" else read_parquet_or_empty(spark, path, placed)
    wanted = _published(spark, out_dir)
    if run is not None:
        rows, wanted = rows.where(F.col("run") == run), wanted.where(F.col("run") == run)
    return rows.join(wanted, ["run", "attempt"], "left_semi").select(schema.names)


class Run:
    """One run of a job that writes to ``out_dir``. A retry takes the ``name`` of the run it repeats."""

    def __init__(self, spark: SparkSession, out_dir: str, name: str | None = None):
        self.spark, self.out_dir = spark, out_dir
        self.name = name or f"run-{uuid.uuid4().hex}"
        self.attempt = f"attempt-{uuid.uuid4().hex}"

    def is_published(self) -> bool:
        return not _published(self.spark, self.out_dir).where(F.col("run") == self.name).isEmpty()

    def write(self, rows: DataFrame, output: str, fmt: str = "parquet") -> None:
        path = f"{self.out_dir}/{output}/run={self.name}/attempt={self.attempt}"
        if fmt == "json":
            write_json_lines(rows, path)
        else:
            rows.write.parquet(path)

    def publish(self) -> None:
        row = self.spark.createDataFrame([(self.name, self.attempt)], StructType(PLACE))
        row.coalesce(1).write.mode("append").parquet(f"{self.out_dir}/manifest")

    def read(self, output: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
        """This run's own rows, once it is published."""
        return read_published(self.spark, self.out_dir, output, schema, self.name, fmt)
