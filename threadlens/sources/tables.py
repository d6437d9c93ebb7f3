"""Read the input tables of a folder with their explicit schemas."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from threadlens.config import apply_job_conf
from threadlens.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` (Parquet) with its fixed schema.

    Only the schema's columns are read, so extra columns in the files are
    pruned at the scan and a missing column reads as null instead of failing.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one folder.

    Tables given by name stand in for the folder's, so a job can read what
    another one wrote, in any format: every job that takes a folder also takes
    ``Tables(spark, folder, comment_store=read_comment_store(spark, path, "json"))``.
    Creating one applies the runtime settings the jobs rely on
    (:func:`threadlens.config.apply_job_conf`).
    """

    def __init__(self, spark: SparkSession, root: str | Tables, **given: DataFrame):
        apply_job_conf(spark)
        self.spark = spark
        self.root = root.root if isinstance(root, Tables) else root
        self.given = (root.given if isinstance(root, Tables) else {}) | given

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name in self.given:
            return self.given[name].select(*TABLE_SCHEMAS[name].names)
        return read_table(self.spark, self.root, name)


def content_key(*tables: DataFrame) -> tuple:
    """Changes with the tables' plans and with the size or time of any file they read.

    What was fitted on the tables can be kept under it for the application's life.
    """
    spark = tables[0].sparkSession
    files = sorted({unquote(file) for table in tables for file in table.inputFiles()})
    stamps = [] if not files else (spark.read.format("binaryFile").load(files)
                                   .select("path", "length", "modificationTime").collect())
    return (spark.sparkContext.applicationId, *(table.semanticHash() for table in tables), *sorted(map(tuple, stamps)))
