"""Comment and result stores, video-ID lists: explicit-schema readers and writers.

Stores are JSON (one object per line, or one array per file as older runs
wrote them) or Parquet. Arrays are indented by two, so a line of two spaces and
a brace begins each record and stands nowhere else: a large file is cut there
and read by many tasks. A store that is missing reads as empty. A store that
does not parse also reads as empty, but is reported and never overwritten:
writers only ever write to new folders, so a bad input keeps its data.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from threadlens.functions.text import strip_ws
from threadlens.operators.util import materialize
from threadlens.schemas import COMMENTS, RESULTS

log = logging.getLogger(__name__)

CORRUPT = "_corrupt_record"
RECORD_START = "\n  {"  # begins each record of an array indented by two


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _array_pieces(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records of files that hold one JSON array each: ``file``, ``rows``, ``whole``, ``last`` and ``bytes``.

    Indented files give a row for each record and one for the bracket before
    them; others, such as arrays on one line, one row with all records. ``whole``
    tells that a row is complete JSON, ``last`` that the array ends with it.
    """
    end = r"\n  \}\s*(,|\])?\s*$"
    text = F.col("value")
    opening = text.startswith("[")
    # Every row as one object, so that the parser tells broken ones apart.
    json = (F.when(text.rlike(r"^\[\s*$"), F.lit('{"rows":[]}')).when(opening, F.concat(F.lit('{"rows":'), text, F.lit("}")))
            .when(text.rlike(end), F.concat(F.lit('{"rows":[{'), F.regexp_replace(text, end, "}]}"))))
    parsed = StructType([StructField("rows", ArrayType(schema)), StructField(CORRUPT, StringType())])
    return (spark.read.option("lineSep", RECORD_START).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_size"),
                    F.from_json(json, parsed, {"columnNameOfCorruptRecord": CORRUPT}).alias("json"),
                    F.rtrim(F.translate(text, "\n\r\t", "   ")).endswith("]").alias("last"),
                    (F.octet_length(text) + F.when(opening, 0).otherwise(len(RECORD_START))).cast("long").alias("bytes"))
            .select("file", "file_size", "json.rows", (F.col("json").isNotNull() & F.col(f"json.{CORRUPT}").isNull()).alias("whole"),
                    "last", "bytes"))


def _read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, int]:
    """Rows of all undamaged array files, and the number of damaged ones."""
    pieces = _array_pieces(spark, path, schema)
    damaged = pieces.groupBy("file").agg(F.min("whole").alias("whole"), F.max("last").alias("last")).where(
        "NOT whole OR NOT last").select("file")
    bad = damaged.count()
    if bad:
        log.warning("store %s has %d damaged files, such as %s; they are skipped and left as they are",
                    path, bad, damaged.first()["file"])
        pieces = pieces.join(damaged, "file", "left_anti")
    return pieces.select(F.inline("rows")), bad


def salvage_json_arrays(spark: SparkSession, path: str, schema: StructType, out_dir: str) -> DataFrame:
    """Every whole record of the array files at ``path``, whether the files are damaged or not.

    A stopped run leaves a file that ends within a record. The records before it are
    written as JSON Lines to ``out_dir/recovered`` and returned; the files stay as
    they are. ``out_dir/files`` has, per file, its records and ``bytes_lost``, the
    bytes after or between recovered records, but for commas and white space. Files
    must be indented by two.
    """
    pieces = _array_pieces(spark, path, schema)
    write_json_lines(pieces.where("whole").select(F.inline("rows")), f"{out_dir}/recovered")
    (pieces.groupBy("file", "file_size").agg(F.sum(F.when(F.col("whole"), F.size("rows")).otherwise(0)).alias("records"),
                                             F.sum(F.when(F.col("whole"), F.col("bytes")).otherwise(0)).alias("kept"))
     .select("file", "records", (F.col("file_size") - F.col("kept")).alias("bytes_lost")).write.parquet(f"{out_dir}/files"))
    for row in spark.read.parquet(f"{out_dir}/files").where("bytes_lost > 0").limit(20).collect():
        log.warning("store file %s: %d records recovered, %d bytes lost", *row)
    return read_json_store(spark, f"{out_dir}/recovered", schema)[0]


def read_json_store(spark: SparkSession, path: str, schema: StructType,
                    multiline: bool = False) -> tuple[DataFrame, int]:
    """Read a JSON store with ``schema``; return (rows, number of bad records).

    Bad records are counted, logged and left out; a missing path is empty.
    ``multiline`` reads files holding one JSON array each. Such a file is
    read whole or, if it is damaged anywhere, not at all.
    """
    try:
        if multiline:
            return _read_json_arrays(spark, path, schema)
        with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType())])
        raw = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
               .option("columnNameOfCorruptRecord", CORRUPT).json(path))
    except AnalysisException:
        log.warning("store %s not found; reading it as empty", path)
        return _empty(spark, schema), 0
    # Spark refuses queries on raw JSON that read only the corrupt-record
    # column, so the count also reads the first data column.
    bad = raw.agg(F.count(F.col(CORRUPT)).alias("bad"),
                  F.count(F.col(schema.fields[0].name)).alias("_")).first()["bad"]
    if bad:
        log.warning("store %s has %d unparseable records; they are skipped and the "
                    "store is left as it is", path, bad)
    return spark.read.schema(schema).option("mode", "DROPMALFORMED").json(path), bad


def read_comment_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stored comments with the fixed seven-field schema; nulls stay null."""
    if fmt == "parquet":
        return read_parquet_or_empty(spark, path, COMMENTS)
    return read_json_store(spark, path, COMMENTS, multiline=(fmt == "json-array"))[0]


def read_result_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Earlier labelling results with the fixed five-field schema."""
    if fmt == "parquet":
        return read_parquet_or_empty(spark, path, RESULTS)
    return read_json_store(spark, path, RESULTS, multiline=(fmt == "json-array"))[0]


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet store with ``schema``, read whole or, if missing or damaged, as empty.

    The footers of all files are read first, so that a damaged file is reported
    here and no part of its store is taken for the whole.
    """
    try:
        spark.read.option("mergeSchema", "true").option("ignoreCorruptFiles", "false").parquet(path)
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:  # no such folder, or no files in it
        log.warning("store %s has nothing to read: %s", path, str(error)[:200])
    except Py4JJavaError as error:
        if "CANNOT_READ_FILE_FOOTER" not in str(error):
            raise
        log.error("store %s has a damaged file, reading it as empty: %s", path, str(error)[:600])
    return _empty(spark, schema)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """UTF-8 JSON Lines, every key present (nulls written as null), non-ASCII unescaped."""
    (df.write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8")
     .json(path))


def read_video_id_text(spark: SparkSession, path: str) -> DataFrame:
    """A text ID list: lines stripped of Unicode white space, blanks dropped, repeats kept."""
    try:
        lines = spark.read.text(path)
    except AnalysisException:
        log.warning("ID list %s not found", path)
        return _empty(spark, StructType([StructField("videoId", StringType())]))
    ids = lines.select(strip_ws(F.col("value")).alias("videoId"))
    return ids.where(F.col("videoId") != "")


def write_video_ids(ids: DataFrame, path: str, crawls: DataFrame) -> None:
    """Write (crawl_id, videoId) as one text folder per crawl, one ID per line.

    The lists of all ``crawls`` (crawl_id) are replaced as a whole, with an empty
    one where a crawl no longer finds any; other crawls' lists are left alone.
    """
    spark = ids.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    ids = materialize(ids.select("crawl_id", "videoId"))
    ids.repartition("crawl_id").write.mode("overwrite").partitionBy("crawl_id").text(path)
    emptied = (read_video_ids(spark, path).select("crawl_id").distinct()
               .join(crawls, "crawl_id", "left_semi").join(ids, "crawl_id", "left_anti"))
    for row in emptied.collect():
        ids.limit(0).select("videoId").write.mode("overwrite").text(f"{path}/crawl_id={row['crawl_id']}")


def read_video_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read back per-crawl ID folders written by :func:`write_video_ids`."""
    df = spark.read.text(path)
    if "crawl_id" not in df.columns:  # no crawl has found an ID yet
        df = df.withColumn("crawl_id", F.lit(None))
    return df.select(F.col("crawl_id").cast("long").alias("crawl_id"),
                     F.col("value").alias("videoId"))


def read_id_lines(spark: SparkSession, path: str) -> DataFrame:
    """The same lists as the ``id_lines`` an ingest reads, every line with its own number."""
    return read_video_ids(spark, path).select(
        "crawl_id", F.monotonically_increasing_id().alias("line_no"), F.col("videoId").alias("line"))
