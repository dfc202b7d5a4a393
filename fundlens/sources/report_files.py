"""A folder of delivered CSV report files, read as report lines.

Each ``*.csv`` file directly in the folder is one delivery: its name carries
the fund and month, its modification time is the arrival time.  Large files
are read in blocks by many tasks, one line at a time, and their lines are
numbered afterwards, so no file has to fit in memory and the plan does not
grow with the number of files.  A line break inside a quoted cell belongs to
the cell, and a byte-order mark at the beginning, as spreadsheets write it, is
dropped.  Bytes that are not valid UTF-8 arrive as U+FFFD, which the loader
rejects.  As with every Spark file source, names starting with ``_`` or ``.``
are treated as hidden and skipped, and a name's literal ``+`` is kept (file
metadata is URL-encoded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.schemas import REPORT_LINES_SCHEMA
from fundlens.session import written

# A line that opens a quoted cell and does not close it: closed cells, other text, then an opening quote.
_OPENS_QUOTE = r'(?s)\A(?:(?<![^,])"(?:[^"]++|"")*+"|[^"]++|(?<=[^,])")*+(?<![^,])"'

_FILE = ["path", "file_name", "arrived_at"]


def _decoded(url_encoded: F.Column) -> F.Column:
    # File metadata is URL-encoded; a literal '+' must survive the decoding.
    return F.url_decode(F.replace(url_encoded, F.lit("+"), F.lit("%2B")))


def _file_columns() -> list[F.Column]:
    return [F.col("_metadata.file_path").alias("path"), _decoded(F.col("_metadata.file_name")).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at")]


def _joined_records(lines: DataFrame) -> DataFrame:
    """Put lines together again that were cut at a line break inside a quoted cell.

    A line opens or closes a quoted cell, or leaves things as they were,
    depending on where it begins; running aggregates combine this over the
    lines of a file.  Lines behind a quote that is never closed stay apart.
    """
    so_far = Window.partitionBy("path").orderBy("line_no")
    lines = lines.withColumns({"opens": F.rlike("line", F.lit(_OPENS_QUOTE)),
                               "stays": F.rlike(F.concat(F.lit('"'), "line"), F.lit(_OPENS_QUOTE))})
    lines = lines.withColumn("flips", F.count_if(F.col("opens") & ~F.col("stays")).over(so_far))
    known = F.last(F.when(F.col("opens") == F.col("stays"), F.struct("opens", "flips")), ignorenulls=True).over(so_far)
    lines = lines.withColumn("known", known).withColumn(
        "inside", F.coalesce("known.opens", F.lit(False)) != ((F.col("flips") - F.coalesce("known.flips", F.lit(0))) % 2 == 1))
    last_closed = F.max(F.when(~F.col("inside"), F.col("line_no"))).over(Window.partitionBy("path"))
    lines = lines.withColumn("continues", F.lag("inside", 1, False).over(so_far) & F.coalesce(last_closed >= F.col("line_no"), F.lit(False)))
    lines = lines.withColumn("record", F.count_if(~F.col("continues")).over(so_far) - 1)
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return lines.groupBy(*_FILE, F.col("record").alias("line_no")).agg(F.array_join(parts["line"], "\n").alias("line"))


def read_report_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Report lines (line_id, delivery_id, file_name, line_no, line, arrived_at) of a folder's files.

    Line ends may be LF or CRLF; a final line end does not start another
    line.  An empty file becomes a delivery with one empty line that arrives
    now, so the loader can report it.
    """
    rows = written(spark.read.text(folder, lineSep="\n", pathGlobFilter=pattern).select(
        *_file_columns(), F.make_valid_utf8("value").alias("line"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row")), "report-file-lines")
    blocks = rows.groupBy("path", "block").agg(
        F.count("*").alias("lines"), F.min("row").alias("first"), F.bool_or(F.rlike("line", F.lit(_OPENS_QUOTE))).alias("opens"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
                           F.bool_or("opens").over(Window.partitionBy("path")).alias("has_breaks"))
    numbered = rows.join(blocks, ["path", "block"]).withColumn("line_no", F.col("before") + F.col("row") - F.col("first"))
    numbered = numbered.withColumn("line", F.when(F.col("line_no") == 0, F.regexp_replace("line", r"\A\uFEFF", "")).otherwise(F.col("line")))
    lines = numbered.where("not has_breaks").select(*_FILE, "line_no", "line").unionByName(
        _joined_records(numbered.where("has_breaks").select(*_FILE, "line_no", "line")))

    # Scans skip empty files, so these are found by name among the files that Spark has listed.
    listed = spark.createDataFrame([(path,) for path in spark.read.text(folder, pathGlobFilter=pattern).inputFiles()], "path string")
    names = listed.select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("name"))
    empty = names.join(rows.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("name")).distinct(), "name", "left_anti")
    lines = lines.unionByName(empty.select(
        "path", _decoded(F.col("name")).alias("file_name"), F.current_timestamp().alias("arrived_at"),
        F.lit(0).cast("long").alias("line_no"), F.lit("").alias("line")))
    delivery = F.xxhash64("path", "arrived_at")
    return lines.select(
        F.xxhash64(delivery, "line_no").alias("line_id"),
        delivery.alias("delivery_id"),
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        F.regexp_replace("line", r"\r\z", "").alias("line"),
        "arrived_at",
    ).select(*[f.name for f in REPORT_LINES_SCHEMA.fields])
