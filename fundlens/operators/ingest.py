"""Loading delivered report files into typed holdings rows.

A report file arrives as lines (``report_lines``): one delivery of one file
name, line 0 the header.  The fund and month come only from the file name.
Each line is split into cells once (``parse_lines``); a job writes the
result, so that header, checks and rows share it and the delivered lines are
read only once.  Then, with one shuffle of line data:

1. a map-side-combined aggregate per delivery gives its header, its reject
   checks and its parsed file name -- one small row per delivery;
2. lines are joined to that summary (broadcast while it is small, a
   skew-aware sort-merge join beyond), mapped by header
   name and typed; within-file repeats are removed by an aggregate keyed on
   the delivery and all eleven columns, which spreads even one huge file
   over many tasks.

Only the latest delivery of each file name loads (greatest arrival time,
then greatest delivery id).  A rejected file loads nothing; its lines can be
kept apart with ``rejected_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import month_start, utc_date
from fundlens.functions.csv_text import (
    KNOWN_REPORT_COLUMNS,
    csv_cells,
    normalize_header_name,
    null_if_missing,
)
from fundlens.functions.file_names import with_file_name_parts
from fundlens.operators.distinct import distinct_keeping_values
from fundlens.schemas import HOLDINGS_COLUMNS, NUMBER_COLUMNS, TEXT_COLUMNS

# U+FFFD stands where a reader met bytes that were not valid text.
REPLACEMENT_CHARACTER = "\ufffd"

DELIVERY_KEYS = ["delivery_id", "file_name", "arrived_at"]


def _reject_reason(all_empty: Column, undecodable: Column, names: Column, max_cells: Column,
                   header_cells: Column) -> Column:
    known = F.array(*[F.lit(c) for c in KNOWN_REPORT_COLUMNS])
    unknown = F.exists(names, lambda n: ~F.array_contains(known, n))
    return (
        F.when(all_empty, F.lit("empty"))
        .when(undecodable, F.lit("undecodable"))
        .when(unknown, F.lit("unknown_column"))
        .when(max_cells > F.size(header_cells), F.lit("too_many_cells"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Report lines with their ``cells``; lines that have them already stay as they are."""
    return lines if "cells" in lines.columns else lines.withColumn("cells", csv_cells("line"))


def delivery_summary(lines: DataFrame) -> DataFrame:
    """One row per delivery: header, parsed file name, reject reason and whether it is the latest.

    Columns: delivery_id, file_name, arrived_at, header_line, header_cells,
    header_names, date_token, fund_name, month, reason (NULL when accepted),
    is_latest.
    """
    lines = parse_lines(lines)
    headers = lines.where(F.col("line_no") == 0).select(
        "delivery_id", "file_name", "arrived_at", F.col("line").alias("header_line"), F.col("cells").alias("header_cells")
    )
    checks = lines.groupBy("delivery_id").agg(
        F.bool_and(F.col("line") == "").alias("_all_empty"),
        F.bool_or(F.contains(F.col("line"), F.lit(REPLACEMENT_CHARACTER))).alias("_undecodable"),
        F.max(F.size("cells")).alias("_max_cells"),
    )
    per_delivery = headers.join(checks, "delivery_id")
    with_header = per_delivery.withColumn("header_names", F.transform("header_cells", normalize_header_name))
    newest = Window.partitionBy("file_name")
    return with_file_name_parts(with_header).select(
        "delivery_id",
        "file_name",
        "arrived_at",
        "header_line",
        "header_cells",
        "header_names",
        "date_token",
        "fund_name",
        "month",
        _reject_reason(
            F.col("_all_empty"), F.col("_undecodable"), F.col("header_names"),
            F.col("_max_cells"), F.col("header_cells"),
        ).alias("reason"),
        (
            F.struct("arrived_at", "delivery_id")
            == F.max(F.struct("arrived_at", "delivery_id")).over(newest)
        ).alias("is_latest"),
    )


def _cell(cells: Column, names: Column, column: str) -> Column:
    index = (F.array_position(names, F.lit(column)) - 1).cast("int")
    return null_if_missing(F.get(cells, index))


def decimal_number(text: Column) -> Column:
    """A cell as a double if it is written as a decimal number, with or without an exponent, else NULL."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def typed_rows(lines: DataFrame, summary: DataFrame, latest_only: bool = True,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of accepted deliveries as typed holdings rows, repeats not yet removed.

    Keeps delivery_id, file_name and arrived_at, and the line's columns named
    in ``keep``, beside the eleven holdings columns.  Lines equal to the header line and empty lines are not data.
    """
    accepted = summary.where(F.col("reason").isNull())
    if latest_only:
        accepted = accepted.where("is_latest")
    accepted = accepted.select("delivery_id", "header_line", "header_names", "fund_name", "month")
    data = parse_lines(lines).where(F.col("line_no") > 0).select(*DELIVERY_KEYS, *keep, "line", "cells").join(
        accepted, "delivery_id"
    ).where((F.col("line") != "") & (F.col("line") != F.col("header_line")))
    cells, names = F.col("cells"), F.col("header_names")
    text = [_cell(cells, names, c.upper()).alias(c) for c in TEXT_COLUMNS]
    numbers = [decimal_number(_cell(cells, names, c.upper())).alias(c) for c in NUMBER_COLUMNS]
    return data.select(*DELIVERY_KEYS, *keep, *text, *numbers, "fund_name", "month")


def load_rows(lines: DataFrame, summary: DataFrame | None = None, latest_only: bool = True) -> DataFrame:
    """Typed rows with within-file repeats kept once, delivery columns included."""
    summary = delivery_summary(lines) if summary is None else summary
    return distinct_keeping_values(typed_rows(lines, summary, latest_only))


def ingest_fund_reports(lines: DataFrame) -> DataFrame:
    """Holdings rows of the latest delivery of every accepted report file."""
    return load_rows(lines).select(*HOLDINGS_COLUMNS)


def holdings_by_file_lineage(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Holdings rows of every accepted delivery, superseded ones included, with the line each came from.

    Rows repeated within a delivery are kept once, under their first line.
    """
    rows = typed_rows(lines, summary, latest_only=False, keep=("line_no",))
    # Grouped under copies, since a grouped -0.0 would come out as 0.0; the values come from the first line.
    first = F.min_by(F.struct(*NUMBER_COLUMNS), "line_no").alias("_numbers")
    kept = rows.groupBy(*DELIVERY_KEYS, *[c for c in HOLDINGS_COLUMNS if c not in NUMBER_COLUMNS],
                        *[F.col(c).alias(f"_by_{c}") for c in NUMBER_COLUMNS]).agg(F.min("line_no").alias("line_no"), first)
    numbers = [F.col(f"_numbers.{c}").alias(c) if c in NUMBER_COLUMNS else F.col(c) for c in HOLDINGS_COLUMNS]
    return kept.join(summary.select("delivery_id", "is_latest"), "delivery_id").select(
        *DELIVERY_KEYS, "line_no", "is_latest", *numbers)


def ingest_rejected_files(summary: DataFrame) -> DataFrame:
    """Latest deliveries that load nothing, with the first reason that applies."""
    return summary.where(F.col("is_latest") & F.col("reason").isNotNull()).select(
        "file_name", "delivery_id", "reason"
    )


def rejected_lines(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """All lines of rejected latest deliveries, tagged with the reason, for quarantine."""
    rejected = ingest_rejected_files(summary).select("delivery_id", "reason")
    return lines.drop("cells").join(rejected, "delivery_id")


def ingest_rows_per_file(lines: DataFrame) -> DataFrame:
    """Rows each accepted file adds after its within-file repeats are removed (0 included)."""
    summary = delivery_summary(lines)
    return rows_per_file(summary, load_rows(lines, summary))


def rows_per_file(summary: DataFrame, loaded_rows: DataFrame) -> DataFrame:
    """Per accepted latest delivery, the number of rows it loaded (0 included)."""
    loaded = loaded_rows.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    accepted = summary.where(F.col("is_latest") & F.col("reason").isNull())
    return accepted.join(loaded, "delivery_id", "left").select(
        "file_name",
        "delivery_id",
        "fund_name",
        "month",
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
    )


def within_file_duplicates(lines: DataFrame) -> DataFrame:
    """Typed rows listed more than once inside one accepted file, with their number of copies."""
    rows = typed_rows(lines, delivery_summary(lines))
    return (
        rows.groupBy("file_name", *HOLDINGS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def parse_report_file_names(lines: DataFrame) -> DataFrame:
    """Fund name and month of every distinct file name."""
    return with_file_name_parts(lines.select("file_name").distinct()).select("file_name", "fund_name", "month")


def file_name_parse_failures(lines: DataFrame) -> DataFrame:
    """File names giving no date, an invalid date, or no fund name."""
    names = with_file_name_parts(lines.select("file_name").distinct())
    problem = (
        F.when(F.col("date_token").isNull(), F.lit("no_date"))
        .when(F.col("month").isNull(), F.lit("invalid_date"))
        .when(F.col("fund_name") == "Unknown", F.lit("no_fund_name"))
    )
    # Rows without a problem yield nothing from the explode.  Unlike a filter, the explode
    # is not pushed below the parsing stages, which would inline them all into one condition.
    found = F.when(problem.isNotNull(), F.array(F.struct("file_name", "fund_name", problem.alias("problem"))))
    return names.select(F.explode(found).alias("_f")).select("_f.*")


def normalize_report_headers(summary: DataFrame) -> DataFrame:
    """Each delivery's header cells with their normalised name and whether it is a holdings column."""
    exploded = summary.where(F.col("header_line") != "").select(
        "delivery_id", F.posexplode("header_cells").alias("position", "raw_name")
    )
    name = normalize_header_name(F.col("raw_name"))
    return exploded.select(
        "delivery_id",
        F.col("position").cast("int").alias("position"),
        "raw_name",
        name.alias("column_name"),
        name.isin(KNOWN_REPORT_COLUMNS).alias("known"),
    )


def report_file_manifest(lines: DataFrame) -> DataFrame:
    """Every delivery with its parsed name, identifier layout, data line count and load status."""
    summary = delivery_summary(lines)
    counts = (
        lines.where(F.col("line_no") > 0)
        .select("delivery_id", "line")
        .join(summary.select("delivery_id", "header_line"), "delivery_id")
        .groupBy("delivery_id")
        .agg(F.count_if((F.col("line") != "") & (F.col("line") != F.col("header_line"))).alias("data_lines"))
    )
    has_sedol = F.array_contains("header_names", "SEDOL")
    has_isin = F.array_contains("header_names", "ISIN")
    layout = (
        F.when(has_sedol & has_isin, F.lit("BOTH"))
        .when(has_sedol, F.lit("SEDOL"))
        .when(has_isin, F.lit("ISIN"))
        .otherwise(F.lit("NONE"))
    )
    status = (
        F.when(~F.col("is_latest"), F.lit("superseded"))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .otherwise(F.lit("accepted"))
    )
    return summary.join(counts, "delivery_id", "left").select(
        "delivery_id",
        "file_name",
        "arrived_at",
        "fund_name",
        "month",
        layout.alias("id_layout"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        "is_latest",
        status.alias("status"),
    )


def late_report_deliveries(summary: DataFrame, max_days: int = 30) -> DataFrame:
    """Deliveries that arrived more than max_days after the end of their report month."""
    month_end = F.last_day(month_start("month"))
    return (
        summary.where(F.col("month").isNotNull())
        .select(
            "delivery_id",
            "file_name",
            "month",
            "arrived_at",
            F.datediff(utc_date("arrived_at"), month_end).cast("int").alias("days_late"),
        )
        .where(F.col("days_late") > max_days)
    )


def redelivered_reports(lines: DataFrame) -> DataFrame:
    """File names delivered more than once, and how many lines the newest delivery changed."""
    deliveries = lines.select(*DELIVERY_KEYS).distinct()
    per_name = (
        deliveries.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.min(F.struct("arrived_at", "delivery_id"))["delivery_id"].alias("_first_id"),
            F.max(F.struct("arrived_at", "delivery_id"))["delivery_id"].alias("_last_id"),
        )
        .where(F.col("deliveries") >= 2)
    )
    text = lines.select("delivery_id", "line_no", "line")
    first = per_name.select("file_name", "_first_id").join(
        text.withColumnRenamed("delivery_id", "_first_id").withColumnRenamed("line", "_first_line"), "_first_id"
    )
    last = per_name.select("file_name", "_last_id").join(
        text.withColumnRenamed("delivery_id", "_last_id").withColumnRenamed("line", "_last_line"), "_last_id"
    )
    changed = (
        first.join(last, ["file_name", "line_no"], "full")
        .where(~F.col("_first_line").eqNullSafe(F.col("_last_line")))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("changed_lines"))
    )
    return per_name.join(changed, "file_name", "left").select(
        "file_name",
        "deliveries",
        "first_arrived_at",
        "last_arrived_at",
        F.coalesce(F.col("changed_lines"), F.lit(0)).cast("long").alias("changed_lines"),
    )


def report_layout_drift(summary: DataFrame) -> DataFrame:
    """Header layouts used by each fund's current report files."""
    return (
        summary.where("is_latest")
        .withColumn("header_signature", F.array_join("header_names", ","))
        .groupBy("fund_name", "header_signature")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )
