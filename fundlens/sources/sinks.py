"""Writing reports, the holdings table and quarantined report lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.schemas import HOLDINGS_COLUMNS, HOLDINGS_SCHEMA
from fundlens.session import written

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a report as one CSV folder with a header, replacing what was there.

    Leading and trailing spaces of text values are kept, and NULL is written
    as an empty cell.  Times keep their microseconds.  The folder holds one part file per task, so a large
    report is written in parallel.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", _TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a report written by ``write_csv_report`` back with its types."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", _TIMESTAMP_FORMAT)
        .csv(path)
    )


def quarantine(lines: DataFrame, path: str) -> None:
    """Append the lines of rejected files, with their reason, to a quarantine folder."""
    lines.write.mode("append").partitionBy("reason").parquet(path)


def _by_month(rows: DataFrame) -> DataFrame:
    """Holdings columns, dealt so that a month is written by as few tasks as its size asks for."""
    return rows.select(*HOLDINGS_COLUMNS).hint("rebalance", "month")


class HoldingsTable:
    """The holdings table: versions of Parquet files partitioned by month, of which the newest counts.

    A merge or rewrite writes a whole new version beside the current one.  The
    version counts from the moment Spark marks its rows as complete, so readers
    see the old table or the new one, and a job that ends early leaves the table
    as it was.  Earlier versions stay for queries that still read them.  Month
    partitions let readers skip months.  One writer at a time may change a table.
    """

    def __init__(self, spark: SparkSession, path: str, table_name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table_name = table_name

    @classmethod
    def create_if_absent(cls, spark: SparkSession, path: str, table_name: str | None = None) -> "HoldingsTable":
        """Create an empty table at ``path`` unless one is there already.

        With ``table_name`` the current version is also registered in the
        session catalog, so SQL can query it by name.
        """
        table = cls(spark, path)
        if not table._complete_versions():
            table._publish(spark.createDataFrame([], HOLDINGS_SCHEMA))
        if table_name:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in HOLDINGS_SCHEMA.fields)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({columns}) USING parquet LOCATION '{table.location}'")
        table.table_name = table_name
        return table

    def _complete_versions(self) -> list[str]:
        """Folders of the versions whose rows are complete, oldest first."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version-*/rows/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return sorted(marker.getPath().getParent().getParent().toString() for marker in found)

    @property
    def location(self) -> str:
        """The folder with the current version's month partitions."""
        return f"{self._complete_versions()[-1]}/rows"

    def _publish(self, rows: DataFrame, deliveries: DataFrame | None = None) -> None:
        """Make ``rows`` the table's contents; ``deliveries`` lists those merged so far."""
        versions = self._complete_versions()
        number = int(versions[-1].rsplit("version-", 1)[1].split("-")[0]) + 1 if versions else 0
        folder = f"{self.path}/version-{number:08d}-{uuid.uuid4().hex[:8]}"
        if deliveries is not None:
            deliveries.write.parquet(f"{folder}/deliveries")
        _by_month(rows).write.partitionBy("month").parquet(f"{folder}/rows")
        if self.table_name:
            self.spark.sql(f"ALTER TABLE {self.table_name} SET LOCATION '{folder}/rows'")

    def _merged_deliveries(self) -> DataFrame:
        """Ids of the deliveries merged into the current version."""
        schema = "delivery_id long"
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self._complete_versions()[-1]}/deliveries")
        if folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.read.schema(schema).parquet(folder.toString())
        return self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        return self.spark.read.schema(HOLDINGS_SCHEMA).parquet(self.location).select(*HOLDINGS_COLUMNS)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name; repeats are kept."""
        _by_month(rows).write.mode("append").partitionBy("month").parquet(self.location)
        if self.table_name:
            self.spark.sql(f"REFRESH TABLE {self.table_name}")

    def replace_fund_months(self, new_rows: DataFrame) -> None:
        """Merge new reports: every fund-month they contain replaces its old rows.

        A NULL month never matches, so such old rows stay and such new rows
        are added.  If the rows carry a ``delivery_id``, those without a month
        are added once however often their delivery is merged.
        """
        merged = self._merged_deliveries()
        new = new_rows
        if "delivery_id" in new_rows.columns:
            new = written(new_rows, "new-holdings")
            known = merged.distinct().withColumn("_merged", F.lit(True))
            deliveries = merged.union(new.select("delivery_id")).distinct()
            new = new.join(known, "delivery_id", "left").where("month is not null or _merged is null")
        else:
            deliveries = merged
        replaced = new.where(F.col("month").isNotNull()).select("fund_name", "month").distinct()
        kept = self.read().join(replaced, ["fund_name", "month"], "left_anti").select(*HOLDINGS_COLUMNS)
        self._publish(kept.unionByName(new.select(*HOLDINGS_COLUMNS)), deliveries)

    def rewrite(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, which may be computed from the table itself."""
        self._publish(rows, self._merged_deliveries())
