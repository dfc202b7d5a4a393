"""Reference prices: the common cutoff, latest prices, panels and feed checks.

Picking a latest price is an aggregate, max(struct(datetime, price)), rather
than a numbered window: it combines map-side, so an instrument with a large
share of all price rows never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import match_key, utc_date, utc_month


def all_price_times(bond_prices: DataFrame, equity_prices: DataFrame) -> DataFrame:
    """Every price time of both tables, repeats included."""
    return bond_prices.select("datetime").unionByName(equity_prices.select("datetime"))


def price_cutoff_date(bond_prices: DataFrame, equity_prices: DataFrame) -> DataFrame:
    """One row: the latest price time in either table (NULL if there is none)."""
    return all_price_times(bond_prices, equity_prices).agg(F.max("datetime").alias("cutoff"))


def cutoff_value(bond_prices: DataFrame, equity_prices: DataFrame) -> Column:
    """The cutoff as a scalar subquery column, usable inside other plans."""
    return price_cutoff_date(bond_prices, equity_prices).scalar()


def latest_prices(prices: DataFrame, key: str, cutoff: Column | None = None) -> DataFrame:
    """Newest row per raw key among rows with a time at or before the cutoff.

    Keys are taken exactly as stored, so spelling variants stay apart.  Ties on
    time go to the highest price, a NULL price ranking lowest.  Without an
    explicit cutoff the common cutoff applies; being the greatest time of all
    price rows, it admits exactly the rows whose time is not NULL, so no extra
    scan is spent on computing it.
    """
    candidates = prices.where(F.col("datetime").isNotNull())
    if cutoff is not None:
        candidates = candidates.where(F.col("datetime") <= cutoff)
    return (
        candidates.groupBy(key)
        .agg(F.max(F.struct("datetime", "price")).alias("_latest"))
        .select(key, F.col("_latest.price").alias("price"), F.col("_latest.datetime").alias("datetime"))
    )


def latest_bond_prices(bond_prices: DataFrame, cutoff: Column | None = None) -> DataFrame:
    return latest_prices(bond_prices, "isin", cutoff)


def latest_equity_prices(equity_prices: DataFrame, cutoff: Column | None = None) -> DataFrame:
    return latest_prices(equity_prices, "symbol", cutoff)


def stale_reference_prices(bond_prices: DataFrame, equity_prices: DataFrame,
                           max_age_days: int = 7) -> DataFrame:
    """Instruments whose latest price is more than max_age_days whole days older than the cutoff."""
    cutoff = cutoff_value(bond_prices, equity_prices)
    latest = latest_bond_prices(bond_prices).select(
        F.lit("Bond").alias("asset_type"), F.col("isin").alias("instrument"), "datetime"
    ).unionByName(
        latest_equity_prices(equity_prices).select(
            F.lit("Equity").alias("asset_type"), F.col("symbol").alias("instrument"), "datetime"
        )
    )
    age = F.floor((F.unix_micros(cutoff) - F.unix_micros(F.col("datetime"))) / F.lit(86_400_000_000))
    return (
        latest.select(
            "asset_type",
            "instrument",
            F.col("datetime").alias("latest_datetime"),
            age.cast("int").alias("age_days"),
        )
        .where(F.col("age_days") > max_age_days)
    )


def price_rows(bond_prices: DataFrame, equity_prices: DataFrame) -> DataFrame:
    """Priced rows of both feeds as (asset_type, instrument, price, datetime), keys normalised."""
    bonds = bond_prices.select(
        F.lit("Bond").alias("asset_type"), match_key("isin").alias("instrument"), "price", "datetime"
    )
    equities = equity_prices.select(
        F.lit("Equity").alias("asset_type"), match_key("symbol").alias("instrument"), "price", "datetime"
    )
    return bonds.unionByName(equities).where(
        F.col("datetime").isNotNull() & F.col("price").isNotNull()
    )


def monthly_price_panel(bond_prices: DataFrame, equity_prices: DataFrame) -> DataFrame:
    """Month-end price per instrument and UTC calendar month: the month's newest row, ties to the highest price."""
    return (
        price_rows(bond_prices, equity_prices)
        .withColumn("month", utc_month("datetime"))
        .groupBy("asset_type", "instrument", "month")
        .agg(F.max(F.struct("datetime", "price")).alias("_last"))
        .select(
            "asset_type",
            "instrument",
            "month",
            F.col("_last.price").alias("price"),
            F.col("_last.datetime").alias("datetime"),
        )
    )


def instrument_monthly_returns(bond_prices: DataFrame, equity_prices: DataFrame) -> DataFrame:
    """Month-over-month return of month-end prices, only where the previous calendar month is priced."""
    panel = monthly_price_panel(bond_prices, equity_prices)
    by_instrument = Window.partitionBy("asset_type", "instrument").orderBy("month")
    return (
        panel.withColumn("_prev_month", F.lag("month").over(by_instrument))
        .withColumn("prev_price", F.lag("price").over(by_instrument))
        .where(F.col("_prev_month") == F.add_months(F.col("month"), -1))
        .select(
            "asset_type",
            "instrument",
            "month",
            "price",
            "prev_price",
            F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price") - 1.0).alias(
                "monthly_return"
            ),
        )
    )


def previous_row(rows: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    """Attach the previous row (by datetime, then price) of the same key to every row.

    Ordering a whole instrument history in one window would put a hot
    instrument into one task.  Rows are instead ordered within (key, bucket),
    and the first row of each bucket takes the last row of the key's previous
    non-empty bucket, found from a one-row-per-bucket summary.
    """
    b = rows.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("datetime", "price")
    b = b.withColumn("prev_datetime", F.lag("datetime").over(in_bucket)).withColumn(
        "prev_price", F.lag("price").over(in_bucket)
    )
    last_of_bucket = b.groupBy(*keys, "_bucket").agg(
        F.max(F.struct("datetime", "price")).alias("_last")
    )
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last_of_bucket.select(
        *keys, "_bucket", F.lag("_last").over(by_bucket).alias("_carry")
    )
    return (
        b.join(carried, [*keys, "_bucket"], "left")
        .withColumn("prev_price", F.when(F.col("prev_datetime").isNull(), F.col("_carry.price")).otherwise(F.col("prev_price")))
        .withColumn(
            "prev_datetime",
            F.coalesce(F.col("prev_datetime"), F.col("_carry.datetime")),
        )
        .drop("_bucket", "_carry")
    )


def price_jump_outliers(bond_prices: DataFrame, equity_prices: DataFrame,
                        threshold: float = 0.2) -> DataFrame:
    """Price rows that moved by more than ``threshold`` from the instrument's previous row."""
    with_prev = previous_row(price_rows(bond_prices, equity_prices), ["asset_type", "instrument"],
                             utc_date("datetime"))
    change = F.col("price") / F.col("prev_price") - 1.0
    return (
        with_prev.where(F.col("prev_price").isNotNull() & (F.col("prev_price") != 0))
        .withColumn("change", change)
        .where(F.abs(F.col("change")) > threshold)
        .select("asset_type", "instrument", "datetime", "price", "prev_datetime", "prev_price", "change")
    )


def _feed_profile(prices: DataFrame, table_name: str, key: str) -> DataFrame:
    distinct_rows = prices.distinct().agg(F.count(F.lit(1))).scalar()
    conflicts = (
        prices.where(F.col("datetime").isNotNull() & F.col("price").isNotNull())
        .groupBy(key, "datetime")
        .agg(F.count_distinct("price").alias("_prices"))
        .where("_prices >= 2")
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    spellings = (
        prices.where(F.col(key).isNotNull())
        .groupBy(match_key(key).alias("_k"))
        .agg(F.count_distinct(key).alias("_spellings"))
    )
    keys = spellings.agg(
        F.struct(F.count(F.lit(1)).alias("instruments"), F.count_if(F.col("_spellings") > 1).alias("variants"))
    ).scalar()
    return prices.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("datetime").isNull()).alias("null_datetime"),
    ).select(
        "table_name",
        "rows",
        "null_price",
        "null_datetime",
        (F.col("rows") - distinct_rows).alias("repeated_rows"),
        conflicts.alias("conflicting_instants"),
        keys["instruments"].alias("instruments"),
        keys["variants"].alias("spelling_variants"),
    )


def price_feed_quality(bond_prices: DataFrame, equity_prices: DataFrame) -> DataFrame:
    """Missing values, repeats, conflicting prices and key spellings of each price table."""
    return _feed_profile(bond_prices, "bond_prices", "isin").unionByName(
        _feed_profile(equity_prices, "equity_prices", "symbol")
    )
