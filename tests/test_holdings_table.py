"""The holdings table: creation, appends by name, merges and rewrites."""

import pytest
from pyspark.sql import functions as F

from fundlens.schemas import HOLDINGS_COLUMNS, HOLDINGS_SCHEMA
from fundlens.sources.sinks import HoldingsTable
from tests.helpers import bag


def _row(fund, month, symbol, mv):
    return ("Equities", symbol, "Name", None, None, 1.0, 1.0, 0.0, mv, fund, month)


def test_create_is_idempotent_and_registers_a_catalog_table(spark, scratch):
    path = f"{scratch}/holdings"
    table = HoldingsTable.create_if_absent(spark, path, "holdings_created_here")
    table.append(spark.createDataFrame([_row("A", "2023-01", "X", 1.0)], HOLDINGS_SCHEMA))
    HoldingsTable.create_if_absent(spark, path, "holdings_created_here")
    assert table.read().count() == 1
    assert spark.table("holdings_created_here").count() == 1
    table.replace_fund_months(spark.createDataFrame([_row("A", "2023-01", "Y", 2.0), _row("A", "2023-02", "Y", 2.0)], HOLDINGS_SCHEMA))
    assert bag(spark.table("holdings_created_here").collect()) == bag(table.read().collect()) and table.read().count() == 2


def test_append_matches_columns_by_name_and_keeps_repeats(spark, scratch):
    table = HoldingsTable.create_if_absent(spark, f"{scratch}/h")
    rows = spark.createDataFrame([_row("A", "2023-01", "X", 1.0)], HOLDINGS_SCHEMA)
    shuffled = rows.select(*reversed(HOLDINGS_COLUMNS))
    table.append(shuffled)
    table.append(rows)
    assert bag(table.read().collect()) == bag(rows.collect() * 2)


def test_replace_fund_months_keeps_the_others(spark, scratch):
    table = HoldingsTable.create_if_absent(spark, f"{scratch}/h")
    old = [_row("A", "2023-01", "X", 1.0), _row("A", "2023-01", "Y", 2.0), _row("B", "2023-01", "X", 3.0),
           _row("A", "2023-02", "X", 4.0), _row("A", None, "X", 5.0)]
    table.append(spark.createDataFrame(old, HOLDINGS_SCHEMA))
    new = [_row("A", "2023-01", "Z", 9.0), _row("C", "2023-03", "X", 7.0), _row("A", None, "Q", 6.0)]
    new_df = spark.createDataFrame(new, HOLDINGS_SCHEMA)
    table.replace_fund_months(new_df)
    expected = [old[2], old[3], old[4]] + new
    assert bag(table.read().collect()) == bag(expected)


def test_merging_the_same_deliveries_again_changes_nothing(spark, scratch):
    table = HoldingsTable.create_if_absent(spark, f"{scratch}/h")
    old = [_row("A", "2023-01", "X", 1.0), _row("B", "2023-01", "X", 3.0), _row("A", None, "X", 5.0)]
    table.append(spark.createDataFrame(old, HOLDINGS_SCHEMA))
    new = [_row("A", "2023-01", "Z", 9.0), _row("A", None, "X", 5.0), _row("A", None, "X", 5.0)]
    delivered = spark.createDataFrame(new, HOLDINGS_SCHEMA).withColumn("delivery_id", F.lit(7).cast("long"))
    for _ in range(2):
        table.replace_fund_months(delivered)
        assert bag(table.read().collect()) == bag(old[1:] + new)
    table.replace_fund_months(delivered.withColumn("delivery_id", F.lit(8).cast("long")))
    assert bag(table.read().collect()) == bag(old[1:] + new + new[1:])


def test_readers_see_the_old_table_or_the_new_one(spark, scratch):
    table = HoldingsTable.create_if_absent(spark, f"{scratch}/h")
    old = [_row("A", "2023-01", "X", 1.0), _row("B", "2023-01", "X", 3.0), _row("B", "2023-02", "X", 4.0)]
    table.append(spark.createDataFrame(old, HOLDINGS_SCHEMA))
    reader = table.read()
    new = [_row("A", "2023-01", "Z", 9.0)]
    table.replace_fund_months(spark.createDataFrame(new, HOLDINGS_SCHEMA))
    assert bag(reader.collect()) == bag(old) and bag(table.read().collect()) == bag(old[1:] + new)


def test_a_merge_that_fails_leaves_the_table_as_it_was(spark, scratch):
    table = HoldingsTable.create_if_absent(spark, f"{scratch}/h")
    old = [_row("A", "2023-01", "X", 1.0), _row("B", "2023-02", "X", 4.0)]
    table.append(spark.createDataFrame(old, HOLDINGS_SCHEMA))
    new = spark.createDataFrame([_row("A", "2023-01", "Z", 9.0), _row("C", "2023-03", "Z", 9.0)], HOLDINGS_SCHEMA)
    failing = new.withColumn("price", F.when(F.col("fund_name") == "C", F.raise_error(F.lit("lost")).cast("double")).otherwise(F.col("price")))
    with pytest.raises(Exception, match="lost"):
        table.replace_fund_months(failing)
    assert bag(table.read().collect()) == bag(old)
    table.replace_fund_months(new)
    assert bag(HoldingsTable.create_if_absent(spark, f"{scratch}/h").read().collect()) == bag(old[1:] + new.collect())


def test_a_month_is_not_written_by_every_task(spark, scratch):
    table = HoldingsTable.create_if_absent(spark, f"{scratch}/h")
    rows = [_row(f"F{i}", f"2023-0{i % 3 + 1}", "X", float(i)) for i in range(300)]
    table.append(spark.createDataFrame(rows, HOLDINGS_SCHEMA).repartition(16))
    assert len(table.read().where("fund_name is not null").inputFiles()) <= 4


def test_reference_loading_rejects_a_retyped_column(spark, scratch):
    from fundlens.plans.prices import load_reference_tables
    from fundlens.sources.tables import SchemaMismatch

    # Made-up reference tables; the price column is stored as text.
    spark.createDataFrame([("B000001", "XS1")], "sedol string, isin string").write.parquet(
        f"{scratch}/bond_reference.parquet")
    spark.createDataFrame([("XS1", "100", None)], "isin string, price string, datetime timestamp").write.parquet(
        f"{scratch}/bond_prices.parquet")
    spark.createDataFrame([("A", 1.0, None)], "symbol string, price double, datetime timestamp").write.parquet(
        f"{scratch}/equity_prices.parquet")
    with pytest.raises(SchemaMismatch):
        load_reference_tables(spark, scratch)
