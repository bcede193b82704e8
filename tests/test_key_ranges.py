"""Only keys with very many rows are cut into ranges; all others stay in one piece, and no row is lost."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import boards, quality, summary
from ledgerline.operators.running import KEY_RANGE, split_ranges


def _sales(spark, scratch):
    """4,000 sales: half of them of one salesman, one product and one text; the others of 400 each."""
    i = F.col("id")
    ident = F.when(i % 2 == 0, 1).otherwise(2 + F.floor(i / 2) % 400).cast("bigint")
    spark.range(4_000).select(
        (i % 3).cast("int").alias("partition"), i.alias("offset"),
        F.timestamp_seconds(F.lit(1_772_323_200) + F.floor(i / 5)).alias("timestamp"), ident.alias("salesman_id"),
        ident.alias("product_id"), F.lit("Ann").alias("salesman_name"), F.lit("Pen").alias("product_name"),
        (F.crc32(i.cast("string").cast("binary")) % 500).cast("decimal(18,2)").alias("price"),
        ident.cast("string").alias("value")).write.parquet(scratch + "/sales")
    return spark.read.parquet(scratch + "/sales")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_only_hot_keys_are_numbered_and_the_numbers_stay(spark, scratch):
    ranged = split_ranges(_sales(spark, scratch), "value", rows_per_range=200)
    assert ranged.where("value = '1'").select(KEY_RANGE).distinct().count() >= 5
    assert ranged.where("value <> '1'").where(F.col(KEY_RANGE).isNotNull()).count() == 0
    assert _rows(ranged) == _rows(ranged)


def test_running_summaries_equal_a_plain_window(spark, scratch):
    sales = _sales(spark, scratch)
    got = summary.running_summary(split_ranges(sales, "salesman_id", rows_per_range=200))
    upto = Window.partitionBy("salesman_id").orderBy("timestamp", "partition", "offset")
    want = sales.select("partition", "offset", F.count(F.lit(1)).over(upto).alias("sales_count"),
                        F.sum("price").over(upto).cast("decimal(28,2)").alias("total_amount_sales"))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_running_leaders_equal_a_plain_window(spark, scratch):
    sales = _sales(spark, scratch)
    got = boards.running_leader(split_ranges(sales, "product_id", rows_per_range=200))
    upto = Window.partitionBy("product_id").orderBy("timestamp", "partition", "offset")
    want = sales.select("partition", "offset", F.min("price").over(upto).alias("price"))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_repeats_of_a_hot_text_are_found_across_ranges(spark, scratch):
    sales = _sales(spark, scratch)
    got = quality.resent_sales(split_ranges(sales, "value", rows_per_range=200), 3)
    # Two sales of the hot text are at most a second apart, so all but its first repeat that one.
    assert got.count() == 1_999 and _rows(got.select("first_partition", "first_offset").distinct()) == [
        "Row(first_partition=0, first_offset=0)"]
