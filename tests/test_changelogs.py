"""Per-sale changelogs and JSON encodings carry the values their tables state."""

from pyspark.sql import functions as F

from compare import data_dir, diff, duckdb_rows, spark_rows
from ledgerline.plans import queries
from ledgerline.plans.outputs import LEADER_VALUE_SCHEMA, SUMMARY_VALUE_SCHEMA
from ledgerline.plans.reference_sql import HISTORY_RUNNING_LEADER, HISTORY_RUNNING_SUMMARY


def test_summary_changelog_values(spark):
    base = data_dir("sf0.001")
    log = queries.sink_summary_changelog(spark, base)
    assert log.where(F.col("key") != F.from_json("value", SUMMARY_VALUE_SCHEMA)["id"].cast("string")).count() == 0
    got = log.select("sale_partition", "sale_offset", F.from_json("value", SUMMARY_VALUE_SCHEMA).alias("v")).select(
        "sale_partition", "sale_offset", "v.*")
    a, b = spark_rows(got), duckdb_rows(HISTORY_RUNNING_SUMMARY, base)
    assert a == b, diff(a, b)


def test_leader_changelog_values(spark):
    base = data_dir("sf0.001")
    log = queries.sink_leader_changelog(spark, base)
    got = log.select("sale_partition", "sale_offset", F.from_json("value", LEADER_VALUE_SCHEMA).alias("v")).select(
        "sale_partition", "sale_offset", "v.*")
    a, b = spark_rows(got), duckdb_rows(HISTORY_RUNNING_LEADER, base)
    assert a == b, diff(a, b)
    assert log.where(F.col("key") != F.from_json("value", LEADER_VALUE_SCHEMA)["id"]).count() == 0


def test_json_encode_and_nested_pair(spark):
    base = data_dir("sf0.001")
    enriched = queries.enrich_sales(spark, base)
    schema = "salesman_id bigint, product_id bigint, salesman_name string, product_name string, price decimal(18,2)"
    decoded = queries.json_encode(spark, base).select("partition", "offset", F.from_json("value", schema).alias("v"))
    assert spark_rows(decoded.select("partition", "offset", "v.*")) == spark_rows(
        enriched.select("partition", "offset", "salesman_id", "product_id", "salesman_name", "product_name", "price"))
    nulls = queries.json_encode(spark, base).where(F.col("value").contains(":null")).count()
    assert nulls == 0
    pairs = queries.join_salesman(spark, base)
    assert pairs.schema.simpleString() == (
        "struct<partition:int,offset:bigint,salesman:struct<id:bigint,name:string>,"
        "sale:struct<salesman_id:bigint,product_id:bigint,price:decimal(18,2)>>")
    assert pairs.where(F.col("sale.salesman_id").isNull()).count() == 0
    assert pairs.count() >= enriched.count()
