"""Ingest paths that feed the three topics: console load files and publishing-API requests.

Both turn raw text into topic records (key, value) without touching the
topics' own decoding rules: sale contents are not validated on the way in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import (
    decimal_value,
    is_present,
    json_text,
    parse_object,
    snake_case_keys,
    whole_number,
)

# Publishing-API paths and the topic each one feeds.
SALE_PATH = "/sales/sale"
PRODUCT_PATH = "/sales/products"
SALESMAN_PATH = "/sales/salesman"


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Parse console load lines into keyed or unkeyed records.

    One trailing carriage return is dropped; blank and '#' comment lines are
    skipped. A line opening with '{' is an unkeyed record; any other line with a
    bar splits at the first bar into key and value, untrimmed. Other lines are
    kept with ok false. ``topic`` is the folder after 'console/' in the path.
    """
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    df = lines.select("path", "line_no", text.alias("_t"))
    df = df.where(~F.col("_t").rlike(r"^\s*$") & ~F.col("_t").rlike(r"^\s*#"))
    bare = F.col("_t").rlike(r"^\s*\{")
    bar = F.instr(F.col("_t"), "|")
    keyed = ~bare & (bar > 0)
    return df.select(
        "path",
        "line_no",
        F.regexp_extract("path", r"^console/([^/]+)/", 1).alias("topic"),
        F.when(keyed, F.substring_index(F.col("_t"), "|", 1)).alias("key"),
        F.when(bare, F.col("_t")).when(keyed, F.expr("substr(_t, instr(_t, '|') + 1)")).alias("value"),
        (bare | keyed).alias("ok"),
    )


def load_lines(lines: DataFrame) -> DataFrame:
    """Console lines with ``loaded``: parsed and holding one JSON object, ready for their topic."""
    parsed = keyed_lines(lines)
    is_object = parse_object(F.col("value"), []).isNotNull()
    return parsed.select(
        "path", "line_no", "topic", "key", "value", (F.col("ok") & F.coalesce(is_object, F.lit(False))).alias("loaded")
    )


def loaded_records(lines: DataFrame) -> DataFrame:
    """The records of loaded console lines (see ``load_lines``), stamped with the day in their file's path.

    Records of a file without a day in its path count as older than all others.
    """
    day = F.try_to_timestamp(F.regexp_extract("path", r"/(\d{4}-\d{2}-\d{2})/", 1), F.lit("yyyy-MM-dd"))
    return lines.where("loaded").select(
        "topic", "key", "value", F.coalesce(day, F.timestamp_seconds(F.lit(0))).alias("timestamp"), "path", "line_no",
        F.concat_ws(":", "path", "line_no").alias("origin"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: a request logged twice is one request; client retries keep new ids."""
    return requests.dropDuplicates(["request_id"])


def published_sales(requests: DataFrame) -> DataFrame:
    """Sale requests as unkeyed sale records; fields by exact camelCase name, nothing validated."""
    reqs = distinct_requests(requests.where(F.col("path") == SALE_PATH))
    obj = parse_object(F.col("body"), ["salesmanId", "productId", "price"])
    df = reqs.select("request_id", "received_at", obj.alias("_o")).where(F.col("_o").isNotNull())
    sent = F.col("_o")["price"]
    exact = decimal_value(sent)
    price = exact.try_cast("decimal(18,2)")
    # Numbers are sent on with all their digits; numeric text becomes a number, anything else is left out.
    number = F.when(json_text(sent).rlike(r"^-?\d"), sent).when(
        exact.isNotNull(), F.try_parse_json(F.variant_get(sent, "$", "string")))
    out = df.select(
        "request_id",
        "received_at",
        whole_number(F.col("_o")["salesmanId"]).alias("salesman_id"),
        whole_number(F.col("_o")["productId"]).alias("product_id"),
        F.when(price == exact, price).alias("price"),  # null if it does not fit exactly
        number.alias("_sent"),
    )
    return out.select(
        "request_id",
        "received_at",
        "salesman_id",
        "product_id",
        "price",
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct("salesman_id", "product_id", F.col("_sent").alias("price"))).alias("value"),
    )


def published_dimensions(requests: DataFrame) -> DataFrame:
    """Product and salesman requests as records keyed by their id; bodies without an id are not published."""
    reqs = distinct_requests(requests.where(F.col("path").isin(PRODUCT_PATH, SALESMAN_PATH)))
    obj = parse_object(F.col("body"), ["id", "name"])
    df = reqs.select("request_id", "received_at", "path", obj.alias("_o")).where(F.col("_o").isNotNull())
    ident = whole_number(F.col("_o")["id"])
    name = F.when(is_present(F.col("_o")["name"]), F.variant_get(F.col("_o")["name"], "$", "string"))
    topic = F.when(F.col("path") == PRODUCT_PATH, F.lit("products")).otherwise(F.lit("salesmen"))
    out = df.select("request_id", "received_at", topic.alias("topic"), ident.alias("id"), name.alias("name"))
    out = out.where(F.col("id").isNotNull())
    return out.select(
        "request_id",
        "received_at",
        "topic",
        F.col("id").cast("string").alias("key"),
        "id",
        "name",
        F.to_json(F.struct("id", "name")).alias("value"),
    )


def published_records(requests: DataFrame) -> DataFrame:
    """All published requests as topic records (request_id, topic, key, value)."""
    sales = published_sales(requests).select("request_id", "received_at", F.lit("sales").alias("topic"), "key", "value")
    dims = published_dimensions(requests).select("request_id", "received_at", "topic", "key", "value")
    return sales.unionByName(dims)


def snake_case_bodies(requests: DataFrame) -> DataFrame:
    """Request bodies that are one JSON object, with every field name renamed to snake_case."""
    reqs = distinct_requests(requests)
    ok = parse_object(F.col("body"), []).isNotNull()
    bodies = reqs.where(ok).select("request_id", snake_case_keys(F.col("body")).alias("value"))
    return bodies.select("request_id", "value", F.sort_array(F.json_object_keys("value")).alias("fields"))
