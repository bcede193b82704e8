"""Decoding of topic records into typed sales and dimension versions.

A record that cannot be used is never dropped silently: every decoder returns a
``reason`` column, null for usable records, so callers can split good rows from
a quarantine without stopping, and lost records can be traced.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import (
    cent_amount_of,
    decimal_value,
    is_present,
    one_object,
    parse_fields,
    plain_cent_amount,
    plain_object,
    plain_text,
    plain_whole_number,
    string_or_null,
    text_value,
    whole_number,
    whole_number_of,
    written_scale,
)

SALE_FIELDS = ["salesman_id", "product_id", "price"]
DIMENSION_FIELDS = ["id", "name"]

# Rejection reasons, in the order they are checked.
NULL_VALUE = "null_value"
NULL_KEY = "null_key"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"
BAD_TYPE = "bad_type"

UPSERT = "upsert"
DELETE = "delete"
INVALID = "invalid"

# Reasons travel as small integer codes: fixed-width columns keep the record
# de-duplication a hash aggregate, and the text is attached after it.
REASON_CODES = {
    NULL_VALUE: 1,
    BAD_JSON: 2,
    MISSING_FIELD: 3,
    BAD_NUMBER: 4,
    NULL_KEY: 5,
    BAD_TYPE: 6,
}
KIND_CODES = {UPSERT: 1, DELETE: 2, INVALID: 3}


def _code_of(names: dict[str, int], col):
    out = None
    for name, code in names.items():
        out = F.when(col == F.lit(code), F.lit(name)) if out is None else out.when(col == F.lit(code), F.lit(name))
    return out


def reason_text(code_col):
    """Reason name for a reason code; null for usable records (code 0)."""
    return _code_of(REASON_CODES, code_col)


def kind_text(code_col):
    return _code_of(KIND_CODES, code_col)


def _parsed_sale(value: Column) -> Column:
    """The fields of any sale text by the JSON parser, with ``reason_code`` as in ``sale_fields``.

    Every step maps an array of one element, so its result is computed once however
    often the next step refers to it.
    """
    plain = {"salesman_id": plain_whole_number, "product_id": plain_whole_number, "price": plain_cent_amount}
    exact = {"salesman_id": whole_number_of, "product_id": whole_number_of, "price": cent_amount_of}
    rc = REASON_CODES

    def read(o: Column) -> Column:
        return F.struct(o.alias("object"), *[plain[f](o[f]).alias(f) for f in SALE_FIELDS])

    def read_slowly(s: Column) -> Column:
        # Numbers in any other form, as text or with an exponent, take the exact but slow way.
        slow = [F.when(s[f].isNull(), decimal_value(s["object"][f])).alias("_" + f) for f in SALE_FIELDS]
        return F.struct(s["object"].alias("object"), *[s[f].alias(f) for f in SALE_FIELDS], *slow)

    def join(s: Column) -> Column:
        missing = reduce(or_, [~is_present(s["object"][f]) for f in SALE_FIELDS])
        problem = F.when(s["object"].isNull(), F.lit(rc[BAD_JSON])).when(missing, F.lit(rc[MISSING_FIELD]))
        return F.struct(*[F.coalesce(s[f], exact[f](s["_" + f])).alias(f) for f in SALE_FIELDS], problem.alias("problem"))

    steps = F.array(parse_fields(value, SALE_FIELDS))
    for step in (one_object, read, read_slowly, join):
        steps = F.transform(steps, step)
    return F.get(steps, F.lit(0))


def sale_fields(records: DataFrame) -> DataFrame:
    """Decode each sale payload field by field, keeping the record columns.

    Adds ``salesman_id``, ``product_id``, ``price`` (null when absent, null or not an
    accepted form), ``price_scale`` (decimals as written), ``corrupt`` (value is
    not one JSON object) and ``reason_code`` (0 for a usable sale, else the code of
    the first reason in ``REASON_CODES`` that applies).

    Decode before de-duplicating and filter only after an aggregate: a filter on
    a decoded column placed directly above this projection would be rewritten by
    the optimizer into the parser's input, copying the JSON parse into the
    predicate once per reference.
    """
    # Nearly all sales are written plainly. Their numbers are read from the text, which
    # costs a fraction of parsing it; all other texts are parsed.
    df = records.withColumn("_text", plain_object(F.col("value"), ["salesman_id", "product_id"], ["price"]))
    plain = F.col("_text").isNotNull()
    df = df.select(
        *records.columns, plain.alias("_plain"), *[plain_text(F.col("_text"), f).alias(f"_text_{f}") for f in SALE_FIELDS],
        F.when(~plain & F.col("value").isNotNull(), _parsed_sale(F.col("value"))).alias("_parsed"))
    number = {f: F.substring_index(f"_text_{f}", ".", 1).try_cast("bigint") for f in ("salesman_id", "product_id")}
    number["price"] = F.col("_text_price").try_cast("decimal(18,2)")
    df = df.select(
        *records.columns, "_plain", "_text_price", F.col("_parsed.problem").alias("_problem"),
        *[F.coalesce(number[f], F.col("_parsed")[f]).alias(f) for f in SALE_FIELDS])
    bad_number = F.col("salesman_id").isNull() | F.col("product_id").isNull() | F.col("price").isNull()
    rc = REASON_CODES
    reason = (
        F.when(F.col("value").isNull(), F.lit(rc[NULL_VALUE]))
        .when(F.col("_problem").isNotNull(), F.col("_problem"))
        .when(bad_number, F.lit(rc[BAD_NUMBER]))
        .otherwise(F.lit(0))
    )
    point = F.instr("_text_price", ".")
    plain_scale = F.when(point > 0, F.length("_text_price") - point).otherwise(F.lit(0))
    return df.select(
        *records.columns,
        "salesman_id",
        "product_id",
        "price",
        F.when(F.col("_plain"), plain_scale).otherwise(written_scale(F.col("value"), "price")).alias("price_scale"),
        F.coalesce(F.col("_problem") == rc[BAD_JSON], F.lit(False)).alias("corrupt"),
        reason.alias("reason_code"),
    )


def dimension_fields(records: DataFrame) -> DataFrame:
    """Decode changelog records of salesmen or products.

    Adds ``kind_code`` (see ``KIND_CODES``), ``id``, ``name`` (filled for upserts
    only; names are kept exactly as decoded) and ``reason_code`` (0, or one of
    null_key, bad_json, missing_field, bad_number, bad_type). A null value with a
    key is a delete and is not rejected.
    """
    df = records.withColumn("_parsed", parse_fields(F.col("value"), DIMENSION_FIELDS))
    df = df.withColumn("_obj", one_object(F.col("_parsed")))
    df = df.select(
        *records.columns,
        F.col("_obj").isNull().alias("_bad_json"),
        is_present(F.col("_obj")["id"]).alias("_has_id"),
        F.coalesce(plain_whole_number(F.col("_obj")["id"]), whole_number(F.col("_obj")["id"])).alias("_id"),
        string_or_null(F.col("_obj")["name"]).alias("_name_ok"),
        text_value(F.col("_obj")["name"]).alias("_name"),
    )
    rc = REASON_CODES
    payload_problem = (
        F.when(F.col("_bad_json"), F.lit(rc[BAD_JSON]))
        .when(~F.col("_has_id"), F.lit(rc[MISSING_FIELD]))
        .when(F.col("_id").isNull(), F.lit(rc[BAD_NUMBER]))
        .when(~F.col("_name_ok"), F.lit(rc[BAD_TYPE]))
        .otherwise(F.lit(0))
    )
    df = df.select(*records.columns, "_id", "_name", payload_problem.alias("_problem"))
    kind = (
        F.when(F.col("value").isNull(), F.lit(KIND_CODES[DELETE]))
        .when(F.col("_problem") == 0, F.lit(KIND_CODES[UPSERT]))
        .otherwise(F.lit(KIND_CODES[INVALID]))
    )
    reason = (
        F.when(F.col("key").isNull(), F.lit(rc[NULL_KEY]))
        .when(F.col("value").isNotNull(), F.col("_problem"))
        .otherwise(F.lit(0))
    )
    upsert = F.col("value").isNotNull() & (F.col("_problem") == 0)
    return df.select(
        *records.columns,
        kind.alias("kind_code"),
        F.when(upsert, F.col("_id")).alias("id"),
        F.when(upsert, F.col("_name")).alias("name"),
        reason.alias("reason_code"),
    )
