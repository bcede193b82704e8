"""Column functions for reading and writing the JSON payloads of topic records.

Everything here is a plain Column expression, so it runs inside whole-stage
codegen on the executors. Payload fields are decoded as VARIANT: that keeps
exact decimals (a double would round large prices) and tells a string from a
number, a boolean or a nested object.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from .shipping import ship_with_tasks

# Bounds of a signed 64-bit id.
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
# A price must stay below this magnitude.
PRICE_LIMIT = 10**16

# Only standard JSON: no single quotes, no NaN or Infinity.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_fields(value: Column, fields: list[str]) -> Column:
    """Parse ``value`` as JSON and pull out ``fields`` as VARIANT.

    Field names match case-sensitively, unknown fields are skipped, and a
    missing field gives a null variant while a JSON ``null`` gives a variant
    holding null. The parser stops after the first value, so the text is read as
    the first of two fields: the second is only found if nothing else stands
    between them. Use ``one_object`` on the result, kept in its own column so the
    parse runs once per row.
    """
    inner = ", ".join(f"`{f}`: variant" for f in fields or ["_"])
    wrapped = F.concat(F.lit('{"object":'), value, F.lit(',"end":1}'))
    return F.from_json(wrapped, f"object struct<{inner}>, end int", _STRICT)


def parse_map(value: Column) -> Column:
    """All top-level fields of a text that is one JSON object, as a map to VARIANT; else null.

    A name that is written twice is kept twice.
    """
    wrapped = F.concat(F.lit('{"object":'), value, F.lit(',"end":1}'))
    return one_object(F.from_json(wrapped, "object map<string, variant>, end int", _STRICT))


def one_object(parsed: Column) -> Column:
    """The fields when the text was one JSON object, else null (null, empty, truncated, array, scalar, more text)."""
    return F.when(F.coalesce(parsed["end"] == 1, F.lit(False)), parsed["object"])


def parse_object(value: Column, fields: list[str]) -> Column:
    """``parse_fields`` and ``one_object`` in one expression, for columns read once."""
    return one_object(parse_fields(value, fields))


def json_text(v: Column) -> Column:
    """The JSON text of a variant value: its first character tells its type."""
    return F.to_json(v)


def is_present(v: Column) -> Column:
    """True when the field exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def decimal_value(v: Column) -> Column:
    """Exact value of a JSON number or numeric text; null for anything else.

    Booleans would cast to 1 or 0, so they are ruled out by their JSON text, as are
    numbers with digits beyond the 18 decimals kept here, which a cast would round.
    Where an exponent hides such digits (1e-30), the value must survive the cast.
    """
    text, value = json_text(v), F.try_variant_get(v, "$", "decimal(38,18)")
    other = text.rlike(r"^(true|false)$|\.\d{18}\d*[1-9]")
    kept = ~text.rlike("[eE]") | (value.cast("double") == F.try_variant_get(v, "$", "double"))
    return F.when(~other & kept, value)


def whole_number_of(d: Column) -> Column:
    """The 64-bit id held by an exact decimal ``d`` (see ``decimal_value``); null unless whole and in range.

    Accepts ids written as numbers, quoted digits or with a zero fraction (12, "12", 12.0).
    """
    ok = (d == F.floor(d)) & d.between(F.lit(LONG_MIN), F.lit(LONG_MAX))
    return F.when(ok, d.cast("bigint"))


def cent_amount_of(d: Column) -> Column:
    """The price held by an exact decimal ``d``: a whole number of cents below 10^16 in size, as decimal(18,2)."""
    ok = (d * 100 == F.floor(d * 100)) & (F.abs(d) < F.lit(PRICE_LIMIT))
    return F.when(ok, d.cast("decimal(18,2)"))


def plain_whole_number(v: Column) -> Column:
    """The id of a field written as a whole number without a point, as nearly all are; null for any other form.

    Much cheaper than ``whole_number_of``, which is needed only where this is null.
    """
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def plain_cent_amount(v: Column) -> Column:
    """The price of a field written as a number with at most two decimals besides zeros; null for any other form.

    Much cheaper than ``cent_amount_of``, which is needed only where this is null.
    """
    kind = F.schema_of_variant(v)  # of 12.50: DECIMAL(3,1)
    cents = (kind == "BIGINT") | F.substring_index(kind, ",", -1).isin("0)", "1)", "2)")
    return F.when(cents, F.try_variant_get(v, "$", "decimal(18,2)"))


def plain_object(raw: Column, whole: list[str], cents: list[str]) -> Column:
    """The text ``raw`` if it is an object that begins with these fields, each once and a number in its usual form; else null.

    ``whole`` fields have up to 18 digits and no decimals but .0, ``cents`` fields at most
    two decimals. Other fields may follow if they hold simple words. Such a text needs no
    JSON parser: ``plain_text`` finds each field.
    """
    space, names = r"[ \t\r\n]*+", whole + cents
    number = (rf'{space}"(?:(?:{"|".join(whole)})":{space}-?(?:0|[1-9]\d{{0,17}}+)(?:\.0)?+'
              rf'|(?:{"|".join(cents)})":{space}-?(?:0|[1-9]\d{{0,14}}+)(?:\.\d{{1,2}}+)?+)')
    other = rf',{space}"(?!(?:{"|".join(names)})")\w++":{space}"[\w .-]*+"'
    all_found = reduce(and_, [raw.contains(f'"{f}":') for f in names])
    form = rf"^{space}\{{{number}(?:,{number}){{{len(names) - 1}}}(?:{other})*+\}}{space}\z"
    return F.when(all_found & raw.rlike(form), raw)


def plain_text(plain: Column, field: str) -> Column:
    """The number of a field as written in a ``plain_object``."""
    behind = F.substring_index(plain, f'"{field}":', -1)
    return F.substring_index(F.substring_index(behind, ",", 1), "}", 1)


def whole_number(v: Column) -> Column:
    """A 64-bit id from a variant field; null when absent, null, fractional, out of range or not numeric."""
    return whole_number_of(decimal_value(v))


def cent_amount(v: Column) -> Column:
    """A price from a variant field as decimal(18,2); null when it is not an accepted price."""
    return cent_amount_of(decimal_value(v))


def is_string(v: Column) -> Column:
    return json_text(v).startswith('"')


def string_or_null(v: Column) -> Column:
    """True when a text field is a JSON string, JSON null or absent."""
    return v.isNull() | F.is_variant_null(v) | is_string(v)


def text_value(v: Column) -> Column:
    """The string held by a variant, or null."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


#: A JSON string.
_STRING = r'"(?:[^"\\]|\\.)*+"'


def _top_level(raw: Column) -> Column:
    """The JSON text of an object without the strings of nested objects and arrays, however deep they are."""
    def count(text: Column, chars: str) -> Column:
        return F.length(text) - F.length(F.translate(text, chars, ""))

    def add(state: Column, pair: Column) -> Column:
        depth = state["depth"] + count(pair["0"], "{[") - count(pair["0"], "}]")
        string = F.when(depth == 1, F.coalesce(pair["1"], F.lit(""))).otherwise("")
        return F.struct(depth.alias("depth"), F.concat(state["text"], pair["0"], string).alias("text"))

    # What stands between strings, each with the string behind it.
    pairs = F.arrays_zip(F.split(raw, _STRING, -1), F.regexp_extract_all(raw, F.lit(_STRING), F.lit(0)))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("depth"), F.lit("").alias("text")), add, lambda s: s["text"])


def written_scale(raw: Column, field: str) -> Column:
    """Number of decimals as written for the top-level ``field`` in the raw JSON text, quoted or not.

    ``1000`` has 0, ``9000.0`` has 1, ``12.50`` has 2; an exponent is subtracted, so
    ``1.50e1`` has 1. Parsers normalise decimals, so the raw text is the only place
    the written scale survives.
    """
    name = f'"{field}"'
    pattern = r'(?<!\\)' + name + r'\s*:\s*"?\s*-?[0-9]*((?:\.[0-9]*)?(?:[eE]\+?-?[0-9]+)?)'
    # Only few texts hold another brace, in a nested object or in a string.
    nested = F.length(raw) - F.length(F.replace(raw, F.lit("{"))) > 1
    top = F.when(nested, _top_level(raw)).otherwise(raw)
    # The search begins one character before the name first occurs.
    rest = F.substring(top, F.greatest(F.instr(top, name) - 1, F.lit(1)), F.length(top))
    behind = F.lower(F.regexp_extract(rest, pattern, 1))  # what follows the whole digits, as in .50e1
    decimals = F.greatest(F.length(F.substring_index(behind, "e", 1)) - 1, F.lit(0))
    exponent = F.when(F.instr(behind, "e") > 0, F.replace(F.substring_index(behind, "e", -1), F.lit("+")).try_cast("int"))
    return F.greatest(decimals - F.coalesce(exponent, F.lit(0)), F.lit(0))


def id_text(c: Column) -> Column:
    """An id as record-key text: plain decimal digits, a minus sign only when negative."""
    return c.cast("bigint").cast("string")


def snake_case_keys(value: Column) -> Column:
    """JSON text with every field name, at any depth, in snake_case; everything else stays as written.

    In valid JSON a string before a colon is a field name. Each of its upper-case
    ASCII letters becomes '_' and the lower-case letter.
    """
    string = r'"(?:[^"\\]|\\.)*+"(?:\s*+:)?'
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    renamed = F.transform(F.regexp_extract_all(value, F.lit(string), F.lit(0)), lambda s: F.when(
        s.endswith(":"), F.translate(F.regexp_replace(s, "([A-Z])", "_$1"), capitals, small)).otherwise(s))
    between = F.split(value, string, -1)
    return F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(renamed, i), F.lit("")))), "")


ship_with_tasks(__name__)
