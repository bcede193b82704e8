"""Exact decimal arithmetic for averages that round toward +infinity.

``avg()`` rounds its own intermediate result and ``ceil(total / n, 2)`` divides at
a fixed number of decimals, so both can be off by a cent for large counts. The
average here works on integers: with ``u`` the total in units of ``10^-s``, the
result is ``ceil(u / n)`` units, computed as a floor division plus one when the
remainder is positive. That is exact for any count and for negative totals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ceil_units(units: Column, divisor: Column) -> Column:
    """ceil(units / divisor) for an integral decimal ``units`` and a positive integral ``divisor``."""
    rem = F.pmod(units, divisor)
    floor_q = ((units - rem) / divisor).cast("decimal(38,0)")
    return floor_q + F.when(rem > 0, F.lit(1)).otherwise(F.lit(0))


def ceil_average(total: Column, count: Column, scale: int = 2) -> Column:
    """total / count rounded toward +infinity to ``scale`` decimals, as decimal(18, scale).

    ``total`` must be a decimal with at most ``scale`` decimals (prices are whole cents).
    """
    result = f"decimal(18,{scale})"
    units = total * F.lit(10**scale)
    q = _ceil_units(units.cast("decimal(38,0)"), count.cast("decimal(20,0)"))
    # Units of up to 18 digits fit a 64-bit integer, which divides many times faster than a decimal.
    whole, n = units.cast("bigint"), count.cast("bigint")
    rem = F.pmod(whole, n)
    short = F.call_function("div", whole - rem, n) + F.when(rem > 0, F.lit(1)).otherwise(F.lit(0))
    return F.when(F.abs(total) < F.lit(10**(18 - scale)), (short.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(result)
                  ).otherwise((q / F.lit(10**scale)).cast(result))


def ceil_average_at(total: Column, count: Column, scale: Column) -> Column:
    """total / count rounded toward +infinity to a per-row ``scale`` of any size, as plain decimal text.

    ``total`` holds whole cents. The quotient of the magnitudes is taken in the
    coarser of cents and ``scale``, then continued digit by digit, so no number of
    decimals is too many. Rounding up adds one to the last digit of a positive
    result and nothing to a negative one.
    """
    integer = "decimal(38,0)"
    cents = (total * F.lit(100)).cast(integer)
    coarse = F.when(scale <= 0, F.lit(100)).when(scale == 1, F.lit(10)).otherwise(F.lit(1))
    divisor = (count.cast("decimal(18,0)") * coarse).cast("decimal(21,0)")
    rest = F.pmod(F.abs(cents), divisor).cast("decimal(21,0)")
    whole = ((F.abs(cents) - rest) / divisor).cast(integer).cast("string")

    def next_digit(state: Column, _: Column) -> Column:
        tenfold = (state["rest"] * 10).cast("decimal(22,0)")
        left = F.pmod(tenfold, divisor).cast("decimal(21,0)")
        digit = ((tenfold - left) / divisor).cast("int").cast("string")
        return F.struct(F.concat(state["digits"], digit).alias("digits"), left.alias("rest"))

    places = F.when(scale > 2, F.sequence(F.lit(3), F.greatest(scale, F.lit(3)))).otherwise(F.array().cast("array<int>"))
    start = F.struct(F.concat(F.lit("0"), whole).alias("digits"), rest.alias("rest"))
    divided = F.aggregate(places, start, next_digit)
    last = r"^(.*)([0-8])(9*)$"  # the digit that adding one changes, and the nines it turns to zeros

    def group(digits: Column, i: int) -> Column:
        return F.regexp_extract(digits, last, i)

    def text(d: Column) -> Column:
        up = F.concat(group(d["digits"], 1), (group(d["digits"], 2).cast("int") + 1).cast("string"),
                      F.translate(group(d["digits"], 3), "9", "0"))
        digits = F.when((cents > 0) & (d["rest"] > 0), up).otherwise(d["digits"])
        digits = F.lpad(digits, F.greatest(F.length(digits), scale + 1), "0")
        units = F.regexp_replace(F.substring(digits, F.lit(1), F.length(digits) - scale), r"^0+(?=\d)", "")
        decimals = F.when(scale > 0, F.concat(F.lit("."), F.right(digits, scale))).otherwise(F.lit(""))
        sign = F.when((cents < 0) & digits.rlike("[1-9]"), F.lit("-")).otherwise(F.lit(""))
        return F.concat(sign, units, decimals)

    return F.get(F.transform(F.array(divided), text), F.lit(0))
