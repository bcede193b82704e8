"""Format-preserving pseudonyms for personal data, with column expressions alone.

Candidates are found by pattern and checked: card numbers by their check digit,
IBANs by theirs, addresses, dates and social security numbers by their ranges.
Each valid value is replaced by another valid value of the same format through a
keyed Feistel permutation. So different values stay different, equal values get
the same pseudonym in every document, and nothing can be undone without the key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import alphabets

ROUNDS = 8

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]+\.)+[\p{L}]{2,}"
IP = r"(?<![\p{L}\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}]|\.\d)"
#: Countries by the length of their IBANs, which tells where one ends when capitals or digits follow.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}
_END = r"(?![\p{L}\p{N}])"
IBAN = r"(?<![\p{L}\p{N}])(?=[A-Z]{2}\d{2})(?:" + "|".join([
    *(f"(?:{countries.replace(' ', '|')})..(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + f" ?[A-Z0-9]{{{n % 4}}}" * (n % 4 > 0) + _END
      for n, countries in IBAN_LENGTHS.items()),
    r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?" + _END]) + ")"
DATE = r"(?<![\p{L}\p{N}./-])(?:\d{4}-\d{2}-\d{2}|\d{2}([./-])\d{2}\1\d{4})(?![\p{L}\p{N}]|[./-]\d)"
CARD = (r"(?<![\p{L}\p{N}])(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?![\p{L}\p{N}])")
SOCIAL = r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}]|-\d)"
PHONE = (r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
         r"|(?<![\p{L}\p{N}])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\p{L}\p{N}-])\d{3}-\d{3}-\d{4}(?!\d)")

#: Dates of these 49 four-year cycles are taken for dates of living people; 49 x 1461 days.
FIRST_DAY, CYCLES, CYCLE_DAYS = "1901-01-01", 49, 1461


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _pad(key: str, turn: Column, half: Column) -> Column:
    """64 keyed hexadecimal digits from the other half of a value."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half.cast("string")), 256)


def _number(pad: Column, place: Column | int) -> Column:
    """The ``place``-th of 8 numbers below 2^32 that the digits of a pad hold."""
    start = place % 8 * 8 + 1 if isinstance(place, Column) else F.lit(place * 8 + 1)
    return F.conv(F.substring(pad, start, F.lit(8)), 16, 10).cast("bigint")


def permute_number(value: Column, high: int, low: int, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``high * low - 1``."""
    def state(a: Column, b: Column, of_a: Column, of_b: Column) -> Column:
        return F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"),
                        of_a.cast("bigint").alias("of_a"), of_b.cast("bigint").alias("of_b"))

    start = state(F.floor(value / low), value % low, F.lit(high), F.lit(low))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda s, turn: state(s["b"], (s["a"] + _number(_pad(key, turn, s["b"]), 0)) % s["of_a"], s["of_b"], s["of_a"]),
        lambda s: s["a"] * low + s["b"])


def permute_text(value: Column, key: str) -> Column:
    """A keyed permutation of texts: digits stay digits, letters stay letters of their script and case, the rest stays as is.

    The case of letters has no part in the key, so spellings that differ in case stay alike.
    """
    def moved(char: Column, by: Column) -> Column:
        code = F.ascii(char)
        base = F.when(code.between(48, 57), 48).when(code.between(65, 90), 65).when(code.between(97, 122), 97)
        size = F.when(base == 48, 10).otherwise(26)
        return F.coalesce(F.when(code < 128, F.char((code - base + by) % size + base)).otherwise(alphabets.moved(char, by)), char)

    def shifted(half: Column, pad: Column) -> Column:
        chars = F.filter(F.split(half, ""), lambda c: c != "")
        return F.array_join(F.transform(chars, lambda c, i: moved(c, _number(pad, i))), "")

    cut = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), cut).alias("a"),
                     F.substring(value, cut + 1, F.length(value)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda s, turn: F.struct(s["b"].alias("a"), shifted(s["a"], _pad(key, turn, F.lower(s["b"]))).alias("b")),
        lambda s: F.concat(s["a"], s["b"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _formatted(form: Column, chars: Column, pattern: str = r"\d") -> Column:
    """``form`` with its characters of ``pattern`` replaced, in order, by ``chars``."""
    places = F.filter(F.split(form, ""), lambda c: c != "")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.aggregate(
        places, start,
        lambda s, c: F.when(c.rlike(pattern), F.struct(
            F.concat(s["text"], F.substring(chars, s["used"] + 1, F.lit(1))).alias("text"), (s["used"] + 1).alias("used")))
        .otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["used"].alias("used"))),
        lambda s: s["text"])


def _email(value: Column, key: str) -> Column:
    local, domain, top = (F.regexp_extract(value, r"^(.*)@(.*)(\.[^.]*)$", i) for i in (1, 2, 3))
    return F.concat(permute_text(local, key + "|local"), F.lit("@"), permute_text(domain, key + "|domain"), top)


def _ip(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("bigint"))
    number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda a, p: a * 256 + p)
    given = let(permute_number(number, 65536, 65536, key + "|ip"), lambda n: F.array_join(F.transform(
        F.lit([24, 16, 8, 0]), lambda by: F.pmod(F.floor(n / F.pow(F.lit(2.0), by)), F.lit(256)).cast("string")), "."))
    return F.when(F.forall(parts, lambda p: p <= 255), given)


def _remainder(text: Column) -> Column:
    """The remainder by 97 of digits and letters, with A to Z read as 10 to 35."""
    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97).cast("int")

    return F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), F.lit(0), step)


def _iban(value: Column, key: str) -> Column:
    def given(plain: Column) -> Column:
        country = F.substring(plain, 1, 2)
        account = permute_text(F.substring(plain, F.lit(5), F.length(plain)), key + "|iban")
        return let(account, lambda a: F.concat(country, F.lpad(
            (F.lit(98) - _remainder(F.concat(a, country, F.lit("00")))).cast("string"), 2, "0"), a))

    plain = F.replace(value, F.lit(" "))
    valid = _remainder(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))) == 1
    return F.when(valid, _formatted(value, let(plain, given), "[A-Z0-9]"))


def _date(value: Column, key: str) -> Column:
    def given(pattern: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        moved = let(day, lambda d: F.when(d.between(0, CYCLES * CYCLE_DAYS - 1), F.date_format(F.date_add(
            F.lit(FIRST_DAY).cast("date"), permute_number(d, CYCLES, CYCLE_DAYS, key + "|date").cast("int")), pattern)))
        return F.when(value.rlike("^" + "".join({"y": r"\d", "M": r"\d", "d": r"\d"}.get(c, "[" + c + "]")
                                                for c in pattern) + "$"), moved)

    day_first = [given(f"dd{s}MM{s}yyyy") for s in "./-"]
    return F.coalesce(given("yyyy-MM-dd"), *day_first, *[given(f"MM{s}dd{s}yyyy") for s in "/-"])


def _checks(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def _card(value: Column, key: str) -> Column:
    def given(number: Column) -> Column:
        body = permute_text(F.substring(number, F.lit(1), F.length(number) - 1), key + "|card")
        return let(body, lambda b: F.element_at(F.filter(F.transform(
            F.lit([str(i) for i in range(10)]), lambda check: F.concat(b, check)), _checks), 1))

    return F.when(_checks(_digits(value)), _formatted(value, let(_digits(value), given)))


def _social(value: Column, key: str) -> Column:
    area, group, serial = (F.split(value, "-")[i].cast("bigint") for i in range(3))
    valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
    place = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1
    given = let(permute_number(place, 898, 99 * 9999, key + "|social"), lambda n: let(
        F.floor(n / (99 * 9999)), lambda a: F.format_string(
            "%03d-%02d-%04d", a + F.when(a > 664, 2).otherwise(1), F.floor(n / 9999) % 99 + 1, n % 9999 + 1)))
    return F.when(valid, given)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-])|\+\d|)", 1)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.when(F.length(_digits(value)).between(8, 15),
                  F.concat(country, _formatted(rest, permute_text(_digits(rest), key + "|phone"))))


#: Each kind's pattern and pseudonym, which is null for a value that fails its check.
KINDS = [(EMAIL, _email), (IP, _ip), (IBAN, _iban), (DATE, _date), (CARD, _card), (SOCIAL, _social), (PHONE, _phone)]
#: The back reference of the date pattern counts groups over the whole alternation, where it is the first.
ANY = "|".join(pattern for pattern, _ in KINDS)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one candidate, or null if it is not a valid value of any kind."""
    return F.coalesce(*[F.when(value.rlike(f"^(?:{pattern})$"), given(value, key)) for pattern, given in KINDS])


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all other columns and rows stay.

    ``count`` names a column to add with the number of values replaced; a column that
    has this name already is replaced by it. Null and empty texts stay as they are. The key must be kept secret, and kept: the same
    key gives the same pseudonyms in later runs.
    """
    whole = F.col(text)
    # Every kind holds a digit or an at sign, which most texts lack.
    rows = docs.select(F.struct("*").alias("row"), F.when(
        whole.rlike("[0-9@]"), F.regexp_extract_all(whole, F.lit(ANY), F.lit(0))).alias("found"))
    rows = rows.withColumn("given", F.when(F.size("found") > 0, F.transform("found", lambda v: pseudonym(v, key))))
    between = F.split(F.col("row")[text], ANY, -1)
    joined = F.array_join(F.transform(between, lambda part, i: F.concat(
        part, F.coalesce(F.get("given", i), F.get("found", i), F.lit("")))), "")
    changed = F.size(F.filter("given", lambda g, i: g != F.get("found", i)))
    rows = rows.select("row", F.when(F.size("given") > 0, joined).otherwise(F.col("row")[text]).alias("replaced"),
                       F.coalesce(changed, F.lit(0)).alias("times"))
    columns = [F.col("replaced").alias(c) if c.lower() == text.lower() else F.col("row")[c].alias(c)
               for c in docs.columns if not count or c.lower() != count.lower()]
    return rows.select(*columns, *([F.col("times").alias(count)] if count else []))
