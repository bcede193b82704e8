"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit set where over half of the hashes of a text's word
shingles have it set. Two fingerprints that differ in at most ``2r + 1`` bits
differ in at most ``r`` bits in one of their two halves. So each half is kept in
a table of its own; every fingerprint looks up the small Hamming ball around its
halves, and a match counts if the complete distance is small enough.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .components import components
from .tables import keep
from .text_blocks import add_from_text

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
#: A half shared by more fingerprints than this is searched by complete fingerprints instead.
CROWDED = 1024
_HASHES_AT_ONCE = 1_000_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; zero if it has no word."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = np.concatenate([[0], ends[:-1]])
    last = max(len(words) - shingle_words, 0)
    first_end = min(shingle_words, len(words)) - 1
    total = np.zeros(64, dtype=np.int64)
    for i in range(0, last + 1, _HASHES_AT_ONCE):
        a = begins[i:min(i + _HASHES_AT_ONCE, last + 1)].tolist()
        b = (ends[first_end + i:first_end + i + len(a)] - 1).tolist()
        hashes = np.array([xxhash.xxh64_intdigest(joined[x:y], SEED) for x, y in zip(a, b)], dtype="<u8")
        total += bit_counts(hashes)
    over_half = 2 * total > last + 1
    return int(np.packbits(over_half, bitorder="little").view("<u8")[0])


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the values have each bit set, lowest bit first."""
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 255):  # a byte holds the sum of 255 bits
        bits = np.unpackbits(hashes[i:i + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return counts


def add_fingerprint(df: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (bigint, the 64 bits) of the whole text; a null text is read as empty."""
    def prepare():
        def compute(texts: list[str]) -> list[pa.Array]:
            found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            return [pa.array(found.view(np.int64), pa.int64())]

        return compute

    return add_from_text(df, text, "fingerprint bigint", prepare)


def _half(value: Column, half: int) -> Column:
    return F.shiftrightunsigned(value, 32) if half else value.bitwiseAND(F.lit(0xFFFFFFFF))


def _around(value: Column, max_bits: int) -> Column:
    """``value`` and every other 64-bit value that differs from it in at most ``max_bits`` bits."""
    masks = [sum(1 << i for i in flipped) for n in range(max_bits + 1) for flipped in combinations(range(64), n)]
    return F.transform(F.lit([m - (1 << 64) if m >> 63 else m for m in masks]), value.bitwiseXOR)


def _lookups(value: Column, radius: int) -> Column:
    """The values of a half to look up: itself and, for radius 1, those with one of its clear bits set.

    Of two halves that differ in one bit, one has the bit clear, and only that one looks.
    """
    clear = F.filter(F.lit([1 << i for i in range(32 * radius)]), lambda bit: value.bitwiseAND(bit) == 0)
    return F.concat(F.array(value), F.transform(clear, value.bitwiseOR)) if radius else F.array(value)


def similar(fingerprints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """All pairs (a, b) of distinct ``fingerprint`` values at most ``max_bits`` (0 to 3) apart.

    A half that more than ``crowded`` fingerprints share would pair them all. Those
    fingerprints look up every value within ``max_bits`` of their 64 bits instead,
    so the work per fingerprint is bounded and no pair is lost.

    The values to look up outnumber the fingerprints many times, which Spark cannot
    know from the size of the table. Merge joins keep them out of the driver's memory.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    halves = F.explode(F.array(*[F.struct(F.lit(h).alias("half"), _half(F.col("a"), h).alias("value"))
                                 for h in (0, 1)]))
    values = fingerprints.select(F.col("fingerprint").alias("a"))
    table = values.select("a", halves.alias("at")).select("a", "at.*")
    hot = table.groupBy("half", "value").count().where(F.col("count") > crowded).select("half", "value")
    hot = keep(hot, "crowded")
    looking = table.select(F.col("a").alias("b"), F.col("half").alias("in_half"),
                           F.explode(_lookups(F.col("value"), max_bits // 2)).alias("sought"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    calm = table.join(hot, ["half", "value"], "left_anti")
    met = calm.join(looking.hint("merge"), (F.col("half") == F.col("in_half")) & (F.col("value") == F.col("sought"))
                    & (F.col("a") != F.col("b")) & near)
    busy = table.join(hot, ["half", "value"], "left_semi").select("a").distinct()
    around = busy.select("a", F.explode(_around(F.col("a"), max_bits)).alias("b"))
    found = around.hint("merge").join(values.select(F.col("a").alias("b")), "b").where(F.col("a") != F.col("b"))
    return met.select("a", "b").union(found.select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    The component is the smallest doc_id that links of at most ``max_bits``
    differing bits can reach. Equal fingerprints meet before any search, so a group
    of copies is one entry however large it is. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows stay; a null
    doc_id stays in the result and names a component only if nothing else can.
    """
    marked = keep(add_fingerprint(docs.select("doc_id", "text"), shingle_words=shingle_words)
                  .select("doc_id", "fingerprint"), "simhash")
    distinct = keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    linked = components(similar(distinct, max_bits))
    members = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    named = members.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = keep(members.join(named, "component").select("fingerprint", "component_id"), "simhash-groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


ship_with_tasks(__name__)
