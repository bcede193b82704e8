"""Text fingerprints from locally consistent parsing.

A text is parsed into phrases, the phrases into longer phrases, and so on until
one is left. Where a phrase ends depends only on the few symbols around it
(deterministic coin tossing), and a phrase is named by a hash of its content. So
a passage gets the same phrases and names wherever it stands, except near its
ends. A fingerprint keeps, for each of 64 classes of names, the smallest name;
the share of classes in which two fingerprints agree estimates how many of their
phrases two texts share.

All texts of a block are parsed together with array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .text_blocks import add_from_text

REGISTERS = 64
#: Phrases of the first level are about three characters long and say little about a text.
FIRST_LEVEL = 2
BLOCK_BYTES = 1_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: What the symbols of a phrase are multiplied by, by their place in it; phrases have about 12 at most.
_FACTORS = mixed(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)


def tossed(labels: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One coin toss: the lowest bit in which a symbol differs from the one before it, and its value there.

    Neighbours that differ get labels that differ, from a much smaller alphabet.
    """
    differing = labels ^ before
    lowest = differing & (~differing + differing.dtype.type(1))
    place = np.bitwise_count(lowest - lowest.dtype.type(1))
    return (2 * place + ((labels & lowest) != 0)).astype(np.uint8)


def shifted(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbol before each one; before a text's first symbol stands one that differs from it."""
    before = np.empty_like(x)
    before[1:] = x[:-1]
    before[first] = ~x[first]
    return before


def parse(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the next longer phrases, and which of them begin a text.

    ``first`` holds the positions where texts begin; every text has a symbol.
    """
    starts = np.ones(len(names), dtype=bool)
    starts[1:] = names[1:] != names[:-1]
    starts[first] = True
    runs = np.flatnonzero(starts)
    lengths = np.diff(runs, append=len(names)).astype(np.uint64)
    # A run of one symbol counts as a single symbol with its own name.
    symbols = names[runs].astype(np.uint64)
    long = lengths > 1
    symbols[long] = mixed(symbols[long] + lengths[long] * _ODD)
    first = np.searchsorted(runs, first)
    labels = symbols.astype(names.dtype)
    for _ in range(4):  # 64 bits, then at most 128, 14, 8 and 6 labels
        labels = tossed(labels, shifted(labels, first))
    cut = np.zeros(len(symbols), dtype=bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    cut[first[1:] - 1] = False  # a text's last symbol has no right neighbour to compare with
    cut[first] = True
    phrases = np.flatnonzero(cut)
    place = np.arange(len(symbols)) - np.repeat(phrases, np.diff(phrases, append=len(symbols)))
    named = mixed(np.add.reduceat(symbols * _FACTORS[np.minimum(place, len(_FACTORS) - 1)], phrases))
    return named, np.searchsorted(phrases, first)


def fingerprints(texts: list[str]) -> list[str]:
    """Each text's fingerprint: 64 registers of four hexadecimal digits; an empty text has only zeros."""
    registers = np.full(len(texts) * REGISTERS, 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    owners = np.flatnonzero(lengths)
    if len(owners):
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        names = codes + np.uint32(1)
        first = np.concatenate([[0], np.cumsum(lengths[owners])[:-1]])
        level = 0
        while len(owners):
            names, first = parse(names, first)
            level += 1
            sizes = np.diff(first, append=len(names))
            whole = sizes == 1
            used = np.repeat(whole | (level >= FIRST_LEVEL), sizes)
            slot = np.repeat(owners, sizes)[used] * REGISTERS + (names[used] % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(registers, slot, names[used] >> np.uint64(8))
            # A text that has become one phrase is done.
            names = names[np.repeat(~whole, sizes)]
            owners, sizes = owners[~whole], sizes[~whole]
            first = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64) if len(sizes) else first[:0]
    empty = registers == np.uint64(0xFFFFFFFFFFFFFFFF)
    short = np.where(empty, 0, mixed(registers) % np.uint64(65535) + np.uint64(1)).astype(">u2")
    joined = short.tobytes().hex()
    return [joined[i:i + 4 * REGISTERS] for i in range(0, len(joined), 4 * REGISTERS)]


def add_fingerprint(df: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of the whole text; equal texts have equal fingerprints.

    A null text is read as empty, whose fingerprint is all zeros. Repeated rows
    stay; other columns pass through unless named like the new one.
    """
    def prepare():
        return lambda texts: [pa.array(fingerprints(texts), pa.string())]

    return add_from_text(df, text, f"`{output}` string", prepare, BLOCK_BYTES)


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints agree, from 0 to 1: equal registers among those either has filled.

    Two empty texts are alike (1); a null fingerprint gives null.
    """
    def register(f: Column, i: Column) -> Column:
        return F.substring(f, i * 4 + 1, F.lit(4))

    places = F.sequence(F.lit(0), F.lit(REGISTERS - 1))
    filled = F.filter(places, lambda i: (register(a, i) != "0000") | (register(b, i) != "0000"))
    equal = F.filter(filled, lambda i: register(a, i) == register(b, i))
    return (F.when(a.isNull() | b.isNull(), None).when(a == b, 1.0)
            .otherwise(F.size(equal) / F.greatest(F.size(filled), F.lit(1))).cast("double"))


ship_with_tasks(__name__)
