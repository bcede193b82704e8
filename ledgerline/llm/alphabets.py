"""Letters and numerals beyond ASCII, arranged so that one can be replaced by another of its kind.

Neighbours in Unicode of one script, kind and case form runs; where capital and
small letters take turns, a run consists of pairs. Letters without such neighbours
are gathered in rings. Capital and small letters have the same places, so spellings
that differ in case stay alike.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _partner(char: str) -> int:
    """How far the same letter in the other case is from ``char``, or 0."""
    other = char.lower() if char.isupper() else char.upper()
    return ord(other) - ord(char) if len(other) == 1 and char in (other.upper(), other.lower()) else 0


@cache
def _arrange() -> tuple[list[tuple[int, int, int]], list[str]]:
    """Runs (first code, letters or pairs, step) in order, and the rings."""
    runs, last, code = [], None, 128
    while code <= sys.maxunicode:
        char = chr(code)
        if unicodedata.category(char)[0] not in "LN":
            last, code = None, code + 1
            continue
        paired = char.isupper() and _partner(char) == 1
        step = 2 if paired else 1
        kind = (step, unicodedata.name(char, "").split(" ")[0], unicodedata.category(char), _partner(char))
        if kind == last:
            runs[-1][1] += 1
        else:
            runs.append([code, 1, step])
        last, code = kind, code + step
    alone = [chr(first + i) for first, n, step in runs if n == 1 for i in range(step)]
    small = [c for c in alone if c.islower() and _partner(c) and chr(ord(c) + _partner(c)) in alone]
    capital = [chr(ord(c) + _partner(c)) for c in small]
    rest = sorted(set(alone) - set(small) - set(capital))
    letters, numerals = ([c for c in rest if (unicodedata.category(c)[0] == "N") == n] for n in (False, True))
    return [tuple(r) for r in runs if r[1] > 1], ["".join(r) for r in (small, capital, letters, numerals)]


def moved(char: Column, by: Column) -> Column:
    """The letter ``by`` places further in the run or ring of ``char``, or null if it is in none."""
    runs, rings = _arrange()
    # Lists of numbers as text are one constant each in a plan.
    firsts, counts, steps = (F.split(F.lit(",".join(map(str, x))), ",").cast("array<int>") for x in zip(*runs))

    def in_run(code: Column, run: Column) -> Column:
        first, count, step = (F.get(x, run) for x in (firsts, counts, steps))
        place = F.floor((code - first) / step)
        found = first + (code - first) % step + (place + by) % count * step
        return F.when(place < count, F.decode(F.unhex(F.lpad(F.hex(found.cast("bigint")), 8, "0")), "UTF-32"))

    code = F.ascii(char)
    run = F.size(F.filter(firsts, lambda first: first <= code)) - 1
    in_ring = [F.when(F.instr(F.lit(r), char) > 0, F.substring(
        F.lit(r), ((F.instr(F.lit(r), char) - 1 + by) % len(r) + 1).cast("int"), F.lit(1))) for r in rings]
    return F.coalesce(F.element_at(F.transform(F.array(run), lambda r: in_run(code, r)), 1), *in_ring)
