"""Group words that differ by one letter, by walking a trie of all words level by level.

The trie is a table of edges: from the text of a node, a label leads to a longer node.
Every word walks it as states (word, position, node, edits). At each level the states
are joined with the edges of that level: a state follows a label that the word goes on
with, or spends its one edit on a label that it nearly goes on with. States that
arrive at another word with one edit spent are near words.

An edit in the first half of two words leaves their second half alike. So there are
two tries, of the words read forwards and backwards, and a word enters each of them
halfway, where few labels go on from a node. Edges carry how their words continue, so
that most states which lead nowhere are never written.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .tables import keep
from .text_blocks import BLOCK_BYTES, blocks

#: Labels are single letters up to this depth and grow longer below it, so that long words take few levels.
LETTER_BY_LETTER = 32
#: Letters beyond an edge by which it tells how its words go on.
AHEAD = 2
_WORDS_AT_ONCE = 500_000
#: Letters in Latin-1, with A-Z in lower case; the rest parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str) -> list[bytes]:
    """The runs of the letters A-Z, a-z and U+00C0 to U+00FF in Latin-1, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each run of letters occurs in all texts: word, n. A null text has none."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())],
                ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for _, texts in blocks(batch, 0, BLOCK_BYTES):
                for t in texts:
                    counts.update(letter_runs(t))
                if len(counts) > _WORDS_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select(text).mapInArrow(tally, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _depths(longest: int) -> list[int]:
    """The depths at which the tries have nodes."""
    found = [0]
    while found[-1] <= longest:
        found.append(found[-1] + max(1, found[-1] // LETTER_BY_LETTER * 4))
    return found


def _level_of(length: Column, depths: list[int]) -> Column:
    """The number of the last depth up to ``length``."""
    return F.size(F.filter(F.lit(depths), lambda d: d <= length)) - 1


def _entry(length: Column, side: Column | int = 0) -> Column:
    """Where a word enters: halfway, but with two letters to go, as a lost last letter shows on the label before it.

    The halves of a word of odd length differ: read backwards, it enters behind the longer one.
    """
    return F.greatest(F.least(F.floor((length + side) / 2), length - 2), F.lit(0))


def _edges(sides: DataFrame, depths: list[int]) -> DataFrame:
    """Both tries from where words enter them: side, level, node, label, ``n`` of the word that ends there, and ``ahead``."""
    steps = F.explode(F.lit([[i, a, b] for i, (a, b) in enumerate(zip(depths, depths[1:]))])).alias("step")
    level, begin, end = (F.col("step")[i] for i in range(3))
    length = F.length("text")
    # A word that is one letter shorter may enter one level earlier.
    rows = sides.withColumn("entry", _level_of(_entry(length - 1), depths)).select("side", "text", "n", "entry", steps)
    rows = rows.where((level >= F.col("entry")) & (begin < length))
    return rows.groupBy(
        "side", level.alias("level"), F.substring("text", F.lit(1), begin).alias("node"),
        F.substring("text", begin + 1, end - begin).alias("label"),
    ).agg(F.max(F.when(length <= end, F.col("n"))).alias("n"),
          F.collect_set(F.substring("text", end + 1, F.lit(AHEAD))).alias("ahead"))


def _moves(text: Column, position: Column, edits: Column, label: Column) -> Column:
    """Where a state can go along a label: positions behind it, and the edits spent by then."""
    def part(size: Column) -> Column:
        return F.substring(text, position + 1, size)

    def to(size: Column, spent: Column) -> Column:
        return F.struct((position + size).alias("position"), spent.alias("edits"))

    def edited(size: Column) -> Column:
        fits = (edits == 0) & (position + size <= F.length(text))
        return F.when(fits & (F.levenshtein(part(size), label, 1) == 1), to(size, F.lit(1)))

    size = F.length(label)
    return F.array(F.when(part(size) == label, to(size, edits)), edited(size), edited(size - 1), edited(size + 1))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (word, n) that differ by one inserted, deleted or replaced letter: word, near, near_n.

    ``words`` holds each word once. Every pair is found from both of its words.
    """
    longest = words.agg(F.max(F.length("word"))).head()[0] or 0
    depths = _depths(longest)
    both = words.select("word", "n", F.explode(F.lit([0, 1])).alias("side"))
    sides = both.select("side", "n", F.when(F.col("side") == 0, F.col("word")).otherwise(F.reverse("word")).alias("text"))
    edges = keep(_edges(sides, depths).sortWithinPartitions("level"), "trie-edges")

    entry = _level_of(_entry(F.length("text"), F.col("side")), depths)
    entering = keep(sides.select(
        "side", "text", entry.alias("level"), F.element_at(F.lit(depths), (entry + 1).cast("int")).alias("position"),
        F.lit(0).alias("edits")).withColumn("node", F.substring("text", F.lit(1), F.col("position"))
                                            ).sortWithinPartitions("level"), "trie-entries")
    columns = ["side", "text", "position", "node", "edits"]
    states, found = None, []
    for level in range(len(depths) - 1):
        here = entering.where(F.col("level") == level).select(*columns)
        if states is not None:
            here = here.unionByName(states)
        joined = here.join(edges.where(F.col("level") == level).drop("level"), ["side", "node"])
        moved = joined.withColumn("move", F.explode(_moves(F.col("text"), F.col("position"), F.col("edits"), F.col("label"))))
        ended = (F.col("move.edits") == 1) & (F.col("move.position") == F.length("text"))
        rest = F.substring(F.col("text"), F.col("move.position") + 1, F.lit(AHEAD))
        goes_on = (F.col("move.edits") == 0) | (~ended & F.array_contains("ahead", rest))
        moved = moved.where(F.col("move").isNotNull() & (goes_on | (ended & F.col("n").isNotNull())))
        written = keep(moved.select(
            "side", "text", F.col("move.position").alias("position"), F.concat("node", "label").alias("node"),
            F.col("move.edits").alias("edits"), F.when(ended, F.col("n")).alias("near_n")), "trie-states")
        found.append(written.where(F.col("near_n").isNotNull()))
        states = written.where(F.col("near_n").isNull()).select(*columns)
    if not found:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)

    def word(c: str) -> Column:
        return F.when(F.col("side") == 0, F.col(c)).otherwise(F.reverse(c))

    return pairs.select(word("text").alias("word"), word("node").alias("near"), "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms: word, root. Every round doubles the steps taken."""
    reached = keep(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = keep(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def group_variants(words: DataFrame, dominance: float = 2.0) -> DataFrame:
    """Each word (word, n) with its near words and the spelling it belongs to.

    ``n_near`` counts the words one letter away. ``form`` is the most frequent of them
    (of equals, the first in code point order), if it occurs at least ``dominance``
    times as often as the word, and ``form_n`` its count; else both are null. ``root``
    is where the forms lead in the end, or the word itself. An empty table gives an
    empty one.
    """
    words = keep(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    rows = words.join(best, "word", "left")
    leads = -F.col("best.less") >= F.col("n") * dominance
    rows = keep(rows.select("word", F.when(leads, F.col("best.near")).alias("form"), "n",
                            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                            F.when(leads, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(rows.where(F.col("form").isNotNull()))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


ship_with_tasks(__name__)
