"""Near words and their groups against comparing all pairs. All words are made up."""

import random
from collections import Counter

from ledgerline.llm import spelling_variants


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _words():
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 8))) for _ in range(150)}
    # Long words have labels of several letters; edits fall on every place of them.
    long = "".join(rng.choices("abcdefgh", k=90))
    words |= {long} | {long[:i] + "x" + long[i + 1:] for i in range(0, 90, 7)} | {long[:i] + long[i + 1:] for i in range(1, 90, 9)}
    words |= {long + "y", "z" + long, "b" * 40, "b" * 41, "b" * 43}
    return {w: rng.choice([1, 2, 3, 4, 7, 8, 50]) for w in words}


def test_groups_equal_those_of_comparing_all_pairs(spark):
    counts = _words()
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best
    expected = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        expected.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert set(map(tuple, spelling_variants.group_variants(words).collect())) == expected


def test_runs_of_letters_are_counted_in_whole_texts(spark):
    texts = [None, "", "Été été ÉTÉ", "don't DON'T 漢a×b", "word " * 30_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {r.word: r.n for r in spelling_variants.count_words(docs).collect()}
    assert found == Counter({"Été": 1, "été": 1, "ÉtÉ": 1, "don": 2, "t": 2, "a×b": 1, "word": 30_000})


def test_no_words_give_no_rows(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
