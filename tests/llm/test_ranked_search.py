"""Ranked search against scoring every document for every query. All texts are made up."""

import math
import random
import re
from collections import Counter

from ledgerline.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def _expected(docs, queries, k):
    bags = [(i, Counter(_terms(t))) for i, t in docs]
    filled, total = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    holders = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in queries:
        scores = []
        for i, bag in bags:
            m = 10 + 90 * sum(bag.values()) * filled // total
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(_terms(text)) if bag[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, place, i, -score) for place, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _corpus():
    rng = random.Random(5)
    words = ["Über", "straße", "a1", "b-c", "D", "e", "漢字", "f_g", "hidden", "IT'S", "Z"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 12))) for _ in range(80)]
    # Copies, the same words in another order, and odd rows; one id twice and one missing.
    texts += [texts[0]] * 15 + [" ".join(reversed(texts[1].split()))] + [None, "", "?!", "e " * 50_000]
    docs = [(i * 7 % 101, t) for i, t in enumerate(texts)] + [(5, "hidden e"), (5, "hidden e"), (None, "hidden")]
    queries = [(1, "über e a1"), (2, "nowhere"), (3, None), (4, "HIDDEN hidden c"), (5, "漢字 its it's d")]
    return docs, queries


def test_ranks_equal_those_of_scoring_every_document(spark, monkeypatch):
    docs, queries = _corpus()
    tables = (spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
              spark.createDataFrame(queries, "item_id long, text string"))
    for k, together in ((10, 50_000), (3, 4)):
        monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", together)
        found = ranked_search.search(*tables, k=k).select("item_id", "rank", "doc_id", "score")
        assert sorted(map(tuple, found.collect())) == _expected(docs, queries, k)


def test_alike_documents_form_one_class(spark):
    docs = spark.createDataFrame([(i, "Same words, here!" if i % 2 else "here same WORDS other") for i in range(40)],
                                 "doc_id long, text string")
    bags = ranked_search._bags(docs, "text", {b"same": 0, b"here": 1}).withColumnRenamed("n", "factor")
    classes = ranked_search._classes(bags, 3).collect()
    assert sorted(r.docs for r in classes) == [[0, 2, 4], [1, 3, 5]]


def test_no_documents_or_no_queries_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0
