"""Repeated lines leave all documents but the last, and come back when documents leave. All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.line_dedup import CuckooFilter, LineIndex

SHARED = "  All rights reserved by Nobody in Particular \t"


def _rows():
    rng = random.Random(3)
    lines = [f"this made-up line has the number {i}" for i in range(12)] + ["short", "", SHARED, SHARED.upper(), "é" * 19, "é" * 20]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 9))) for _ in range(60)]
    return list(enumerate([None, "", "\n\n", *texts, "x " * 200_000 + "\n" + SHARED]))


def _key(line):
    plain = line.strip(" \t\n\x0b\x0c\r")
    return "".join(c.lower() if c.isascii() else c for c in plain)


def _expected(rows, held=None):
    """The rule itself, line by line; only documents in ``held`` count."""
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= 20 and (held is None or i in held):
                holders.setdefault(_key(line), set()).add(i)
    out = {}
    for i, text in rows:
        if held is None or i in held:
            lines = (text or "").split("\n")
            stay = [x for x in lines if len(holders.get(_key(x), ())) < 3 or i == max(holders[_key(x)])]
            out[i] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    return out


def _cleaned(index, docs):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in index.clean(docs).collect()}


def test_lines_follow_the_rule_as_documents_join_and_leave(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    early, late = docs.where("doc_id < 40"), docs.where("doc_id >= 40")
    index = LineIndex.of(early)
    assert _cleaned(index, early) == _expected(rows, set(range(40)))
    both = index.add(late)
    assert _cleaned(both, docs) == _expected(rows)
    # Without the later documents everything is as it was before they came.
    assert _cleaned(both.remove(late), early) == _cleaned(index, early)


def test_odd_rows_and_other_columns_stay(spark):
    rows = [(None, SHARED, "a", 1), (1, SHARED, "b", 2), (1, SHARED, "b", 2), (2, SHARED, None, 3), (2, None, "c", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keys string, N_lines int")
    found = sorted(map(tuple, LineIndex.of(docs).clean(docs).collect()), key=str)
    # Rows that share an id are documents of their own; one without an id is never changed.
    assert found == sorted([(None, SHARED, "a", 1, 0), (1, "", "b", 1, 1), (1, "", "b", 1, 1), (2, SHARED, None, 1, 0),
                            (2, "", "c", 1, 0)], key=str)
    empty = docs.limit(0)
    assert LineIndex.of(empty).clean(empty).count() == 0


def test_a_full_filter_keeps_every_key_and_gives_up_removed_ones():
    keys = [np.random.default_rng(i).bytes(16) for i in range(3000)]
    made = CuckooFilter.holding(keys, spare=1.05)

    def held(some):
        return made.holds(np.frombuffer(b"".join(some), "<u8").reshape(-1, 2))

    assert held(keys).all()
    for key in keys[:1500]:
        made.remove(key)
    assert held(keys[1500:]).all() and held(keys[:1500]).mean() < 0.01


def test_many_filters_are_tested_in_groups(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.line_dedup.FILTER_BYTES", 20)
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = LineIndex.of(docs)
    assert len(list(index._suspects())) > 1
    assert _cleaned(index, docs) == _expected(rows)
    assert index.filters.where(F.octet_length("filter") > 64).count() == 0
