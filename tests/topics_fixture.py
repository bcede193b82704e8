"""Builders for small topic tables written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

TOPIC_ARROW = pa.schema([
    ("key", pa.string()), ("value", pa.string()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


class Topics:
    """Collects records per topic; offsets rise per partition in the order records are added."""

    def __init__(self):
        self.rows = {"sale_topic": [], "salesman_topic": [], "product_topic": []}
        self._next = {}

    def _add(self, table, topic, key, value, minutes, partition=0, offset=None):
        if offset is None:
            offset = self._next.get((table, partition), 0)
        self._next[(table, partition)] = offset + 1
        self.rows[table].append((key, value, topic, partition, offset, at(minutes), 0))
        return self

    def sale(self, minutes, salesman_id, product_id, price, partition=0, raw=None, key=None, null_value=False):
        value = None if null_value else raw if raw is not None else (
            '{"salesman_id": %s, "product_id": %s, "price": %s}' % (salesman_id, product_id, price)
        )
        return self._add("sale_topic", "sales", key, value, minutes, partition)

    def salesman(self, minutes, key, ident=None, name=None, delete=False, raw=None):
        value = None if delete else (raw if raw is not None else json.dumps({"id": ident, "name": name}))
        return self._add("salesman_topic", "salesmen", key, value, minutes)

    def product(self, minutes, key, ident=None, name=None, delete=False, raw=None):
        value = None if delete else (raw if raw is not None else json.dumps({"id": ident, "name": name}))
        return self._add("product_topic", "products", key, value, minutes)

    def copy_last_sale(self):
        self.rows["sale_topic"].append(self.rows["sale_topic"][-1])
        return self

    def write(self, folder: str) -> str:
        for table, rows in self.rows.items():
            cols = list(zip(*rows)) if rows else [[] for _ in TOPIC_ARROW]
            arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, TOPIC_ARROW)]
            pq.write_table(pa.Table.from_arrays(arrays, schema=TOPIC_ARROW), os.path.join(folder, f"{table}.parquet"))
        return folder


def golden(folder: str) -> str:
    """A small sample data set: five salesmen, four product keys (three share id 1), ten sales."""
    t = Topics()
    for i, name in enumerate(["Charles", "Sarah", "Peter", "Leonard", "Louise"], start=1):
        t.salesman(0, str(i), i, name)
    t.product(1, "1", 1, "iPhone").product(1, "2", 1, "XBox").product(1, "3", 1, "Nintendo Switch")
    t.product(1, "4", 6, "iPad")
    sales = [(1, 1, "1000"), (2, 1, "2000"), (3, 1, "4000"), (4, 1, "500"), (1, 3, "800"), (2, 3, "2500"),
             (3, 4, "9000.0"), (4, 4, "1200.0"), (5, 1, "500"), (2, 4, "90000")]
    for i, (s, p, price) in enumerate(sales):
        t.sale(10 + i, s, p, price)
    return t.write(folder)
