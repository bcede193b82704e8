"""Console line parsing, API publishing and field renaming on rows built here."""

import datetime as dt
import json

from ledgerline.operators import ingest

T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def test_keyed_lines(spark):
    # Made-up console files for the test.
    rows = [
        ("console/salesmen/2026-03-01/load-1.txt", 1, "kafka-console-producer --topic salesmen"),
        ("console/salesmen/2026-03-01/load-1.txt", 2, "# a comment"),
        ("console/salesmen/2026-03-01/load-1.txt", 3, "   "),
        ("console/salesmen/2026-03-01/load-1.txt", 4, '1|{"id": 1, "name": "A|B"}\r'),
        ("console/salesmen/2026-03-01/load-1.txt", 5, '2 |{"id": 2, "name": "C"}  '),
        ("console/sales/2026-03-01/load-2.txt", 1, ' {"salesman_id": 1, "product_id": 2, "price": 3}'),
        ("console/products/2026-03-01/load-3.txt", 1, '7|{"id": 7, "na'),
        ("console/products/2026-03-01/load-3.txt", 2, ""),
    ]
    got = {(r.path[-10:], r.line_no): (r.topic, r.key, r.value, r.ok)
           for r in ingest.keyed_lines(_lines(spark, rows)).collect()}
    assert got == {
        ("load-1.txt", 1): ("salesmen", None, None, False),
        ("load-1.txt", 4): ("salesmen", "1", '{"id": 1, "name": "A|B"}', True),
        ("load-1.txt", 5): ("salesmen", "2 ", '{"id": 2, "name": "C"}  ', True),
        ("load-2.txt", 1): ("sales", None, ' {"salesman_id": 1, "product_id": 2, "price": 3}', True),
        ("load-3.txt", 1): ("products", "7", '{"id": 7, "na', True),
    }
    loaded = {(r.path[-10:], r.line_no): r.loaded for r in ingest.load_lines(_lines(spark, rows)).collect()}
    assert loaded == {("load-1.txt", 1): False, ("load-1.txt", 4): True, ("load-1.txt", 5): True,
                      ("load-2.txt", 1): True, ("load-3.txt", 1): False}


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, T + dt.timedelta(seconds=i), "POST", p, b) for i, p, b in rows],
        "request_id bigint, received_at timestamp, method string, path string, body string",
    )


def test_publish_api_records(spark):
    reqs = _requests(spark, [
        (1, "/sales/sale", '{"salesmanId": 1, "productId": 2, "price": 3.50, "clientRef": "x"}'),
        (1, "/sales/sale", '{"salesmanId": 1, "productId": 2, "price": 3.50, "clientRef": "x"}'),
        (2, "/sales/sale", '{"salesman_id": 1, "product_id": 2, "price": 3}'),
        (3, "/sales/sale", '{"salesmanId": 1'),
        (4, "/sales/products", '{"id": 7, "name": "Pen"}'),
        (5, "/sales/salesman", '{"id": null, "name": "Nobody"}'),
        (6, "/sales/salesman", '{"id": 9}'),
    ])
    got = {r.request_id: (r.topic, r.key, json.loads(r.value))
           for r in ingest.published_records(reqs).collect()}
    assert got == {
        1: ("sales", None, {"salesman_id": 1, "product_id": 2, "price": 3.5}),
        2: ("sales", None, {"price": 3}),
        4: ("products", "7", {"id": 7, "name": "Pen"}),
        6: ("salesmen", "9", {"id": 9}),
    }


def test_rename_fields(spark):
    reqs = _requests(spark, [
        (1, "/sales/sale", '{"salesmanId": 1, "clientRef": {"innerKey": [{"deepName": 1}]}, "price": 2}'),
        (2, "/sales/sale", "not json"),
    ])
    rows = ingest.snake_case_bodies(reqs).collect()
    assert len(rows) == 1
    assert json.loads(rows[0].value) == {"salesman_id": 1, "client_ref": {"inner_key": [{"deep_name": 1}]}, "price": 2}
    assert rows[0].fields == ["client_ref", "price", "salesman_id"]
