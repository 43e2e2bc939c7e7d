"""JSON payload rows and payload validation on hand-built bodies."""

from __future__ import annotations

from quarry.plans import exchanges
from quarry.sources.web import json_array_rows, json_elements

# Bodies made up for the test: an object, a cut-off array, an empty array,
# leading white space, a missing body, and a valid array.
BODIES = [
    (1, '{"a":1}'),
    (2, '[{"a":1},{"a":'),
    (3, "[]"),
    (4, ' \n [{"a":3}]'),
    (5, None),
    (6, '[{"a":4},{"b":5},{"a":"x"}]'),
]


def test_array_rows_only_from_real_arrays(spark):
    df = spark.createDataFrame(BODIES, "id long, body string")
    got = sorted(tuple(r) for r in json_array_rows(df, "body", "a INT", keep=["id"]).collect())
    assert got == [(4, 0, 3), (6, 0, 4), (6, 1, None), (6, 2, None)]


def test_every_valid_body_is_read_whole(spark):
    # A key repeated in one object, mixed elements, text after the value, single quotes.
    bodies = ['[{"a":1,"a":2}]', '[1,null,{"a":3},[4]]', '[{"a":1}] [2]', "[{'a':1}]", '[{"a":01}]']
    df = spark.createDataFrame(list(enumerate(bodies)), "id long, body string")
    rows = json_array_rows(df, "body", "a INT", keep=["id"])
    assert sorted((r.id, r.pos) for r in rows.collect()) == [(0, 0), (1, 0), (1, 1), (1, 2), (1, 3)]
    # 140 million characters in eight elements.
    element = """concat('{"a":5,"b":"', repeat('x', 17500000), '"}')"""
    large = spark.range(1).selectExpr(f"concat('[', array_join(array_repeat({element}, 8), ','), ']') AS body")
    assert large.select(json_elements("body").alias("e")).selectExpr("size(e)").first()[0] == 8


def test_exchange_quarantine_matches_rows(spark):
    rows = [(i, None, f"src{i}", b) for i, b in BODIES if b is not None]
    df = spark.createDataFrame(rows, "payload_id long, fetched_at timestamp_ntz, source string, body string")
    bad = sorted(r.payload_id for r in exchanges.bad_payloads(df).collect())
    assert bad == [1, 2]
    listed = {r.payload_id for r in exchanges.exchange_rows(df).collect()}
    assert listed == {4, 6}
    one_pass = exchanges.listing_with_refusals(df)
    assert sorted(r.payload_id for r in one_pass.where("NOT readable").collect()) == bad
    listing = one_pass.where("readable").select(*exchanges.flat_listing(exchanges.exchange_rows(df)).columns)
    assert sorted(listing.collect()) == sorted(exchanges.flat_listing(exchanges.exchange_rows(df)).collect())


# Country payloads made up for the test: errors reported, response missing,
# response not an array, an array at the top level, cut-off text, and a good one.
COUNTRY_BODIES = [
    (1, '{"errors": ["quota exceeded"], "response": []}'),
    (2, '{"errors": []}'),
    (3, '{"errors": [], "response": {"country": "A"}}'),
    (4, '[{"response": []}]'),
    (5, '{"errors": [], "response": [{"continent": "Asia", "country": "A"'),
    (
        6,
        '{"errors": [], "response": [{"continent": "Asia", "country": "A", "population": 1, '
        '"cases": {"new": null, "total": 5}, "deaths": {"new": null, "total": null}, '
        '"day": "2025-01-01", "time": "2025-01-01T00:00:00+00:00"}, '
        '{"continent": "Asia", "country": "B", "population": null, "cases": {}, "deaths": {}, '
        '"day": "2025-01-01", "time": "x"}]}',
    ),
]
