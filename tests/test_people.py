"""People records written by hand, with numbers and text that a parser would smooth over."""

import pytest

from routecast.sources.people import json_scan


@pytest.mark.parametrize("body,expected", [
    ('{"name":"A","age":34.50}', ("A", None, "34.50", False)),
    ('{"age":1e2}', (None, None, "1e2", False)),
    ('{"age" : 41 , "address":{"age":7}}', (None, 41, "41", False)),
    ('{"address":{"age":7.0},"age":8.10}', (None, None, "8.10", False)),
    ('{"age":"34.50"}', (None, None, "34.50", False)),
    (' {"age":null}\n', (None, None, None, False)),
    ('{"age":5} x', (None, None, None, True)),
    ('{"age":5}{"age":6}', (None, None, None, True)),
    ('{"age":5},{"age":6}', (None, None, None, True)),
    ('{"age":5},null', (None, None, None, True)),
    ("[1]", (None, None, None, True)), ('{"ag', (None, None, None, True)), ("", (None, None, None, True)), (None, (None, None, None, True)),
])
def test_json_scan(spark, body, expected):
    row = json_scan(spark.createDataFrame([(1, body)], "record_id long, body string")).first()
    assert (row.name, row.age, row.age_raw, row.is_corrupt) == expected
