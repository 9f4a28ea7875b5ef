"""Which texts count as one JSON object."""

from __future__ import annotations

import pytest

from reelflow.functions.text import json_object
from pyspark.sql import functions as F

OBJECTS = ['{}', '{"a":"1"}', ' {"a":{"b":[1,2]},"c":null} ', '{"whole":"1"}', '{"v":1,"whole":2}', '{"a":"}],{"}']
OTHERS = [
    '', '1', '"a"', 'null', '[{"a":"1"}]', '{"a":"1"', '{"a":"1"}}', '{"a":"1"},"b":2', '{"a":"1"},"whole":1', '{"a":1},{"b":2}',
    '{"a":1}]', '{"a":1},{"whole":"1"}]', '{"a":"1"},"whole":1}', "{'a':'1'}", '{"a":NaN}', '{"a":1} x', '{"a":1}{"b":2}', '{a:1}',
]


@pytest.mark.parametrize("kind", ["map<string,string>", "variant"])
def test_only_single_objects(spark, kind):
    texts = spark.createDataFrame([(t,) for t in [*OBJECTS, *OTHERS, None]], "t string")
    accepted = texts.where(json_object(F.col("t"), kind).isNotNull()).collect()
    assert [r.t for r in accepted] == OBJECTS
