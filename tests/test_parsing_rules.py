"""What counts as a JSON object, an ISO time and a payload body, on texts made up for the tests; and complete ranks."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketframe.functions.json_values import is_json_object, json_number, keep_last_of_repeated_keys
from marketframe.functions.symbols import normalize_symbol
from marketframe.functions.times import parse_iso_instant
from marketframe.operators import temporal


@pytest.fixture(autouse=True)
def json_setting(spark):
    keep_last_of_repeated_keys(spark)


def test_an_object_stands_alone_and_has_double_quotes(spark):
    good = ['{"close":1}', "{}", ' {"a":{"b":1,"b":2},"close":3}\n', '{"a":1,"a":2}']
    bad = [
        '{"close":1} x', '{"close":1}{"b":2}', '{"a":1},{"b":2}', '{"close":1}] x', '{"a":1},{":end":0}] x', '{"a":1}]',
        "{'close':1}", "[]", "null", "", None,
    ]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in rows.select(is_json_object("t")).collect()] == [True] * len(good) + [False] * len(bad)


def test_a_value_beside_a_repeated_key_is_read(spark):
    rows = spark.createDataFrame([('{"a":{"b":1,"b":2},"close":3.5,"text":"3.5"}',)], "t string")
    assert rows.select(json_number("t", "close"), json_number("t", "text")).first()[:] == (3.5, None)


def test_symbols_lose_all_white_space_around_them(spark):
    rows = spark.createDataFrame([("\u00a0\t aB c.Us\u3000\x1f\n",), ("\u2003",)], "s string")
    assert [r[0] for r in rows.select(normalize_symbol(F.col("s"))).collect()] == ["ab c.us", ""]


def test_times_may_lack_seconds_and_spell_the_zone_small(spark):
    texts = ["2026-01-01T10:00", "2026-01-01T10:00z", "2026-01-01T12:00+02:00", "2026-01-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_instant(F.col("t")))
    assert [r[0] for r in rows.collect()] == [datetime(2026, 1, 1, 10)] * 3 + [None]


def test_every_row_gets_its_own_rank(spark):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = spark.range(50_000).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 20).alias("wide"))
        ranked = temporal.global_rank(rows.repartition(64, "wide"), F.desc("id"))
        wrong = ranked.where(F.col("list_rank") != 49_999 - F.col("id")).count()
        assert (ranked.count(), wrong) == (50_000, 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
