"""Provider files in folders give what the same texts give in a table, however large files are cut."""

from __future__ import annotations

import os
import random

import pytest

from helpers import assert_same_rows
from marketframe.operators import bars
from marketframe.plans import ingest
from marketframe.plans.warehouse import Warehouse
from marketframe.sources import folders

HEADER = "Date,Open,High,Low,Close,Volume"


def made_up_downloads() -> dict[str, str]:
    """File names and texts: a long file with gaps and the awkward shapes that providers send."""
    random.seed(8)
    days = [f"{2000 + i // 336}-{1 + i // 28 % 12:02d}-{1 + i % 28:02d}" for i in range(4000)]
    long = "\n".join(f"{day},1,2,0.5,{random.choice(['1.5', '', '2'])},{i}" + "\n" * (i % 7 == 0) for i, day in enumerate(days))
    return {
        "long.us.csv": f"{HEADER}\n{long}\n",
        " Sub.US.CSV": "﻿Close,Date,Volume,Open,Low,High\r\n10,2026-05-01,7,9,8,11\r\n\r\n12,2026-05-02,,9,8,13",
        "symbol=a+b%2Fc.us/part-0": f"{HEADER}\n2026-05-01,1,2,1,1.5,3\n",
        "nodata.us.csv": "No data",
        "empty.us.csv": "\n",
    }


@pytest.fixture
def folder(spark, warehouse_root):
    for at, (name, text) in enumerate(made_up_downloads().items()):
        path = os.path.join(warehouse_root, "bars", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as file:
            file.write(text)
        os.utime(path, (1_700_000_000 + at // 2, 1_700_000_000 + at // 2))
    return f"{warehouse_root}/bars"


@pytest.mark.parametrize("split_bytes", ["128m", "3000b"])
def test_a_folder_equals_its_texts(spark, folder, split_bytes):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        files = folders.read_bar_folder(spark, folder, 150)
        rows = files.select("file_id", "fetched_at", "symbol").collect()
        assert len({row.file_id for row in rows}) == len(rows) == 5
        symbols = {"long.us", " Sub.US", "a+b/c.us", "nodata.us", "empty.us"}
        assert {row.symbol for row in rows} == symbols
        assert [r.file_id for r in sorted(rows, key=lambda r: r.fetched_at)][0] == min(r.file_id for r in rows)
        texts = dict(zip(["long.us", " Sub.US", "a+b/c.us", "nodata.us", "empty.us"], made_up_downloads().values()))
        table = spark.createDataFrame(
            [(row.file_id, row.fetched_at, row.symbol, None, None, None, None, 150, texts[row.symbol]) for row in rows],
            "file_id long, fetched_at timestamp, symbol string, asset_id string, asset_class string, region string, "
            "currency string, bar_limit int, content string",
        )
        assert bars.bars_tail(files).count() == 153
        for operator in (bars.bars_tail, bars.bars_to_observations, bars.catalog_from_bars, bars.daily_bars_load_report):
            assert_same_rows(operator(table).toPandas(), operator(files).toPandas())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_folder_is_loaded_once(spark, folder, warehouse_root):
    wh = Warehouse(spark, f"{warehouse_root}/wh")
    for _ in range(2):
        report = ingest.ingest_daily_bars(wh, folders.read_bar_folder(spark, folder))
        assert {row.status for row in report.collect()} == {"loaded", "rejected"}
        assert wh.read("observations").count() == 101
