"""Uploaded files and batches with differing columns, on small made-up files."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from fieldwork.operators import quality, sampling
from fieldwork.plans import payments

FILES = {
    "a.csv": 'id,x,note,y\n9007199254740993,1.5,"said ""no"", twice",\n2,NaN,b,7\n3,1\n',
    "b.CSV": "y,x,id\n4,oops,5\n",
    "c [1].csv": "id,x,y\n6,1,2\n",
    "d.json": json.dumps([{"id": 9007199254740993, "x": 0.1, "y": None, "z": "a, \"y\": b"}, {"id": 8, "x": "2.5", "y": 3}]),
    "e.json": json.dumps([{"id": 1, "x": 2, "z": "\"y\": 1"}]),
    "f.json": '[{"id": 1, "x": 2, "y": 3}, {"id": 2,',
    "g.csv": "id,y\n1,2\n",
    "h.csv": "",
    "i.txt": "id,x,y\n1,2,3\n",
    "j": "id,x,y\n1,2,3\n",
}


def test_shuffled_rows_have_every_position(spark, tmp_path):
    rows = spark.range(5000).withColumn("x", F.col("id") % 7)
    for k, parts in enumerate((3, 40)):
        found = sampling.shuffle_rows(rows.repartition(parts), "id", str(tmp_path / str(k)), seed=7).collect()
        by_place = [r.id for r in sorted(found, key=lambda r: r.position)]
        assert sorted(r.position for r in found) == list(range(1, 5001))
        assert by_place == [r.id for r in rows.orderBy(sampling.hash_order("id", 7), "id").collect()]
    assert sampling.shuffle_rows(rows.where("false"), "id", str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("rows, shortfall", [("txn_id < 4", "5 rows"), ("class = 0", "2 classes")])
def test_small_training_data_is_refused_unwritten(spark, small_dir, tmp_path, rows, shortfall):
    table = spark.read.parquet(os.path.join(small_dir, "transactions.parquet"))
    ids = table.where("class IN (0, 1)").select("txn_id").distinct().orderBy("txn_id").limit(4)
    few = table.join(ids, "txn_id").select(table.columns) if "txn_id" in rows else table.where(rows)
    few.write.parquet(str(tmp_path / "transactions.parquet"))
    with pytest.raises(quality.TooFewRows, match=shortfall):
        payments.prepare_training_matrix(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
