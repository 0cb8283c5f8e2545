"""Reading the original CSV and JSON layouts.  All lines are made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest

from ratecraft.sources.text_files import import_table


def put(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_truth_keeps_line_order_and_drops_headers(spark, work):
    put(work, "val_ratings.csv", "user_id,business_id,stars\nu2,b1,4.0\nuser_id,business_id,stars\n u1,b 1,\nu2,b1,5.0\n")
    rows = import_table(spark, work, "val_ratings", f"{work}/out").orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [(1, "u2", "b1", 4.0), (2, " u1", "b 1", None), (3, "u2", "b1", 5.0)]


def test_predictions_with_spaced_header(spark, work):
    put(work, "predictions.csv", "user_id, business_id, prediction\nu1,b1,3.25\nu1,b2,NaN\n")
    rows = import_table(spark, work, "predictions", f"{work}/out").orderBy("line_no").collect()
    assert [(r.line_no, r.business_id, str(r.prediction)) for r in rows] == [(1, "b1", "3.25"), (2, "b2", "nan")]


def test_json_maps_and_missing_fields(spark, work):
    put(work, "checkins.json", '{"business_id": "b1", "time": {"Fri-0": 2, "Sat-3": 1}}\n{"business_id": "b2"}\n')
    rows = import_table(spark, work, "checkins", f"{work}/out").collect()
    assert {r.business_id: r.time for r in rows} == {"b1": {"Fri-0": 2, "Sat-3": 1}, "b2": None}


def test_malformed_json_stops_the_import(spark, work):
    put(work, "tips.json", '{"user_id": "u1", \n')
    with pytest.raises(Exception, match="(?i)malformed"):
        import_table(spark, work, "tips", f"{work}/out")


@pytest.mark.parametrize("line", ["u1,b1,four", "u1,b1"])
def test_malformed_csv_stops_the_import(spark, work, line):
    put(work, "train_ratings.csv", f"user_id,business_id,stars\nu1,b1,4.0\n{line}\n")
    with pytest.raises(Exception, match=f"malformed line in train_ratings: {line}"):
        import_table(spark, work, "train_ratings", f"{work}/out")
