"""Missing tables read as empty; storage that fails does not."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from conftest import tables_dir
from ratecraft.plans import  streams
from ratecraft.sources.storage import exists, run_dir
from ratecraft.streaming import jobs as S

QUICK = {"maxIter": 3, "maxDepth": 3, "stepSize": 0.3, "seed": 1}


def test_only_a_missing_path_is_an_empty_changelog(spark):
    missing = run_dir(spark, "nothing")
    assert not exists(spark, missing)
    assert S.changelog_table(spark, missing, ["user_id", "business_id"], S.TIP_LIKES_SCHEMA).count() == 0
    with pytest.raises(Py4JJavaError):
        S.changelog_table(spark, "nofs://x/y", ["user_id", "business_id"], S.TIP_LIKES_SCHEMA)


def test_evaluation_report_is_replaced_after_each_batch(spark):
    report = streams.stream_evaluate_predictions(spark, tables_dir("sf0.001"))
    assert "_report" in report.inputFiles()[0] and report.count() == 1
