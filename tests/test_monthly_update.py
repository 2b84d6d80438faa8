"""The latest trip added to the stored archive gives the archive of all trips."""

import glob
import os
from loggerlake.plans import ingest_jobs as I
from loggerlake.plans import update_jobs as U
from tests.support import rows_of


def test_changes_of_a_made_up_series(spark):
    key, schema = ("level", "S", "p"), "source string, station string, parameter string, ts int, value double, warning string"
    before = [(*key, 1, 1.0, None), (*key, 2, None, None), (*key, 3, 3.0, "a"), (*key, 4, 4.0, None), ("soil", "T", "q", 1, None, None)]
    after = [(*key, 1, 1.0, None), (*key, 2, None, None), (*key, 3, 3.0, None), (*key, 5, None, None), ("soil", "T", "q", 1, None, None)]
    found = U.series_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert [tuple(r) for r in found] == [(*key, 1, 1, 1, 3, 5)]
