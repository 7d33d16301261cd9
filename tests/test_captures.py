"""Capture health labels and the JSON posting layouts, compared with SQL statements."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from talentlake.sources import captures as C
from tests.compare import assert_same

CASES = [
    (C.flag_blocked_pages_job, C.FLAG_BLOCKED_PAGES_SQL),
    (C.capture_health_job, C.CAPTURE_HEALTH_SQL),
    (C.ingest_search_pages_job, C.INGEST_SEARCH_PAGES_SQL),
    (C.ingest_feed_job, C.INGEST_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_json_must_be_one_whole_value(spark):
    texts = ['{"a":1}', '{"a":1,"a":2}', "[1]", "2", '{"a":1', '{"a":1}]', "1,2", "", " ", "1] x", '{"a":1},"b":2', None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(C.parse_json(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in found] == [True] * 4 + [False] * 8
