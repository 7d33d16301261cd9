"""Bronze, silver, cleaning, extraction and enrichment queries compared with their SQL statements."""

from __future__ import annotations

import pytest

from talentlake.operators import cleaning, extraction, warehouse
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_enrich_sector_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    df = warehouse.enrich_sector(
        spark.read.parquet(f"{root}/silver_postings.parquet"), spark.read.parquet(f"{root}/company_catalog.parquet")
    )
    assert_same(df, root, warehouse.ENRICH_SECTOR_SQL)
