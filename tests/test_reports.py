"""Reports over the star and posting operators, each compared with its SQL statement."""

from __future__ import annotations

import pytest

from talentlake.operators import postings as P
from talentlake.plans import reports as R
from tests.compare import assert_same

CASES = [
    (R.postings_by_title_job, R.POSTINGS_BY_TITLE_SQL),
    (R.salary_ladder_job, R.SALARY_LADDER_SQL),
    (R.salary_ranking_job, R.SALARY_RANKING_SQL),
    (R.skill_demand_job, R.SKILL_DEMAND_SQL),
    (R.top_skills_job, R.TOP_SKILLS_SQL),
    (R.skill_cooccurrence_job, R.SKILL_COOCCURRENCE_SQL),
    (R.skill_trend_monthly_job, R.SKILL_TREND_MONTHLY_SQL),
    (R.postings_by_company_job, R.POSTINGS_BY_COMPANY_SQL),
    (R.weekly_trend_job, R.WEEKLY_TREND_SQL),
    (R.postings_by_region_job, R.POSTINGS_BY_REGION_SQL),
    (R.postings_by_platform_job, R.POSTINGS_BY_PLATFORM_SQL),
    (R.remote_share_by_role_month_job, R.REMOTE_SHARE_BY_ROLE_MONTH_SQL),
    (R.latest_postings_job, R.LATEST_POSTINGS_SQL),
    (R.duplicate_loads_job, R.DUPLICATE_LOADS_SQL),
    (R.skills_by_role_job, R.SKILLS_BY_ROLE_SQL),
    (R.hiring_companies_by_month_job, R.HIRING_COMPANIES_BY_MONTH_SQL),
    (P.add_keys_job, P.ADD_KEYS_SQL),
    (P.dedupe_first_job, P.DEDUPE_FIRST_SQL),
    (P.cap_per_group_job, P.CAP_PER_GROUP_SQL),
    (P.search_postings_job, P.SEARCH_POSTINGS_SQL),
    (P.skip_sent_job, P.SKIP_SENT_SQL),
    (P.skip_processed_job, P.SKIP_PROCESSED_SQL),
    (P.filter_relevant_titles_job, P.FILTER_RELEVANT_TITLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
