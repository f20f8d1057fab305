"""Play-session jobs against check SQL on the test tables (regular and odd rows)."""

from __future__ import annotations

import pytest

from sessioncast.plans import play_sessions as P
from sessioncast.plans import play_sessions_sql as Q
from sessioncast.plans import top_user as T
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (P.sessionize_plays, Q.SESSIONIZE_PLAYS_SQL),
    (P.session_totals_per_user, Q.SESSION_TOTALS_PER_USER_SQL),
    (P.top_users_with_ties, Q.TOP_USERS_WITH_TIES_SQL),
    (P.daily_sessions_all_users, Q.DAILY_SESSIONS_ALL_USERS_SQL),
    (P.dense_daily_sessions_shared_calendar, Q.DENSE_DAILY_SESSIONS_SHARED_CALENDAR_SQL),
    (P.dense_daily_sessions_per_user_span, Q.DENSE_DAILY_SESSIONS_PER_USER_SPAN_SQL),
    (P.daily_active_listeners, Q.DAILY_ACTIVE_LISTENERS_SQL),
    (P.listener_activity_summary, Q.LISTENER_ACTIVITY_SUMMARY_SQL),
    (P.session_summary, Q.SESSION_SUMMARY_SQL),
    (P.sessions_crossing_midnight, Q.SESSIONS_CROSSING_MIDNIGHT_SQL),
    (P.session_size_histogram, Q.SESSION_SIZE_HISTOGRAM_SQL),
    (P.session_gap_sensitivity, Q.SESSION_GAP_SENSITIVITY_SQL),
    (P.hourly_session_starts, Q.HOURLY_SESSION_STARTS_SQL),
    (T.top_user_daily_sessions, Q.TOP_USER_DAILY_SESSIONS_SQL),
    (T.top_user_series_validation, Q.TOP_USER_SERIES_VALIDATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)
