"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import inspect

import pytest

from repopulse import jobs
from repopulse.oracles import ORACLE_SQL
from tests.compare import assert_same, shift_window_sql
from tests.conftest import data_dir

# Queries whose statement depends on the look-back window: they take an ``as_of``.
def _takes_as_of(name: str) -> bool:
    parameters = inspect.signature(getattr(jobs, name)).parameters
    return "as_of" in parameters or "window" in parameters


# Without a day count, these two cover all time and have no time in their statement.
WINDOWED = sorted(n for n in ORACLE_SQL if _takes_as_of(n) and n not in {"pr_state_summary", "issue_state_summary"})
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, root), root, ORACLE_SQL[name])


@pytest.mark.parametrize("back_days", [125, 700])
@pytest.mark.parametrize("name", WINDOWED)
def test_windowed_query_matches_reference_sql_at_earlier_as_of(spark, name, back_days):
    """The default window lies after the data; moving as_of back makes every window populated."""
    root = data_dir("odd")
    as_of = DEFAULT_AS_OF - dt.timedelta(days=back_days)
    assert_same(getattr(jobs, name)(spark, root, as_of=as_of), root, shift_window_sql(ORACLE_SQL[name], back_days))


WEEKLY = {
    "backlog_resampled": "BACKLOG_RESAMPLED_WEEKLY_SQL",
    "churn_resampled": "CHURN_RESAMPLED_WEEKLY_SQL",
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(WEEKLY))
def test_weekly_resampling_over_all_time(spark, name, scale):
    from repopulse.operators import trends
    root = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, root, days=None), root, getattr(trends, WEEKLY[name]))
