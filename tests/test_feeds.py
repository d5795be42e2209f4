import pytest

from lumen.plans import feeds
from tests.helpers import assert_matches_sql

CASES = [
    (feeds.expense_report_job, feeds.EXPENSE_REPORT_SQL),
    (feeds.dispatch_weekday_totals, feeds.DISPATCH_WEEKDAY_TOTALS_SQL),
    (feeds.dispatch_daily_filled, feeds.DISPATCH_DAILY_FILLED_SQL),
    (feeds.travel_rankings, feeds.TRAVEL_RANKINGS_SQL),
    (feeds.top_video_categories, feeds.TOP_VIDEO_CATEGORIES_SQL),
    (feeds.top_rated_videos, feeds.TOP_RATED_VIDEOS_SQL),
    (feeds.passenger_mean_age, feeds.PASSENGER_MEAN_AGE_SQL),
    (feeds.passenger_group_counts, feeds.PASSENGER_GROUP_COUNTS_SQL),
    (feeds.incident_categories, feeds.INCIDENT_CATEGORIES_SQL),
    (feeds.call_time_parts, feeds.CALL_TIME_PARTS_SQL),
    (feeds.publish_lines, feeds.PUBLISH_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_feed_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_matches_sql(job(spark, d), d, sql)
