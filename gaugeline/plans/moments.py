"""Default reference timestamps and time ranges for the built-in queries."""

from datetime import UTC, datetime, timedelta

AS_OF = datetime(2025, 4, 3, 12, tzinfo=UTC)
SUBSCRIBED_AT = datetime(2025, 4, 3, 18, tzinfo=UTC)
STREAM_ENDS_AT = datetime(2025, 4, 4, 2, tzinfo=UTC)
SHOP_DASHBOARD_SPAN = timedelta(hours=48)
NIGHTLY_RUN_HOUR = 2


def get_nightly_run_times(as_of: datetime, num_runs: int) -> list[datetime]:
    """Return the last ``num_runs`` nightly run times at or before ``as_of``, oldest first."""
    latest_run_date = (as_of.astimezone(UTC) - timedelta(hours=NIGHTLY_RUN_HOUR)).date()
    latest_run_time = datetime(
        latest_run_date.year,
        latest_run_date.month,
        latest_run_date.day,
        NIGHTLY_RUN_HOUR,
        tzinfo=UTC,
    )
    return [
        latest_run_time - timedelta(days=days_ago)
        for days_ago in reversed(range(num_runs))
    ]
