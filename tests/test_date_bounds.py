"""The default date range is read without writing the dashboard base."""

from glob import glob

from ordermart.plans import dashboard_jobs
from ordermart.session import checkpoint_root


def test_date_bounds_writes_no_base(spark, tables_dir):
    bases = checkpoint_root(spark).removeprefix("file:") + "/ordermart/dashboard-wide-*"
    before = glob(bases)
    assert dashboard_jobs.date_bounds(spark, tables_dir).first()["min_date"] is not None
    assert glob(bases) == before
