"""Helpers for checking job output against hand-calculated expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

from rentmart.jobs import JOBS


def plain(value):
    """Convert dates and timestamps to strings and round numbers to six decimals, so expected rows are easy to write."""
    if isinstance(value, date):
        return str(value)
    return round(float(value), 6) if isinstance(value, Decimal | float) else value


def collect_sorted_rows(df):
    """Collect a DataFrame as tuples normalized by :func:`plain`, sorted with nulls first."""
    rows = [tuple(map(plain, row)) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_jobs_concurrently(spark, folder, job_names):
    """Run the named jobs concurrently to save time.

    Return a function that maps a job name to its :func:`collect_sorted_rows` result.
    """
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda job: collect_sorted_rows(job(spark, folder)), JOBS[name]
            )
            for name in job_names.split()
        }
    return lambda name: futures[name].result()
