"""CSV exports of reports."""

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame

from rentmart.operators.frames import is_small
from rentmart.sources.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output: str | None, name: str) -> str:
    """Write ``df`` in its current order to a new timestamped folder under ``output/name`` and return the path."""
    export_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    folder = f"{resolve_output_folder(df.sparkSession, output)}/{name}/{export_id}"
    df.write.options(**CSV_FORMAT).csv(folder)
    log.info("exported %s to %s", name, folder)
    return folder


def export_csv(
    report: DataFrame, output: str | None, name: str, *sort_columns: Column | str
) -> DataFrame:
    """Export a report sorted by ``sort_columns`` and return the sorted rows, computing the report only once.

    A small report is written as one file. A large one is split into several, whose names follow the sort order.
    """
    df = materialize(report)
    sorted_df = (df.coalesce(1) if is_small(df) else df).orderBy(*sort_columns)
    write_csv(sorted_df, output, name)
    return sorted_df
