"""Find data that no table references any more. Deletion is left to the operator's retention job."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from rentmart.sources.files import Location
from rentmart.sources.tables import Table

# The default delivery folder for marts, and its subfolder for temporary writes and replaced versions.
DEFAULT_DESTINATION = "consumers"
TRASH_FOLDER = "_set_aside"


def find_tables(spark: SparkSession, folder: str) -> Iterator[Table]:
    """Recursively yield every stored table in ``folder``."""
    table = Table(spark, folder)
    is_table = table.exists()
    if is_table:
        yield table
    for name in Location(spark, folder).names(folders_only=True):
        if not name.startswith("_") and not (is_table and name == "data"):
            yield from find_tables(spark, f"{folder}/{name}")


def find_unused_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the data folders under ``root`` that are superseded or were orphaned by an interrupted job.

    Pass an entire warehouse, output or destination folder, because a published mart references the built mart's files.
    The folders are safe to delete as long as no job is writing there and no reader has an old version open.
    """
    tables = list(find_tables(spark, root.rstrip("/")))
    live_folders = {folder for table in tables for folder in table.live_folders()}
    live_parents = {folder.rpartition("/")[0] for folder in live_folders}
    candidates = {folder for table in tables for folder in table.written_folders()}
    for folder in candidates & live_parents:
        candidates.update(
            f"{folder}/{partition}"
            for partition in Location(spark, folder).names(folders_only=True)
        )
    for trash_path in (
        f"{root.rstrip('/')}/{TRASH_FOLDER}",
        f"{root.rstrip('/')}/{DEFAULT_DESTINATION}/{TRASH_FOLDER}",
    ):
        candidates.update(
            f"{Location(spark, trash_path).uri}/{name}"
            for name in Location(spark, trash_path).names()
        )
    return sorted(candidates - live_folders - live_parents)
