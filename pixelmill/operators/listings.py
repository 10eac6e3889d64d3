"""Find the latest delivery of each path and the position of each current file in its folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.operators.execution import repartition_if_needed
from pixelmill.operators.joins import join_lookup
from pixelmill.operators.positions import with_position

PATH_COLUMNS = ("folder", "file_name")
RECENCY_COLUMNS = ("modified_at", "file_id")


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str] = PATH_COLUMNS,
    recency_cols: Sequence[str] = RECENCY_COLUMNS,
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``recency_cols``.

    Uses an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *recency_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*recency_cols, *value_cols)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)


def get_current_files(deliveries: DataFrame) -> DataFrame:
    """Return ``file_id``, ``folder`` and ``file_name`` of each path's latest delivery, without reading content."""
    return get_latest_records(
        deliveries.select(*PATH_COLUMNS, *RECENCY_COLUMNS)
    ).select("file_id", *PATH_COLUMNS)


def with_folder_position(files: DataFrame) -> DataFrame:
    """Add ``pos``, the file's rank within its folder by name and then id, and the folder's ``group_size``."""
    return with_position(files, ["file_name", "file_id"], within=["folder"])


def build_folder_listing(deliveries: DataFrame) -> DataFrame:
    """Return the current files with the columns added by :func:`with_folder_position`."""
    return with_folder_position(get_current_files(deliveries))


def get_current_files_with_content(deliveries: DataFrame) -> DataFrame:
    """Return the current files with ``content``, which is shuffled only if very many deliveries are superseded."""
    superseded = deliveries.select("file_id").join(
        get_current_files(deliveries), "file_id", "left_anti"
    )
    contents = repartition_if_needed(
        deliveries.select("file_id", *PATH_COLUMNS, "content"), "file_id"
    )
    return join_lookup(contents, superseded, ["file_id"], "left_anti")


def with_content(listing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Join ``content`` onto the listed files. It is shuffled at most once, and not at all for a small listing."""
    contents = repartition_if_needed(deliveries.select("file_id", "content"), "file_id")
    return join_lookup(contents, listing, ["file_id"])
