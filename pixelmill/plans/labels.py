"""Plans for labelling image files by position and auditing the label ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.conventions import LISTING_BOUNDS
from pixelmill.operators.labels import (
    clip_ranges,
    label_by_bounds,
    label_by_ranges,
    labelled_files,
)
from pixelmill.operators.listings import (
    PATH_COLUMNS,
    get_current_files,
    build_folder_listing,
)
from pixelmill.operators.positions import with_position
from pixelmill.plans.inputs import FILES_SQL
from pixelmill.sources.tables import read_table


def label_by_listing_position(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each current file a global position, ordered by folder and name, and label it using the fixed bounds."""
    listing = with_position(
        get_current_files(read_table(spark, tables, "image_files")), PATH_COLUMNS
    )
    return label_by_bounds(listing).select("file_id", "pos", "label", "is_default")


LISTING_LABELS_SQL = f"""
WITH {FILES_SQL},
numbered AS (SELECT file_id, row_number() OVER (ORDER BY folder, file_name) - 1 AS pos FROM current_files)
SELECT file_id, pos,
    CASE WHEN pos >= 11392 THEN 1 ELSE len([b FOR b IN {list(LISTING_BOUNDS)} IF b <= pos]) - 1 END AS label,
    pos >= 11392 AS is_default
FROM numbered"""


def label_by_range_table(spark: SparkSession, tables: str) -> DataFrame:
    """Label each current file using the latest range that covers its position within its folder."""
    files = labelled_files(
        read_table(spark, tables, "image_files"),
        read_table(spark, tables, "label_ranges"),
    )
    return files.select("file_id", "pos", "range_id", "label")


RANGE_LABELS_SQL = f"""
WITH {FILES_SQL}
SELECT file_id, pos, max(range_id) AS range_id, coalesce(arg_max(cls, range_id), 1) AS label
FROM covered GROUP BY ALL"""


def audit_label_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Count, per folder, files that fall back to the default class, files with label conflicts, and unused ranges."""
    listing = build_folder_listing(read_table(spark, tables, "image_files"))
    ranges = clip_ranges(read_table(spark, tables, "label_ranges"), listing)
    files = label_by_ranges(listing, ranges).select("folder", "range_id", "contested")
    is_file = F.col("contested").isNotNull()
    return (
        files.unionByName(ranges.select("folder", "covers"), allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            F.count_if(is_file).alias("n_files"),
            F.count_if(is_file & F.col("range_id").isNull()).alias("defaulted"),
            F.count_if("contested").alias("contested"),
            F.count("covers").alias("n_ranges"),
            F.count_if(~F.col("covers")).alias("idle_ranges"),
        )
    )


RANGE_AUDIT_SQL = f"""
WITH {FILES_SQL},
files AS (SELECT folder, file_id, count(DISTINCT cls) AS classes FROM covered GROUP BY ALL),
ranges AS (SELECT folder, EXISTS (SELECT 1 FROM covered c WHERE c.range_id = r.range_id) AS used FROM label_ranges r)
SELECT folder, count(file_id) AS n_files, count(*) FILTER (classes = 0) AS defaulted,
    count(*) FILTER (classes > 1) AS contested, count(used) AS n_ranges, count(*) FILTER (NOT used) AS idle_ranges
FROM (SELECT * FROM files UNION ALL BY NAME SELECT * FROM ranges) GROUP BY folder"""
