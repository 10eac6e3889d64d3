"""Plans for parsing, validating, reshaping and profiling pixel lines."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.conventions import CSV_SHAPE, LINE_SHAPE, TABLE_PIXEL_SCALE
from pixelmill.functions.tensors import max_pool_pyramid, reshape
from pixelmill.operators.features import filter_by_dataset
from pixelmill.operators.lines import good_lines, parsable_lines, parse_lines
from pixelmill.operators.quantiles import (
    channel_histogram,
    exact_quantiles,
    with_cumulative_counts,
)
from pixelmill.operators.statistics import compute_position_statistics
from pixelmill.plans.inputs import LINES_SQL
from pixelmill.sources.tables import read_table

POOL_LEVELS = 6
QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def parse_pixel_lines(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Return the category, label and features of each parsable line.

    In strict mode, any unparsable line other than a header raises an error.
    """
    examples = parsable_lines(read_table(spark, tables, "pixel_lines"), strict)
    return examples.select("line_id", "category", "label", "features")


PARSED_LINES_SQL = (
    f"WITH {LINES_SQL} SELECT line_id, category, label, features FROM parsable"
)


def validate_pixel_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the line count and first line number for each file and validation status."""
    lines = parse_lines(read_table(spark, tables, "pixel_lines"))
    return lines.groupBy("file_name", "status").agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


LINE_STATUS_COUNTS_SQL = f"""
WITH {LINES_SQL}
SELECT file_name, status, count(*) AS n_lines, min(line_no) AS first_line_no FROM judged GROUP BY ALL"""


def dataset_shape_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return each dataset's row count, category count and feature vector lengths, for sizing a model."""
    lines = parsable_lines(read_table(spark, tables, "pixel_lines")).withColumn(
        "length", F.size("features")
    )
    return lines.groupBy("dataset").agg(
        F.count("*").alias("examples"),
        F.count_distinct("category").alias("categories"),
        F.min_by("length", "line_id").alias("first_length"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )


DATASET_SHAPES_SQL = f"""
WITH {LINES_SQL}
SELECT dataset, count(*) AS examples, count(DISTINCT category) AS categories,
    arg_min(len(features), line_id) AS first_length, min(len(features)) AS min_length, max(len(features)) AS max_length
FROM parsable GROUP BY dataset"""


def reshape_to_matrix(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Reshape each parsable line into a colour or greyscale image.

    Lengths that match neither shape yield nulls, or raise an error in strict mode.
    """
    examples = parsable_lines(read_table(spark, tables, "pixel_lines"))
    features = F.col("features")
    is_colour, is_greyscale = (
        F.size(features) == math.prod(shape) for shape in (LINE_SHAPE, CSV_SHAPE)
    )
    return examples.select(
        "line_id",
        F.size(features).alias("n_values"),
        F.when(is_colour, LINE_SHAPE[2])
        .when(is_greyscale, CSV_SHAPE[2])
        .alias("channels"),
        reshape(features, [LINE_SHAPE, CSV_SHAPE], "float", strict).alias("matrix"),
    )


PICTURE_MATRICES_SQL = f"""
WITH {LINES_SQL},
sized AS (SELECT *, CASE len(features) WHEN 12288 THEN 3 WHEN 4096 THEN 1 END AS channels FROM parsable),
samples AS (SELECT line_id, channels, unnest(features) AS x, generate_subscripts(features, 1) - 1 AS i FROM sized),
pixels AS (
    SELECT line_id, i // channels AS p, list(x ORDER BY i) AS pixel FROM samples WHERE channels > 0 GROUP BY ALL),
picture_rows AS (SELECT line_id, p // 64 AS r, list(pixel ORDER BY p) AS picture_row FROM pixels GROUP BY ALL),
pictures AS (SELECT line_id, list(picture_row ORDER BY r) AS matrix FROM picture_rows GROUP BY line_id)
SELECT line_id, len(features) AS n_values, channels, matrix FROM sized LEFT JOIN pictures USING (line_id)"""


def max_pool_images(spark: SparkSession, tables: str) -> DataFrame:
    """Apply six successive 2x2 max pooling steps to each valid line's image, returning one row per level."""
    levels = max_pool_pyramid(F.col("features"), LINE_SHAPE, POOL_LEVELS)
    pooled = good_lines(read_table(spark, tables, "pixel_lines")).select(
        "line_id", F.posexplode(levels)
    )
    level = F.col("pos") + 1
    side_length = (LINE_SHAPE[0] / F.pow(2, level)).cast("int")
    return pooled.select(
        "line_id",
        level.alias("pool_level"),
        side_length.alias("side"),
        F.col("col").alias("pixels"),
    )


POOLED_PICTURES_SQL = f"""
WITH {LINES_SQL},
samples AS (SELECT line_id, unnest(features) AS x, generate_subscripts(features, 1) - 1 AS i FROM good),
levels AS (SELECT *, unnest(range(1, 7)) AS pool_level FROM samples),
blocks AS (
    SELECT line_id, pool_level, (i // 192) >> pool_level AS r, (i // 3 % 64) >> pool_level AS c, i % 3 AS k, max(x) AS x
    FROM levels GROUP BY ALL)
SELECT line_id, pool_level, 64 >> pool_level AS side, list(x ORDER BY r, c, k) AS pixels FROM blocks GROUP BY ALL"""


def pixel_position_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-position feature scaling statistics over the valid training lines."""
    return compute_position_statistics(
        good_lines(filter_by_dataset(read_table(spark, tables, "pixel_lines"), "train"))
    )


POSITION_STATISTICS_SQL = f"""
WITH {LINES_SQL},
samples AS (
    SELECT unnest(features)::DOUBLE AS x, generate_subscripts(features, 1) - 1 AS pos
    FROM good WHERE dataset = 'train')
SELECT pos, count(*) AS examples, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS std_dev
FROM samples GROUP BY pos"""


def pixel_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pixel quantiles of valid lines per dataset and channel, and count values above the scaling range."""
    group_columns = ["dataset", "channel"]
    examples = good_lines(read_table(spark, tables, "pixel_lines"))
    histogram = with_cumulative_counts(
        channel_histogram(examples, "dataset", LINE_SHAPE[2]), group_columns
    )
    return histogram.groupBy(group_columns).agg(
        F.sum("n").alias("n_values"),
        F.sum(
            F.when(F.col("value") > TABLE_PIXEL_SCALE, F.col("n")).otherwise(0)
        ).alias("above_range"),
        exact_quantiles(QUANTILE_PROBABILITIES).alias("quantiles"),
    )


PIXEL_QUANTILES_SQL = f"""
WITH {LINES_SQL},
samples AS (
    SELECT dataset, unnest(features)::DOUBLE AS x, (generate_subscripts(features, 1) - 1) % 3 AS channel FROM good)
SELECT dataset, channel, count(*) AS n_values, count(*) FILTER (x > 250) AS above_range,
    quantile_disc(x, [0.01, 0.25, 0.5, 0.75, 0.99]) AS quantiles
FROM samples GROUP BY ALL"""
