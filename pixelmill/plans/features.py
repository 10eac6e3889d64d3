"""Feature preparation on typed tables: assembling, indexing, encoding, scaling, densifying and noise."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelmill.conventions import IMAGE_PIXEL_SCALE, NOISE_RATE, SEED, TABLE_PIXEL_SCALE
from pixelmill.functions.arrays import divide, one_hot, rescale
from pixelmill.functions.fields import label_to_category
from pixelmill.functions.randomness import gaussian_dropout
from pixelmill.functions.sparse import densify, is_valid_sparse
from pixelmill.operators.categories import fit_category_index, with_category_index
from pixelmill.operators.execution import repartition_if_needed
from pixelmill.operators.features import (
    assemble,
    filter_by_dataset,
    find_incomplete_rows,
)
from pixelmill.operators.scalers import Scaler
from pixelmill.plans.inputs import ONE_HOT_SQL, THUMBNAILS_SQL, read_complete_thumbnails
from pixelmill.sources.outputs import publish
from pixelmill.sources.tables import read_table


def assemble_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Assemble each thumbnail's pixel columns into a vector, and report the number of rows skipped for null pixels."""
    thumbnails = read_table(spark, tables, "thumbnails")
    with publish(spark, output) as version:
        version.report(skipped=find_incomplete_rows(thumbnails).count())
    return assemble(thumbnails)


ASSEMBLED_FEATURES_SQL = f"WITH {THUMBNAILS_SQL} SELECT * FROM complete"


def class_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count each dataset's thumbnails per category, with the category's share of the dataset."""
    category = F.coalesce(label_to_category(F.col("label")), F.lit("unlabelled"))
    counts = (
        read_table(spark, tables, "thumbnails")
        .groupBy("dataset", "label")
        .agg(F.count("*").alias("examples"))
    )
    share = F.col("examples") / F.sum("examples").over(Window.partitionBy("dataset"))
    return counts.select(
        "dataset", category.alias("category"), "examples", share.alias("share")
    )


CLASS_HISTOGRAM_SQL = """
SELECT dataset, coalesce('class_' || label, 'unlabelled') AS category, count(*) AS examples,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM thumbnails GROUP BY dataset, label"""


def index_categories(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Index all thumbnail categories by training set frequency, and save the index as ``categories``."""
    thumbnails = read_table(spark, tables, "thumbnails").withColumn(
        "category", label_to_category(F.col("label"))
    )
    with publish(spark, output) as version:
        index = version.write(
            "categories", fit_category_index(filter_by_dataset(thumbnails, "train"))
        )
    return with_category_index(
        thumbnails.select("example_id", "category"), index, "example_id", strict
    )


CATEGORY_INDEXES_SQL = """
WITH named AS (SELECT example_id, dataset, 'class_' || label AS category FROM thumbnails),
numbering AS (
    SELECT category, row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS index_category
    FROM named WHERE dataset = 'train' AND category IS NOT NULL GROUP BY category)
SELECT example_id, category, index_category FROM named LEFT JOIN numbering USING (category)"""


def one_hot_labels(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """One-hot encode thumbnail labels over the nine classes; invalid labels give null, or raise in strict mode."""
    encoded = one_hot(F.col("label"), strict=strict)
    return read_table(spark, tables, "thumbnails").select(
        "example_id", "label", encoded.alias("label_encoded")
    )


ONE_HOT_LABELS_SQL = f"""
SELECT example_id, label, CASE WHEN label BETWEEN 0 AND 8 THEN {ONE_HOT_SQL} END AS label_encoded FROM thumbnails"""


def scale_fixed_range(
    spark: SparkSession,
    tables: str,
    old: tuple[float, float] = (0, TABLE_PIXEL_SCALE),
    new: tuple[float, float] = (0, 1),
) -> DataFrame:
    """Rescale complete thumbnails from range ``old`` to ``new``, and separately by 1/255, without fitting or clipping."""
    features = F.col("features")
    return read_complete_thumbnails(spark, tables).select(
        "example_id",
        rescale(features, old, new).alias("features_normalized"),
        divide(features, IMAGE_PIXEL_SCALE).alias("features_unit"),
    )


FIXED_RANGE_SCALING_SQL = f"""
WITH {THUMBNAILS_SQL}
SELECT example_id, [x / 250 FOR x IN features] AS features_normalized, [x / 255 FOR x IN features] AS features_unit
FROM complete"""


def _fit_and_publish_scaler(
    spark: SparkSession, tables: str, output: str | None
) -> tuple[Scaler, DataFrame]:
    """Fit a scaler on the training rows, publish it, and return it with the rows to scale (empty if unfitted)."""
    examples = read_complete_thumbnails(spark, tables)
    scaler = Scaler.fit(filter_by_dataset(examples, "train"))
    with publish(spark, output) as version:
        scaler.save(spark, version.path("scaler.json"))
    return scaler, examples.filter(F.lit(scaler.is_fitted))


def scale_fitted_range(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Min-max scale each pixel of complete thumbnails by its training range, and save the scaler as ``scaler.json``."""
    scaler, examples = _fit_and_publish_scaler(spark, tables, output)
    return examples.select(
        "example_id", scaler.to_unit_range(F.col("features")).alias("scaled")
    )


_FITTED_SQL = f"""
{THUMBNAILS_SQL},
cells AS (SELECT example_id, dataset, unnest(features) AS x, generate_subscripts(features, 1) AS pos FROM complete),
fit AS (
    SELECT pos, min(x) AS lo, max(x) AS hi, avg(x) AS mean, stddev_samp(x) AS deviation
    FROM cells WHERE dataset = 'train' GROUP BY pos)"""

FITTED_RANGE_SCALING_SQL = f"""
WITH {_FITTED_SQL}
SELECT example_id, list(CASE WHEN lo = hi THEN 0.5 ELSE (x - lo) / (hi - lo) END ORDER BY pos) AS scaled
FROM cells JOIN fit USING (pos) GROUP BY example_id"""


def standardize_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Standardize each pixel of complete thumbnails using training statistics, and save them as ``scaler.json``."""
    scaler, examples = _fit_and_publish_scaler(spark, tables, output)
    return examples.select(
        "example_id", scaler.standardize(F.col("features")).alias("scaled_features")
    )


STANDARDIZED_FEATURES_SQL = f"""
WITH {_FITTED_SQL}
SELECT example_id, list(CASE WHEN lo = hi THEN 0 ELSE (x - mean) / deviation END ORDER BY pos) AS scaled_features
FROM cells JOIN fit USING (pos) GROUP BY example_id"""


def sparse_to_dense(spark: SparkSession, tables: str) -> DataFrame:
    """Convert sparse vectors to dense arrays, or null if invalid, deduplicating first while they are still small."""
    vector = F.col("features")
    vectors = read_table(spark, tables, "sparse_vectors").dropDuplicates(["vector_id"])
    return vectors.select(
        "vector_id",
        "label",
        F.when(is_valid_sparse(vector), densify(vector)).alias("dense"),
    )


DENSE_VECTORS_SQL = """
WITH vectors AS (SELECT DISTINCT vector_id, label, features.dim, features.indices, features.vals FROM sparse_vectors)
SELECT vector_id, label,
    CASE WHEN dim BETWEEN 1 AND 12288 AND len(indices) = len(vals)
        AND len(list_distinct([i FOR i IN indices IF i >= 0 AND i < dim])) = len(indices)
        AND len([v FOR v IN vals IF isfinite(v)]) = len(vals)
    THEN [coalesce(vals[list_position(indices, i)], 0) FOR i IN range(dim)] END AS dense
FROM vectors"""


def gaussian_dropout_noise(
    spark: SparkSession, tables: str, rate: float = NOISE_RATE, seed: int = SEED
) -> DataFrame:
    """Scale complete thumbnails, and apply deterministic multiplicative Gaussian noise to the training rows."""
    scaled = divide(F.col("features"), TABLE_PIXEL_SCALE)
    noisy = F.when(
        F.col("dataset") == "train",
        gaussian_dropout(scaled, F.col("example_id"), rate, seed),
    )
    examples = repartition_if_needed(
        read_complete_thumbnails(spark, tables), "example_id"
    )
    return examples.select(
        "example_id", "dataset", noisy.otherwise(scaled).alias("noisy")
    )
