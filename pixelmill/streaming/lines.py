"""Streaming preparation and scoring of pixel lines.

Both queries are stateless, so late data is never dropped. Spark's file sink logs the files of each
micro-batch, which provides exactly-once output across restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pixelmill.conventions import LINE_LENGTH
from pixelmill.jobs.scoring import score_lines
from pixelmill.operators.features import encode
from pixelmill.operators.lines import parse_lines, with_validation_outcome
from pixelmill.session import default_settings
from pixelmill.sources.storage import wide_row_options
from pixelmill.streaming.runner import start
from pixelmill.training.network import Network

EXAMPLES_SCHEMA = (
    "line_id bigint, dataset string, label int, label_encoded array<double>, features_normalized array<double>, "
    "reason string, line string, outcome string"
)
PREDICTIONS_SCHEMA = (
    "line_id bigint, label int, probs array<double>, prediction_index int"
)


def start_line_preparation_stream(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Encode, scale and append valid lines; drop headers and quarantine the rest. See :func:`read_prepared_lines`."""
    prepared_df = encode(with_validation_outcome(parse_lines(lines)), strict=False).to(
        StructType.fromDDL(EXAMPLES_SCHEMA)
    )
    options = wide_row_options(8 * LINE_LENGTH)
    writer = (
        prepared_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .options(path=f"{output}/examples", **options)
    )
    # Unlike a batch writer, the file sink reads Parquet-specific options only from the session config.
    with default_settings(
        lines.sparkSession,
        {name: options[name] for name in options if name.startswith("parquet.")},
    ):
        return start(lines.sparkSession, writer, output, interval)


def read_prepared_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid and quarantined lines written so far, distinguished by the ``outcome`` column."""
    return spark.read.schema(EXAMPLES_SCHEMA).parquet(f"{output}/examples")


def start_line_scoring_stream(
    lines: DataFrame, network: Network, output: str, interval: str | None = None
) -> StreamingQuery:
    """Score each valid line and append the prediction to the table read by :func:`read_line_predictions`."""
    writer = (
        score_lines(lines, network)
        .writeStream.format("parquet")
        .option("path", f"{output}/predictions")
    )
    return start(lines.sparkSession, writer, output, interval)


def read_line_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written so far."""
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(f"{output}/predictions")
