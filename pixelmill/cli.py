"""Preprocess images, train classifiers and score new images with Spark."""

import json
import logging
from argparse import ArgumentParser, Namespace, RawTextHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pixelmill.conventions import CSV_SHAPE, IMAGE_SIZE, LINE_SHAPE, SEED, Shape
from pixelmill.functions.arrays import is_valid_label
from pixelmill.jobs import descent, images, records, scoring, text, training
from pixelmill.jobs.resumable import ResumablePreparation
from pixelmill.jobs.upserts import build_converted_image_table
from pixelmill.operators.features import assemble, encode, feature_names
from pixelmill.plans.catalogue import PLANS, describe_plans
from pixelmill.session import build_session
from pixelmill.sources.models import read_model
from pixelmill.sources.outputs import Version, get_latest_version
from pixelmill.sources.pictures import snapshot_images
from pixelmill.sources.storage import require_disjoint_paths
from pixelmill.sources.tables import SCHEMAS
from pixelmill.sources.text import snapshot_lines, unread_files
from pixelmill.streaming.images import start_image_classification_stream
from pixelmill.streaming.lines import (
    start_line_preparation_stream,
    start_line_scoring_stream,
)
from pixelmill.streaming.runner import read_stream
from pixelmill.streaming.scores import (
    start_confusion_counts_stream,
    start_hourly_accuracy_stream,
)
from pixelmill.training.recipes import RECIPES, Recipe

CommandResult = Version | DataFrame | StreamingQuery | dict
Command = Callable[[SparkSession, Namespace], CommandResult]

OPTIONS = {
    "name": dict(choices=sorted(PLANS), metavar="NAME", help=describe_plans()),
    "--tables": dict(required=True, help="folder of the standard Parquet tables"),
    "--save": dict(
        help="write the result as a new Parquet table instead of showing its first rows"
    ),
    "--train": dict(required=True, help="file or folder of the training set"),
    "--test": dict(required=True, help="file or folder of the test set"),
    "--source": dict(
        required=True, help="file or folder to read; it is left untouched"
    ),
    "--sources": dict(
        required=True, nargs="+", help="folders to read; they are left untouched"
    ),
    "--target": dict(required=True, help="folder that gets the JPEG files"),
    "--output": dict(
        required=True, help="folder under which tables and the report are published"
    ),
    "--strict": dict(
        action="store_true", help="fail on a bad line instead of skipping it"
    ),
    "--seed": dict(
        type=int, default=SEED, help="seed of all random choices (%(default)s)"
    ),
    "--size": dict(
        type=int,
        nargs=2,
        default=IMAGE_SIZE,
        metavar=("HEIGHT", "WIDTH"),
        help="size to convert to",
    ),
    "--ranges": dict(
        help="Parquet table of label ranges per folder; without it, the fixed bounds apply"
    ),
    "--waves": dict(
        type=int,
        default=8,
        help="number of steps in which the files are committed (%(default)s)",
    ),
    "--models": dict(required=True, help="Parquet table of model layers"),
    "--model": dict(
        default=training.MODEL_NAME,
        help="name of the model in that table (%(default)s)",
    ),
    "--shape": dict(
        type=int,
        nargs=3,
        help="height, width and channels, for a model that does not store its own",
    ),
    "--divisor": dict(
        type=float,
        help="what pixels are divided by, for a model that does not store its own",
    ),
    "--workers": dict(type=int, default=1, help="number of workers (%(default)s)"),
    "--executors": dict(type=int, default=1, help="number of executors (%(default)s)"),
    "--processes": dict(type=int, default=3, help="workers per executor (%(default)s)"),
    "--channels": dict(
        type=int,
        default=CSV_SHAPE[2],
        help="channels of the 64x64 pictures (%(default)s)",
    ),
    "--any-names": dict(
        action="store_true",
        help="take the features from the first training header, not px0, px1...",
    ),
    "--network": dict(
        choices=RECIPES, default="compact", help="the network to train (%(default)s)"
    ),
    "--epochs": dict(type=int, help="passes over the training set"),
    "--batch-size": dict(type=int, help="rows per step"),
    "--window": dict(type=int, help="batches per commit"),
    "--rate": dict(type=float, help="step size of the optimiser"),
    "--any-format": dict(
        action="store_true", help="also take JPEG, GIF, BMP and every kind of PNG"
    ),
    "--inbox": dict(required=True, help="folder in which Parquet files arrive"),
    "--interval": dict(
        help="keep running, with a batch every so often, such as '1 minute'; else stop when caught up"
    ),
}
_TRAINING_OPTIONS = (
    "--output",
    "--network",
    "--epochs",
    "--batch-size",
    "--window",
    "--rate",
    "--seed",
)
_STREAMING_OPTIONS = ("--inbox", "--output", "--interval")

COMMANDS: dict[Command, Sequence[str]] = {}


def register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, with the given entries from ``OPTIONS``."""

    def register(function: Command) -> Command:
        COMMANDS[function] = options
        return function

    return register


def _get_dataset_paths(args: Namespace) -> dict[str, str]:
    return {"train": args.train, "test": args.test}


def _read_optional_table(
    spark: SparkSession, path: str | None, schema_name: str
) -> DataFrame | None:
    return spark.read.schema(SCHEMAS[schema_name]).parquet(path) if path else None


def _get_provided_options(args: Namespace, *names: str) -> dict:
    """Return the named options that are defined for the subcommand and are not None."""
    return {
        name: value
        for name, value in vars(args).items()
        if name in names and value is not None
    }


def _build_recipe(args: Namespace, shape: Shape, num_workers: int) -> Recipe:
    overrides = _get_provided_options(args, "epochs", "batch_size", "window", "rate")
    return RECIPES[args.network](shape, num_workers, args.seed).adjusted(**overrides)


@register_command("name", "--tables", "--save")
def plan(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a predefined query on a directory of the standard tables."""
    result_df = PLANS[args.name](spark, args.tables)
    if not args.save:
        return result_df
    result_df.write.parquet(args.save)
    return {"saved": args.save}


@register_command("--train", "--test", "--output")
def ingest_text(spark: SparkSession, args: Namespace) -> CommandResult:
    """Parse text files of pixel lines into a typed table, quarantining invalid lines."""
    return text.ingest_text_files(spark, _get_dataset_paths(args), args.output)


@register_command("--train", "--test", "--output", "--strict")
def prepare_text(spark: SparkSession, args: Namespace) -> CommandResult:
    """Convert text files of pixel lines to indexed, encoded, scaled and reshaped examples."""
    return text.prepare_text_files(
        spark, _get_dataset_paths(args), args.output, args.strict
    )


@register_command("--source", "--output", "--waves")
def prepare_resumably(spark: SparkSession, args: Namespace) -> CommandResult:
    """Prepare a Parquet table of pixel lines, skipping files completed by previous runs."""
    preparation = ResumablePreparation(spark, args.output)
    preparation.run(_read_optional_table(spark, args.source, "pixel_lines"), args.waves)
    return {"finished_files": preparation.finished().count()}


@register_command("--source", "--output", "--seed")
def shuffle_text(spark: SparkSession, args: Namespace) -> CommandResult:
    """Rewrite text files with their lines in random order."""
    return text.shuffle_text_files(spark, args.source, args.output, args.seed)


@register_command("--train", "--test", "--output")
def prepare_csv(spark: SparkSession, args: Namespace) -> CommandResult:
    """Convert CSV files with one column per pixel to examples, using each file's own header."""
    return records.prepare_csv_files(spark, _get_dataset_paths(args), args.output)


@register_command("--source", "--target", "--output", "--size")
def convert_images(spark: SparkSession, args: Namespace) -> CommandResult:
    """Convert every image in a directory tree to a fixed-size RGB JPEG."""
    return images.convert_folders(
        spark, args.source, args.target, args.output, tuple(args.size)
    )


@register_command("--sources", "--output", "--size")
def ingest_images(spark: SparkSession, args: Namespace) -> CommandResult:
    """Ingest directories of mixed JPEG, GIF, BMP and PNG files into one table of fixed-size colour images."""
    return images.ingest_picture_folders(
        spark, args.sources, args.output, tuple(args.size)
    )


@register_command("--source", "--output")
def load_jpegs(spark: SparkSession, args: Namespace) -> CommandResult:
    """Store directories of JPEG files as a matrix with one row of floats per image."""
    return images.load_jpeg_folders(spark, args.source, args.output)


@register_command("--source", "--ranges", "--output", "--size", "--seed")
def prepare_images(spark: SparkSession, args: Namespace) -> CommandResult:
    """Convert image directories to labelled, split and scaled examples."""
    with snapshot_images(spark, args.source, args.size) as files:
        ranges_df = _read_optional_table(spark, args.ranges, "label_ranges")
        return images.prepare_images(
            files, ranges_df, args.output, args.size, args.seed
        )


@register_command("--source", "--ranges", "--output", "--size")
def store_pixels(spark: SparkSession, args: Namespace) -> CommandResult:
    """Store image directories as a table of RGBA pixels partitioned by label."""
    with snapshot_images(spark, args.source, args.size) as files:
        return images.write_pixel_table(
            files,
            _read_optional_table(spark, args.ranges, "label_ranges"),
            args.output,
            args.size,
        )


@register_command("--source", "--ranges", "--output")
def export_lines(spark: SparkSession, args: Namespace) -> CommandResult:
    """Export image directories as text files of labelled pixel lines."""
    with snapshot_images(spark, args.source, LINE_SHAPE[:2]) as files:
        return images.export_lines(
            files, _read_optional_table(spark, args.ranges, "label_ranges"), args.output
        )


@register_command("--source", "--output", "--size", "--any-format")
def merge_images(spark: SparkSession, args: Namespace) -> CommandResult:
    """Upsert a Parquet table of image files into the target table, keeping the latest image per path."""
    table = build_converted_image_table(spark, args.output, args.size, args.any_format)
    table.merge(_read_optional_table(spark, args.source, "image_files"))
    return {
        "images": table.rows.read().count(),
        "quarantined": table.quarantine.read().count(),
    }


@register_command("--train", "--test", "--workers", "--strict", *_TRAINING_OPTIONS)
def train_text(spark: SparkSession, args: Namespace) -> CommandResult:
    """Train on text files of pixel lines and report the test accuracy."""
    recipe = _build_recipe(args, LINE_SHAPE, args.workers)
    return training.train_on_text_files(
        spark, args.train, args.test, args.output, recipe=recipe, strict=args.strict
    )


@register_command(
    "--train",
    "--test",
    "--executors",
    "--processes",
    "--channels",
    "--any-names",
    *_TRAINING_OPTIONS,
)
def train_csv(spark: SparkSession, args: Namespace) -> CommandResult:
    """Train on CSV files with one column per pixel and report the test accuracy."""
    recipe = _build_recipe(
        args, (*CSV_SHAPE[:2], args.channels), args.executors * args.processes
    )
    paths = args.train, args.test, args.output
    return training.train_on_csv_files(
        spark, *paths, recipe=recipe, any_names=args.any_names
    )


@register_command("--source", "--ranges", "--size", "--workers", *_TRAINING_OPTIONS)
def train_images(spark: SparkSession, args: Namespace) -> CommandResult:
    """Train on image directories, validating on a one-fifth holdout set after every epoch."""
    ranges_df = _read_optional_table(spark, args.ranges, "label_ranges")
    recipe = _build_recipe(args, (*args.size, 3), args.workers)
    return training.train_on_image_folders(
        spark, args.source, args.output, ranges_df, recipe=recipe
    )


@register_command("--source", "--ranges", "--size", "--workers", *_TRAINING_OPTIONS)
def train_jpegs(spark: SparkSession, args: Namespace) -> CommandResult:
    """Train on directories of JPEG files, validating after every epoch, and score both splits."""
    ranges_df = _read_optional_table(spark, args.ranges, "label_ranges")
    recipe = _build_recipe(args, (*args.size, 3), args.workers)
    return training.train_on_jpeg_folders(
        spark, args.source, args.output, ranges_df, recipe
    )


@register_command("--source", "--ranges", "--size", "--workers", *_TRAINING_OPTIONS)
def convert_and_train(spark: SparkSession, args: Namespace) -> CommandResult:
    """Convert image directories to fixed-size JPEG files, then reload and train on them."""
    ranges_df = _read_optional_table(spark, args.ranges, "label_ranges")
    recipe = _build_recipe(args, (*args.size, 3), args.workers)
    return training.convert_folders_and_train(
        spark, args.source, args.output, ranges_df, recipe
    )


@register_command("--train", "--test", "--output")
def fit_stages(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fit a Spark ML pipeline of indexing, standardisation and classification on text files."""
    with snapshot_lines(spark, _get_dataset_paths(args)) as (lines_df, origins):
        return training.fit_staged_model(
            lines_df,
            args.output,
            origins,
            **unread_files(spark, _get_dataset_paths(args)),
        )


@register_command("--source", "--output", "--epochs", "--rate")
def fit_resumably(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fit softmax regression on a Parquet table with one column per pixel, resuming from any existing checkpoint."""
    source_df = spark.read.parquet(args.source)
    examples_df = encode(assemble(source_df).filter(is_valid_label(source_df["label"])))
    descent.fit_with_checkpoints(
        examples_df,
        len(feature_names(source_df)),
        args.output,
        **_get_provided_options(args, "rate", "epochs"),
    )
    return get_latest_version(spark, args.output)


@register_command("--models", "--model", "--test")
def evaluate(spark: SparkSession, args: Namespace) -> CommandResult:
    """Report a saved model's accuracy on text files of pixel lines."""
    metrics = (
        scoring.evaluate_text_files(spark, args.models, args.model, args.test)
        .first()
        .asDict()
    )
    return metrics | unread_files(spark, {"test": args.test})


@register_command("--models", "--model", "--source", "--output", "--shape", "--divisor")
def classify(spark: SparkSession, args: Namespace) -> CommandResult:
    """Classify every image in a directory tree with a saved model and write the predictions."""
    return scoring.classify_folders(
        spark,
        args.models,
        args.model,
        args.source,
        args.output,
        args.shape,
        args.divisor,
    )


@register_command(*_STREAMING_OPTIONS)
def stream_examples(spark: SparkSession, args: Namespace) -> CommandResult:
    """Append a stream of pixel lines to a table of examples."""
    return start_line_preparation_stream(
        read_stream(spark, args.inbox, "pixel_lines"), args.output, args.interval
    )


@register_command("--models", "--model", *_STREAMING_OPTIONS)
def stream_predictions(spark: SparkSession, args: Namespace) -> CommandResult:
    """Score a stream of pixel lines with a saved model and append the predictions to a table."""
    network = read_model(spark, args.models, args.model, LINE_SHAPE)
    return start_line_scoring_stream(
        read_stream(spark, args.inbox, "pixel_lines"),
        network,
        args.output,
        args.interval,
    )


@register_command(
    "--models", "--model", "--shape", "--divisor", "--any-format", *_STREAMING_OPTIONS
)
def stream_classes(spark: SparkSession, args: Namespace) -> CommandResult:
    """Classify a stream of image files, keeping the prediction for the latest readable image per path."""
    network = read_model(spark, args.models, args.model, args.shape, args.divisor)
    files = read_stream(spark, args.inbox, "image_files")
    return start_image_classification_stream(
        files, network, args.output, args.interval, args.any_format
    )


@register_command(*_STREAMING_OPTIONS)
def stream_accuracy(spark: SparkSession, args: Namespace) -> CommandResult:
    """Aggregate a stream of scores into hourly accuracy and loss per run."""
    return start_hourly_accuracy_stream(
        read_stream(spark, args.inbox, "score_log"), args.output, args.interval
    )


@register_command(*_STREAMING_OPTIONS)
def stream_confusion(spark: SparkSession, args: Namespace) -> CommandResult:
    """Aggregate a stream of scores into a confusion matrix for each run's latest epoch."""
    return start_confusion_counts_stream(
        read_stream(spark, args.inbox, "score_log"), args.output, args.interval
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = ArgumentParser(prog="pixelmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, options in COMMANDS.items():
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=function.__doc__,
            description=function.__doc__,
            formatter_class=RawTextHelpFormatter,
        )
        subparser.set_defaults(run=function)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Jobs print their report as a single JSON line and log their progress."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pixelmill").setLevel(logging.INFO)
    spark = build_session()
    require_disjoint_paths(
        spark,
        _get_provided_options(args, "train", "test", "source", "inbox").values(),
        getattr(args, "output", None),
    )
    match args.run(spark, args):
        case Version() as version:
            print(json.dumps({"folder": version.folder, **version.figures}))
        case StreamingQuery() as query:
            query.awaitTermination()
        case DataFrame() as result:
            result.show()
        case metrics:
            print(json.dumps(metrics))
