"""Views of the standard tables shared by several plans, and their equivalent SQL CTEs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.functions.arrays import is_valid_label
from pixelmill.operators.features import assemble
from pixelmill.sources.models import load_model
from pixelmill.sources.tables import read_table
from pixelmill.training.network import Network


def read_complete_thumbnails(spark: SparkSession, tables: str) -> DataFrame:
    """Read the thumbnails that have no null pixels, with the pixels assembled into ``features``."""
    return assemble(read_table(spark, tables, "thumbnails"))


def read_labelled_thumbnails(spark: SparkSession, tables: str) -> DataFrame:
    """Read the complete thumbnails that have a valid class label."""
    return read_complete_thumbnails(spark, tables).filter(
        is_valid_label(F.col("label"))
    )


def read_images_and_ranges(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``image_files`` and ``label_ranges`` tables."""
    return read_table(spark, tables, "image_files"), read_table(
        spark, tables, "label_ranges"
    )


def load_saved_model(
    spark: SparkSession, tables: str, name: str, input_shape: tuple[int, ...]
) -> Network:
    """Load a model by name from the ``model_layers`` table."""
    return load_model(read_table(spark, tables, "model_layers"), name, input_shape)


INTEGER_SQL = "' *[+-]?[0-9]{1,9} *'"
NUMBER_SQL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
ONE_HOT_SQL = "[(k = label)::DOUBLE FOR k IN range(9)]"

THUMBNAILS_SQL = f"""
assembled AS (SELECT example_id, dataset, label, [{", ".join(f"px{k}" for k in range(64))}] AS pixels FROM thumbnails),
complete AS (
    SELECT example_id, dataset, label, pixels::DOUBLE[] AS features FROM assembled WHERE list_count(pixels) = 64),
labelled AS (SELECT * FROM complete WHERE label BETWEEN 0 AND 8)"""

LINES_SQL = f"""
cut AS (SELECT *, string_split(line, ',') AS fields FROM pixel_lines),
judged AS (
    SELECT line_id, file_name, dataset, line_no, 'class_' || fields[1] AS category,
        try_cast(fields[1] AS INTEGER) AS label, try_cast(fields[2:] AS FLOAT[]) AS features,
        CASE
            WHEN coalesce(line, '') = '' THEN 'empty'
            WHEN fields[1] = 'label' THEN 'header'
            WHEN NOT regexp_full_match(fields[1], {INTEGER_SQL}) THEN 'bad_label'
            WHEN len(fields) = 1 OR list_contains(
                [regexp_full_match(f, {NUMBER_SQL}) AND coalesce(isfinite(try_cast(f AS FLOAT)), false)
                 FOR f IN fields], false) THEN 'bad_number'
            WHEN len(fields) <> 12289 THEN 'wrong_length'
            WHEN label NOT BETWEEN 0 AND 8 THEN 'unknown_class'
            ELSE 'good'
        END AS status
    FROM cut),
parsable AS (SELECT * FROM judged WHERE status IN ('good', 'wrong_length', 'unknown_class')),
good AS (SELECT * FROM judged WHERE status = 'good')"""

SCORES_SQL = """
logged AS (
    SELECT DISTINCT *, coalesce(len(probs) = 9 AND len([p FOR p IN probs IF p BETWEEN 0 AND 1]) = 9, false) AS is_valid
    FROM score_log),
scores AS (
    SELECT *, coalesce(is_valid AND label BETWEEN 0 AND 8, false) AS is_usable,
        CASE WHEN is_valid THEN list_position(probs, list_max(probs)) - 1 END AS prediction_index,
        CASE WHEN is_usable THEN -ln(greatest(probs[label + 1], 1e-7)) END AS loss,
        CASE WHEN is_usable THEN (prediction_index = label)::DOUBLE END AS hit
    FROM logged),
usable AS (SELECT * FROM scores WHERE is_usable),
final_scores AS (SELECT * FROM usable QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))"""

FILES_SQL = """
current_files AS (
    SELECT * FROM image_files
    QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY modified_at DESC, file_id DESC) = 1),
listed AS (SELECT *, row_number() OVER (PARTITION BY folder ORDER BY file_name) - 1 AS pos FROM current_files),
covered AS (
    SELECT f.file_id, f.folder, f.pos, r.range_id, r.cls
    FROM listed f LEFT JOIN label_ranges r
        ON r.folder = f.folder AND r.lo <= f.pos AND f.pos < r.hi AND r.cls IS NOT NULL)"""

RECORDS_SQL = r"""
file_lines AS (
    SELECT file_id, dataset, [l FOR l IN regexp_split_to_array(content, '\r?\n') IF l <> ''] AS lines FROM csv_files),
headers AS (SELECT file_id, dataset, coalesce(string_split(lines[1], ','), []) AS names FROM file_lines),
records AS (
    SELECT file_id, generate_subscripts(lines[2:], 1) AS record_no, string_split(unnest(lines[2:]), ',') AS fields
    FROM file_lines),
places AS (
    SELECT file_id, dataset, column_name, min(place) AS place, any_value(width) AS width
    FROM (
        SELECT file_id, dataset, len(names) AS width,
            unnest(names) AS column_name, generate_subscripts(names, 1) AS place
        FROM headers)
    GROUP BY ALL),
named_fields AS (
    SELECT file_id, dataset, record_no, column_name, field,
        regexp_full_match(field, {integer}) AS is_integer,
        regexp_full_match(field, {number}) AND coalesce(isfinite(try_cast(field AS FLOAT)), false) AS is_number
    FROM places LEFT JOIN (
        SELECT file_id, record_no, len(fields) AS width,
            unnest(fields) AS field, generate_subscripts(fields, 1) AS place
        FROM records) USING (file_id, width, place))""".format(
    integer=INTEGER_SQL, number=NUMBER_SQL
)
