"""Pre-load checks for CSV files: schema inference, header comparison and record validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.operators.records import (
    CsvRecords,
    compare_headers,
    infer_column_types,
    parse_records,
    training_features,
)
from pixelmill.plans.inputs import RECORDS_SQL
from pixelmill.sources.tables import read_table


def infer_csv_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer column types from all records, separately for the train and test datasets."""
    return infer_column_types(read_table(spark, tables, "csv_files"))


COLUMN_TYPES_SQL = f"""
WITH {RECORDS_SQL}
SELECT dataset, column_name,
    CASE WHEN bool_and(is_integer) FILTER (field <> '') THEN 'int'
         WHEN bool_and(is_number) FILTER (field <> '') THEN 'double' ELSE 'string' END AS inferred_type,
    count(*) FILTER (field <> '') AS n_filled, count(*) FILTER (field = '') AS n_empty
FROM named_fields GROUP BY ALL"""


def check_csv_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each file's feature columns match the first training header in name and order."""
    files = read_table(spark, tables, "csv_files")
    return compare_headers(files, training_features(files))


HEADER_DIFFERENCES_SQL = f"""
WITH {RECORDS_SQL},
expected AS (
    SELECT coalesce(list(column_name ORDER BY place), []) AS features FROM places
    WHERE column_name <> 'label' AND file_id = (SELECT min(file_id) FROM places WHERE dataset = 'train')),
offers AS (
    SELECT *, [n FOR n IN names IF n <> 'label'] AS offered, (SELECT features FROM expected) AS features FROM headers)
SELECT file_id, len(names) AS n_columns, list_position(names, 'label') - 1 AS label_position,
    len(features) - len(list_intersect(features, offered)) AS n_missing,
    len(list_distinct(offered)) - len(list_intersect(features, offered)) AS n_extra, offered = features AS same_order
FROM offers"""


def validate_csv_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and first record number per file and status, showing why and where records are skipped."""
    grouped = parse_records(
        CsvRecords.of_files(read_table(spark, tables, "csv_files"))
    ).groupBy("file_id", "status")
    return grouped.agg(
        F.count("*").alias("n_records"), F.min("record_no").alias("first_record_no")
    )


RECORD_STATUS_COUNTS_SQL = f"""
WITH {RECORDS_SQL},
wanted AS (SELECT 'px' || k AS column_name FROM range(4096) AS pixels(k) UNION ALL SELECT 'label'),
offered AS (SELECT file_id, count(*) AS n_offered FROM places JOIN wanted USING (column_name) GROUP BY file_id),
checked AS (
    SELECT file_id, record_no, bool_and(is_number) AS all_numbers,
        max(try_cast(field AS INTEGER)) FILTER (column_name = 'label' AND is_integer) AS label
    FROM named_fields JOIN wanted USING (column_name) GROUP BY ALL)
SELECT file_id,
    CASE WHEN n_offered IS DISTINCT FROM 4097 THEN 'missing_columns'
         WHEN len(fields) <> len(names) THEN 'field_count'
         WHEN label IS NULL THEN 'bad_label'
         WHEN NOT all_numbers THEN 'bad_number'
         WHEN label NOT BETWEEN 0 AND 8 THEN 'unknown_class' ELSE 'good' END AS status,
    count(*) AS n_records, min(record_no) AS first_record_no
FROM records JOIN headers USING (file_id) LEFT JOIN offered USING (file_id) LEFT JOIN checked USING (file_id, record_no)
GROUP BY ALL"""
