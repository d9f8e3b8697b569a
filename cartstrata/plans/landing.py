"""Ingest landing zone files, where each row contains one complete CSV file.

Each file is parsed and validated within its own row, so records never need a shuffle and a
malformed file cannot affect other files.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    expr,
    get,
    inline,
    lit,
    map_from_arrays,
    nullifzero,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    when,
)

from cartstrata.dataset import Dataset
from cartstrata.functions.csv_text import (
    csv_fields,
    parse_csv_header,
    split_csv_records,
    ends_inside_quotes,
)
from cartstrata.functions.text import without_null_words
from cartstrata.functions.times import read_time
from cartstrata.operators.ordered import OrderedRows
from cartstrata.plans.recipes import (
    CurationSpec,
    check_order_times,
    infer_timestamp_types,
)
from cartstrata.schema import LANDING_FILES, ORDER_TIMES, ORDERS, REVIEWS
from cartstrata.sources.scratch import staged
from cartstrata.sources.warehouse import AUDIT, BRONZE, SILVER, Warehouse

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = {"orders": ORDERS.columns, "reviews": REVIEWS.columns}

# Log level for each file status.
STATUS_LEVELS = {
    "missing": logging.ERROR,
    "no_columns": logging.ERROR,
    "malformed": logging.ERROR,
    "skipped": logging.WARNING,
    "loaded": logging.INFO,
}

_FILE_COLUMNS = ("file_id", "table_name", "received_at")


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into a ``status``, a ``header`` and, for loaded files, data ``records``."""
    content = col("content")
    records = col("records")
    header = get(records, 0)
    parsed_content = struct(
        content.isNull().alias("is_missing"),
        ends_inside_quotes(content).alias("is_cut_off"),
        transform(split_csv_records(content), csv_fields).alias("records"),
    )
    has_too_many_fields = exists(records, lambda record: size(record) > size(header))
    status = (
        when(col("is_missing"), "missing")
        .when(col("is_cut_off") | has_too_many_fields, "malformed")
        .when(size(records) == 0, "no_columns")
        .when(size(records) == 1, "skipped")
        .otherwise("loaded")
    )
    data_records = when(col("status") == "loaded", F.slice(records, 2, size(records)))
    # Filters are not pushed down through a generator, so each file is parsed exactly once.
    return (
        files.select(*_FILE_COLUMNS, inline(array(parsed_content)))
        .withColumn("status", status)
        .select(
            *_FILE_COLUMNS,
            "status",
            header.alias("header"),
            data_records.alias("records"),
        )
    )


def file_outcomes(parsed_files: DataFrame) -> DataFrame:
    """Return one row per parsed file with its ``status``, ``severity`` and ``rows_loaded``."""
    severities = [
        logging.getLevelName(level).lower() for level in STATUS_LEVELS.values()
    ]
    severity = map_from_arrays(lit(list(STATUS_LEVELS)), lit(severities))[col("status")]
    rows_loaded = coalesce(array_size("records"), lit(0)).cast("bigint")
    return parsed_files.select(
        *_FILE_COLUMNS,
        "status",
        severity.alias("severity"),
        rows_loaded.alias("rows_loaded"),
    )


def extract_records(parsed_files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode loaded files into one row per record, resolving columns by each file's header.

    Values of unexpected columns are preserved in ``extra_fields``.
    """
    positions = col("places")
    indexed_header = transform(
        "header", lambda name, index: struct(name.alias("name"), index.alias("at"))
    )
    extra_columns = F.filter(
        indexed_header, lambda column: ~array_contains(positions, column["at"])
    )
    indexed_files = parsed_files.withColumn(
        "places", _header_positions(columns)
    ).withColumn("others", extra_columns)
    records = indexed_files.select(
        "file_id",
        "received_at",
        "places",
        "others",
        posexplode("records").alias("at", "fields"),
    )

    fields = col("fields")
    extra_fields = transform(
        "others",
        lambda column: struct(
            column["name"].alias("name"),
            _get_field(fields, column["at"]).alias("value"),
        ),
    )
    return records.select(
        "file_id",
        (col("at") + 1).alias("record_no"),
        "received_at",
        *(
            _get_field(fields, positions[index]).alias(name)
            for index, name in enumerate(columns)
        ),
        extra_fields.alias("extra_fields"),
    )


def header_differences(files: DataFrame) -> DataFrame:
    """Return one row per ``missing`` or ``unexpected`` ``column_name`` in each file's header.

    Only order and review files with a complete header are checked. Data records are ignored.
    """
    required_by_table = map_from_arrays(
        lit(list(REQUIRED_COLUMNS)),
        lit([list(names) for names in REQUIRED_COLUMNS.values()]),
    )
    return (
        files.where(col("table_name").isin(*REQUIRED_COLUMNS))
        .withColumn("required", required_by_table[col("table_name")])
        .withColumn("header", parse_csv_header(col("content")))
        .withColumn("missing", array_except("required", "header"))
        .withColumn("unexpected", array_except("header", "required"))
        .unpivot(list(_FILE_COLUMNS), ["missing", "unexpected"], "difference", "names")
        .select(*_FILE_COLUMNS, "difference", explode("names").alias("column_name"))
    )


def validate_order_times(parsed_files: DataFrame) -> DataFrame:
    """Count unparseable timestamps in each loaded order file and locate the first bad record."""

    def count_invalid_timestamps(fields: Column) -> Column:
        timestamps = transform("places", lambda position: _get_field(fields, position))
        return size(
            F.filter(
                timestamps, lambda text: text.isNotNull() & read_time(text).isNull()
            )
        )

    first_bad_record = array_position(
        transform("faults", lambda error_count: error_count > 0), True
    )
    return (
        parsed_files.where("status = 'loaded'")
        .withColumn("places", _header_positions(ORDER_TIMES))
        .withColumn("faults", transform("records", count_invalid_timestamps))
        .withColumns(
            {
                "record_count": size("records").cast("bigint"),
                "bad_values": expr(
                    "aggregate(faults, 0L, (sum, count) -> sum + count)"
                ),
                "first_bad_record": nullifzero(first_bad_record).cast("int"),
            }
        )
        .withColumn("accepted", col("bad_values") == 0)
        .drop("places", "faults")
    )


def ingest_guard(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Classify each file as loaded, skipped or rejected, and track its table's current file.

    A loaded file overwrites its table; any other status leaves the table unchanged. Decisions are
    written to ``audit.landing_decisions`` with their severity.
    """
    parsed_files = parse_files(Dataset(spark, location).raw(LANDING_FILES))
    with staged(file_outcomes(parsed_files)) as outcomes:
        ordered_outcomes = OrderedRows.of(
            outcomes, ["received_at", "file_id"], group_by=["table_name"]
        )
    loaded_file_id = when(col("status") == "loaded", col("file_id"))
    decisions = ordered_outcomes.with_latest("current_file_id", loaded_file_id).result()
    audit_df = _record_outcomes(
        Warehouse(spark, target), "landing_decisions", decisions
    )
    return audit_df.select(
        "file_id", "table_name", "status", "rows_loaded", "current_file_id"
    )


def bronze_land_reviews(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Parse all delivered review files into ``bronze.delivered_reviews`` as strings.

    Skipped and rejected files are recorded in ``audit.rejected_review_files``.
    """
    warehouse = Warehouse(spark, target)
    table = warehouse.table(BRONZE, "delivered_reviews")
    with staged(
        parse_files(_read_landing_files(spark, location, "reviews"))
    ) as parsed_files:
        table.replace(extract_records(parsed_files, REVIEWS.columns))
        rejected_files = file_outcomes(parsed_files).where("status <> 'loaded'")
        _record_outcomes(warehouse, "rejected_review_files", rejected_files)
    return table.read().select("file_id", "record_no", *REVIEWS.columns)


def strict_order_load(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load order files into ``silver.delivered_orders``, rejecting any with an invalid timestamp.

    Returns the validation result and stored row count for each well-formed file.
    """
    warehouse = Warehouse(spark, target)
    orders_table = warehouse.table(SILVER, "delivered_orders")
    audit_table = warehouse.table(AUDIT, "order_file_verdicts")
    with staged(
        validate_order_times(
            parse_files(_read_landing_files(spark, location, "orders"))
        )
    ) as validated_files:
        orders_table.replace(_typed_records(validated_files.where("accepted")))
        audit_table.replace(
            validated_files.select(
                "file_id", "record_count", "bad_values", "first_bad_record", "accepted"
            )
        )
    row_counts = (
        orders_table.read().groupBy("file_id").agg(count("*").alias("rows_stored"))
    )
    return (
        audit_table.read()
        .join(row_counts, "file_id", "left")
        .fillna({"rows_stored": 0})
    )


def required_columns_check(spark: SparkSession, location: str) -> DataFrame:
    """List the columns required by downstream layers that are missing from each file's header."""
    differences = header_differences(Dataset(spark, location).raw(LANDING_FILES))
    missing_columns = differences.where("difference = 'missing'")
    return missing_columns.selectExpr(
        "file_id", "table_name", "column_name AS missing_column"
    )


def _read_landing_files(
    spark: SparkSession, location: str, table_name: str
) -> DataFrame:
    return (
        Dataset(spark, location)
        .raw(LANDING_FILES)
        .where(col("table_name") == table_name)
    )


def _typed_records(accepted_files: DataFrame) -> DataFrame:
    """Cast order records to the silver types, serializing unexpected columns as JSON."""
    records = extract_records(accepted_files, ORDERS.columns).drop("received_at")
    types = {
        **infer_timestamp_types(ORDERS.columns),
        "file_id": "bigint",
        "record_no": "int",
    }
    spec = CurationSpec(check_order_times, types=types)
    return spec.apply(records.withColumn("extra_fields", to_json("extra_fields")))


def _header_positions(columns: Sequence[str]) -> Column:
    """Return the zero-based index of each column's first header occurrence, or -1 if missing."""
    return array(
        *((array_position("header", name) - 1).cast("int") for name in columns)
    )


def _get_field(fields: Column, position: Column) -> Column:
    return without_null_words(get(fields, position))


def _record_outcomes(
    warehouse: Warehouse, table_name: str, outcomes: DataFrame
) -> DataFrame:
    """Write file outcomes to the audit layer and log the file count per status."""
    observation = Observation()
    status_counts = [
        count_if(col("status") == status).alias(status) for status in STATUS_LEVELS
    ]
    table = warehouse.table(AUDIT, table_name)
    table.replace(outcomes.observe(observation, *status_counts))
    for status, file_count in observation.get.items():
        if file_count:
            log.log(
                STATUS_LEVELS[status],
                "%d files: %s (see %s)",
                file_count,
                status,
                table.name,
            )
    return table.read()
