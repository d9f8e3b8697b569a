from datetime import datetime

from cartstrata.plans import landing
from cartstrata.schema import LANDING_FILES, PURCHASED_AT
from cartstrata.sources.scratch import create_small_dataframe
from tests.support import executed_plan, to_sorted_tuples, write_exports

NOON = datetime(2024, 1, 1, 12)

# Synthetic files, most deliberately invalid: (content, expected status, expected records).
FILE_CASES = [
    (None, "missing", None),
    ("", "no_columns", None),
    ("\ufeff\r\n\n", "no_columns", None),
    ('"a,b', "malformed", None),
    ('a,b\n1,"x""', "malformed", None),
    ("a,b\n1,2\n1,2,", "malformed", None),
    ("\ufeffa,b\r\n\r\n", "skipped", None),
    ('\ufeff"a",b\n\n1\n""\n,\n', "loaded", [["1"], [""], ["", ""]]),
    ('a,b\r\n"x\r\n\n""y"",",15" z\r\n', "loaded", [['x\r\n\n"y",', '15" z']]),
    ('a,b\n \\ ,lone\rcr\n"$1","""', "malformed", None),
    ('a,b\n \\ ,lone\rcr\n"$1",""""', "loaded", [[" \\ ", "lone\rcr"], ["$1", '"']]),
    ('a\n"' + 'x""\n' * 50_000 + '"', "loaded", [['x"\n' * 50_000]]),
    ("a\n" + "1\n" * 50_000, "loaded", [["1"]] * 50_000),
]


def write_landing_files(export_dir, table_name, *contents):
    rows = [
        (file_id, table_name, NOON, content)
        for file_id, content in enumerate(contents, start=1)
    ]
    return write_exports(export_dir, landing_files=rows)


def test_parse_files_returns_status_and_records(spark):
    rows = [
        (file_id, "any", NOON, content)
        for file_id, (content, _, _) in enumerate(FILE_CASES)
    ]
    parsed_df = landing.parse_files(
        create_small_dataframe(spark, rows, LANDING_FILES.ddl)
    )
    actual = [
        (row.status, row.records) for row in parsed_df.orderBy("file_id").collect()
    ]
    assert actual == [(status, records) for _, status, records in FILE_CASES]


def test_status_filter_does_not_reparse_files(spark, sample):
    parsed_df = landing.parse_files(
        spark.read.parquet(f"{sample}/landing_files.parquet")
    )
    plans = executed_plan(parsed_df), executed_plan(
        parsed_df.where("status = 'loaded'")
    )
    assert plans[0].count("regexp_extract_all") == plans[1].count("regexp_extract_all")


def test_invalid_files_are_reported_without_modifying_table(
    spark, tmp_path, warehouse, caplog
):
    export_dir = write_landing_files(
        tmp_path, "orders", None, "a\n1", "a", '"a', "a\n1\n2"
    )
    assert [
        row[2:]
        for row in to_sorted_tuples(
            landing.ingest_guard(spark, export_dir, warehouse.root)
        )
    ] == [
        ("missing", 0, None),
        ("loaded", 1, 2),
        ("skipped", 0, 2),
        ("malformed", 0, 2),
        ("loaded", 2, 5),
    ]
    audit_df = warehouse.table("audit", "landing_decisions").read()
    severities = [
        severity
        for _, severity in to_sorted_tuples(audit_df.select("file_id", "severity"))
    ]
    assert severities == ["error", "info", "warning", "error", "info"]
    assert {"ERROR", "WARNING"} <= {record.levelname for record in caplog.records}


def test_preserves_unknown_and_duplicate_columns(spark, tmp_path, warehouse):
    export_dir = write_landing_files(
        tmp_path, "reviews", "channel,review_id,review_id\napp,r1,r2", "review_id"
    )
    for _ in range(2):
        reviews_df = landing.bronze_land_reviews(spark, export_dir, warehouse.root)
    assert to_sorted_tuples(reviews_df) == [(1, 1, "r1", *[None] * 6)]
    stored_row = warehouse.table("bronze", "delivered_reviews").read().first()
    assert stored_row.extra_fields == [("channel", "app"), ("review_id", "r2")]
    rejected_df = warehouse.table("audit", "rejected_review_files").read()
    assert to_sorted_tuples(rejected_df.select("file_id", "status")) == [(2, "skipped")]


def test_invalid_timestamp_rejects_entire_file(spark, tmp_path, warehouse):
    header = f"order_id,{PURCHASED_AT}\n"
    valid_csv = f"{header}o1,2024-01-02\no2,N/A"
    invalid_csv = f"{header}o3,2024-01-02\no4,soon"
    export_dir = write_landing_files(tmp_path, "orders", valid_csv, invalid_csv)
    for _ in range(2):
        load_results_df = landing.strict_order_load(spark, export_dir, warehouse.root)
    assert to_sorted_tuples(load_results_df) == [
        (1, 2, 0, None, True, 2),
        (2, 2, 1, 2, False, 0),
    ]
    stored_df = (
        warehouse.table("silver", "delivered_orders")
        .read()
        .select("order_id", PURCHASED_AT)
    )
    assert to_sorted_tuples(stored_df) == [("o1", datetime(2024, 1, 2)), ("o2", None)]
