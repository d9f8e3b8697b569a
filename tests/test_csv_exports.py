import csv
import gzip
import io
import random

import pytest

from cartstrata.functions.text import NULL_MARKERS
from cartstrata.plans.bronze import try_ingest_export, read_numbered_records
from cartstrata.session import map_concurrently
from cartstrata.sources.csv_exports import ExportError, read_export
from tests.support import executed_plan, settings, to_sorted_tuples

# Synthetic field values covering CSV parsing edge cases.
SINGLE_LINE_TEXTS = [
    "007",
    " pad ",
    "a,b",
    'say "hi"',
    "back\\",
    "#hash",
    "ção\U0001f600",
    "NA",
    "",
]
ALL_TEXTS = [
    *SINGLE_LINE_TEXTS,
    "two\nlines",
    "crlf\r\n\r\nplain,line\nend",
    '"\n"',
    "cr\r",
    "\n",
]


@pytest.fixture(params=[1 << 20, 7], ids=["whole", "split"])
def any_splits(request, spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(request.param)}):
        yield


def to_csv_bytes(records, line_ending="\n"):
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_ending)
    return "".join(lines).encode()


def read_rows_in_file_order(spark, path, **options):
    rows = read_export(spark, str(path), **options).toArrow().to_pylist()
    assert len({row["file_pos"] for row in rows}) == len(rows)
    return [
        list(row.values())[1:] for row in sorted(rows, key=lambda row: row["file_pos"])
    ]


@pytest.mark.parametrize("split_bytes", ["1000", "1000000"])
@pytest.mark.parametrize(
    "ends", [["\n"], ["\r\n"], ["\n", "\r\n"]], ids=["lf", "crlf", "mixed"]
)
@pytest.mark.parametrize(
    "texts", [SINGLE_LINE_TEXTS, ALL_TEXTS], ids=["one-line", "multi-line"]
)
def test_preserves_values_and_row_order(spark, tmp_path, texts, ends, split_bytes):
    rng = random.Random(5)
    records = [rng.choices(texts, k=3) for _ in range(400)]
    parts = {
        "1 a+b.csv": records[:30],
        "2 100%.csv": records[30:350],
        "3.csv": records[350:],
    }
    for name, part in parts.items():
        encoded_rows = [
            to_csv_bytes([record], rng.choice(ends))
            for record in [["a", "b", "c"], *part]
        ]
        (tmp_path / name).write_bytes(b"".join([b"\xef\xbb\xbf", *encoded_rows]))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = read_rows_in_file_order(spark, tmp_path)
    assert actual == [
        [None if text in NULL_MARKERS else text for text in row] for row in records
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            'a,b\n\n1\n15" wide,x\n"two\nlines",y\n\nlast,z',
            [["1", None], ['15" wide', "x"], ["two\nlines", "y"], ["last", "z"]],
        ),
        ("a,b\n1,x\n   \n2,y\n", [["1", "x"], ["   ", None], ["2", "y"]]),
        ("a,b\n1,x\r\n2,NA\r\n", [["1", "x"], ["2", None]]),
        ("a,b\r\n1\n2\n3,y\r\n", [["1", None], ["2", None], ["3", "y"]]),
        ("\r\na,b\n1,2\na,b\n", [["1", "2"], ["a", "b"]]),
        (
            'a,b\n"1\n\n,,,\n2","3\n4"\n"5\n6",7',
            [["1\n\n,,,\n2", "3\n4"], ["5\n6", "7"]],
        ),
    ],
    ids=[
        "stray-quote",
        "spaces",
        "crlf-records",
        "lf-records",
        "header-again",
        "adjacent",
    ],
)
def test_parses_irregular_csv(spark, tmp_path, any_splits, text, expected):
    (tmp_path / "export.csv").write_bytes(text.encode())
    assert read_rows_in_file_order(spark, tmp_path / "export.csv") == expected


def test_parses_multiline_header(spark, tmp_path, any_splits):
    path = tmp_path / "export.csv"
    path.write_bytes(b'\xef\xbb\xbf"order\nid","b\r\nc"\r\n1,2\n')
    assert read_export(spark, str(path)).columns == ["file_pos", "order_id", "b_c"]
    assert read_rows_in_file_order(spark, path) == [["1", "2"]]


@pytest.mark.parametrize(
    "body",
    [
        "1,2,3\n",
        "1,2,\n",
        '"x\ny",2,3\n',
        '1,2\n"cut off\nhere',
        '1,x\n2,"oops\n3,y\n4,z\n',
    ],
)
def test_rejects_malformed_export_without_partial_load(
    warehouse, tmp_path, any_splits, body
):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "bad.csv").write_text(f"a,b\n{body}")
    results = [
        try_ingest_export(warehouse, "t", f"{tmp_path}/{name}.csv")
        for name in ("good", "bad")
    ]
    assert [result[2:] for result in results] == [(1, "loaded"), (0, "malformed")]
    assert to_sorted_tuples(read_numbered_records(warehouse, "t")) == [(1, "1", "2")]


def test_matches_stdlib_csv_on_random_input(spark, tmp_path):
    tokens = ['"', '"', ",", "x", "x", " ", "\n", "\n", "\r\n", '""']

    def assert_matches_stdlib(seed):
        text = "a,b,c,d\n" + "".join(random.Random(seed).choices(tokens, k=30))
        path = tmp_path / f"{seed}.csv"
        path.write_bytes(text.encode())
        _, *records, last_record = filter(
            None, csv.reader(io.StringIO(f"{text}\nend", newline=""))
        )
        if last_record == ["end"] and all(len(record) <= 4 for record in records):
            expected = [
                [value or None for value in (record + [""] * 3)[:4]]
                for record in records
            ]
            assert read_rows_in_file_order(spark, path) == expected
        else:
            with pytest.raises(Exception, match="Malformed CSV"):
                read_rows_in_file_order(spark, path)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9"}):
        map_concurrently(spark, assert_matches_stdlib, range(90))


def test_detects_quotes_late_in_file(spark, tmp_path):
    unquoted_csv = "a,b\n" + "1,x\n" * 1000
    (tmp_path / "closed.csv").write_text(f'{unquoted_csv}2,"y\n3,z"\n')
    assert read_rows_in_file_order(spark, tmp_path / "closed.csv") == [
        ["1", "x"]
    ] * 1000 + [["2", "y\n3,z"]]
    (tmp_path / "open.csv").write_text(f'{unquoted_csv}2,"y\n3,z\n')
    with pytest.raises(ExportError, match="open.csv ends inside quotes"):
        read_export(spark, str(tmp_path / "open.csv"))


def test_rejects_quoted_field_exceeding_max_record_bytes(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('a,b\n1,"x\n' + "2,y\n" * 50 + '3,z"\n')
    with pytest.raises(Exception, match="quotes span more than 100 bytes"):
        read_rows_in_file_order(spark, path, max_record_bytes=100)


@pytest.mark.parametrize("first", ['a,b\n"x\ny",2\n', "a,b\n1,2\n"])
def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, first):
    (tmp_path / "1.csv").write_text(first)
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="Malformed CSV record: b,a"):
        read_rows_in_file_order(spark, tmp_path)


def test_reads_single_file_in_parallel_without_shuffle(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("a,b\n" + '1,"x,y"\n' * 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_export(spark, str(path))
        assert "hashpartitioning" not in executed_plan(df)
        assert df.selectExpr("spark_partition_id()").distinct().count() >= 8


def test_handles_duplicate_empty_and_special_column_names(spark, tmp_path):
    path = tmp_path / "export.csv.gz"
    path.write_bytes(gzip.compress(b'a.b,A.B,,"x,`y",file_pos\n1,2,3,4,5\n'))
    expected_columns = ["file_pos", "a.b", "A.B_2", "_3", "x,`y", "file_pos_5"]
    assert read_export(spark, str(path)).columns == expected_columns
    assert read_rows_in_file_order(spark, path) == [["1", "2", "3", "4", "5"]]


def test_null_markers_are_configurable(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("a,b\nNA,-\n")
    assert read_rows_in_file_order(spark, path, null_words=["-"]) == [["NA", None]]


def test_missing_export_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path / "absent.csv"))


@pytest.mark.parametrize("text", ["", "\n\r\n", "\ufeff"])
def test_export_without_columns_raises(spark, tmp_path, text):
    (tmp_path / "export.csv").write_text(text, encoding="utf-8")
    with pytest.raises(ExportError, match="no columns"):
        read_export(spark, str(tmp_path / "export.csv"))
