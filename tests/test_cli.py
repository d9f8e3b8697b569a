import pytest

from cartstrata.cli import main
from cartstrata.plain_sql import plain_sql
from cartstrata.plans.layer_sql import CUSTOMERS_BY_LAYER_SQL
from tests.support import assert_same_rows, duckdb_rows, to_sorted_tuples


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_sql_command_queries_export_directory(request, spark, tmp_path, tables):
    export_dir = request.getfixturevalue(tables)
    output_path = str(tmp_path / "result")
    main(["sql", CUSTOMERS_BY_LAYER_SQL, export_dir, "--output", output_path])
    expected = duckdb_rows(plain_sql("customers_through_layers"), export_dir)
    assert_same_rows(spark.read.parquet(output_path), expected)
