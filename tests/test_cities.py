import unicodedata

from cartstrata.reports.cities import city_name_resolution, resolve_cities
from cartstrata.sources.scratch import create_small_dataframe
from tests.support import duckdb_rows, to_sorted_tuples

LONG_CITY_NAME = "".join(f"vila{number}" for number in range(60))

# Synthetic addresses: (state, city, zip, row count, expected city, expected match rule).
ADDRESS_CASES = [
    ("SP", "são paulo", "01000", 30, "são paulo", "unchanged"),
    ("sp ", " SÃO  Paulo\t", "01000", 2, "são paulo", "formatting"),
    (
        "SP",
        unicodedata.normalize("NFD", "são paulo"),
        None,
        1,
        "são paulo",
        "formatting",
    ),
    ("SP", "são paulo, centro", "01000", 1, "são paulo", "part_of_text"),
    ("SP", "Centro, Sao Paulo", None, 1, "são paulo", "part_of_text"),
    ("SP", "centro, lugar nenhum", None, 1, "centro, lugar nenhum", "unchanged"),
    ("SP", LONG_CITY_NAME, "06000", 5, LONG_CITY_NAME, "unchanged"),
    (
        "SP",
        LONG_CITY_NAME[:77] + LONG_CITY_NAME[78:],
        None,
        1,
        LONG_CITY_NAME,
        "typing_error",
    ),
    ("SP", "x" + LONG_CITY_NAME[1:], None, 1, LONG_CITY_NAME, "typing_error"),
    ("SP", "são paluo", None, 1, "são paulo", "typing_error"),
    ("SP", "sao-paulo", "01001", 1, "são paulo", "accents_or_punctuation"),
    ("SP", "são paulu", "01000", 4, "são paulo", "typing_error"),
    ("SP", "são pualo", "01000", 1, "são paulo", "typing_error"),
    (None, "são palo", None, 1, "são paulo", "typing_error"),
    ("SP", "santa rita", "02000", 9, "santa rita", "unchanged"),
    ("SP", "santa rica", "03000", 3, "santa rica", "unchanged"),
    ("RJ", "santa rima", "04000", 1, "santa rima", "unchanged"),
    ("SP", "itu", "05000", 9, "itu", "unchanged"),
    ("SP", "ipu", "05001", 1, "ipu", "unchanged"),
    ("SP", "x" * 50_000, "05001", 1, "x" * 50_000, "unchanged"),
    ("SP", "N/A", "01000", 1, None, "not_a_name"),
    ("SP", " - ", "01000", 1, None, "not_a_name"),
]


def test_merges_spelling_variants_but_not_distinct_cities(spark):
    rows = [address[:3] for address in ADDRESS_CASES for _ in range(address[3])] + [
        ("SP", None, None)
    ]
    resolved_df = resolve_cities(
        create_small_dataframe(spark, rows, "state string, city string, zip string")
    )
    actual = {row.city: row for row in resolved_df.collect()}
    assert {
        city: (r.row_count, r.resolved_city, r.match_rule) for city, r in actual.items()
    } == {address[1]: address[3:] for address in ADDRESS_CASES}
    assert actual["são palo"].resolved_state == "SP"


def test_each_zip_prefix_resolves_to_one_city(spark, test_data):
    """In the sample data, all geolocation points with the same zip prefix belong to one city."""
    data_dir = str(test_data / "sf0.01")
    resolved = {
        row[:2]: row[3]
        for row in to_sorted_tuples(city_name_resolution(spark, data_dir))
    }
    sql = """SELECT geolocation_zip_code_prefix,
                    list(DISTINCT [geolocation_state, geolocation_city])
             FROM raw_geolocation
             WHERE length(geolocation_zip_code_prefix) = 5 AND geolocation_city IS NOT NULL
             GROUP BY ALL"""
    variants_per_zip = [
        variants for _, variants in to_sorted_tuples(duckdb_rows(sql, data_dir))
    ]
    assert max(map(len, variants_per_zip)) > 3
    assert all(
        len({resolved[tuple(variant)] for variant in variants}) == 1
        for variants in variants_per_zip
    )


def test_empty_input_returns_no_rows(spark, empty):
    assert city_name_resolution(spark, empty).isEmpty()
