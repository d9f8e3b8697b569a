"""Small synthetic shop dataset with hand-verifiable results. Each row covers one edge case."""

from datetime import datetime
from pathlib import Path

from cartstrata import schema

RECORDS = {
    schema.CUSTOMERS: """\
c1,u1,01310-100,sao paulo,SP
c2,u1,20040,rio de janeiro,RJ
c3,u2,1310,santa barbara d'oeste,SP
c4,u3,CEP 301400,belo horizonte,MG
c5,u4,,santos,SP
c6,u5,80010,curitiba,PR
c7,u6,13010,campinas,SP
""",
    schema.ORDERS: """\
o1,c1,delivered,2018-01-01 10:00:00,2018-01-01 11:00:00,,2018-01-04 09:00:00,2018-01-15
o2,c1,delivered,2018-02-01 10:00:00,2018-02-01 11:00:00,,2018-02-09 10:00:00,2018-02-15
o3,c2,delivered,2018-03-01 10:00:00,2018-03-01 11:00:00,,2018-03-13 10:00:00,2018-03-15
o4,c3,shipped,2018-03-05 12:00:00,2018-03-05 13:00:00,2018-03-06 08:00:00,,2018-03-20
o5,c4,canceled,2018-03-10 12:00:00,,,2018-03-10 11:00:00,2018-03-25
o6,c5,canceled,2018-03-20 00:00:00,,,,2018-04-05
o7,c9,created,2018-04-01 00:00:00,,,,2018-04-15
o8,c7,delivered,2018-03-31 23:00:00,2018-03-31 23:10:00,,2018-04-01 01:00:00,2018-04-10
o1,c3,canceled,2019-01-01 00:00:00,,,,2019-01-15
""",
    schema.ITEMS: """\
o1,1,p1,s1,,10.00,1.00
o1,2,p1,s1,,10.00,1.00
o1,2,p1,s1,,0.50,1.00
o2,1,p2,s1,,50.00,5.00
o3,1,p1,s2,,100.00,10.00
o4,1,p2,s1,,20.00,
o4,2,p1,s1,,15.00,5.00
o5,1,p3,s2,,abc,7.50
o7,1,p1,s1,,500.00,0.00
o8,1,p9,s9,,30.00,0.00
o8,2,p2,s1,,9.00,1.00
""",
    schema.PRODUCTS: 'p1,"  Cama_Mesa "\np2,MÓVEIS\np3,\np1,artes\n',
    schema.GEOLOCATION: "01310,1\n01310,2\n,3\n,4\n",
    schema.PAYMENTS: "o1,1,credit\no1,2,credit\no1,1,debit\n",
    schema.REVIEWS: 'r1,o1,5,,"said ""ótimo"", then\na second line"\nr1,o2,1\nr2,o3,N/A\n',
    schema.SELLERS: "s1,04001\ns2,123\ns1,01000\n",
    schema.TRANSLATION: "cama_mesa,bed\nCama_Mesa,Bed\ncama_mesa,table\n",
}

SILVER_ROWS = {
    "raw_customers": 6,
    "raw_orders": 8,
    "raw_order_items": 10,
    "raw_products": 3,
    "raw_geolocation": 2,
    "raw_payments": 2,
    "raw_reviews": 2,
    "raw_sellers": 2,
    "raw_translation": 2,
}


def _purchase_range(first: str, last: str | None = None) -> tuple[datetime, datetime]:
    return datetime.fromisoformat(f"2018-{first}"), datetime.fromisoformat(
        f"2018-{last or first}"
    )


EXPECTED_MART = [
    # Deduplication drops the second account and its order o3. Mean delivery time is
    # (2 + 2 + 8) / 3 days, and one expensive item determines the favourite category.
    (
        "u1",
        "SP",
        "sao paulo",
        2,
        77.0,
        *_purchase_range("01-01 10:00", "02-01 10:00"),
        58,
        4.0,
        "móveis",
    ),
    # Null freight counts as 0, nothing was delivered, and category ties break alphabetically.
    (
        "u2",
        "SP",
        "santa barbara d'oeste",
        1,
        40.0,
        *_purchase_range("03-05 12:00"),
        26,
        None,
        "cama_mesa",
    ),
    # An unparseable price counts as 0, -1 hour floors to -1 days, and order status is ignored.
    (
        "u3",
        "MG",
        "belo horizonte",
        1,
        7.5,
        *_purchase_range("03-10 12:00"),
        21,
        -1.0,
        None,
    ),
    # An order without items is still included in the order count.
    ("u4", "SP", "santos", 1, 0.0, *_purchase_range("03-20 00:00"), 12, None, None),
    # An unmatched product counts towards spend but not towards the favourite category.
    # Days are full 24-hour periods, so crossing midnight does not add one.
    (
        "u6",
        "SP",
        "campinas",
        1,
        40.0,
        *_purchase_range("03-31 23:00"),
        0,
        0.0,
        "móveis",
    ),
]


def write_csv(folder: Path) -> Path:
    folder.mkdir(exist_ok=True)
    for table, records in RECORDS.items():
        header = ",".join(table.columns)
        (folder / f"{table.name}.csv").write_text(
            f"{header}\n{records}", encoding="utf-8"
        )
    return folder
