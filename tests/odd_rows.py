"""Synthetic test tables sampled at random from edge-case values.

IDs have low cardinality, so nulls, duplicates, ties and orphaned foreign keys are common. Keys are
also skewed: the first ID of each type accounts for about a third of its table's rows.
"""

from __future__ import annotations

import random
from datetime import datetime

from cartstrata import schema

# DST in the test session's time zone skips 02:30 on 10 March 2024 and repeats 01:30 on 3 November.
VALID_TIMESTAMPS = [
    "2023-12-31 23:59:59.999999",
    "2024-01-01",
    "2024-01-29T10:00:00",
    " 2024-02-29 23:00:00 ",
    "2024-03-01 01:00:00.25",
    "2024-03-09 03:00:00",
    "2024-03-10 02:30:00",
    "2024-03-17 02:30:00",
    "2024-03-17 02:30:00.000001",
    "2024-04-01 00:00:00",
    "2024-09-30 23:59:59",
    "2024-10-01",
    "2024-11-03 01:30:00",
    "1900-01-01",
    "",
    None,
]
ALL_TIMESTAMPS = [
    *VALID_TIMESTAMPS,
    "2024-02-30",
    "sem data",
    "2024",
    "NaN",
    "2024-01-01 25:00:00",
]
NUMBERS = [
    *[
        "10",
        "10.00",
        "10.005",
        " 20.5 ",
        "1e1",
        "+.5",
        "5.",
        "0.01",
        "0",
        "-0",
        "-10",
        "100",
        "1",
    ],
    *["0.1", "0.2", "0.3", "1234567890123456789012.345678"],
    *["12,90", "R$ 5", "NaN", "Infinity", "1d", "\uff11\uff12", "", None],
]
CATEGORIES = [
    *[
        "cama",
        " Cama\t",
        "CAMA\N{NO-BREAK SPACE}",
        "MÓVEIS",
        "mo\N{COMBINING ACUTE ACCENT}veis",
    ],
    *["a b", "\n", "", "NA", None],
]
CITIES = [
    "são paulo",
    "SÃO PAULO",
    "sao paulo ",
    "d'oeste",
    "\U0001f600",
    "\uff5e",
    "",
    None,
]
STATES = ["SP", "SP", "RJ", "MG", "RS", "sp", "SP ", "", None]
ZIPS = [
    "01310",
    "01310-100",
    "CEP 301400",
    "30140",
    "1310",
    "\N{THAI DIGIT ONE}" * 5,
    "",
    None,
]
COORDINATES = ["-23.5", "-23.50", "23.5", "90", "-90.0001", "180", "0", "x", None]
COMMENTS = [
    'said "ótimo", then\nmore',
    "a\r\nb",
    "cr\r",
    "back\\",
    " pad ",
    "#1",
    "N/A",
    "",
    None,
]
STATUSES = ["created", "shipped", "delivered", "canceled", "Canceled", None]
SEQUENCE_NUMBERS = ["1", "01", "2", "3", "4", "5", "6", "", None]

POOLS = {
    "order_status": STATUSES,
    "order_item_id": SEQUENCE_NUMBERS,
    "payment_sequential": SEQUENCE_NUMBERS,
    "payment_type": ["credit", " CREDIT ", "débito", None],
    "review_score": ["1", "2", "3", "4", "5", " 1", "1.0", "6", None],
    "review_comment_title": COMMENTS,
    "review_comment_message": COMMENTS,
    "product_category_name": CATEGORIES,
    "product_category_name_english": ["bed", "furniture", None],
    "geolocation_lat": COORDINATES,
    "geolocation_lng": COORDINATES,
    **dict.fromkeys(schema.ORDER_TIMES, VALID_TIMESTAMPS),
}
POOLS_BY_SUFFIX = {
    "_city": CITIES,
    "_state": STATES,
    "_prefix": ZIPS,
    "_date": ALL_TIMESTAMPS,
    "_timestamp": ALL_TIMESTAMPS,
}


def tables(seed: int = 7, num_rows: int = 150) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_value(column: str) -> str | None:
        if column in POOLS:
            return rng.choice(POOLS[column])
        if column.endswith("_id"):
            regular_id = f"{column[:-3]}{rng.randrange(40)}"
            edge_case_id = rng.choice([None, None, "", "NA", regular_id.upper()])
            return rng.choices(
                [f"{column[:-3]}0", regular_id, edge_case_id], [3, 6, 1]
            )[0]
        pools = (
            pool for suffix, pool in POOLS_BY_SUFFIX.items() if column.endswith(suffix)
        )
        return rng.choice(next(pools, NUMBERS))

    def generate_rows(columns: tuple[str, ...], count: int) -> list[dict]:
        records = [
            {column: sample_value(column) for column in columns} for _ in range(count)
        ]
        return records + rng.choices(records, k=count // 10)

    rows_by_table = {
        export.name: generate_rows(export.columns, num_rows)
        for export in schema.EXPORTS
    }
    rows_by_table[schema.ITEMS.name] = generate_rows(schema.ITEMS.columns, 4 * num_rows)
    updates = (
        generate_rows(schema.ORDERS.columns, num_rows // 2)
        + rows_by_table[schema.ORDERS.name][:20]
    )
    rows_by_table[schema.ORDER_UPDATES.name] = [
        {**update, "exported_at": datetime(2024, 3, 10, rng.randrange(12))}
        for update in updates
    ]
    rows_by_table[schema.LANDING_FILES.name] = [
        {
            "file_id": file_id,
            "table_name": name,
            "received_at": datetime(2024, 3, rng.randrange(1, 9)),
            "content": _random_file_content(rng, generate_rows(export.columns, 3)),
        }
        for file_id, (name, export) in enumerate(
            [
                ("orders", schema.ORDERS),
                ("reviews", schema.REVIEWS),
                ("other", schema.SELLERS),
            ]
            * 40
        )
    ]
    return rows_by_table


def _random_file_content(rng: random.Random, rows: list[dict]) -> str | None:
    def format_csv_field(text: str | None) -> str:
        text = text or ""
        if set(text) & set(',"\r\n') or rng.random() < 0.2:
            return '"' + text.replace('"', '""') + '"'
        return text

    columns = list(rows[0])
    header = rng.choice(
        [columns, columns[::-1], columns[1:], [*columns, "channel", columns[3]]]
    )
    records = [
        [row.get(name, "web") for name in header] for row in rows[: rng.randrange(4)]
    ]
    if records:
        last = records[-1]
        records[-1] = rng.choice(
            [last, last, last[:2], [*last, ""], [*last[:-1], "soon"], [""]]
        )
    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    text = line_ending.join(
        ",".join(map(format_csv_field, record)) for record in [header, *records]
    )
    content = rng.choice(["", "\ufeff", "\r\n"]) + text + rng.choice(["", line_ending])
    invalid_contents = [None, "", "\ufeff\n", '"cut', f'{text}\n"cut']
    return rng.choices(
        [content, *invalid_contents], [20, *[1] * len(invalid_contents)]
    )[0]
