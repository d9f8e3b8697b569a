"""Curation specs that define the bronze-to-silver transformation for each table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, trim

from cartstrata.functions.casts import strict_cast, strict_time
from cartstrata.functions.numbers import is_number
from cartstrata.functions.text import clean_category, five_digit_zip
from cartstrata.functions.times import format_timestamp
from cartstrata.operators.dedup import keep_first
from cartstrata.schema import (
    APPROVED_AT,
    CATEGORY,
    CUSTOMERS,
    DELIVERED_AT,
    EXPORTS,
    ORDERS,
    PAYMENTS,
    POSITION,
    PRODUCTS,
    PURCHASED_AT,
)


@dataclass(frozen=True)
class CurationSpec:
    """Optional transform, deduplication and cast steps, applied in that order.

    ``transform`` is any deterministic DataFrame function that preserves ``file_pos``. Its output
    is deduplicated by ``key``, keeping the first row. ``types`` maps columns to Spark types:
    unmapped columns are cast to string, and a value that cannot be cast fails the job.
    """

    transform: Callable[[DataFrame], DataFrame] | None = None
    key: Sequence[str] = ()
    types: Mapping[str, str] = field(default_factory=dict)

    def apply(
        self,
        df: DataFrame,
        deduplicate: Callable[[DataFrame, Sequence[str]], DataFrame] = keep_first,
    ) -> DataFrame:
        if self.transform:
            df = df.transform(self.transform)
        if self.key:
            df = deduplicate(df, self.key)
        return cast_columns(df, self.types)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Strictly cast mapped columns to their target types and all other data columns to string."""
    if missing_columns := sorted(set(types) - set(df.columns)):
        raise ValueError(
            f"The type map names columns that the table lacks: {missing_columns}"
        )
    cast_exprs = {
        name: strict_cast(name, dtype, types.get(name, "string"))
        for name, dtype in df.dtypes
        if name != POSITION and dtype != types.get(name, "string")
    }
    return df.withColumns(cast_exprs)


def infer_timestamp_types(columns: Iterable[str]) -> dict[str, str]:
    """Map columns ending in ``_timestamp`` or ``_date`` to ``timestamp_ntz``."""
    return {
        name: "timestamp_ntz"
        for name in columns
        if name.endswith(("_timestamp", "_date"))
    }


def check_order_times(orders: DataFrame) -> DataFrame:
    """Strictly parse the timestamps used by the mart and its audits, including in duplicate rows.

    The approval timestamp is published as a string in a standard format.
    """
    timestamps = {
        name: strict_time(name) for name in (PURCHASED_AT, APPROVED_AT, DELIVERED_AT)
    }
    return orders.withColumns(timestamps).withColumn(
        APPROVED_AT, format_timestamp(APPROVED_AT)
    )


def clean_zips(customers: DataFrame) -> DataFrame:
    zip_column = "customer_zip_code_prefix"
    return customers.withColumn(zip_column, five_digit_zip(zip_column))


def clean_categories(products: DataFrame) -> DataFrame:
    return products.withColumn(CATEGORY, clean_category(CATEGORY))


def readable_payments(payments: DataFrame) -> DataFrame:
    """Filter to payments with a numeric value, then trim and lowercase the payment type."""
    valid_payments = payments.where(is_number("payment_value"))
    return valid_payments.withColumn("payment_type", lower(trim("payment_type")))


SILVER_SPECS = {table.name: CurationSpec(key=table.key) for table in EXPORTS} | {
    ORDERS.name: CurationSpec(
        check_order_times, ORDERS.key, infer_timestamp_types(ORDERS.columns)
    ),
    CUSTOMERS.name: CurationSpec(clean_zips, CUSTOMERS.key),
    PRODUCTS.name: CurationSpec(clean_categories, PRODUCTS.key),
}

TYPED_PAYMENTS_SPEC = CurationSpec(
    readable_payments, PAYMENTS.key, {"payment_value": "double"}
)
