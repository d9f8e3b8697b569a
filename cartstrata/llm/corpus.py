"""Corpus table readers and utilities shared by all corpus operators.

A document is identified by its ``doc_id`` and ``text``. Rows that match on both get the same
result, while rows that share only the ID are processed independently. Null IDs sort last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from cartstrata.operators.dedup import keep_first
from cartstrata.operators.joins import join_lookup
from cartstrata.sources.scratch import materialize, staged

DOC_KEY = "_doc_key"
DOCUMENT = ("doc_id", DOC_KEY)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def read_texts(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "documents").select("doc_id", "text")


def is_held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` documents as holdout, using CRC32 so other tools can reproduce it."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def sample_by_hash(rows: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` keys by hash, one row each. Only matching rows are shuffled."""
    sampled_keys = rows.select(key).dropna().orderBy(xxhash64(key)).limit(sample_size)
    return keep_first(
        rows.join(broadcast(sampled_keys), key, "semi"), [key], rows.columns
    )


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add a hash key that, with ``doc_id``, identifies a document despite null or duplicate IDs."""
    return docs.withColumn(DOC_KEY, xxhash64("doc_id", "text"))


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` (at most one row per document), replacing columns of the same name."""
    result_cols = [name for name in results.columns if name not in DOCUMENT]
    return join_lookup(
        with_doc_key(docs).drop(*result_cols), results, DOCUMENT, nulls_match=True
    ).drop(DOC_KEY)


def shielding_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to temporarily alias passthrough columns, avoiding name collisions.

    Columns that the operator adds still replace those of the same name.
    """

    @wraps(operator)
    def wrapper(docs: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        alias_to_name = {
            name if name.lower() in ("doc_id", "text") else f"_passing_{i}": name
            for i, name in enumerate(docs.columns)
        }
        result = operator(docs.toDF(*alias_to_name), *args, **kwargs)
        added_cols = {
            name.lower() for name in result.columns if name not in alias_to_name
        }
        result = result.drop(
            *(
                alias
                for alias, name in alias_to_name.items()
                if name.lower() in added_cols
            )
        )
        return result.toDF(
            *(alias_to_name.get(alias, alias) for alias in result.columns)
        )

    return wrapper


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    with _temporarily_enable_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def materialize_compacted(rows: DataFrame) -> DataFrame:
    """Rebalance and materialize a result much smaller than its input, to avoid small files."""
    return settle(rows.hint("rebalance"))


@contextmanager
def settled(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize a large intermediate result for a ``with`` block and delete its files on exit."""
    with ExitStack() as stack:
        with _temporarily_enable_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            staged_df = stack.enter_context(staged(rows, **options))
        yield staged_df


@contextmanager
def _temporarily_enable_conf(spark: SparkSession, conf_key: str) -> Iterator[None]:
    was_disabled = spark.conf.get(conf_key) != "true"
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(conf_key, "false")
