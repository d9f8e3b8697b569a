"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other corpus tables. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from cartstrata.llm.corpus import read_table, settle
from cartstrata.llm.decontamination import remove_contaminated
from cartstrata.llm.line_dedup import remove_repeated_lines
from cartstrata.llm.near_dedup import remove_near_duplicates
from cartstrata.llm.packing import (
    default_tokenizer_file,
    pack_documents,
    with_checksums,
)
from cartstrata.llm.toxicity import remove_toxic, train_toxicity, training_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on labelled documents and drop toxic ones. Keep null and empty texts."""
    return remove_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and update ``n_chars``.

    Documents that lose all their words are dropped. Those with no words or null text to begin
    with are kept.
    """
    # Pad the temporary column names beyond the longest input name to avoid collisions.
    kept_col, removed_col = (
        name + "_" * max(map(len, docs.columns)) for name in ("left", "cut")
    )
    deduped = remove_repeated_lines(docs, counts=(kept_col, removed_col)).where(
        f"{kept_col} > 0 OR {removed_col} = 0"
    )
    if "n_chars" in docs.columns:
        new_length = when(col(removed_col) > 0, length("text")).cast(
            docs.schema["n_chars"].dataType
        )
        deduped = deduped.withColumn("n_chars", coalesce(new_length, "n_chars"))
    return deduped.drop(kept_col, removed_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts without words are never clustered."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Keep null and empty texts."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with token ids. Null or empty text yields one EOS token."""
    return with_checksums(pack_documents(docs, default_tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
