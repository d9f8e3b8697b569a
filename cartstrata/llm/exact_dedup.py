"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, sha2, unhex

from cartstrata.llm.corpus import read_texts, settle, text_or_empty
from cartstrata.operators.joins import join_lookup
from cartstrata.sources.scratch import create_scratch_folder
from cartstrata.sources.storage import Storage

DIGESTS_PER_BUCKET = 3_000_000
MIN_BUCKETS = 16

# Any run of ASCII whitespace except a single space, which is already normalised and by far the most common.
_IRREGULAR_SPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


class DigestIndex:
    """Persistent mapping from the digest of every text seen so far to its canonical document id.

    Stored as a Parquet table in ``folder``, bucketed and sorted by digest. Each batch is shuffled to
    match the buckets and sort-merge joined, so the index itself is never shuffled or rewritten. The
    bucket count is derived from ``expected_texts`` and fixed at creation. Any later session can open
    the index from its folder, without a metastore. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, expected_texts: int = 0):
        storage = Storage(spark, folder)
        self.spark = spark
        self.folder = storage.absolute(folder)
        self.table = (
            f"digest_index_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        )

        bucket_count_path = f"{self.folder}/_buckets"
        if not storage.exists(bucket_count_path):
            storage.create_text(
                bucket_count_path,
                str(max(MIN_BUCKETS, expected_texts // DIGESTS_PER_BUCKET)),
            )
        self.buckets = int(storage.read_text(bucket_count_path))
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {{folder}}""",
            folder=self.folder,
        )

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and return each row's canonical document.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in the batch with that text), ``kept``
        and ``text_sha256``. An already indexed text keeps its canonical document; a new text uses
        its smallest id in the batch. Results are read from the index after the append, so the call
        is idempotent: retrying a batch adds nothing and returns the same result.

        Texts are compared after collapsing each whitespace run to one space; null counts as empty.
        Duplicate rows are each counted and get the same result. A null id is canonical only if its
        text has no other id. Other columns are ignored, and an empty batch returns no rows.
        """
        digests = settle(
            docs.select(col("doc_id").cast("long"), text_digest().alias("digest"))
        )
        digest_groups = settle(
            digests.groupBy("digest").agg(
                F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
            )
        ).repartition(self.buckets, "digest")
        self.unseen(digest_groups.select("digest", "keep_id")).write.insertInto(
            self.table
        )

        canonical_ids = settle(
            digest_groups.drop("keep_id").join(self.entries().hint("merge"), "digest")
        )
        return join_lookup(digests, canonical_ids, "digest").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``text`` after normalising whitespace."""
    return unhex(
        sha2(regexp_replace(text_or_empty(), _IRREGULAR_SPACE_PATTERN, " "), 256)
    )


def exact_duplicates(
    spark: SparkSession, location: str, index_folder: str | None = None
) -> DataFrame:
    """Map every document to the canonical document for its text; see :meth:`DigestIndex.add`.

    ``index_folder`` is the location of an index to append to. If omitted, a scratch index is created.
    """
    docs = read_texts(spark, location)
    return DigestIndex(
        spark, index_folder or create_scratch_folder(spark, "digests"), docs.count()
    ).add(docs)
