"""Pack documents, ordered by id, into fixed-length training sequences.

Dynamic programming chooses the splits that minimise padding plus a penalty for each split inside a
document. Shards of consecutive documents are packed in parallel. Sharding depends only on the
rows, so the result is the same regardless of how the input is stored or partitioned.
"""

from __future__ import annotations

import json
import os
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    from_json,
    get,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
)

from cartstrata.llm.arrays import sizes_to_offsets, distinct, concat_ranges, to_binaries
from cartstrata.llm.batches import CHUNK_BYTES, Columns, split_batches, map_batches
from cartstrata.llm.corpus import read_texts, text_or_empty
from cartstrata.llm.tokenization import Encoder, broadcast_encoder
from cartstrata.operators.joins import join_lookup
from cartstrata.operators.ordered import OrderedRows
from cartstrata.sources.scratch import create_small_dataframe

DOCS_PER_SHARD = 1024

# Beyond this count the shard size grows instead, which bounds the list of shard boundaries.
MAX_SHARDS = 1 << 16

# Each shard is packed in batches of about this many tokens to bound task memory. Each batch may
# end with one partially filled sequence.
_TOKENS_PER_BATCH = 1 << 22

_PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids binary"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence ``length``, end-of-document token id, and split penalties in padding tokens."""

    length: int = 4096
    end_id: int = 2
    sentence_penalty: int = 16
    forced_penalty: int = 64

    # Interval, in tokens, at which a split may be forced within a sentence.
    forced_step: int = 64


@dataclass(frozen=True)
class _Document:
    shard: int
    doc_id: int | None
    ids: np.ndarray
    sentence_ends: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    config: PackingConfig = PackingConfig(),
    docs_per_shard: int = DOCS_PER_SHARD,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in its sequence. Its ``ids`` are little-endian unsigned 32-bit integers.
    ``sequence_id`` increases with document order but is not consecutive.

    A null or empty text produces only the end token. Every row is packed, including duplicates, and
    null ids sort last. Rows with the same id are distributed by hash across the shards they span,
    then sorted by text. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_json)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        documents = _encode_documents(batches, get_encoder(), config.end_id)
        for shard, shard_docs in groupby(documents, lambda document: document.shard):
            first_sequence_id = shard << 32
            for batch in _batch_documents(shard_docs):
                pieces, num_sequences = _pack_batch(batch, config, first_sequence_id)
                first_sequence_id += num_sequences
                yield pieces

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_docs = (
        _with_shards(texts, docs_per_shard)
        .repartition("shard")
        .sortWithinPartitions("shard", asc_nulls_last("doc_id"), "text")
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .drop("copies")
    )
    return map_batches(sorted_docs, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``n_tokens`` and padded ``ids``."""
    parts = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(concatenated, 4 * length, lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def packed_pieces(
    spark: SparkSession, location: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Run :func:`pack_documents` on all documents and replace each piece's ids with a checksum."""
    pieces = pack_documents(
        read_texts(spark, location), tokenizer_file or default_tokenizer_file()
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def find_optimal_splits(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the minimum-cost splits from the first position to the last, at most ``length`` apart.

    The token count is fixed, so minimising padding is equivalent to charging ``length`` per
    sequence. The cost of a split is then a constant plus the minimum cost over the preceding
    ``length`` tokens. A monotonic queue gives this sliding-window minimum in amortised constant time.
    """
    window = deque([(0, positions[0], 0)])
    previous = [0] * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while position - window[0][1] > length:
            window.popleft()
        min_cost, _, previous[index] = window[0]
        cost = min_cost + length + penalties[index]
        while window[-1][0] >= cost:
            window.pop()
        window.append((cost, position, index))

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(previous[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _with_shards(docs: DataFrame, docs_per_shard: int) -> DataFrame:
    """Add each document's ``shard`` and the number of its ``copies`` assigned to that shard.

    Shards start at fixed intervals of exact row rank, so any id distribution works. A skewed id
    that starts several shards is spread across all of them, even if its rows have identical text.
    """
    shard_size = max(docs_per_shard, -(-docs.count() // MAX_SHARDS))
    boundaries = _compute_shard_boundaries(docs, shard_size)
    sharded = docs.withColumns(
        {"shard": _search_shard_boundaries(boundaries), "copies": lit(1)}
    )
    skewed_ids = [
        (doc_id, count) for doc_id, count in Counter(boundaries).items() if count > 1
    ]
    if not skewed_ids:
        return sharded

    shard_counts = broadcast(
        create_small_dataframe(docs.sparkSession, skewed_ids, "doc_id long, spread int")
    )
    sharded = join_lookup(sharded, shard_counts, "doc_id", nulls_match=True)
    redistributed = (
        sharded.where("spread IS NOT NULL")
        .groupBy("doc_id", "text", "shard", "spread")
        .count()
        .selectExpr("*", f"explode(sequence(0, (count - 1) div {shard_size})) AS part")
        .selectExpr(
            "doc_id",
            "text",
            "int(shard - (pmod(xxhash64(text), spread) + part) % spread) AS shard",
            f"int(least({shard_size}, count - part * {shard_size})) AS copies",
        )
    )
    return sharded.where("spread IS NULL").drop("spread").unionByName(redistributed)


def _compute_shard_boundaries(docs: DataFrame, step: int) -> list[int | None]:
    """Return the ``doc_id`` of the first row and every ``step``-th row after it, in id order."""
    counts = OrderedRows.of(docs.groupBy("doc_id").count(), [asc_nulls_last("doc_id")])
    shards_expr = f"(rows + {step - 1}) div {step} - (rows - count + {step - 1}) div {step} AS shards"
    ranked = counts.with_running_sums({"rows": "count"}).result()
    boundary_rows = (
        ranked.selectExpr("rows", "doc_id", shards_expr).where("shards > 0").collect()
    )
    return [
        doc_id
        for _, doc_id, num_shards in sorted(boundary_rows)
        for _ in range(num_shards)
    ]


def _search_shard_boundaries(boundaries: list[int | None]) -> Column:
    """Count the shards that start at or before ``doc_id`` using binary search."""
    boundary_ids = from_json(lit(json.dumps(boundaries)), "array<long>")

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(boundary_ids, index + stride - 1) <= col("doc_id")
        return when(can_advance, index + stride).otherwise(index)

    strides = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]
    shard = aggregate(lit(strides), lit(0), advance)
    return when(col("doc_id").isNull(), len(boundaries)).otherwise(shard)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_Document]:
    for chunk in split_batches(batches, "text", 2 * CHUNK_BYTES):
        ids, offsets, sentence_ends = encoder.encode(chunk["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        spans = pairwise((offsets + np.arange(len(offsets))).tolist())
        sentence_spans = pairwise(np.searchsorted(sentence_ends, offsets).tolist())
        keys = chunk["shard"].to_pylist(), chunk["doc_id"].to_pylist()
        for shard, doc_id, offset, span, sentence_span in zip(
            *keys, offsets, spans, sentence_spans
        ):
            yield _Document(
                shard,
                doc_id,
                terminated_ids[slice(*span)],
                sentence_ends[slice(*sentence_span)] - offset,
            )


def _batch_documents(documents: Iterable[_Document]) -> Iterator[list[_Document]]:
    batch, num_tokens = [], 0
    for document in documents:
        batch.append(document)
        num_tokens += len(document.ids)
        if num_tokens >= _TOKENS_PER_BATCH or len(batch) >= _TOKENS_PER_BATCH // 32:
            yield batch
            batch, num_tokens = [], 0
    if batch:
        yield batch


def _pack_batch(
    batch: list[_Document], config: PackingConfig, first_sequence_id: int
) -> tuple[Columns, int]:
    """Pack consecutive documents and return their pieces and the number of sequences used."""
    offsets = sizes_to_offsets([len(document.ids) for document in batch])
    sentence_ends = [
        offset + document.sentence_ends for offset, document in zip(offsets, batch)
    ]
    natural_splits = distinct(np.concatenate([offsets, *sentence_ends]))
    step = min(config.forced_step, config.length)
    counts = (np.diff(natural_splits) - 1) // step
    forced_splits = np.repeat(natural_splits[:-1], counts) + step * concat_ranges(
        1, counts
    )

    positions = np.sort(np.concatenate([natural_splits, forced_splits]))
    penalties = np.full(len(positions), config.sentence_penalty)
    penalties[np.searchsorted(positions, forced_splits)] = config.forced_penalty
    penalties[np.searchsorted(positions, offsets)] = 0
    splits = np.array(
        find_optimal_splits(positions.tolist(), penalties.tolist(), config.length)
    )

    piece_offsets = distinct(np.concatenate([offsets, splits]))
    starts = piece_offsets[:-1]
    doc_index, seq_index = (
        np.searchsorted(bounds, starts, "right") - 1 for bounds in (offsets, splits)
    )
    pieces = (
        pa.array([document.doc_id for document in batch], pa.int64()).take(doc_index),
        starts - offsets[doc_index],
        np.diff(piece_offsets),
        np.diff(offsets)[doc_index],
        first_sequence_id + seq_index,
        starts - splits[seq_index],
        to_binaries(
            np.concatenate([document.ids for document in batch]), piece_offsets
        ),
    )
    return pieces, len(splits) - 1
