"""Remove exact and near-duplicate lines across a corpus.

Each line is normalised to lower-case alphanumeric words. Its SimHash (Charikar, 2002) has
``BLOCKS`` blocks, so by the pigeonhole principle two fingerprints with a Hamming distance below
``BLOCKS`` share a whole block. Lines that share a block form a bucket (the ``crowd`` column), and
two lines in a bucket are linked if their edit similarity reaches a threshold. Only the first
occurrence in each group (connected component) is kept.

The projections are sparse (Li, Hastie and Church, 2006): each block ranks the words by a different
hash and uses only the top few, so changes to the other words do not affect it. Lines too short for
this also get one block per character-deletion variant, which finds their matches exactly. For
longer lines the search is probabilistic and requires similar lines to share most of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    greatest,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from cartstrata.llm.arrays import (
    sizes_to_offsets,
    distinct,
    unpack_binary_array,
    is_run_start,
    mix64,
    concat_ranges,
    generate_seeds,
    segment_sums,
    to_binaries,
    to_lists,
)
from cartstrata.llm.batches import Columns, split_batches, flat_map_texts, map_batches
from cartstrata.llm.corpus import (
    DOC_KEY,
    DOCUMENT,
    with_doc_key,
    read_texts,
    settle,
    materialize_compacted,
    settled,
    shielding_columns,
    text_or_empty,
    join_doc_results,
)
from cartstrata.llm.edit_distance import max_edit_distance, are_similar, similar_pairs
from cartstrata.llm.linking import (
    find_cross_component_links,
    find_connected_components,
    verify_candidate_pairs,
    with_roots,
)
from cartstrata.llm.sieve import KEY_BITS, BloomFilter
from cartstrata.llm.simhash import BLOCK_BITS, BLOCKS, simhash
from cartstrata.llm.words import LETTER_PATTERN, Words, hash_sequences
from cartstrata.operators.dedup import keep_first
from cartstrata.operators.joins import skew_join
from cartstrata.operators.screening import bloom_split

MIN_SIMILARITY = 0.8

# Lines within this length and edit distance always share a bucket. This covers every edit that a
# similarity of 0.8 allows at these lengths.
_MAX_SHORT_LINE_LENGTH = 19
_MAX_SHORT_LINE_EDITS = 3

# Heavy compression and dictionary encoding aren't worth the time for short-lived intermediates.
_FAST_WRITE_OPTIONS = {"compression": "snappy", "parquet.enable.dictionary": "false"}

_KEYS_PER_SORT = 1 << 20
# A bucket with at most this many lines outside its largest group has few enough pairs to enumerate.
_FEW_OUTSIDERS = 16

# Each block of the tiled comparison holds about this many characters, and at most 256 lines.
_BLOCK_CHARACTERS = 1 << 18
_MIN_WEIGHT = _BLOCK_CHARACTERS // 256
_WORD_BITS = np.uint64(40)


@shielding_columns
def remove_repeated_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    counts: tuple[str, str] = ("lines_kept", "lines_removed"),
) -> DataFrame:
    """Return all rows with duplicate lines removed from ``text``, plus kept and removed counts.

    Similarity is ``1 - Levenshtein distance / length of the longer normalised line``. The earliest
    occurrence in the document with the smallest id is kept. Lines without words are neither counted
    nor removed, and null text stays null. Duplicate rows are treated as one document and get the
    same text. ``counts`` names the two count columns, which overwrite any existing columns with
    those names. Other columns pass through.
    """
    texts = with_doc_key(docs.select("doc_id", "text"))
    with _distinct_lines(
        compute_line_fingerprints(texts, min_similarity, packed=True)
    ) as lines:
        first_occurrences = settle(lines.drop("blocks"))
        shared_keys = _find_shared_keys(
            lines, first_occurrences.agg(F.sum("n_blocks")).first()[0] or 0
        )
        with settled(
            _filter_to_shared_keys(lines, BloomFilter.of(shared_keys, "key")),
            **_FAST_WRITE_OPTIONS,
        ) as candidates:
            members = materialize_compacted(_deduplicate_buckets(candidates))
    groups = _group_similar_lines(texts, first_occurrences, members, min_similarity)
    linked, unlinked = bloom_split(first_occurrences.drop("n_blocks"), groups, ["node"])
    representatives = _keep_first_occurrence(
        with_roots(linked, _with_hash_join_hint(groups)), "root"
    )
    deduplicated = unlinked.unionByName(representatives.drop("root"))
    retained = settle(
        deduplicated.groupBy(*DOCUMENT).agg(collect_list("line_no").alias("_kept"))
    )

    other_indices = array_except(sequence(lit(0), array_size("_lines") - 1), "_kept")
    wordless_indices = F.filter(
        other_indices, lambda i: ~get("_lines", i).rlike(LETTER_PATTERN)
    )
    indices = sort_array(concat("_kept", "_wordless"))
    n_removed = array_size("_lines") - array_size("_wordless") - F.size("_kept")
    return (
        join_doc_results(docs, _with_hash_join_hint(retained))
        .withColumns(
            {"_lines": split("text", "\n"), "_kept": coalesce("_kept", array())}
        )
        .withColumn("_wordless", wordless_indices)
        .withColumns(
            {
                "text": array_join(
                    transform(indices, lambda i: get("_lines", i)), "\n"
                ),
                counts[0]: F.size("_kept").cast("long"),
                counts[1]: coalesce(n_removed, lit(0)).cast("long"),
            }
        )
        .drop("_lines", "_kept", "_wordless")
    )


def compute_line_fingerprints(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY, *, packed: bool = False
) -> DataFrame:
    """Return ``line_no``, ``node`` (a hash of the words) and ``blocks`` for each line with words.

    If ``packed`` is set, the blocks are encoded as one binary value with eight bytes per block,
    which is cheaper to shuffle and store.
    """
    schema = f"line_no int, node long, blocks {'binary' if packed else 'array<long>'}"
    fingerprint = partial(
        _fingerprint_batch, min_similarity=min_similarity, packed=packed
    )
    return flat_map_texts(docs, fingerprint, schema, DOCUMENT)


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read all documents and apply :func:`remove_repeated_lines`."""
    return remove_repeated_lines(read_texts(spark, location))


def _keep_first_occurrence(lines: DataFrame, key: str) -> DataFrame:
    return keep_first(lines, [key], [asc_nulls_last("doc_id"), DOC_KEY, "line_no"])


def _with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join so neither side is sorted. Use for narrow rows with few per key."""
    return df.hint("shuffle_hash")


@contextmanager
def _distinct_lines(fingerprints: DataFrame) -> Iterator[DataFrame]:
    """Yield the first occurrence of each line with its ``n_blocks``, valid within the context.

    Fingerprints are about as large as the text, so only potential duplicates are shuffled.
    """
    with_counts = fingerprints.withColumn(
        "n_blocks", expr("octet_length(blocks) div 8")
    )
    with settled(with_counts, **_FAST_WRITE_OPTIONS) as lines:
        duplicate_nodes = settle(
            lines.groupBy("node").count().where("count > 1").select("node")
        )
        candidates, unique_lines = bloom_split(lines, duplicate_nodes, ["node"])
        with settled(
            _keep_first_occurrence(candidates, "node"), **_FAST_WRITE_OPTIONS
        ) as deduplicated:
            yield unique_lines.unionByName(deduplicated)


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Return the members of each multi-line bucket, with the bucket's pivot in ``other``.

    Similar lines share many buckets, so only one bucket is kept per set of members, as identified
    by a digest.
    """
    buckets = members.groupBy("crowd").agg(
        F.min("node").alias("other"),
        count("*").alias("size"),
        bit_xor(xxhash64("node")).alias("digest"),
    )
    by_membership = buckets.where("size > 1").groupBy("other", "size", "digest")
    pivots = by_membership.agg(F.min("crowd").alias("crowd")).select("crowd", "other")
    return skew_join(members, _with_hash_join_hint(pivots), "crowd")


def _group_similar_lines(
    docs: DataFrame,
    first_occurrences: DataFrame,
    members: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Cluster the distinct lines into groups of near-duplicates.

    Each line is first compared with one pivot per bucket, which is linear even if a third of all
    lines share that bucket. Groups are then compared only in buckets that still contain several.
    If there are few candidate pairs, they are enumerated and deduplicated across buckets.
    Otherwise they are compared in tiles.
    """

    def check_similarity(left: pa.Array, right: pa.Array) -> list[bool]:
        return are_similar(left.to_pylist(), right.to_pylist(), min_similarity).tolist()

    search = partial(similar_pairs, min_similarity=min_similarity)
    non_pivots = members.where("node != other")
    candidates = first_occurrences.join(
        _with_hash_join_hint(members.select("node")), "node", "left_semi"
    )
    with settled(_load_line_texts(docs, candidates), **_FAST_WRITE_OPTIONS) as texts:
        pairs = non_pivots.select("node", "other").distinct()
        groups = find_connected_components(
            verify_candidate_pairs(pairs, texts, check_similarity)
        )
        lines = _with_hash_join_hint(
            with_roots(texts.select("node", "length"), _with_hash_join_hint(groups))
        )
        buckets = materialize_compacted(
            _find_multi_group_buckets(
                skew_join(non_pivots.drop("other"), lines, "node")
            )
        )
        has_few_pairs = col("outsiders") <= _FEW_OUTSIDERS
        pair_links = verify_candidate_pairs(
            _generate_candidate_pairs(buckets.where(has_few_pairs), min_similarity),
            texts,
            check_similarity,
        )
        large_buckets = buckets.where(~has_few_pairs).select("crowd", "node", "root")
        tile_links = find_cross_component_links(
            large_buckets, texts, search, _BLOCK_CHARACTERS
        )
        return find_connected_components(groups.union(pair_links).union(tile_links))


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one group.

    ``main`` is the root of the bucket's largest group. ``outsiders`` counts the lines outside it.
    """
    buckets = (
        members.groupBy("crowd", "root")
        .count()
        .groupBy("crowd")
        .agg(
            F.max(struct("count", "root"))["root"].alias("main"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return skew_join(
        members, _with_hash_join_hint(buckets.where("outsiders > 0")), "crowd"
    )


def _generate_candidate_pairs(members: DataFrame, min_similarity: float) -> DataFrame:
    """Return the distinct cross-group pairs that share a bucket and pass the length filter."""
    minority_members = members.where("root != main").selectExpr(
        "crowd", "node AS other", "root AS other_root", "length AS other_length"
    )
    length_tolerance = greatest("length", "other_length") * (1 - min_similarity) + 1
    return (
        skew_join(members, _with_hash_join_hint(minority_members), "crowd")
        .where("root = main OR root < other_root")
        .where(F.abs(col("length") - col("other_length")) < length_tolerance)
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )


def _find_shared_keys(lines: DataFrame, total: int) -> DataFrame:
    """Return block keys shared by multiple lines, truncated to the bits the Bloom filter uses.

    ``total`` is the total number of blocks. Keys are range-partitioned and shuffled as packed bytes
    instead of one row each. Within a partition, the low four bytes are enough to identify a key.
    """
    width = min((1 << KEY_BITS) // (1 + total // _KEYS_PER_SORT), 1 << 32)

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keys = unpack_binary_array(batch["blocks"], "i8")[0] & (1 << KEY_BITS) - 1
            keys.sort()
            # Two copies prove a key is shared. Drop the rest so hot keys don't skew a partition.
            keys = np.delete(keys, np.flatnonzero(keys[2:] == keys[:-2]))
            bounds = np.searchsorted(keys, np.arange(0, (1 << KEY_BITS) + width, width))
            partitions = np.flatnonzero(np.diff(bounds))
            yield partitions, to_binaries(
                keys.astype(np.uint32), np.append(bounds[partitions], len(keys))
            )

    def find_duplicate_keys(partition: pa.Table) -> pa.Table:
        low_bits = np.sort(
            unpack_binary_array(partition["ends"].combine_chunks(), "u4")[0]
        )
        duplicates = distinct(low_bits[~is_run_start(low_bits)]).astype(np.int64)
        range_start = partition["share"][0].as_py() * width
        return pa.table({"key": range_start + (duplicates - range_start) % (1 << 32)})

    partitioned = map_batches(
        lines.select("blocks"), partition_keys, "share long, ends binary"
    )
    return partitioned.groupBy("share").applyInArrow(find_duplicate_keys, "key long")


def _filter_to_shared_keys(lines: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    def filter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            blocks, bounds = unpack_binary_array(batch["blocks"], "i8")
            matches = np.flatnonzero(bloom_filter.passes(blocks))
            yield batch["node"].take(
                np.searchsorted(bounds, matches, "right") - 1
            ), blocks[matches]

    return map_batches(
        lines.select("node", "blocks"), filter_blocks, "node long, crowd long"
    )


def _load_line_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Re-read and normalise the candidate lines, so that no other text is shuffled or stored.

    Lines are selected by document and ``line_no``, which avoids tokenising the rest.
    """
    bloom_filter = BloomFilter.of(
        candidates.selectExpr(f"{DOC_KEY} ^ line_no AS spot"), "spot"
    )

    def extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, texts in (chunk.columns for chunk in split_batches(batches, "text")):
            doc_lines = pc.split_pattern(texts, "\n")
            counts = pc.list_value_length(doc_lines).to_numpy()
            is_candidate = bloom_filter.passes(
                np.repeat(keys.to_numpy(), counts) ^ concat_ranges(0, counts)
            )
            if is_candidate.any():
                words = Words.of_letters(doc_lines.flatten().filter(is_candidate))
                bounds = distinct(words.bounds)
                nodes = hash_sequences(words.hashes(), bounds).view(np.int64)
                yield nodes, _join_words(words, bounds[:-1], np.diff(bounds))

    source = docs.select(DOC_KEY, text_or_empty().alias("text"))
    lines = map_batches(
        source, extract_lines, "node long, payload string"
    ).dropDuplicates(["node"])
    with_length = lines.withColumn("length", F.length("payload"))
    return with_length.withColumn("weight", greatest("length", lit(_MIN_WEIGHT)))


def _join_words(words: Words, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pc.binary_join(
        to_lists(words.strings(concat_ranges(starts, sizes)), sizes_to_offsets(sizes)),
        " ",
    )


def _fingerprint_batch(
    texts: pa.Array, min_similarity: float, packed: bool
) -> tuple[np.ndarray, Columns]:
    words = Words.of_letters(texts)
    newlines = words.places_of(b"\n")
    hashes = words.hashes()
    lines = words.split_at(newlines)
    starts = words.starts[lines[:-1]]
    doc_idx = words.text_at(starts)
    line_nos = (
        np.searchsorted(newlines, starts)
        - np.searchsorted(newlines, words.offsets)[doc_idx]
    )
    simhash_blocks = simhash(hashes, words.ends - words.starts, lines)
    short_idx, variant_hashes = _hash_deletion_variants(words, lines, min_similarity)
    blocks = np.insert(simhash_blocks.ravel(), BLOCKS * (short_idx + 1), variant_hashes)
    bounds = sizes_to_offsets(BLOCKS + np.bincount(short_idx, minlength=len(starts)))
    line_blocks = (to_binaries if packed else to_lists)(blocks, bounds)
    return doc_idx, [
        line_nos,
        hash_sequences(hashes, lines).view(np.int64),
        line_blocks,
    ]


def _hash_deletion_variants(
    words: Words, lines: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, ...]:
    """Return the line index and hash of every deletion variant of the short lines.

    Two lines within ``k`` edits share a variant ``k`` characters shorter than the longer line.
    """
    word_counts = np.diff(lines)
    # A UTF-8 character takes at most four bytes.
    short_idx = np.flatnonzero(
        segment_sums(words.ends - words.starts, lines)
        <= 4 * (_MAX_SHORT_LINE_LENGTH + 1 - word_counts)
    )
    texts = _join_words(words, lines[short_idx], word_counts[short_idx]).to_pylist()
    variants = [np.empty(0, np.uint64)] * (len(short_idx) + 1)
    for i, text in enumerate(texts):
        if len(text) <= _MAX_SHORT_LINE_LENGTH:
            char_hashes = mix64(
                np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
            )
            variants[i] = distinct(
                _deletion_variant_weights(len(text), min_similarity) @ char_hashes
            )
    keys = mix64(np.concatenate(variants)) % np.uint64(BLOCKS << BLOCK_BITS)
    return np.repeat(short_idx, [len(hashes) for hashes in variants[:-1]]), keys.view(
        np.int64
    )


@cache
def _deletion_variant_weights(length: int, min_similarity: float) -> np.ndarray:
    """Return hash weights with one row per deletion variant and one column per character.

    Each weight is the factor for the character's position in the variant, or 0 if it is deleted.
    """
    lengths = range(length, _MAX_SHORT_LINE_LENGTH + 1)
    sizes = {
        n - min(int(max_edit_distance(n, min_similarity)), _MAX_SHORT_LINE_EDITS)
        for n in lengths
    }
    variants = [
        positions for size in sizes for positions in combinations(range(length), size)
    ]
    weights = np.zeros((len(variants), length), np.uint64)
    factors = generate_seeds(length)
    for row, positions in zip(weights, variants, strict=True):
        row[list(positions)] = factors[: len(positions)]
    return weights
