"""Detect and remove benchmark contamination in training texts, using only DataFrame operations.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
(the ``window`` column) is ``width`` consecutive words of a benchmark item; a shorter item yields a
single n-gram, unless it has no words. Every document word covered by a matching n-gram is a hit.

Null texts have no words. Items that share an id count as one item, and items with a null id produce
hits but aren't listed. Duplicate documents get the same result. An empty benchmark matches nothing.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from cartstrata.llm.corpus import (
    DOCUMENT,
    with_doc_key,
    read_table,
    read_texts,
    settle,
    shielding_columns,
    text_or_empty,
    join_doc_results,
)
from cartstrata.operators.joins import join_lookup, skew_join

NGRAM_SIZE = 10

# At most two hash tables of about 130 MB. Larger benchmarks fall back to a shuffle join.
MAX_BROADCAST_NGRAMS = 2_000_000

# Java regexes use a lookup table for listed characters but test ranges one by one, which is far slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def find_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    max_broadcast_windows: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Return sorted ``hit_words`` (0-based positions) and ``item_ids`` per contaminated document.

    The corpus is scanned once against a broadcast set of n-gram hashes. Each position is checked
    only at the widths of n-grams with the same prefix, so short items don't multiply the work.
    Only hash matches are shuffled, and their words are then compared to rule out collisions.
    """
    benchmark_ngrams = settle(_build_benchmark_ngrams(benchmark, width))
    counts_by_width = dict(benchmark_ngrams.groupBy(size("window")).count().collect())
    widths = sorted(counts_by_width) or [width]
    hashes = benchmark_ngrams.select(xxhash64("window").alias("hash"))
    positions = _explode_start_positions(
        with_doc_key(docs).select(*DOCUMENT, _tokenize_text()), lit(widths[0])
    )
    can_broadcast = sum(counts_by_width.values()) <= max_broadcast_windows
    if can_broadcast:
        hashes = broadcast(hashes)
    if len(widths) == 1:
        positions = positions.withColumn("width", lit(widths[0]))
    elif can_broadcast:
        positions = _with_candidate_widths(positions, benchmark_ngrams, widths[0])
    else:
        positions = positions.withColumn("width", explode(lit(widths)))

    doc_ngrams = _extract_ngrams(
        positions.where("start + width <= size(words)"), DOCUMENT
    )
    candidates = doc_ngrams.join(hashes, xxhash64("window") == col("hash"), "left_semi")
    occurrences = candidates.groupBy(*DOCUMENT, "window").agg(
        collect_set("start").alias("starts")
    )
    hit_positions = transform(
        "starts", lambda start: sequence(start, start + size("window") - 1)
    )
    return (
        skew_join(occurrences, benchmark_ngrams, "window")
        .groupBy(*DOCUMENT)
        .agg(
            _collect_array_union(flatten(hit_positions)).alias("hit_words"),
            _collect_array_union("item_ids").alias("item_ids"),
        )
    )


@shielding_columns
def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE
) -> DataFrame:
    """Drop contaminated rows and return the rest unchanged."""
    contaminated = settle(
        find_contaminated_docs(docs, benchmark, width).selectExpr(
            *DOCUMENT, "true AS _leaks"
        )
    )
    return join_doc_results(docs, contaminated).where("_leaks IS NULL").drop("_leaks")


@shielding_columns
def remove_leaked_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, keeping all rows."""
    contaminated = settle(
        find_contaminated_docs(docs, benchmark, width).selectExpr(
            *DOCUMENT, "hit_words AS _hits"
        )
    )
    leading_separators = regexp_extract("text", rf"\A[{_SEPARATORS}]*", 0)
    segments = regexp_extract_all("text", lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0)
    clean_segments = expr(
        "transform(array_except(sequence(0, size(_pieces) - 1), _hits), i -> _pieces[i])"
    )
    has_hits = col("_hits").isNotNull()
    return (
        join_doc_results(docs, contaminated)
        .withColumn("_pieces", _evaluate_once(when(has_hits, segments)))
        .withColumn(
            "text",
            when(has_hits, concat_ws("", leading_separators, clean_segments)).otherwise(
                col("text")
            ),
        )
        .drop("_hits", "_pieces")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE
) -> DataFrame:
    """Report ``n_words``, ``n_hit``, ``n_items``, an item id digest and ``contaminated`` per row."""
    n_words = (
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long").alias("n_words")
    )
    contaminated = settle(find_contaminated_docs(docs, benchmark, width))
    joined = join_lookup(
        with_doc_key(docs).select(*DOCUMENT, n_words),
        contaminated,
        DOCUMENT,
        nulls_match=True,
    )
    return joined.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(array_size(hit_words), 0L) AS n_hit",
        "coalesce(array_size(item_ids), 0L) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "hit_words IS NOT NULL AS contaminated",
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Run :func:`contamination_report` on all documents against the full benchmark."""
    benchmark = read_table(spark, location, "benchmark")
    return contamination_report(read_texts(spark, location), benchmark)


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), _tokenize_text()).where(
        "size(words) > 0"
    )
    items_with_width = items.withColumn("width", least(size("words"), lit(width)))
    ngrams = _extract_ngrams(
        _explode_start_positions(items_with_width, col("width")), ["item_id"]
    )
    return ngrams.groupBy("window").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _tokenize_text() -> Column:
    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return _evaluate_once(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)).alias(
        "words"
    )


def _explode_start_positions(df: DataFrame, width: Column) -> DataFrame:
    """Emit one row per n-gram ``start``. Codegen loops over them without copying ``words``."""
    starts = explode(sequence(lit(0), size("words") - width))
    return df.where(size("words") >= width).withColumn("start", starts)


def _with_candidate_widths(
    positions: DataFrame, ngrams: DataFrame, min_width: int
) -> DataFrame:
    """Emit each position once per ``width`` of the n-grams sharing its first ``min_width`` words."""
    prefixes = ngrams.selectExpr(
        f"xxhash64(slice(window, 1, {min_width})) AS opening", "size(window) AS width"
    )
    prefix_matches = expr(f"xxhash64(slice(words, start + 1, {min_width})) = opening")
    return positions.join(broadcast(prefixes.distinct()), prefix_matches)


def _extract_ngrams(
    positions: DataFrame, key_columns: tuple[str, ...] | list[str]
) -> DataFrame:
    return positions.selectExpr(
        *key_columns, "start", "slice(words, start + 1, width) AS window"
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that the optimiser cannot inline it at each use."""
    return explode(array(value))


def _collect_array_union(arrays: Column | str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
