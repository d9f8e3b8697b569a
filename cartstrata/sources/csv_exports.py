"""Read a CSV export as string columns, preserving source order.

An export is one UTF-8 file with a header, or a folder of such files ordered by name. Each record
ends in LF or CRLF. Empty lines are skipped, but a line of spaces is a record.

Spark's CSV source reads each file in a single task in multiline mode, and merges the records after
an unclosed quote into one field. Files are therefore read as lines, in parallel splits, and every
record is parsed with the grammar in :mod:`cartstrata.functions.csv_text`.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)

from cartstrata.functions.csv_text import csv_fields, is_single_record
from cartstrata.functions.text import NULL_MARKERS, without_null_words
from cartstrata.operators.joins import join_lookup
from cartstrata.operators.ordered import ROWS_PER_TASK
from cartstrata.schema import POSITION
from cartstrata.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)
from cartstrata.sources.storage import StorageEntry, Storage

MALFORMED = "Malformed CSV"

# A record is one row in one task, so two stray quotes far apart could exhaust the task's memory.
MAX_RECORD_BYTES = 256 << 20

_MAX_SPLITS = 1 << 29
_SAMPLE_LINES = 500


class ExportError(ValueError):
    """The export cannot be read as a table."""


def read_export(
    spark: SparkSession,
    path: str,
    *,
    null_words: Sequence[str] = NULL_MARKERS,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read an export as ``file_pos`` (increasing in source order) and one string column per field.

    Values in ``null_words`` become null and all other text is unchanged. Short records are padded
    with nulls. A file that ends inside quotes is rejected immediately. A record with more fields
    than the header, a mismatched header, or a multiline record larger than ``max_record_bytes``
    fails the Spark job that reads it.
    """
    storage = Storage(spark, path)
    if not storage.exists(path):
        raise FileNotFoundError(f"The export {path} is missing")
    files = [entry for entry in storage.entries(path) if entry.size]
    header, header_line = _read_header(spark, path, files)

    unit_bytes = sum(file.size for file in files) // _MAX_SPLITS + 1
    raw_lines = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_name AS name",
        f"""_metadata.file_block_start div {unit_bytes} * {ROWS_PER_TASK}
            + monotonically_increasing_id() % {ROWS_PER_TASK} AS place""",
    )
    lines = _with_position(raw_lines, files, unit_bytes)
    if header_line is not None and _is_one_record_per_line(raw_lines, header_line):
        non_empty_lines = lines.withColumn(
            "record", _strip_carriage_return(col("value"))
        ).where("record <> ''")
        records = non_empty_lines.withColumn("is_header", col("record") == header_line)
    else:
        records = _assemble_records(lines, max_record_bytes)

    fields = col("fields")
    is_header = col("is_header")
    is_malformed = when(is_header, fields != lit(header)).otherwise(
        size(fields) > len(header)
    )
    parse_error = raise_error(concat(lit(f"{MALFORMED} record: "), "record"))
    value_columns = [
        without_null_words(get(fields, index), null_words).alias(name)
        for index, name in enumerate(_normalise_column_names(header))
    ]
    # Wrapping the expression in explode parses each record once instead of once per reference.
    parsed_df = records.withColumn("fields", explode(array(csv_fields(col("record")))))
    return parsed_df.where(
        when(is_malformed, parse_error).otherwise(~is_header)
    ).select(POSITION, *value_columns)


def _read_header(
    spark: SparkSession, path: str, files: Sequence[StorageEntry]
) -> tuple[list[str], str | None]:
    """Return the header's names and raw line. The line is None if the sample looks multiline."""
    sampled_lines: list[str] = []

    def iter_lines() -> Iterator[str]:
        lines = spark.read.text(files[0].path, lineSep="\n")
        while next_lines := lines.head(2 * len(sampled_lines) + _SAMPLE_LINES)[
            len(sampled_lines) :
        ]:
            sampled_lines.extend(line for (line,) in next_lines)
            yield from (f"{line}\n" for (line,) in next_lines)

    reader = csv.reader(iter_lines() if files else [])
    try:
        header = next(filter(None, reader), None)
    except csv.Error as error:
        raise ExportError(f"{MALFORMED} header in {path}: {error}") from error
    if header is None:
        raise ExportError(f"The export {path} has no columns")
    has_odd_quotes = any(line.count('"') % 2 for line in sampled_lines)
    return header, (
        None
        if has_odd_quotes
        else sampled_lines[reader.line_num - 1].removesuffix("\r")
    )


def _normalise_column_names(header: Sequence[str]) -> list[str]:
    """Replace line breaks with underscores; suffix empty or duplicate names with their position."""
    names, used_names = [], {"", POSITION}
    for position, raw_name in enumerate(header, start=1):
        name = re.sub(r"\r?\n", "_", raw_name)
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        names.append(name)
    return names


def _with_position(
    raw_lines: DataFrame, files: Sequence[StorageEntry], unit_bytes: int
) -> DataFrame:
    """Convert each line's position in its file (``place``) to a position in the whole export.

    In both, the high bits hold the start offset of the line's split, in units of ``unit_bytes``,
    and the low bits hold the line's index within the task that reads it.
    """
    offsets = accumulate((file.size // unit_bytes + 1 for file in files), initial=0)
    file_offsets = create_small_dataframe(
        raw_lines.sparkSession,
        [
            (file.encoded_name, offset * ROWS_PER_TASK)
            for file, offset in zip(files, offsets)
        ],
        "name string, start bigint",
    )
    offset = "coalesce(start, raise_error('Not one of the listed files: ' || name))"
    position = f"{offset} + place AS {POSITION}"
    return join_lookup(raw_lines, file_offsets, "name").selectExpr(
        "name", position, "value"
    )


def _is_one_record_per_line(raw_lines: DataFrame, header_line: str) -> bool:
    """Check that no line has an unclosed quote and each file has the header once, at the top.

    Most exports pass and can then be parsed without a shuffle. This check does not parse fields.
    """
    record = col("record")
    lines = raw_lines.withColumn("record", _strip_carriage_return(col("value"))).where(
        "record <> ''"
    )
    last_header_pos = F.max(when(record == header_line, col("place")))
    is_line_delimited = ~bool_or(
        _has_unclosed_quote(record)
    ) & last_header_pos.eqNullSafe(F.min("place"))
    return (
        lines.groupBy("name")
        .agg(is_line_delimited.alias("is_plain"))
        .where("NOT is_plain")
        .isEmpty()
    )


def _assemble_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Assemble lines into records, with no task needing more than one split or record at a time.

    Whether a line ends inside quotes depends on whether it starts inside them. Evaluating both
    cases shows that a line preserves the quote state, toggles it, or forces it to a fixed value.
    The state after any line is therefore the last forced state plus the toggles since, modulo 2,
    and each split needs only its initial state.
    """
    line = _strip_carriage_return(col("value"))
    closes_quote = line.contains('"') & is_single_record(concat(lit('"'), line))
    # Materialize so that split boundaries stay fixed in later steps, even if the cluster changes.
    lines = materialize(
        lines.withColumns({"opens": _has_unclosed_quote(line), "closes": closes_quote})
    )
    lines = lines.selectExpr(
        "*",
        f"{POSITION} div {ROWS_PER_TASK} AS split",
        "opens AND closes AS flips",
        "CASE WHEN opens <> closes THEN int(opens) END AS forced",
    )

    split_window = Window.partitionBy("split").orderBy(POSITION)
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    lines_with_counts = lines.withColumns(
        {
            "flipped": count_if("flips").over(running_window),
            "closed": count_if("closes").over(running_window),
        }
    ).withColumn(
        "anchor", last(expr("forced + flipped"), ignorenulls=True).over(running_window)
    )
    lines_with_state = join_lookup(
        lines_with_counts.withColumn(
            "earlier_anchor", lag("anchor").over(split_window)
        ),
        _split_start_states(lines),
        "split",
    ).selectExpr(
        POSITION,
        "value",
        "header_pos",
        "closed + closed_before AS closed",
        "(coalesce(anchor, start) + flipped) % 2 = 1 AS is_open",
        "(coalesce(earlier_anchor, start) + flipped - int(flips)) % 2 = 1 AS was_open",
    )

    # Only a record's last continuation line closes the quote, so all its lines share this number.
    fragments = lines_with_state.where("is_open OR was_open").selectExpr(
        "*", "closed + int(is_open) AS number"
    )
    record_bytes = F.sum(octet_length("value")).over(
        Window.partitionBy("header_pos", "number")
    )
    size_error = raise_error(
        f"{MALFORMED}: quotes span more than {max_record_bytes} bytes"
    )
    record_text = array_join(
        sort_array(collect_list(struct(POSITION, "value")))["value"], "\n"
    )
    multiline_records = (
        fragments.withColumn(
            "value",
            when(record_bytes > max_record_bytes, size_error).otherwise(
                fragments.value
            ),
        )
        .groupBy("header_pos", "number")
        .agg(F.min(POSITION).alias(POSITION), record_text.alias("value"))
    )
    return (
        lines_with_state.where("NOT is_open AND NOT was_open")
        .unionByName(multiline_records, allowMissingColumns=True)
        .select(
            POSITION,
            line.alias("record"),
            expr(f"{POSITION} = header_pos AS is_header"),
        )
        .where("record <> ''")
    )


def _split_start_states(lines: DataFrame) -> DataFrame:
    """Compute the initial parser state of each split.

    ``start`` is 1 if the split begins inside quotes, ``closed_before`` counts the quote-closing
    lines in the file's earlier splits, and ``header_pos`` is the position of the file's header.
    """
    split_summaries = lines.groupBy("name", "split").agg(
        expr(
            f"max(struct({POSITION} AS pos, forced)) FILTER (WHERE forced >= 0) AS last"
        ),
        expr(f"collect_list({POSITION}) FILTER (WHERE flips) AS flips"),
        expr(f"min({POSITION}) FILTER (WHERE value NOT IN ('', chr(13))) AS first"),
        count_if("closes").alias("closes"),
    )
    file_window = Window.partitionBy("name").orderBy("split")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    toggle_count = expr("size(filter(flips, pos -> pos > coalesce(last.pos, -1)))")
    anchor = last(
        col("last.forced") + col("flipped") - toggle_count, ignorenulls=True
    ).over(running_window)
    is_last_split = isnull(lead("split").over(file_window))
    split_states = (
        split_summaries.withColumn("flipped", F.sum(toggle_count).over(running_window))
        .withColumn("end", (coalesce(anchor, lit(0)) + col("flipped")) % 2)
        .select(
            "split",
            lag("end", 1, 0).over(file_window).alias("start"),
            (F.sum("closes").over(running_window) - col("closes")).alias(
                "closed_before"
            ),
            F.min("first").over(running_window).alias("header_pos"),
            when(is_last_split & (col("end") == 1), col("name")).alias("cut_off"),
        )
    )
    split_states, metrics = materialize_with_metrics(
        split_states, cut_off=F.min("cut_off")
    )
    if metrics["cut_off"]:
        raise ExportError(
            f"{MALFORMED}: the file {metrics['cut_off']} ends inside quotes"
        )
    return split_states.drop("cut_off")


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & ~is_single_record(line)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
