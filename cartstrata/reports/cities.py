"""Resolve city name variants to one canonical name per city.

Matching relies on three signals. Spellings are *similar* if they differ only in accents,
punctuation or a typo. The more frequent spelling is treated as canonical. A spelling that dominates
its own zip prefixes is an *established* city, even if it closely resembles another. Values are
matched in full; a comma-separated part is used as the match only if it is an established name.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from cartstrata.dataset import Dataset
from cartstrata.functions.aggregates import leading, total
from cartstrata.functions.text import (
    normalize_state_code,
    five_digit_zip,
    without_null_words,
)
from cartstrata.operators.components import find_tree_roots
from cartstrata.operators.joins import join_lookup, skew_join
from cartstrata.operators.reshape import union_all
from cartstrata.schema import CUSTOMERS, GEOLOCATION, SELLERS
from cartstrata.sources.scratch import materialize

ADDRESS_PREFIXES = {
    CUSTOMERS: "customer",
    SELLERS: "seller",
    GEOLOCATION: "geolocation",
}

# To be established, a spelling needs this many rows in zip prefixes where it is the most frequent.
MIN_ESTABLISHED_ROWS = 3
# Allow one typo per this many letters, capped at two within the same zip prefix and one otherwise.
LETTERS_PER_ERROR = 5

_ANY_REGION = ""
_SEGMENTS = 16
_SPELLING_COLUMNS = ("region", "spelling", "letters")


def resolve_cities(addresses: DataFrame) -> DataFrame:
    """Map each distinct (``state``, ``city``) to a canonical name. Requires a ``zip`` column.

    Adds ``resolved_state``, ``resolved_city``, the ``match_rule`` applied and ``row_count``.
    """
    with_city = addresses.where("city IS NOT NULL")
    zip_counts = materialize(with_city.groupBy("state", "city", "zip").count())
    variants = materialize(_standardise(zip_counts))
    spelling_counts = materialize(
        join_lookup(zip_counts, variants, ["state", "city"], nulls_match=True)
        .where("spelling IS NOT NULL")
        .groupBy("region", "spelling", "letters", "parts", "zip")
        .agg(F.sum("count").alias("rows"))
    )
    corrections = find_tree_roots(_best_matches(spelling_counts))
    match_rule = (
        when(isnull("spelling"), "not_a_name")
        .when(array_contains("parts", col("root.letters")), "part_of_text")
        .when(col("root.letters") != col("letters"), "typing_error")
        .when(col("root.spelling") != col("spelling"), "accents_or_punctuation")
        .when(col("spelling") != col("city"), "formatting")
        .otherwise("unchanged")
    )
    canonical_names = corrections.select("node.region", "node.spelling", "root")
    state_candidates = [
        nullif(name, lit(_ANY_REGION)) for name in ("region", "root.region")
    ]
    return join_lookup(variants, canonical_names, ["region", "spelling"]).select(
        "state",
        "city",
        coalesce(*state_candidates).alias("resolved_state"),
        coalesce("root.spelling", "spelling").alias("resolved_city"),
        match_rule.alias("match_rule"),
        "row_count",
    )


def city_name_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Map customer, seller and geolocation city names to their canonical names.

    Returns one row per raw state and city pair, so the result can be joined to any address.
    """
    dataset = Dataset(spark, location)
    addresses = union_all(
        dataset.raw(table).select(
            col(f"{prefix}_state").alias("state"),
            col(f"{prefix}_city").alias("city"),
            five_digit_zip(f"{prefix}_zip_code_prefix").alias("zip"),
        )
        for table, prefix in ADDRESS_PREFIXES.items()
    )
    return resolve_cities(addresses)


def _unicode_forms(text: Column) -> Column:
    """Return the NFC and NFKD forms of the text. Uses a UDF because Spark has no built-in."""

    @pandas_udf("composed string, decomposed string")
    def normalise(names: pd.Series) -> pd.DataFrame:
        forms = {
            "composed": names.str.normalize("NFC"),
            "decomposed": names.str.normalize("NFKD"),
        }
        return pd.DataFrame(forms)

    return normalise(text)


def _standardise(zip_counts: DataFrame) -> DataFrame:
    """Add ``region``, a normalised ``spelling`` and its alphanumeric ``letters`` to each variant.

    For comma-separated values, ``parts`` holds the alphanumeric form of each part.
    """
    cleaned_city = lower(
        trim(regexp_replace(without_null_words("city"), r"(?U)\s+", " "))
    )
    parts = split(regexp_replace("forms.decomposed", r"[^\p{L}\p{N},]", ""), ",")
    return (
        zip_counts.groupBy("state", "city")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("region", coalesce(normalize_state_code("state"), lit(_ANY_REGION)))
        .withColumn("forms", _unicode_forms(cleaned_city))
        .withColumn("letters", array_join(parts, ""))
        .withColumn("parts", array_remove(parts, col("letters")))
        .withColumn("spelling", when(col("letters") != "", col("forms.composed")))
        .drop("forms")
    )


def _best_matches(spelling_counts: DataFrame) -> DataFrame:
    """Return the best ``match`` for each ``name`` that is a variant of another.

    An established name among its comma-separated parts takes priority. Otherwise, a name that is
    not itself established maps to the closest more frequent name.
    """
    shares_zip = isnotnull("rows")
    edits = _bounded_edit_distance("name.letters", "match.letters")
    max_edits = least(
        length("match.letters") / LETTERS_PER_ERROR, shares_zip.cast("int") + 1
    )
    is_candidate = (col("match") < col("name")) & (edits <= max_edits)
    best_match = F.min(when(is_candidate, struct(~shares_zip, edits, "match")))["match"]

    dominant_rows = total("rows", where=col("match") == col("name"))
    is_established = (dominant_rows >= MIN_ESTABLISHED_ROWS) & (
        2 * dominant_rows > total("rows")
    )
    # Negate the count so that the minimum struct in a block is its most frequent name.
    name_struct = struct((-F.sum("rows")).alias("behind"), *_SPELLING_COLUMNS).alias(
        "name"
    )
    names = materialize(
        spelling_counts.groupBy(*_SPELLING_COLUMNS, "parts").agg(name_struct)
    )
    classified = materialize(
        _match_within_blocks(spelling_counts, names)
        .groupBy("name")
        .agg(is_established.alias("is_established"), best_match.alias("match"))
    )

    established = classified.where(
        col("is_established") & ~col("name.spelling").contains(",")
    )
    cities = _most_frequent_names(
        established.select("name.region", "name", "name.letters"), "letters"
    )
    parts = names.select("region", "name", explode("parts").alias("letters"))
    joined_parts = skew_join(parts, cities, ["region", "letters"])
    part_matches = joined_parts.selectExpr("name", "match", "1 AS tier")
    fuzzy_matches = classified.where("NOT is_established").selectExpr(
        "name", "match", "2 AS tier"
    )
    matches = part_matches.union(fuzzy_matches.dropna()).groupBy("name")
    return matches.agg(F.min(struct("tier", "match"))["match"].alias("match"))


def _match_within_blocks(spelling_counts: DataFrame, names: DataFrame) -> DataFrame:
    """Pair each ``name`` with the most frequent name (``match``) in each of its blocks.

    Blocking avoids an all-pairs comparison. The blocking keys are the zip prefix and the letters
    around each of a fixed number of gaps. Only zip prefix matches have a ``rows`` count.
    """
    zip_names = skew_join(spelling_counts.drop("parts"), names, _SPELLING_COLUMNS)
    top_name_per_zip = zip_names.groupBy("zip").agg(
        leading("name", by="rows").alias("match")
    )
    zip_pairs = skew_join(zip_names, top_name_per_zip, "zip").select(
        "name", "match", "rows"
    )

    blocked = names.select(
        "region", "name", explode(_gap_blocking_keys("letters")).alias("block")
    )
    gap_pairs = skew_join(
        blocked, _most_frequent_names(blocked, "block"), ["region", "block"]
    )
    gap_candidates = gap_pairs.select("name", "match").where("match < name").distinct()
    return zip_pairs.unionByName(gap_candidates, allowMissingColumns=True)


def _most_frequent_names(names: DataFrame, key: str) -> DataFrame:
    """Return the most frequent name per region and key. Names with no state match any region."""
    with_wildcard = names.withColumn(
        "region", explode(array("region", lit(_ANY_REGION)))
    )
    return with_wildcard.groupBy("region", key).agg(F.min("name").alias("match"))


def _bounded_edit_distance(left_col: str, right_col: str) -> Column:
    """Return the edit distance, or null if it exceeds two. A moved letter counts as one edit."""
    edits = nullif(levenshtein(left_col, right_col, 2), lit(-1))
    is_anagram = sort_array(split(left_col, "")) == sort_array(split(right_col, ""))
    return when((edits == 2) & is_anagram, 1).otherwise(edits)


def _gap_blocking_keys(column: str) -> Column:
    """Build blocking keys by hashing the text around each of several overlapping gaps.

    Strings one edit apart share a key. Gap positions are computed for both the string's length
    and its length minus one, to handle a deleted letter.
    """
    keys = [
        f"""xxhash64({size}, left({column}, int({size} * {gap} div {_SEGMENTS})),
            right({column}, int({size} - {size} * {gap + 1} div {_SEGMENTS} - 1)))"""
        for size in (f"length({column})", f"(length({column}) - 1)")
        for gap in range(_SEGMENTS)
    ]
    return array_distinct(expr(f"array({', '.join(keys)})"))
