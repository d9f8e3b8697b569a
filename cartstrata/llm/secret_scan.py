"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates. The forest is trained on labelled candidates, with features
for length, character transitions, dictionary coverage, path and surrounding keywords. It is then
compiled to a SQL expression, so that the whole scan runs in DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    count,
    desc,
    explode_outer,
    expr,
    flatten,
    greatest,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cartstrata.llm.corpus import (
    DOC_KEY,
    DOCUMENT,
    with_doc_key,
    read_table,
    settle,
    shielding_columns,
    join_doc_results,
)

MAX_EXAMPLES = 100_000
DICTIONARY_WORDS = 5_000
SECRET_THRESHOLD = 0.5
MASK = "[SECRET]"

_TOKEN_CHAR_CLASS = r"[A-Za-z0-9+/_-]"
# An assigned value may contain "@", unless it directly follows a colon: there "@" ends a URL password.
_CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHAR_CLASS})(?:"
    r"""(?<=["'])[^\s"']{6,}+(?=["'])"""
    r"""|(?<==|[=:] )[^\s"'=:/][^\s"']{5,}+"""
    r"""|(?<=:)[^\s"'@=:/][^\s"'@]{5,}+"""
    rf"|{_TOKEN_CHAR_CLASS}{{16,}}+={{0,2}})"
)
_CONTEXT_CHARACTERS = 40
# Candidates have at least six characters, so this many gaps and candidates always cover the context.
_CONTEXT_PIECES = 2 * -(-_CONTEXT_CHARACTERS // 6)

# Common indicators in the surrounding text, the value's prefix and the path.
_SECRET_KEYWORD_PATTERN = (
    "secret|token|passw|pwd|key|credential|auth(?!or\\b)|bearer|://\\w+:$"
)
_BENIGN_KEYWORD_PATTERN = (
    "commit|sha\\d|md5|hash|checksum|digest|uuid|\\bid\\b|_id\\b|version|example|etag"
)
_ISSUER_PREFIX_PATTERN = "^(AKIA|ASIA|AIza|eyJ|gh[opsu]_|glpat-|[rs]k_live_|xox[abp]-)"
_EXAMPLE_PATH_PATTERN = "test|example|sample|fixture|mock|docs?/|[.](md|lock|sum)$"
_CONFIG_PATH_PATTERN = "conf|secret|credential|settings|[.](env|ini|ya?ml|properties)$"


@dataclass(frozen=True)
class SecretModel:
    """A ``forest`` compiled to SQL over the features, and a ``dictionary`` of character 4-grams."""

    forest: str
    dictionary: tuple[str, ...]


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract quoted values, assigned values and long tokens for ``is_secret`` labelling.

    Each row has ``doc_id``, ``path``, ``start`` (a zero-based code point offset), ``value``, and
    the context ``before`` and ``after`` it, which may include other candidates. Candidates from
    duplicate rows are deduplicated.
    """
    return _extract_indexed_candidates(docs, path_col).drop(DOC_KEY, "number")


def find_common_words(docs: DataFrame, limit: int = DICTIONARY_WORDS) -> list[str]:
    """Return the corpus's most frequent runs of 4 to 30 ASCII letters, for use as a dictionary."""
    tokens = explode_outer(regexp_extract_all("text", lit("[A-Za-z]{4,30}+"), 0))
    by_word = docs.select(tokens.alias("run")).groupBy(lower("run").alias("word"))
    counts = by_word.agg(count("run").alias("count")).where("count > 1")
    return [
        row["word"]
        for row in counts.orderBy(desc("count"), "word").limit(limit).collect()
    ]


def train_secret_model(
    labelled: DataFrame,
    words: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    trees: int = 24,
    max_depth: int = 7,
) -> SecretModel:
    """Train a random forest on up to ``max_examples`` labelled candidates, sampled by hash.

    Rows with a null ``value`` or ``is_secret`` are ignored. With no training examples, the model
    classifies every candidate as a secret.
    """
    ngrams = {
        ngram for word in words for ngram in re.findall("(?=([a-z]{4}))", word.lower())
    }
    dictionary = tuple(sorted(ngrams))
    features = _build_feature_columns(dictionary)
    input_cols = ["value", "before", "after", "path", "is_secret"]
    sample = labelled.dropna(subset=["value", "is_secret"]).select(*input_cols)
    sample = sample.orderBy(xxhash64(*input_cols)).limit(max_examples)
    label = col("is_secret").cast("double")
    examples = settle(
        sample.withColumns({**features, "label": label}).drop(*input_cols)
    )
    if examples.isEmpty():
        return SecretModel("1D", dictionary)

    # With 0/1 labels, variance is equivalent to Gini impurity, and leaves hold probabilities.
    regressor = RandomForestRegressor(
        numTrees=trees, maxDepth=max_depth, minInstancesPerNode=2, seed=0
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    debug_string = regressor.fit(assembler.transform(examples)).toDebugString
    nodes = iter(
        re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)
    )
    sum_sql = " + ".join(_tree_to_sql(nodes, list(features)) for _ in range(trees))
    return SecretModel(f"({sum_sql}) / {trees}", dictionary)


def classify_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    """Add the predicted ``probability`` and ``is_secret`` columns, replacing any existing ones."""
    features = [
        column.alias(name)
        for name, column in _build_feature_columns(model.dictionary).items()
    ]
    feature_df = candidates.drop("probability", "is_secret").select(
        struct("*").alias("row"), *features
    )
    scored = feature_df.select("row.*", expr(model.forest).alias("probability"))
    return scored.withColumn("is_secret", col("probability") >= SECRET_THRESHOLD)


def redact_secrets(
    docs: DataFrame, model: SecretModel, path_col: str = "source", mask: str = MASK
) -> DataFrame:
    """Replace each value classified as a secret with ``mask``, keeping all rows.

    Texts without secrets (including nulls) and all other columns are unchanged. Rows with the same
    id and text get the same result: a value is masked if it is a secret under any of their paths.
    """
    predictions = (
        classify_candidates(_extract_indexed_candidates(docs, path_col), model)
        .groupBy(*DOCUMENT, "number")
        .agg(F.max("is_secret").alias("is_secret"))
        .groupBy(*DOCUMENT)
        .agg(
            expr("sort_array(collect_list((number, is_secret))).is_secret AS _verdicts")
        )
        .where("array_contains(_verdicts, true)")
    )
    return _mask_secrets(docs, settle(predictions), mask)


def secret_findings(
    spark: SparkSession, location: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Classify every candidate in the documents, reporting its span but not its value.

    The model is trained on ``labelled``, which defaults to the ``findings`` table. A document's
    ``source`` is used as its path, and a null source matches no path feature. Null and empty texts
    have no candidates, and duplicate rows are reported once. Other columns are ignored; an empty
    table returns no rows.
    """
    docs = read_table(spark, location, "documents")
    labelled = read_table(spark, location, "findings") if labelled is None else labelled
    model = train_secret_model(labelled, find_common_words(docs))
    return classify_candidates(find_candidates(docs), model).select(
        "doc_id",
        "path",
        "start",
        F.length("value").alias("length"),
        "probability",
        "is_secret",
    )


def _extract_indexed_candidates(docs: DataFrame, path_col: str) -> DataFrame:
    """Extract candidates with their document key and their index (``number``) within the text."""
    pattern = lit(_CANDIDATE_PATTERN)
    # Build the context from adjacent segments, because substring scans the text from the start.
    lookback = f"least(2 * number + 1, {_CONTEXT_PIECES})"
    preceding = f"slice(pieces, 2 * number + 2 - {lookback}, {lookback})"
    following = f"slice(pieces, 2 * number + 3, {_CONTEXT_PIECES})"
    candidates = (
        with_doc_key(
            docs.select("doc_id", col(path_col).cast("string").alias("path"), "text")
        )
        .where(col("text").rlike(_CANDIDATE_PATTERN))
        .withColumns(
            {
                "values": regexp_extract_all("text", pattern, 0),
                "gaps": split("text", pattern),
            }
        )
        .withColumn(
            "pieces", flatten(zip_with("gaps", "values", lambda a, b: array(a, b)))
        )
        .select(
            *DOCUMENT,
            "path",
            "pieces",
            posexplode_outer("values").alias("number", "value"),
        )
        .selectExpr(
            "* EXCEPT (pieces)",
            f"right(array_join({preceding}, ''), {_CONTEXT_CHARACTERS}) AS before",
            f"left(array_join({following}, ''), {_CONTEXT_CHARACTERS}) AS after",
            "length(pieces[2 * number]) + length(value) AS advance",
        )
        .distinct()
    )
    end = F.sum("advance").over(Window.partitionBy(*DOCUMENT, "path").orderBy("number"))
    return candidates.withColumn("start", end - F.length("value")).drop("advance")


@shielding_columns
def _mask_secrets(docs: DataFrame, predictions: DataFrame, mask: str) -> DataFrame:
    pattern = lit(_CANDIDATE_PATTERN)
    values = zip_with(
        regexp_extract_all("text", pattern, 0),
        "_verdicts",
        lambda value, is_secret: when(is_secret, lit(mask)).otherwise(value),
    )
    segments = zip_with(
        split("text", pattern), values, lambda a, b: concat_ws("", a, b)
    )
    text = when(col("_verdicts").isNull(), col("text")).otherwise(
        array_join(segments, "")
    )
    return (
        join_doc_results(docs, predictions).withColumn("text", text).drop("_verdicts")
    )


def _build_feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    value = col("value")
    length = greatest(F.length("value"), lit(4))
    before, after, path = (
        lower(concat_ws("", name)) for name in ("before", "after", "path")
    )
    known_ngrams = ", ".join(f"'{ngram}'" for ngram in dictionary) or "''"
    ngrams = "regexp_extract_all(lower(value), '(?=([a-z]{4}))')"

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = {
        "length": length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio("[^A-Za-z0-9]"),
        "class_changes": match_ratio("[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"),
        "digit_changes": match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "coverage": expr(f"size(filter({ngrams}, piece -> piece IN ({known_ngrams})))")
        / (length - 3),
        "has_issuer": value.rlike(_ISSUER_PREFIX_PATTERN),
        "in_example": path.rlike(_EXAMPLE_PATH_PATTERN),
        "in_config": path.rlike(_CONFIG_PATH_PATTERN),
        "is_assigned": before.rlike(r"""[=:]\s*["']?\z"""),
        "secret_before": before.rlike(_SECRET_KEYWORD_PATTERN),
        "harmless_before": before.rlike(_BENIGN_KEYWORD_PATTERN),
        "secret_after": after.rlike(_SECRET_KEYWORD_PATTERN),
        "harmless_after": after.rlike(_BENIGN_KEYWORD_PATTERN),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _tree_to_sql(
    nodes: Iterator[tuple[str, str, str]], feature_names: list[str]
) -> str:
    """Consume one tree from ``nodes``, listed depth first, and compile it to a SQL expression."""
    feature_index, threshold, prediction = next(nodes)
    if prediction:
        return f"{prediction}D"
    left = _tree_to_sql(nodes, feature_names)
    right = _tree_to_sql(nodes, feature_names)
    return f"if({feature_names[int(feature_index)]} <= {threshold}D, {left}, {right})"
