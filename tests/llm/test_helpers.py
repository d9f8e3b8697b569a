import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from cartstrata.llm.batches import split_batches
from cartstrata.llm.linking import find_connected_components
from cartstrata.llm.sieve import BloomFilter
from cartstrata.llm.words import LETTER_PATTERN, Words
from cartstrata.sources.scratch import create_small_dataframe
from tests.llm.corpora import reference_components
from tests.support import to_sorted_tuples


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é文 \t\n\x0b ", max_size=60), min_size=1, max_size=5))
def test_words_and_hashes_match_builtin_split(texts):
    words = Words.between_spaces(pa.array(["cut off", *texts])[1:])
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    all_words = sum(expected, [])
    assert words.strings(np.arange(len(all_words))).to_pylist() == all_words
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(all_words)) == len(set(zip(hashes, all_words)))


def test_letter_classification_matches_between_spark_and_numpy(spark):
    characters = [chr(code) for code in [*range(0x3100), 0x1F600]]
    df = create_small_dataframe(spark, [(c,) for c in characters], "text string")
    spark_letters = {
        text
        for (text,) in to_sorted_tuples(df.where(col("text").rlike(LETTER_PATTERN)))
    }
    counts = np.diff(Words.of_letters(pa.array(characters)).bounds)
    assert spark_letters == {c for c, count in zip(characters, counts) if count}


def test_split_batches_keeps_all_texts_intact():
    batch = pa.record_batch({"text": ["a" * size for size in (0, 3, 50, 1, 1, 9, 0)]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches([batch, batch[:0]], "text", 8)
    ]
    assert len(chunks) > 2 and sum(chunks, []) == batch["text"].to_pylist()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).select("id", xxhash64("id").alias("key"))
    matches = BloomFilter.of(keys.where("id < 10000"), "key").passes(
        keys.toArrow()["key"].to_numpy()
    )
    assert matches[:10_000].all() and matches[10_000:].sum() < 10


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_are_independent_of_task_size(spark, links_per_task):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(300)]
    star = [(-1, -n) for n in range(2, 200)]
    edges = chain + star + [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(150)]
    actual = to_sorted_tuples(
        find_connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), links_per_task
        )
    )
    assert reference_components(actual) == reference_components(edges)
    assert len({root for _, root in actual}) == len(
        set(reference_components(edges).values())
    )
