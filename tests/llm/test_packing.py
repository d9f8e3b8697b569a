import os
import zlib
from collections import Counter
from itertools import combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartstrata.llm import packing
from cartstrata.llm.tokenization import Encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    nulls_last,
    prose,
    read_texts,
)
from tests.support import to_sorted_tuples

FRAGMENTS = [*"aZ9.,'!<|> \n\té文Σ́ \x1c", "'s", "'ll", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.default_tokenizer_file())


def encode_with_eos(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, capacity=20)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
        )
    )
    def assert_matches_reference(texts):
        token_ids, offsets, _ = encoder.encode(pa.array(texts))
        actual = [token_ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [encode_with_eos(reference, text)[:-1] for text in texts]

    assert_matches_reference()


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_split_cost_matches_brute_force(segments):
    offsets = np.cumsum([0, *(size for size, _ in segments)]).tolist()
    penalties = dict(zip(offsets, [0, *(penalty for _, penalty in segments)]))

    def split_cost(splits):
        spans = list(pairwise(splits))
        is_feasible = all(end - start <= 10 for start, end in spans)
        return (
            sum(10 - (end - start) + penalties[end] for start, end in spans)
            if is_feasible
            else np.inf
        )

    candidates = (
        splits
        for count in range(len(offsets))
        for splits in combinations(offsets[1:-1], count)
    )
    actual = packing.find_optimal_splits(offsets, list(penalties.values()), 10)
    assert (actual[0], actual[-1]) == (0, offsets[-1])
    assert split_cost(actual) == min(
        split_cost([0, *splits, offsets[-1]]) for splits in candidates
    )


def test_packed_sequences_preserve_token_order(spark, tokenizer):
    rows = [(n**7, prose(n, n % 60)) for n in range(120)] + EDGE_CASE_ROWS
    docs_df = make_documents(spark, rows)
    config = packing.PackingConfig(256)
    tokenizer_file = packing.default_tokenizer_file()
    pieces_df = packing.pack_documents(
        docs_df, tokenizer_file, config, docs_per_shard=40
    )
    packed_rows = to_sorted_tuples(packing.assemble_sequences(pieces_df, 256, pad_id=7))
    assert len({sequence_id >> 32 for sequence_id, _, _ in packed_rows}) == 4

    sequences = [
        (count, np.frombuffer(ids, "<u4").tolist()) for _, count, ids in packed_rows
    ]
    assert all(ids[count:] == [7] * (256 - count) for count, ids in sequences)
    sorted_rows = sorted(rows, key=lambda row: (nulls_last(row[0]), row[1] or ""))
    expected = [
        token for _, text in sorted_rows for token in encode_with_eos(tokenizer, text)
    ]
    assert [token for count, ids in sequences for token in ids[:count]] == expected
    assert to_sorted_tuples(
        packing.pack_documents(docs_df.repartition(5), tokenizer_file, config, 40)
    ) == to_sorted_tuples(pieces_df)


@pytest.mark.parametrize(
    "crowd",
    [
        [(None, prose(n, 4)) for n in range(400)],
        [(300, "one row, sent again and again")] * 405,
        [(2**62 + n, prose(n, 4)) for n in range(400)],
    ],
    ids=["null ids", "copies of a row", "ids that are equal as doubles"],
)
def test_shard_size_is_bounded_under_key_skew(spark, tokenizer, crowd):
    rows = [(n, prose(n, 4)) for n in range(800)] + crowd
    docs_df = make_documents(spark, rows)
    tokenizer_file = packing.default_tokenizer_file()
    pieces_df = packing.pack_documents(docs_df, tokenizer_file, docs_per_shard=40)
    packed_rows = to_sorted_tuples(
        pieces_df.select("sequence_id", "offset", "doc_id", "ids")
    )
    assert (
        max(Counter(sequence_id >> 32 for sequence_id, *_ in packed_rows).values())
        <= 3 * 40
    )

    actual = [
        (doc_id, *np.frombuffer(ids, "<u4").tolist()) for *_, doc_id, ids in packed_rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, *encode_with_eos(tokenizer, text)) for doc_id, text in rows
    )
    assert [row[0] for row in actual] == sorted(
        (row[0] for row in rows), key=nulls_last
    )
    assert to_sorted_tuples(
        packing.pack_documents(
            docs_df.repartition(5), tokenizer_file, docs_per_shard=40
        )
    ) == to_sorted_tuples(pieces_df)


def test_sample_packs_efficiently_and_splits_at_sentence_boundaries(
    spark, sample, tokenizer
):
    tokens_by_doc = {
        doc_id: encode_with_eos(tokenizer, text) for doc_id, text in read_texts(sample)
    }
    pieces = packing.packed_pieces(spark, sample).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    for piece in pieces:
        chunk = np.array(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(chunk),
            len(tokens_by_doc[piece.doc_id]),
        )

    sequences = [
        list(chunk) for _, chunk in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for chunk in sequences:
        offsets = np.cumsum([0, *(piece.length for piece in chunk)]).tolist()
        assert [piece.offset for piece in chunk] == offsets[:-1] and offsets[-1] <= 4096
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.97 * 4096 * len(sequences)
    )
    tokens_before_split = [
        tokenizer.id_to_token(tokens_by_doc[p.doc_id][p.start - 1])
        for p in pieces
        if p.start
    ]
    assert sum(token[0] in ".!?" for token in tokens_before_split) > 0.9 * len(
        tokens_before_split
    )


def test_handles_empty_input(spark):
    assert packing.pack_documents(
        make_documents(spark, []), packing.default_tokenizer_file()
    ).isEmpty()
