from itertools import accumulate
from math import ceil
from unittest.mock import Mock

import numpy as np
import pytest

from cartstrata.llm import simhash
from cartstrata.llm.arrays import sizes_to_offsets, mix64, generate_seeds


def mix_hash(value):
    return int(mix64(np.array([value % 2**64], np.uint64))[0])


def reference_blocks(hashes, sizes):
    packed_words = {
        word >> 32 << 8 | min(size, 255) for word, size in zip(hashes, sizes)
    }
    weighted_hashes = [(mix_hash(word), min(word & 255, 11)) for word in packed_words]
    total_weight = sum(size for _, size in weighted_hashes)
    target_weight = min(max(ceil(0.45 * total_weight), 10), 22, total_weight)
    for block_index, seed in enumerate((generate_seeds(32) | np.uint64(1)).tolist()):
        ranks = sorted(
            (seed * h % 2**64 >> 40) * (256 // size) << 8 | size
            for h, size in weighted_hashes
        )
        cumulative_weights = accumulate((rank & 255 for rank in ranks), initial=0)
        votes = [
            mix_hash(rank ^ seed)
            for rank, prior_weight in zip(ranks, cumulative_weights)
            if prior_weight < target_weight
        ]
        votes += [mix_hash(sum(votes))] * (1 - len(votes) % 2)
        majority_bits = (
            bit
            for bit in range(56)
            if 2 * sum(vote >> bit & 1 for vote in votes) > len(votes)
        )
        yield block_index << 56 | sum(1 << bit for bit in majority_bits)


def random_lines(word_counts, max_word_length):
    rng = np.random.default_rng(max_word_length)
    sizes = rng.integers(1, max_word_length + 1, 500)
    word_ids = rng.choice(500, sum(word_counts))
    return generate_seeds(500)[word_ids], sizes[word_ids], sizes_to_offsets(word_counts)


@pytest.mark.parametrize("longest_word", [1, 3, 12, 300])
def test_blocks_match_reference_implementation(longest_word):
    hashes, sizes, line_offsets = random_lines(
        [*range(1, 42), 700, 65, 1], longest_word
    )
    per_line = zip(
        *(np.split(values, line_offsets[1:-1]) for values in (hashes, sizes))
    )
    expected = [
        list(reference_blocks(word_hashes.tolist(), word_sizes.tolist()))
        for word_hashes, word_sizes in per_line
    ]
    assert simhash.simhash(hashes, sizes, line_offsets).tolist() == expected


def test_long_lines_rarely_fall_back_to_full_sort(monkeypatch):
    wide_ranks_spy = Mock(wraps=simhash._wide_ranks)
    monkeypatch.setattr(simhash, "_wide_ranks", wide_ranks_spy)
    blocks = simhash.simhash(*random_lines([60] * 200, 9))
    assert (
        sum(len(call.args[-1]) for call in wide_ranks_spy.call_args_list)
        < 0.01 * blocks.size
    )
