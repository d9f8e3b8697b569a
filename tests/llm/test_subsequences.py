import random

import numpy as np
import pytest

from cartstrata.llm import subsequences
from cartstrata.llm.edit_distance import levenshtein


@pytest.mark.parametrize(
    "letters", ["a_", "ab é", "abcdefghijklmnopqrstuvwxyz 019文😀"]
)
def test_lower_bound_never_exceeds_edit_distance(monkeypatch, letters):
    monkeypatch.setattr(subsequences, "_LOT_WORDS", 500)
    rng, pairs = random.Random(0), []
    # Pair each random string with a copy that has substrings deleted, inserted or replaced.
    # Inserted text is either random or a run of one character.
    for size in range(600):
        original = rng.choices(letters, k=size)
        mutated = original.copy()
        for offset in rng.choices([0, size, *range(0, size, 50)], k=rng.randrange(4)):
            num_deleted, num_inserted = rng.choices([0, 0, 1, 5, 62, 63, 64, 140], k=2)
            mutated[offset : offset + num_deleted] = rng.choices(
                rng.choice([letters, "z"]), k=num_inserted
            )
        pairs.append(
            sorted(["".join(original), "".join(mutated)], key=len, reverse=True)
        )
    distances = np.array([levenshtein(*pair) for pair in pairs])
    for max_edits in (distances, distances + 1, distances // 2, 0 * distances):
        lower_bounds = subsequences.least_edits(*zip(*pairs), max_edits)
        assert lower_bounds.any() and (lower_bounds <= distances).all()


def test_empty_input_returns_no_bounds():
    assert subsequences.least_edits([], [], np.empty(0, np.int64)).tolist() == []
