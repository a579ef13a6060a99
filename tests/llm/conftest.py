import numpy as np
import pytest


@pytest.fixture
def words():
    """Random lower-case words from a seed, made up for the tests."""

    def make(seed: int, count: int, kinds: int = 5000) -> list[str]:
        random = np.random.default_rng(seed)
        letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
        own = ["".join(letters[np.random.default_rng(k).integers(0, 26, 3 + k % 7)]) for k in range(kinds)]
        return [own[i] for i in random.integers(0, kinds, count)]

    return make
