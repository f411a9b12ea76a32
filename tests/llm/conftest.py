import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Invented sentences: a function from a seed and a number of words to a text."""
    stems = [a + b + c for a in "bdklmrst" for b in "aeiou" for c in "lnrst"]

    def write(seed: int, words: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(stems) + rng.choice(["", "a", "en", "."]) for _ in range(words))

    return write
