import random

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """Made-up words, some of them beyond ASCII."""
    rng = random.Random(7)
    return ["".join(rng.choices("abcdeéßñ", k=rng.randint(2, 7))) for _ in range(400)]


@pytest.fixture()
def prose(vocabulary):
    """prose(n, seed): n made-up words."""
    return lambda n, seed: random.Random(seed).choices(vocabulary, k=n)
