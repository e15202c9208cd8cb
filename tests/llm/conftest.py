import os
import random

import pytest

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "ki", "lo", "mu", "ne") for b in ("lan", "mer", "nit", "pol", "rus", "sat", "tek", "vin", "zor", "bel")]


@pytest.fixture
def prose():
    """Made-up sentences of ``n`` words, always the same for a seed."""
    return lambda n, seed: " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def table(spark):
    return lambda rows, schema: spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
