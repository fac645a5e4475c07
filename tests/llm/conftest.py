"""Small document tables for the corpus operators. All their text is made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Build a documents table from texts, or from (doc_id, text) pairs."""

    def build(texts):
        pairs = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
        return spark.createDataFrame([(d, t, None, "made-up", len(t or "")) for d, t in pairs], SCHEMA)

    return build


def invented(seed: int, words: int) -> str:
    """Reproducible text of invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ne", "ru", "ta"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


# Nothing, white space, signs only, one word, repeats, accents, a character outside the basic plane, a long text.
ODD = [None, "", " \t\n ", "?!", "word", "word", "same same same same same", "Élan vital à Zürich", "smile 😀 twice 😀", invented(0, 30_000)]


@pytest.fixture
def odd():
    return list(ODD)


@pytest.fixture
def text():
    return invented


@pytest.fixture
def clashing():
    """Add columns whose names the operators use for their own results."""

    def add(df):
        from pyspark.sql import functions as F

        names = ["digest", "keep_id", "key", "size", "cell", "piece", "length", "fingerprint", "features", "score", "_part", "unit", "row"]
        return df.withColumns({n: F.lit("taken") for n in names})

    return add
