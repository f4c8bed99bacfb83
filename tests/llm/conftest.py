import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, weight string, size int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, very long, repeated and tied rows, and columns with clashing names."""
    rng = random.Random(4)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [None, "", "   ", "one two", "É ça's  über\n\n12<|endoftext|>x", " ".join(rng.choices(words, k=30_000))]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", 0, 7, "w", 1) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, "nobody's text", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
