import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, ids string, fingerprint string, spans string"


def make_docs(spark, texts):
    """Documents from (id, text) pairs, with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", f"src{i % 3}" if i is not None else None, len(t or ""), "x", "y", "z", "s") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, very long, without white space, repeated, with special characters."""
    rng = random.Random(5)
    words = ["stone", "river", "Ärger", "über", "don't", "we'll", "a", "12", "x1y2", "—", "日本語", "🙂", "…", "re-do"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    line = "This very line stands in many documents"
    texts = [None, "", " ", "\n\n", "one", prose(30_000), "ab1" * 15_000, "a" * 40_000, "'t" * 300, "<|endoftext|> end <|endoftext|>"]
    texts += [f"{prose(40)}\n{line}{' ' * (i % 3)}\n{prose(5)}" for i in range(8)]
    texts += [f"{prose(12)}\n  {line.upper()}\t\n{line}"] * 2 + [prose(80)] * 3
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return make_docs(spark, odd_texts).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_docs(spark, [])
