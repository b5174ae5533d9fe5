"""Small documents that the tests make up: odd texts, ties, repeats and columns with clashing names."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, source string, row int, words string, digest string, epoch int"


def invented_texts() -> list:
    rng = random.Random(7)
    words = ["the", "of", "tion", "And", "éa", "x1", "stone,", "river.", "don't", "中文"] + [f"w{k}" for k in range(300)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, long = say(70), say(9000)
    texts = [say(rng.randrange(1, 160)) for _ in range(30)]
    texts += [None, "", " \n\t", "one", "One two", "a\n\na\nb", say(60) + "\n" + passage, passage + "\n" + say(80)]
    texts += [long, long[:20000] + " changed " + long[20000:], long.replace(" ", "  "), "a b c " * 40, "x" * 900]
    return texts + texts[:5] + ["$# & <b> |" * 30, "no\x1cbreak <|endoftext|> here"]


def rows_of(texts: list) -> list[tuple]:
    sources = ["a", "b", "B", "", None]
    rows = [(k * 3 % 101, t, sources[k % 7] if k % 7 < 5 else "a", k, "x", "y", 1) for k, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def rows():
    return rows_of(invented_texts())


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated(spark, rows):
    """Rows that repeat in every column, and rows without an id."""
    return spark.createDataFrame(rows[:3] * 2 + [(None, *rows[5][1:]), (None, None, None, 1, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def definition():
    folder = os.environ["TOKENIZER_DIR"]

    def read(name):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            return f.read()

    return read
