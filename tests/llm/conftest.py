import random

import pytest

SCHEMA = "doc_id long, text string, lang string, part long, n long, first long, row string"


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: copies, near copies, shared passages, null, empty, signs only, a special token."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randrange(2, 7)))
    prose = lambda n: " ".join(word() + rng.choice(["", ",", ".\n", "'s"]) for _ in range(n))
    long = prose(300)
    near = long.split(" ")
    near[150] = "changed"
    passage = prose(90)
    found = [long, long, " ".join(near), prose(40) + passage + prose(40), prose(9) + passage, None, "", " \n ", "?!", "ab" * 500]
    found += ["İ <|endoftext|> x", "one two three", "One two  three", "a\nb\nc\nd", "x\na\nb\nc\ny", "日本語 text", prose(3000)]
    return dict(enumerate(found, start=1))


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with extra columns whose names the operators also use."""
    rows = [(i, t, "xx" if i % 2 else "yy", 7, 7, 7, "r") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
