import random

import pytest

# Invented documents: random words, some nearly the same, and odd ones. The extra columns have
# names that operators might use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, key string, size string, runs string"


def made_up_text(rng: random.Random, words: int) -> str:
    said = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)]
    return "".join(w + ("\n" if rng.random() < 0.08 else " ") for w in said)


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    out: dict[int, str | None] = {i: made_up_text(rng, rng.choice([3, 8, 12, 30, 90, 300])) for i in range(60)}
    for i in range(60, 100):  # copies with one or two words changed
        words = (out[i % 30] or "").split(" ")
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "changed"
        out[i] = " ".join(words)
    odd = [None, "", " \n\t", "...", "one", "Ünï cödé \U0001f600 x", "a\x1cb\x85c\xa0d  e\t f ", made_up_text(rng, 20_000)]
    return out | {200 + i: x for i, x in enumerate(odd)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 4}", 1, "a", "b", "c", "d") for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
