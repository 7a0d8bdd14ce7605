import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, range string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Texts made up for the tests: nulls, empty and long texts, copies, and columns whose names operators use too."""
    base = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix a potion of herbs and old roots"
    texts = [base, base, base + " today", None, "", " \n\t ", "one", "word " * 3000, "a" * 20_000, "x  y\n\n z   w é",
             "Mail jo.doe@mail.example.com or +1 (555) 010-0199 now", "ünï çödé — “quotes” … 中文 text 😀" * 3]
    rows = [(i, t, None if i % 5 == 4 else "en", "s", 1, "mine", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)
