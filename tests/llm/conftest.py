import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, copies long, distance double, key string"
STEMS = ["ba", "lo", "mi", "tur", "sen", "kai", "pol", "dre", "vun", "sha"]


def prose(seed: int, words: int) -> str:
    """Made-up prose: words of invented syllables in lines of about twelve."""
    draw = random.Random(seed)
    found = ["".join(draw.choices(STEMS, k=draw.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(found[k : k + 12]) for k in range(0, words, 12))


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with near copies, repeated rows, nulls, blank and long texts, and columns that clash with results."""
    texts = [prose(k, 40 + 7 * k) for k in range(30)]
    texts += [texts[3], texts[3], texts[7] + " tail", texts[8].replace(" ", "  ", 3), texts[9].upper()]
    texts += ["", None, " \n\t ", "one", "one two", "one two three four five six", "x" * 5000, prose(99, 6000), "é日本 ’ ünï x <|endoftext|> end", "a | b # c $ " * 30]
    rows = [(k, text, "en" if k % 3 else None, [None, "web", "books", "news"][k % 4], 5, 0.5, "k") for k, text in enumerate(texts)]
    rows += [rows[2], rows[2], (500, texts[5], "en", "web", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
