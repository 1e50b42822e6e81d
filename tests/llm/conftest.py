import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, size long, secrets string, kept string, rep int"


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts with copies, near copies, shared lines and odd cases."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    found = {1: base, 2: base, 3: " ".join(near), 4: base.upper(), 5: prose(2, 120)}
    found |= {6: None, 7: "", 8: " \n\t\n ", 9: "three short words", 10: "Three  short\nwords", 11: "x" * 200_000, 12: prose(3, 30_000)}
    found |= {20 + i: f"{prose(100 + i, 30)}\n  A shared line, {'' if i else ' '}\r\n\n{prose(200 + i, 10)}" for i in range(12)}
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table with repeated rows, nulls, and columns named like those that operators add."""
    rows = [(i, text, "en", None if i % 5 == 0 else f"s{i % 3}", len(text or ""), 1, "own", "own", 2) for i, text in texts.items()]
    rows += [rows[0], rows[4], (None, "a row without an id", None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)
