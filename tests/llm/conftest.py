"""Small document tables; all texts are made up for the tests."""

import random
import re

import pytest

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(ASCII_LOWER))


def plain_words(text):
    return words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="session")
def texts():
    """Random texts with copies, near copies and odd ones: null, empty, blank, one word, long."""
    draw = random.Random(4)
    made = lambda n: [f"w{int(draw.random() ** 3 * 900)}" for _ in range(n)]
    base = [made(draw.choice([3, 8, 40, 120, 300])) for _ in range(60)]
    rows = [" ".join(b) for b in base]
    for b in base[:25]:
        for _ in range(draw.randint(1, 4)):
            copy = list(b)
            for _ in range(draw.randint(0, max(1, len(b) // 15))):
                copy[draw.randrange(len(copy))] = draw.choice(["new", "OTHER", "é"])
            rows.append(" ".join(copy))
    rows += [None, "", "  \n", "one", "One", "one two", "a\x1cb c", rows[0], rows[0], " ".join(made(20_000)), "Ünï 日本 x!", "a. b, c"]
    return list(enumerate(rows))


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string")
