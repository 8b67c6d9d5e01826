"""Helpers for the corpus tests: small document tables with awkward rows."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, n_words string, `Kept` int"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Texts made up for the tests: copies, near copies, shared passages, ties, NULL, empty, white space and one long text."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "kmrst" for b in ("alo", "ine", "oru", "é", "ung")]
    make = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))
    long, passage = make(900), make(60)
    near = long.replace("kalo", "malo", 3)
    rows = [long, long, near, passage, f"{make(50)} {passage} {make(40)}", f"{passage}\n{passage}", None, "", " \n\t ", "one"]
    rows += [make(rng.randint(1, 200)) for _ in range(15)] + ["ab " * 300, "z" * 5000, make(20_000), "日本語 テスト。" * 40, "a<|endoftext|>b"]
    return [(None if i == 3 else 7 if i in (4, 5) else i + 10, x) for i, x in enumerate(rows)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(k, x, "xx", "own", 1) for k, x in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, *columns) -> list[tuple]:
    """The rows of these columns in an order that NULLs don't disturb."""
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)
