import os

import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


@pytest.fixture()
def documents(spark: SparkSession):
    """A documents table of the given (doc_id, text) rows, with a column that clashes with results."""
    def build(rows, source="host"):
        return spark.createDataFrame([(i, t, "en", source, len(t or ""), "own") for i, t in rows], SCHEMA).repartition(3)
    return build


@pytest.fixture(scope="session")
def tokenizers_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def prose(seed: int, n: int) -> str:
    """Made-up words that hardly repeat."""
    return " ".join(f"w{(seed * 7919 + k * 104729) % 1000003:x}" for k in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (5, "word"), (6, "two words"), (7, "a\xa0b  c\x0bd"), (None, "no id")]
