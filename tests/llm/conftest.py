import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a public vocabulary file, by name."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name="byte_bpe_50k.json": os.path.join(folder, name)


@pytest.fixture(scope="session")
def table(spark):
    """A table of documents from texts, numbered from 0, with columns whose names operators also use."""

    def make(texts, ids=None):
        rows = [(i, t, "x", 1) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, hits string, component long")

    return make
