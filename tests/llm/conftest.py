import os

import pytest

from cropcast.llm.encoding import read_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture
def documents(spark):
    """Rows to documents (doc_id, text) with further columns whose names operators may use themselves."""
    def made(*rows):
        schema = "doc_id long, text string, count long, row string, n_chars long, part int"
        return spark.createDataFrame([(i, t, 7, "x", 0, 1) for i, t in rows], schema)

    return made
