import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_docs(spark, data_dir):
    """The smallest documents table."""
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
