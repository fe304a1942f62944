import os

import pytest


@pytest.fixture
def docs(spark):
    """Makes a documents table of (doc_id, text) rows."""
    def make(rows, parts=3):
        return spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    return make


@pytest.fixture
def data_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
