import os

import pytest
from pyspark.sql import DataFrame

#: Python tasks import the library from the repository.
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(x for x in (_ROOT, os.environ.get("PYTHONPATH", "")) if x)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with an extra column named like an operator's own."""

    def build(rows: list[tuple]) -> DataFrame:
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row_key string")

    return build
