"""Makes the package importable in Python workers, and small tables of documents."""

import os

import pytest
from pyspark.sql import functions as F

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture()
def docs(spark):
    """Builds documents from (doc_id, text) with an extra column whose name an operator also uses."""

    def build(rows):
        return spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("extra")).withColumn("source", F.lit("a"))

    return build
