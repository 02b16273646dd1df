import pytest
from rows import ROWS, SCHEMA


@pytest.fixture(scope="session")
def docs(spark):
    """Odd rows with extra columns whose names the jobs use themselves."""
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.selectExpr("*", "1 as id", "'x' as digest", "2 as size", "3 as row", "4 as words", "5 as c0")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
