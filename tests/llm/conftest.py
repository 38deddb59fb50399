import pytest

from statline.llm.subwords import Tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture
def odd_docs(spark):
    """Edge-case documents: nulls, empty and long texts, duplicate rows and IDs, extra columns."""
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
