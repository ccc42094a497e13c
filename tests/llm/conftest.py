import pytest

#: Odd texts that every operator has to take, invented for the tests.
ODD_TEXTS = [None, "", "   \n\t ", "a", "Ünïcode ÀÉ 中文 🙂", "x" * 200_000, "the " * 5_000, "the " * 5_000, "\x00\x01 .,;"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, one row given twice, and columns named like ones that operators use inside."""
    rows = [(i, text, None, "s", "clash") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, fp string, hits string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
