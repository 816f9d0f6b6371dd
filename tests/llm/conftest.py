import pytest

LONG = " ".join(f"word{k % 997} runs on." for k in range(20_000))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, an empty and a very long text, repeated rows, and column names that operators use."""
    rows = [
        (1, "one two three four five six seven", "en", "a", 33, 1.0),
        (1, "one two three four five six seven", "en", "a", 33, 1.0),
        (2, None, None, None, None, None),
        (3, "", "en", "b", 0, None),
        (None, "a text without an id", "en", None, 20, 2.0),
        (4, LONG, "de", "b", len(LONG), 2.0),
        (5, " \n\t ", None, "c", 4, 2.0),
    ]
    names = "doc_id long, text string, lang string, source string, n_chars long, score double"
    return spark.createDataFrame(rows, names)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
