import pytest

#: A column each that operators might use inside, so that a clash would show.
EXTRA = "row string, size string, component string, fp string, key string, doc string, id string"
CLASHING = ("r", "s", "c", "f", "k", "d", "i")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, source]) rows, with clashing extra columns."""

    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", None, *CLASHING) for r in rows]
        return spark.createDataFrame(
            full, f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}").repartition(3)

    return build
