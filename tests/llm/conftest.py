import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, size string, row int"


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents with nulls, empty, long and repeated texts, and columns named like those of the results."""
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omikron pi rho sigma tau".split()
    prose = [" ".join(words[(i * k * k + k) % 19] + str((i * 7 + k) % 11) for k in range(120 + 10 * i)) for i in range(12)]
    passage = " ".join(f"shared{k}" for k in range(80))
    near = prose[0].replace(prose[0].split()[60], "edited", 1)
    texts = [*prose, prose[0], prose[0], near, passage + " one " + prose[3][:300], "Start é " + passage, None, "", " \n\t ", "word",
             "ein Wort", "word", "#$% " * 300, "long " + "abcdefgh " * 20_000, "line one\nline one\n" + prose[5]]
    rows = [(k, t, ("en", "de", None)[k % 3], (None, "a", "b")[k % 3], "x", "y", k) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, prose[4], "en", "a", "x", "y", 0), (None, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
