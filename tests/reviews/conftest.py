import pytest

from tests.support import make_word_table

WORDS = [
    ("good", 2.0, None, False, False, None),
    ("bad", -2.5, None, False, False, None),
    ("meh", -0.2, None, False, False, None),
    ("okay", 0.1, None, False, False, None),
    ("fine", 0.3, None, False, False, None),
    ("kind", 2.2, None, False, False, None),
    ("no", -1.2, 0.293, True, True, None),
    ("very", None, 0.293, False, True, None),
    ("so", None, 0.293, False, True, None),
    ("hardly", None, -0.293, True, False, None),
    ("slightly", None, -0.293, False, False, None),
    ("not", None, None, True, True, None),
    ("never", None, None, True, False, None),
    ("the", None, None, False, True, None),
    ("don't", None, None, False, True, None),
    ("has", None, None, False, True, "ha"),
    ("bowls", None, None, False, False, "bowl"),
    ("monies", None, None, False, False, "money"),
    ("money", None, None, False, False, "cash"),
]


@pytest.fixture(scope="package")
def word_list(spark):
    return make_word_table(spark, WORDS)
