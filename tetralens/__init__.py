"""Forum warehousing, review mining, causal studies, classifiers and corpora on PySpark."""

__version__ = "0.1.0"
