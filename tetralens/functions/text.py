"""Text tokenization using Unicode character classes rather than Java's ASCII defaults."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tetralens.functions.numeric import as_column

_NOT_WORD_OR_SPACE_PATTERN = r"[^\p{L}\p{IsWhite_Space}\p{N}_]+"
_WORD_PATTERN = r"\P{IsWhite_Space}+"
# \p{Punct} is ASCII punctuation only.
_CASED_WORD_PATTERN = r"(?!\p{Punct})\P{IsWhite_Space}{2,}(?<!\p{Punct})"


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens without punctuation, so ``Mid-range`` becomes ``midrange``.

    Null text yields an empty array.
    """
    return _find_all(
        F.regexp_replace(
            F.lower(_string_or_empty(text)), _NOT_WORD_OR_SPACE_PATTERN, ""
        ),
        _WORD_PATTERN,
    )


def tokenize_preserving_case(text: Column | str) -> Column:
    """Extract tokens of two or more characters, stripping leading and trailing punctuation.

    Case and internal apostrophes are preserved because they signal emphasis and negation.
    """
    return _find_all(_string_or_empty(text), _CASED_WORD_PATTERN)


def count_keywords(tokens: Column | str, keywords: Collection[str]) -> Column:
    """Count the tokens that appear in ``keywords``, including duplicates."""
    return F.size(F.filter(tokens, lambda token: token.isin(*keywords)))


def _string_or_empty(text: Column | str) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def _find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)
