"""Per-word sentiment cues, computed before neighbouring words are taken into account.

A *cue* is a struct of ``valence``, ``boost`` and ``factor``. A sentiment word has a valence. A
modifier instead adjusts the valences that follow it, adding its boost to their magnitude and
multiplying them by its factor. Most words are neither and have a null cue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.functions.text import tokenize_preserving_case
from tetralens.operators.dictionary import with_dictionary_entries
from tetralens.operators.frames import with_columns_once

# Empirical weights from VADER (Hutto and Gilbert, 2014).
BOOSTER_INCREMENT = 0.293
NEGATION_FACTOR = -0.74
ALL_CAPS_INCREMENT = 0.733

CUE_COLUMNS = ("_written", "_words", "_some_calm", "_cues", "_but")

_IS_ALL_CAPS_TEMPLATE = "({0} != lower({0}) AND {0} = upper({0}))"
# SQL predicate: word ``i`` is in all caps and at least one other word is not.
IS_EMPHASISED = f"(_some_calm AND {_IS_ALL_CAPS_TEMPLATE.format('_written[i]')})"


def cue(
    valence: float | str = "NULL", boost: float | str = 0, factor: float | str = 1
) -> str:
    """Return the SQL expression for a cue struct."""
    return f"struct(double({valence}) valence, double({boost}) boost, double({factor}) factor)"


def with_cues(df: DataFrame, text_col: str, word_list: DataFrame) -> DataFrame:
    """Add the parallel arrays ``_written`` (original case), ``_words`` (lowercase) and ``_cues``.

    Also adds ``_but``, the index of the first "but" or null, and ``_some_calm``, which is true if
    any word is not in all caps and is used by ``IS_EMPHASISED``.
    """
    tokenized_df = with_columns_once(df, _written=tokenize_preserving_case(text_col))
    tokenized_df = with_columns_once(
        tokenized_df,
        _words=F.expr("transform(_written, word -> lower(word))"),
        _some_calm=F.expr(
            f"exists(_written, word -> NOT {_IS_ALL_CAPS_TEMPLATE.format('word')})"
        ),
    )
    contraction_cue = cue(boost="coalesce(listed.boost, 0)", factor=NEGATION_FACTOR)
    all_caps_cue = cue(
        valence=f"listed.valence + signum(listed.valence) * {ALL_CAPS_INCREMENT}"
    )
    adjusted_cues_sql = f"""transform(_cues, (listed, i) -> IF(
        listed.valence IS NULL,
        IF(contains(_words[i], 'n\\'t'), {contraction_cue}, listed),
        IF({IS_EMPHASISED}, {all_caps_cue}, listed)))"""
    cues_df = with_dictionary_entries(
        tokenized_df, "_words", _build_cue_lookup(word_list), "_cues"
    )
    first_but_index = F.expr("nullif(array_position(_words, 'but'), 0) - 1")
    return with_columns_once(
        cues_df, _cues=F.expr(adjusted_cues_sql), _but=first_but_index
    )


def _build_cue_lookup(word_list: DataFrame) -> DataFrame:
    modifier_cue = cue(
        boost="coalesce(boost, 0)", factor=f"IF(is_negator, {NEGATION_FACTOR}, 1)"
    )
    return (
        word_list.where("valence IS NOT NULL OR boost IS NOT NULL OR is_negator")
        .selectExpr(
            "word", f"IF(valence IS NULL, {modifier_cue}, {cue('valence')}) AS cue"
        )
        .select("word", "cue.*")
    )
