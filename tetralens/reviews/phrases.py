"""Multi-word sentiment rules. Each rule rewrites the cues of the words it matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.functions.quoting import sql_strings
from tetralens.operators.frames import with_columns_once
from tetralens.reviews.cues import (
    BOOSTER_INCREMENT,
    IS_EMPHASISED,
    NEGATION_FACTOR,
    ALL_CAPS_INCREMENT,
    cue,
)

# Phrases and their weights from VADER (Hutto and Gilbert, 2014).
IDIOM_VALENCES = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "yeah right": -2.0,
}
DAMPENER_PHRASES = ("just enough", "kind of", "sort of")
NEVER_SO_ADJACENT, NEVER_SO_APART = 1.5, 1.25


def with_phrase_cues(cues_df: DataFrame) -> DataFrame:
    """Apply the rules for idioms, dampener phrases, "never so", "least" and all-caps boosters."""
    all_caps_rules = [_all_caps_booster_rule()]
    rules = [
        *_idiom_rules(),
        *_dampener_rules(),
        _never_so_rule(),
        _least_rule(),
        *all_caps_rules,
    ]
    # Few texts contain a phrase, so check for each phrase's longest word as a cheap prefilter.
    phrases = [*IDIOM_VALENCES, *DAMPENER_PHRASES, "never so", "least"]
    keywords_sql = sql_strings(max(phrase.split(), key=len) for phrase in phrases)
    has_keyword = f"exists(_words, word -> word IN ({keywords_sql}))"
    updated_cues = F.expr(
        f"IF({has_keyword}, {_build_rules_expr(rules)}, {_build_rules_expr(all_caps_rules)})"
    )
    return with_columns_once(cues_df, _cues=updated_cues)


def _build_rules_expr(rules: list[str]) -> str:
    """Build SQL that applies the first matching ``WHEN`` rule to word ``i`` and its cue ``own``."""
    return f"transform(_cues, (own, i) -> CASE {' '.join(rules)} ELSE own END)"


def _idiom_rules() -> list[str]:
    """Assign each idiom's valence to its first word, so that preceding modifiers apply to it."""
    return [
        _build_phrase_rule(idiom, 0, cue(valence))
        for idiom, valence in IDIOM_VALENCES.items()
    ]


def _dampener_rules() -> list[str]:
    """Assign each dampener phrase's cue to its last word, adjacent to the word it modifies."""
    dampener_cue = cue(boost=-BOOSTER_INCREMENT)
    return [
        _build_phrase_rule(phrase, phrase.count(" "), dampener_cue)
        for phrase in DAMPENER_PHRASES
    ]


def _build_phrase_rule(phrase: str, anchor_index: int, anchor_cue: str) -> str:
    """Assign ``anchor_cue`` to the phrase's word at ``anchor_index`` and null cues to the rest."""
    words, clauses = phrase.split(), []
    for current_index in range(len(words)):
        condition = " AND ".join(
            f"{_word(index - current_index)} = '{word}'"
            for index, word in enumerate(words)
        )
        clauses.append(
            f"WHEN {condition} THEN {anchor_cue if current_index == anchor_index else 'NULL'}"
        )
    return " ".join(clauses)


def _never_so_rule() -> str:
    """Treat "never" as an intensifier in phrases such as "never so good" and "never this good"."""
    factor = (
        f"IF(get(_cues, i + 2).valence IS NULL, {NEVER_SO_APART}, {NEVER_SO_ADJACENT})"
    )
    return f"WHEN {_word(0)} = 'never' AND {_word(1)} IN ('so', 'this') THEN {cue(factor=factor)}"


def _least_rule() -> str:
    """Negate the word after "least", except in "at least" and "very least"."""
    follows_least = (
        f"{_word(-1)} = 'least' AND coalesce({_word(-2)}, '') NOT IN ('at', 'very')"
    )
    negated_cue = cue(f"own.valence * {NEGATION_FACTOR}")
    return f"WHEN own.valence IS NOT NULL AND {follows_least} THEN {negated_cue}"


def _all_caps_booster_rule() -> str:
    boosted_cue = cue(boost=f"own.boost + {ALL_CAPS_INCREMENT}", factor="own.factor")
    return f"WHEN (own.boost != 0) IS TRUE AND {IS_EMPHASISED} THEN {boosted_cue}"


def _word(offset: int) -> str:
    return f"get(_words, i + {offset})"
