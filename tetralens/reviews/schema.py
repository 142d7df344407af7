"""Schemas of the input tables for review mining."""

REVIEW_COLUMNS = {"review_id": "bigint", "restaurant": "string", "review": "string"}

WORD_LIST_COLUMNS = {
    # Unique and lowercase.
    "word": "string",
    # From -4 to 4; null if the word carries no sentiment.
    "valence": "double",
    # Amount added to the magnitude of a following word's valence; null if there is no boost.
    "boost": "double",
    "is_negator": "boolean",
    "is_stopword": "boolean",
    # A noun's base form; null if the word is already in base form.
    "lemma": "string",
}
