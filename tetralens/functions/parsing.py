"""Strict parsing of staged text and JSON values into column types.

Spark's casts are lenient: they trim whitespace, accept ``2020`` as a date and ignore time zones.
Loads must detect malformed values, so each cast is guarded by a regex. These functions return SQL
strings, which can also be used in view definitions.
"""

from tetralens.functions.quoting import sql_string

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Required text format for each type.
TEXT_PATTERNS = {
    "bigint": r"-?\d+",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?",
}


def full_match_sql(text_expr: str, pattern: str) -> str:
    """Build SQL that checks whether ``text_expr`` fully matches the regex."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text_expr} RLIKE {sql_string(anchored_pattern)})"


def parse_text_sql(text_expr: str, type_name: str) -> str:
    """Build SQL that casts ``text_expr`` to the given type, yielding null for invalid values."""
    if type_name == "string":
        return text_expr
    is_well_formed = full_match_sql(text_expr, TEXT_PATTERNS[type_name])
    return f"IF({is_well_formed}, try_cast({text_expr} AS {type_name}), NULL)"


def parse_json_field_sql(variant: str, key: str, type_name: str) -> str:
    """Build SQL that extracts a top-level variant field as the given type, or null if invalid.

    Strings are parsed like staged text. Integer columns also accept JSON integers.
    """
    path = sql_string(f'$["{key}"]')
    parsed_string = parse_text_sql(
        f"try_variant_get({variant}, {path}, 'string')", type_name
    )
    branches = f"WHEN 'STRING' THEN {parsed_string}"
    if type_name == "bigint":
        branches = f"WHEN 'BIGINT' THEN try_variant_get({variant}, {path}, 'bigint') {branches}"
    return f"CASE schema_of_variant(try_variant_get({variant}, {path})) {branches} END"


def json_type(variant: str) -> str:
    """Build SQL that returns the JSON type name of a variant."""
    return f"""
        coalesce(
            map('VOID', 'null', 'BOOLEAN', 'boolean', 'STRING', 'string',
                'ARRAY', 'array', 'OBJECT', 'object'
            )[substring_index(schema_of_variant({variant}), '<', 1)],
            'number')"""
