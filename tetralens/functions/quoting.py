"""Quoting and escaping of Spark SQL identifiers and literals."""

from collections.abc import Iterable, Mapping


def sql_name(name: str) -> str:
    """Quote a column name so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_schema(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{sql_name(name)} {type_name}" for name, type_name in columns.items()
    )


def sql_string(text: str) -> str:
    """Format text as an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    # An unescaped "${" would start a variable substitution.
    return "'" + escaped.replace("${", "$\\{") + "'"


def sql_strings(texts: Iterable[str]) -> str:
    """Format strings as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(sql_string(text) for text in texts)


def sql_double(value: float) -> str:
    """Format a number, including NaN or infinity, as a SQL double.

    Spark would parse a bare ``0.5`` as a decimal.
    """
    return f"double('{float(value)!r}')"


def sql_doubles(values: Iterable[float]) -> str:
    """Format numbers as comma-separated double literals."""
    return ", ".join(sql_double(value) for value in values)
