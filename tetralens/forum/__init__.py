"""Staged feeds, key metrics, data quality audits and activity reports for a Q&A forum.

The tables have no key or NOT NULL constraints, so every report documents how it handles null IDs
and duplicate rows.
"""
