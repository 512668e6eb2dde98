"""Readers for the landed tables, the labelled corpus and the raw topic."""

from mailscope.sources.tables import read_table, table_path
