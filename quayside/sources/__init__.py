"""Readers: retail tables, raw CSV exports and relational databases."""
