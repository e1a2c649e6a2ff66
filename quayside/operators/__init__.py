"""Reusable relational steps over the retail tables."""
