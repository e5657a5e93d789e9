"""Operators for preparing training text at scale, and the queries that apply them to whole tables."""
