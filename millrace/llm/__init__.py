"""Operators for preparing language-model training text, each usable on any DataFrame of texts."""
