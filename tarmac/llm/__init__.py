"""Operators for preparing language-model training text.

Each module holds one operator with a DataFrame interface. Nothing else in the
library imports this subpackage.
"""
