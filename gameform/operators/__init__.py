"""Reusable DataFrame operators that are parameterized by column and handle data skew."""
