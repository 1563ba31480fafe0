"""Operators that prepare training text: language, duplicates, licences, mixing and token output."""
