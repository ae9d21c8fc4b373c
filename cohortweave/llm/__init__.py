"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unless documented otherwise, each operator returns one row per
input row, preserves the input columns, and overwrites any that share a name with an output column. Null text is
treated as empty, and an empty input produces an empty result.
"""
