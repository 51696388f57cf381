"""Operators that prepare a text corpus for training a language model.

Each operator is a function of DataFrames; :mod:`ridecast.llm.queries` applies them to a directory of tables. Most read
their input more than once, so it must be deterministic. Nothing else in the library imports this package.
"""
