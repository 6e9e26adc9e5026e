"""Operators for preparing language-model training data.

Every operator takes DataFrames and returns DataFrames; `queries` applies them to the tables of
a data folder. Nothing outside this subpackage imports it.
"""
