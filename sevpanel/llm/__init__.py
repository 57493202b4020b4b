"""Preparing text for language-model training: one module for each operator.

Operators take DataFrames and column names and return DataFrames. Named
queries over a folder of tables are in :mod:`sevpanel.llm.queries`.
"""
