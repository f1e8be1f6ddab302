"""Preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames and column names;
``jobs`` applies them to a folder of tables. Nothing outside this
subpackage imports it.
"""
