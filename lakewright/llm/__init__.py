"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
Operators take a DataFrame and column names, read whole texts, and keep every
row unless their docstring says which rows they leave out.
"""
