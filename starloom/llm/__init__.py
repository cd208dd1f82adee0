"""Operators that turn crawled text into language-model training data.

Each module holds one operator with its own general interface;
:mod:`starloom.llm.jobs` runs them over the tables of a data folder.
"""
