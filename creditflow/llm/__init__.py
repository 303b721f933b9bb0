"""Operators that turn crawled text into training data.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to a folder of tables. Nothing else in the library
imports this subpackage.
"""
