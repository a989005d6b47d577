"""Operators for preparing language-model training text on Spark.

Each module holds one operator on DataFrames of documents or web pages; ``jobs`` applies
them to a folder of tables. Nothing else in the library imports this subpackage.
"""
