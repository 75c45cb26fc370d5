"""Operators for preparing language-model training data with Spark.

Each module holds one operator that works on any DataFrame of texts or vectors; ``queries``
applies them to the tables of a data folder.
"""
