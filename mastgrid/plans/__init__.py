"""Analyses, grouped by subject.

Each module defines DataFrame transformations, followed by report functions that take
``(spark, data_dir)`` and apply them to a dataset. A matching ``*_sql`` module provides
plain SQL reference queries that the tests compare the results against.
"""
