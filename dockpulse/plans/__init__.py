"""Predefined pipelines over a directory of archived tables.

Each plan is a function of ``(spark, data_dir)`` that passes tables to a job or an operator and
returns the result. All writes go to scratch storage. Where the result can be expressed in plain
SQL, an equivalent DuckDB query follows the plan, and the tests check that their results match.
"""
