"""End-to-end jobs: each reads a folder of project tables and returns a DataFrame.

Every job takes ``(spark, tables_dir, ...)`` with keyword parameters that have
working defaults, so it can be run as is or with a user's own arguments.
"""
