"""Predefined queries over a folder of standard tables, each a function of (spark, data_dir).

Queries run the jobs and operators with the standard settings and write any output to a new folder
in the shared workspace. Each module has a companion `<module>_sql.py` with equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
