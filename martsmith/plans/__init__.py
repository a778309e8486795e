"""Data loads and marts, one package per business area.

In each package, ``jobs`` has the entry points that take a session and directories, ``sql`` defines their expected
results in DuckDB SQL for the tests, and the other modules hold the DataFrame transformations.
"""

from datetime import date

# Used when a job is given no run date. It is fixed rather than the current date, so that runs are reproducible.
DEFAULT_RUN_DATE = date(2022, 6, 1)
