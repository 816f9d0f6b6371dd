"""Named jobs over a data folder: each reads the tables it needs and returns its result DataFrame.

Every job module keeps, beside the job, a DuckDB statement named for what it
computes. The statements restate the result over the same tables registered as
views under their own names, and the tests compare both.
"""
