"""rowtide: change-data pipelines on Spark.

Extract new and changed rows of a table, reshape them into keyed JSON records,
take event time from the payload, suppress records that fall within a set time
of an already kept record of the same name, and route the rest to partitioned
outputs.  Every operator takes and returns DataFrames, so the same code runs
over bounded tables and Structured Streaming sources.
"""

__all__ = ["session"]
