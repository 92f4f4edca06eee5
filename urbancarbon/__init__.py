"""Building-stock cleaning, census validation and life-cycle carbon accounting on Spark.

Every operator is a function from DataFrames to a DataFrame.  ``plans`` holds the
jobs that read a folder of tables and run a whole workflow; ``streaming`` holds the
incremental versions of those jobs.
"""

__version__ = "0.1.0"
