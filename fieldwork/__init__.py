"""fieldwork: DataFrame jobs for the data work around applied machine learning.

Cleaning and checking tables, profiling them, forecasting gridded temperature
series, training and scoring fraud classifiers, folding users into film factor
models, measuring report quality and monitoring scored payments as a stream.
Every job is a function from DataFrames (or a folder of Parquet tables) to a
DataFrame, planned by Spark SQL and run on the cluster.
"""

__version__ = "0.1.0"
