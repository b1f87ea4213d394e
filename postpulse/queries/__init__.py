"""Jobs and reports exposed as functions that take ``(spark, dataset)`` and return a DataFrame.

A dataset is a folder of Parquet tables; see ``postpulse.sources.datasets``. Reports read it
directly. Jobs that need stores create new ones in the shared folder, populate them from the dataset
and return the data they wrote. Any query can therefore run on a snapshot without touching
production.
"""
