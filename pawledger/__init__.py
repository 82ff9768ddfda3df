"""Spark ETL jobs, reports and models for a chain of veterinary clinics.

``functions``  column expressions
``operators``  DataFrame-to-DataFrame transformations
``sources``    readers and writers for tables, feed pages and documents
``jobs``       batch jobs that write to the warehouse
``streaming``  restartable streaming versions of those jobs
``models``     fitted models
``plans``      predefined reports and pipelines, each taking a SparkSession and a data folder
"""

__version__ = "0.1.0"
