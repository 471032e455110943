"""End-to-end jobs, one module per business domain.

Each module offers pure ``DataFrame -> DataFrame`` transforms, jobs that read their
source in the format the feed arrives in, and ``*_query(spark, tables_dir)`` entry points
that run a job over a folder of Parquet source tables.
"""
