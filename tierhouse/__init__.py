"""A layered data warehouse on Spark, loaded one period at a time.

Feeds and database extracts are ingested into raw tables and merged into detail tables, which are used to
build dimensions, SCD Type 2 history tables and data marts. Every load is idempotent.
"""
