"""Entry points for the business-listing warehouse's jobs and reports.

Each takes a SparkSession and a folder of input tables, and returns a DataFrame. The folder is read-only: jobs that
write tables get their own warehouse under `spark.checkpoint.dir`. Each module has a companion `<module>_sql`
with equivalent DuckDB SQL, which the tests use as a reference.
"""
