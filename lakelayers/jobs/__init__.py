"""Built-in jobs for the taxi, bike-share and REST feeds.

Each job is a function that takes `(spark, data_dir)`, where `data_dir` holds the recorded inputs as
`<name>.parquet`. It runs in a new directory under `spark.checkpoint.dir` and returns its result.

The data products are declared in `definitions/`. Each `<name>_sql` module holds the DuckDB
reference queries that the tests use to verify the jobs in `<name>`.
"""
