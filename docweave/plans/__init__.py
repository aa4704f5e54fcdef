"""Jobs: each reads the stored tables of a dataset folder, runs operators and returns a DataFrame.

Every job takes `(spark, tables_dir)`. Jobs that persist outputs write them as stage tables in the
dataset's workspace under `spark.checkpoint.dir` and return the stored frame. The `*_SQL` constants
beside the jobs restate what a job returns in DuckDB SQL over the same tables (registered as views
under their names); the test-suite compares the two.
"""
