"""A service desk data warehouse built on this library, covering tickets, accounts, charges and assets.

Every public function in the job modules is a runnable job `(spark, folder) -> DataFrame` over a
directory of Parquet tables. The input is read-only: jobs that publish, append to or truncate a table
work on a copy in a scratch database under `spark.checkpoint.dir`.

Each job module has a companion `<module>_sql` with reference queries in plain DuckDB SQL, which the
tests compare the job results against.
"""
