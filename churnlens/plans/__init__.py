"""Jobs: named compositions of operators that read tables and return results.

Each public function here takes a Spark session and a folder of parquet
tables (``<name>.parquet``) and returns a DataFrame.  Jobs that write files put
them under the shared folder named by ``spark.checkpoint.dir``.
"""
