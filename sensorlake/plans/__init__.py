"""End-to-end jobs.  Each takes a SparkSession and a folder of Parquet tables, reads the
tables it needs with their fixed schemas, and returns the job's result DataFrame."""
