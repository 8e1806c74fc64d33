"""Jobs. Each job is a function ``job(spark, data_dir)`` that reads the
tables of one data folder (or stage tables built from them), runs operators
and returns a DataFrame; some also write stage tables for later jobs."""
