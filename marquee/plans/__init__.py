"""Queries and jobs, one module per subject. Each query is a pure function of DataFrames;
its `run_*` companion loads the tables it reads from a folder of Parquet tables."""
