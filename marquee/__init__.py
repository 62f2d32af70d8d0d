"""marquee: batch and streaming analytics over movie-ratings exports and plain text, on Spark.

The library turns `::`-separated users, movies and ratings files (or their Parquet landings)
into typed DataFrames and answers questions about them with Spark's built-in DataFrame
operators: who rates most, which postal codes are youngest, which genres a set of titles
covers, which movies a cohort rates inside a band, how often each word occurs, and more.

Layout:
    marquee.sources    reading tables, landing folders and text; writing reports
    marquee.functions  column expressions (tokens, genre lists, line checks, formats)
    marquee.operators  reusable DataFrame -> DataFrame operators (current rows, top-k,
                       joins, pair counts)
    marquee.plans      the queries and file-writing jobs, one module per subject
    marquee.streaming  Structured Streaming versions that keep results current
"""

__version__ = "0.1.0"
