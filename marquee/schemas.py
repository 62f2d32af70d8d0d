"""Typed schemas of the three tables parsed from `::` export files, and of line tables."""

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType(), False),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("movie_id", T.LongType(), False),
        T.StructField("rating", T.DoubleType(), False),
        T.StructField("ts", T.LongType()),
    ]
)

LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)
