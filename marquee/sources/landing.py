"""Parsing an export landing folder of `::`-separated users, movies and ratings files.

Input is a line table (file_name, line_no, value): the `landing_lines` Parquet table, or
`marquee.sources.text.read_lines` over the folder itself. Files are routed by a substring
of their name; other files are ignored. Blank lines (empty or only spaces and tabs) are
skipped. A routed non-blank line whose needed field is missing or malformed stops the job
with an error naming the file and line; fields that are not needed are read leniently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import is_blank
from marquee.sources.paths import list_dirs, list_files
from marquee.sources.text import read_lines

SEPARATOR = "::"

# The substring of a file name that routes its lines to a table.
ROUTES = {"users": "users.dat", "movies": "movies.dat", "ratings": "ratings.dat"}

# Fields of each kind of line, by position.
FIELDS = {
    "users": ["user_id", "gender", "age", "occupation", "zip"],
    "movies": ["movie_id", "title", "genres"],
    "ratings": ["user_id", "movie_id", "rating", "ts"],
}

# Field formats: identifiers and timestamps are decimal digits (leading zeros allowed),
# ages are integers, ratings are decimal numbers.
DIGITS = r"^[0-9]+\z"
DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
FORMATS = {
    "user_id": ("bigint", DIGITS),
    "movie_id": ("bigint", DIGITS),
    "ts": ("bigint", DIGITS),
    "age": ("int", DIGITS),
    "rating": ("double", DECIMAL),
}
# Digit strings this short (after leading zeros) always fit the integer type, so only
# longer ones need a checked conversion, which is slow when it fails.
SAFE_DIGITS = {"bigint": r"^0*[0-9]{1,18}\z", "int": r"^0*[0-9]{1,9}\z"}


def fits(piece: Column, cast_type: str) -> Column:
    """True when `piece` is decimal digits whose value fits `cast_type` (bigint or int)."""
    return piece.rlike(SAFE_DIGITS[cast_type]) | (
        piece.rlike(DIGITS) & piece.try_cast(cast_type).isNotNull()
    )

# What each kind of line must carry to be loaded at all.
LOAD_NEEDS = {
    "users": ("user_id", "gender", "age", "occupation", "zip"),
    "movies": ("movie_id", "title", "genres"),
    "ratings": ("user_id", "movie_id", "rating"),
}


def kind_of(file_name: Column | str) -> Column:
    """'users', 'movies' or 'ratings' by the first route the file name contains; else null."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    out = F.when(c.contains(ROUTES["users"]), F.lit("users"))
    out = out.when(c.contains(ROUTES["movies"]), F.lit("movies"))
    return out.when(c.contains(ROUTES["ratings"]), F.lit("ratings"))


def split_fields(value: Column | str) -> Column:
    """All pieces of the line split on '::', empty ones included."""
    c = F.col(value) if isinstance(value, str) else value
    return F.split(c, SEPARATOR, -1)


def routed(lines: DataFrame, kind: str) -> DataFrame:
    """Non-blank lines of the files routed to `kind`, with their split fields."""
    return lines.where(kind_of("file_name") == kind).where(~is_blank("value")).withColumn(
        "_fields", split_fields("value")
    )


def _field_ok(name: str, piece: Column) -> Column:
    if name in FORMATS:
        cast_type, pattern = FORMATS[name]
        return fits(piece, cast_type) if cast_type in SAFE_DIGITS else piece.rlike(pattern)
    if name == "title":
        return piece != ""
    return F.lit(True)


def _typed(name: str, piece: Column) -> Column:
    """The typed value of a field, or null when it is malformed (for optional fields)."""
    if name in FORMATS:
        cast_type, pattern = FORMATS[name]
        ok = fits(piece, cast_type) if cast_type in SAFE_DIGITS else piece.rlike(pattern)
        return F.when(ok, piece.cast(cast_type))
    return piece


def _usual_form(fields: Sequence[str], needs: Sequence[str], optional: Sequence[str]) -> str:
    """A pattern that only lines with well-formed fields match, and nearly all of them: not those with a colon in
    a text field before the last one checked, or with very long numbers."""
    checked = [*needs, *optional]
    last = max(fields.index(name) for name in checked)
    pattern = rf"(?:{SEPARATOR}|\z)"
    for i in range(last, -1, -1):
        name = fields[i]
        piece = "[^:]+" if name == "title" else "[^:]*"
        if name in checked and name in FORMATS:
            cast_type, form = FORMATS[name]
            piece = SAFE_DIGITS.get(cast_type, form).removeprefix("^").removesuffix(r"\z")
        pattern = piece + pattern
        if i:
            pattern = SEPARATOR + pattern
            if not set(fields[i:]) & set(needs):
                pattern = rf"(?:\z|{pattern})"
    return "^" + pattern


def parse(lines: DataFrame, kind: str, needs: Sequence[str] | None = None) -> DataFrame:
    """Typed rows (file_name, line_no, <fields of kind>) of the routed lines of `kind`.

    Every needed field must be present and well formed, or the job fails; a missing
    optional field is null. Where `needs` isn't given, all fields are loaded, and an optional one
    must be well formed if it is present. The check is a filter, so it cannot be pruned away with the
    columns a later step does not use.
    """
    fields = FIELDS[kind]
    optional = [] if needs is not None else [n for n in fields if n not in LOAD_NEEDS[kind]]
    needs = LOAD_NEEDS[kind] if needs is None else needs
    rows = routed(lines, kind)
    pieces = {name: F.get(F.col("_fields"), i) for i, name in enumerate(fields)}
    problems = [pieces[n].isNull() | ~_field_ok(n, pieces[n]) for n in needs]
    problems += [pieces[n].isNotNull() & ~_field_ok(n, pieces[n]) for n in optional]
    if problems:
        bad = problems[0]
        for p in problems[1:]:
            bad = bad | p
        message = F.concat(
            F.lit(f"malformed {kind} line "), F.col("file_name"), F.lit(":"),
            F.col("line_no").cast("string"), F.lit(": "), F.col("value"),
        )
        # Each field's check splits the line again, so only lines of an unusual form get that far.
        usual = F.col("value").rlike(_usual_form(fields, needs, optional))
        rows = rows.where(F.when(usual, F.lit(True)).when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    # Fields that passed the check above convert directly.
    typed = {n: (pieces[n].cast(FORMATS[n][0]) if n in FORMATS else pieces[n]) for n in [*needs, *optional]}
    return rows.select(
        "file_name", "line_no", *[typed.get(n, _typed(n, pieces[n])).alias(n) for n in fields]
    )


def tagged_lines(lines: DataFrame) -> DataFrame:
    """All routed, non-blank lines tagged with their kind: source, file_name, line_no and
    the value split on '::' with every piece kept."""
    return (
        lines.select("file_name", "line_no", "value", kind_of("file_name").alias("source"))
        .where(F.col("source").isNotNull() & ~is_blank("value"))
        .select("source", "file_name", "line_no", split_fields("value").alias("fields"))
    )


# Line checks for a quarantine report. A file's kind: its name contains 'users', else
# 'movies', else 'ratings'. Minimum field counts: users 5, movies 3, ratings 3.
CHECK_KIND_WORDS = ("users", "movies", "ratings")
MIN_FIELDS = {"users": 5, "movies": 3, "ratings": 3}


def check_kind_of(file_name: Column | str) -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    out = F.when(c.contains("users"), F.lit("users"))
    out = out.when(c.contains("movies"), F.lit("movies"))
    return out.when(c.contains("ratings"), F.lit("ratings"))


def failure_reason(kind: Column, value: Column) -> Column:
    """The first failed check of a line, or null when it parses. Blank lines pass."""
    f = split_fields(value)
    n = F.size(f)
    digits = lambda i: fits(F.get(f, i), "bigint")
    decimal = lambda i: F.get(f, i).rlike(DECIMAL)
    users, movies, ratings = (kind == "users"), (kind == "movies"), (kind == "ratings")
    return (
        F.when(is_blank(value), F.lit(None).cast("string"))
        .when(users & (n < 5), "too_few_fields")
        .when(movies & (n < 3), "too_few_fields")
        .when(ratings & (n < 3), "too_few_fields")
        .when(~digits(0), "bad_id")
        .when(users & ~digits(2), "bad_age")
        .when(movies & (F.get(f, 1) == ""), "bad_title")
        .when(ratings & ~digits(1), "bad_id")
        .when(ratings & ~decimal(2), "bad_rating")
        .when(ratings & (n > 3) & ~digits(3), "bad_ts")
    )


def read_dat_lines(spark: SparkSession, folder: str, kind: str, encoding: str = "UTF-8", with_line_numbers: bool = True) -> DataFrame:
    """Lines (file_name, line_no, value) of a folder's files of one kind. Each is a text file, or a folder of
    part files, whose name holds the kind's route. A folder without any gives no lines. Without line numbers,
    which take a pass over the files of their own, line_no is null."""
    route = ROUTES[kind]
    if not any(route in name for name in list_files(spark, folder) + list_dirs(spark, folder)):
        return spark.createDataFrame([], "file_name string, line_no long, value string")
    lines = read_lines(spark, f"{folder.rstrip('/')}/*{route}*", with_line_numbers, encoding)
    if not with_line_numbers:
        lines = lines.select("file_name", F.lit(None).cast("long").alias("line_no"), "value")
    part = F.concat(F.lit(f"{route}/"), F.col("file_name"))
    return lines.withColumn("file_name", F.when(F.col("file_name").contains(route), F.col("file_name")).otherwise(part))


def read_dat_folder(spark: SparkSession, path: str, encoding: str = "UTF-8") -> dict[str, DataFrame]:
    """Typed users, movies and ratings tables (with file_name and line_no) parsed straight
    from a folder of `::` export files in the given encoding, routed by file name."""
    return {kind: parse(read_dat_lines(spark, path, kind, encoding), kind) for kind in ROUTES}
