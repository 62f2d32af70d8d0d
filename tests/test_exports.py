"""User histories and raw exports: reference SQL and small made-up files."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators.versions import value_versions
from marquee.plans import exports
from marquee.sources import landing
from marquee.sources.landing import read_dat_folder
from marquee.sources.text import read_lines
from oracle import assert_same

LINES = "file_name string, line_no long, value string"


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("segment_lines", [65536, 50])
def test_user_history_reference_sql(spark, scratch, scale, segment_lines):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    assert_same(exports.user_history_job(lines, f"{scratch}/out", segment_lines), folder, exports.USER_HISTORY_JOB_SQL)


def test_user_history_sets_malformed_lines_aside(spark, scratch):
    # Made-up lines; several are broken on purpose.
    rows = [
        ("users.dat", 1, "0042::F::25::1::00501"), ("users.dat", 2, "42::F::25::1::00501::more"), ("users.dat", 3, " \t"),
        ("users.dat", 4, "42::M::25::1::00501"), ("old_users.dat", 9, "42::F::25::1::00501"), ("users_fix.dat", 1, "42::F::25::1::00501"),
        ("users_fix.dat", 2, "42::F::25"), ("users_fix.dat", 3, "x::F::25::1::1"), ("users_fix.dat", 4, "7::F::99999999999::1::1"),
        ("users_fix.dat", 5, "99999999999999999999::F::25::1::1"), ("movies.dat", 1, "1::A::B"),
    ]
    history = exports.user_history_job(spark.createDataFrame(rows, LINES), f"{scratch}/out")
    found = [(r.user_id, r.version, r.gender, r.file_name, r.line_no, r.is_current) for r in history.orderBy("version").collect()]
    assert found == [
        (42, 1, "F", "old_users.dat", 9, False), (42, 2, "M", "users.dat", 4, False), (42, 3, "F", "users_fix.dat", 1, True)
    ]
    aside = spark.read.parquet(f"{scratch}/out/quarantine").orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in aside] == [(2, "too_few_fields"), (3, "bad_id"), (4, "bad_age"), (5, "bad_id")]


def test_versions_of_a_key_with_most_rows_are_split(spark):
    # Key 1 holds nearly all rows and changes at every tenth.
    rows = [(1, "a", i, i // 10 % 3 or None) for i in range(3000)] + [(2, "a", 5000, None)]
    table = spark.createDataFrame(rows, "id long, file_name string, line_no long, x int")
    found = value_versions(table, "id", ["x"], segment_lines=7).orderBy("id", "version").collect()
    assert [(r.id, r.version, r.line_no) for r in found] == [(1, i + 1, 10 * i) for i in range(300)] + [(2, 1, 5000)]
    assert [r.version for r in found if r.is_current] == [300, 1]


def test_raw_export_keeps_accents(spark, scratch):
    files = {
        "movies.dat": "1::Été (1990)::Drama\n1::Été (1990)::\n2::Señor: 2 (1999)::Action|Drama\n",
        "ratings.dat": "7::1::5::10\n7::1::5::10\n8::3::4\n",
        "notes.txt": "not a table",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(text.encode("latin-1"))
    found = exports.load_raw_export(spark, scratch, f"{scratch}/out", "ISO-8859-1")
    assert sorted(map(tuple, found.collect())) == [
        (1, "Été (1990)", "", 2), (1, "Été (1990)", "Drama", 2), (2, "Señor: 2 (1999)", "Action|Drama", 0)
    ]
    assert spark.read.parquet(f"{scratch}/out/ratings").where("ts IS NULL").count() == 1
    tables = read_dat_folder(spark, scratch, "ISO-8859-1")
    assert tables["movies"].where(F.col("title") == "Été (1990)").count() == 2 and tables["users"].count() == 0


def test_raw_export_numbers_lines_only_to_name_a_malformed_one(spark, scratch, monkeypatch):
    # Made-up files; the last rating is broken on purpose.
    numbered, read = [], landing.read_lines

    def noted(spark, path, with_line_numbers=True, encoding="UTF-8"):
        numbered.append(with_line_numbers)
        return read(spark, path, with_line_numbers, encoding)

    monkeypatch.setattr(landing, "read_lines", noted)
    for name, text in {"movies.dat": "1::A: b::C\n\n", "ratings.dat": "1::1::5::7\n \n1::1::4\n"}.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    assert [tuple(r) for r in exports.load_raw_export(spark, scratch, f"{scratch}/out").collect()] == [(1, "A: b", "C", 2)]
    assert numbered == [False, False]
    with open(os.path.join(scratch, "ratings.dat"), "a") as f:
        f.write("1::2::5::x\n")
    with pytest.raises(Exception, match="malformed ratings line ratings.dat:4: 1::2::5::x"):
        exports.load_raw_export(spark, scratch, f"{scratch}/again")


def test_lines_of_usual_form_are_well_formed(spark):
    # Made-up lines: every mix of good and broken fields, with fewer and more fields than needed.
    pieces = ["7", "007", "", "x", "4.5", "1" * 18, "9" * 19, "0" * 20 + "1", ":", "a:b", "7\n", "-1"]
    lines = ["::".join(p) for n in range(1, 5) for p in itertools.product(pieces, repeat=n)]
    lines += [f"1::{a}::{b}::2::{c}" for a in pieces for b in pieces for c in pieces]
    table = spark.createDataFrame([(x,) for x in lines], "value string")
    for kind, fields in landing.FIELDS.items():
        needs = landing.LOAD_NEEDS[kind]
        usual = F.col("value").rlike(landing._usual_form(fields, needs, [f for f in fields if f not in needs]))
        fine = landing.failure_reason(F.lit(kind), F.col("value")).isNull()
        if kind == "users":
            fine &= landing.fits(F.get(landing.split_fields("value"), 2), "int")
        assert table.where(usual & ~fine).count() == 0 and table.where(usual).count() > 20


def test_lines_are_numbered_without_moving_them(spark, scratch):
    spark.createDataFrame([(f"line {i}",) for i in range(5000)], "value string").coalesce(1).write.text(f"{scratch}/lines")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4KB")
    try:
        lines = read_lines(spark, f"{scratch}/lines")
        assert lines.rdd.getNumPartitions() > 5
        assert lines.where("value != concat('line ', line_no - 1)").count() == 0 and lines.count() == 5000
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
