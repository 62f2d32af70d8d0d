"""Landing-folder jobs: reference SQL, written layouts, refusal to overwrite, failures on
malformed lines, and reuse of stage-1 output on restart."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import jobs
from marquee.sources.text import read_lines
from oracle import assert_same

CASES = {
    "active_raters_job": (jobs.run_active_raters_job, jobs.ACTIVE_RATERS_JOB_SQL),
    "top_raters_job": (jobs.run_top_raters_job, jobs.TOP_RATERS_JOB_SQL),
    "zip_age_job": (jobs.run_zip_age_job, jobs.ZIP_AGE_JOB_SQL),
    "zip_age_ascending_job": (jobs.run_zip_age_ascending_job, jobs.ZIP_AGE_ASCENDING_JOB_SQL),
    "rating_band_job": (jobs.run_rating_band_job, jobs.RATING_BAND_JOB_SQL),
    "tagged_input_union": (jobs.run_tagged_input_union, jobs.TAGGED_INPUT_UNION_SQL),
    "load_dat_files": (jobs.run_load_dat_files, jobs.LOAD_DAT_FILES_SQL),
    "check_dat_lines": (jobs.run_check_dat_lines, jobs.CHECK_DAT_LINES_SQL),
    "word_count_job": (jobs.run_word_count_job, jobs.WORD_COUNT_JOB_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    run, sql = CASES[name]
    assert_same(run(spark, folder), folder, sql)


def lines_of(spark, rows):
    return spark.createDataFrame(
        [(f, i, v) for f, i, v in rows], "file_name string, line_no bigint, value string"
    )


def written(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                # Split on line feeds only: str.splitlines would also split on vertical tab.
                text = fh.read()
                out.extend(text.split("\n")[:-1] if text else [])
    return out


def test_active_raters_job_layout_and_no_overwrite(spark, scratch):
    # Made-up ratings lines, plus a blank line and a file that is not routed.
    rows = [("ratings.dat", i + 1, f"{u}::1::4::100") for i, u in enumerate([2] * 3 + [10] * 3 + [7])]
    rows.append(("ratings.dat", 99, "   "))
    rows.append(("notes.txt", 1, "not::a::rating"))
    lines = lines_of(spark, rows)
    out = os.path.join(scratch, "out")
    jobs.active_raters_job(lines, out, n=2).collect()
    assert written(out) == ["10\t3", "2\t3"]  # ids ordered as text
    with pytest.raises(FileExistsError):
        jobs.active_raters_job(lines, out, n=2)


def test_malformed_needed_field_fails(spark, scratch):
    # Made-up lines; "x7" is a deliberately malformed user id.
    lines = lines_of(spark, [("ratings.dat", 1, "1::2::4"), ("ratings.dat.2", 2, "x7::2::4")])
    with pytest.raises(Exception, match="malformed ratings line"):
        jobs.active_raters_job(lines, os.path.join(scratch, "out"), n=0).collect()
    # Files not routed by name are not read at all.
    ok = lines_of(spark, [("ratings.dat", 1, "0042::2::4"), ("ratings_fix.dat", 2, "x7::2::4")])
    assert [tuple(r) for r in jobs.active_raters_job(ok, os.path.join(scratch, "ok"), n=0).collect()] == [(42, 1)]


def test_top_raters_report_layout(spark, scratch):
    rows = [("users.dat", 1, "1::M::25::1::00501"), ("old_users.dat", 1, "1::F::35::1::00501")]
    rows += [("ratings.dat", i + 1, f"{u}::5::3") for i, u in enumerate([1, 1, 1, 2, 2, 3, 3])]
    out = os.path.join(scratch, "top")
    res = jobs.top_raters_job(lines_of(spark, rows), out, k=2)
    assert written(out) == [
        "UserId Age Gender \tCount\t",
        "1 25\t\tM \t3",
        "2 \t\t \t2",
        "3 \t\t \t2",
    ]
    assert sorted(tuple(r) for r in res.collect()) == [(1, 25, "M", 3), (2, None, None, 2), (3, None, None, 2)]


def test_rating_band_report_rounds_half_even(spark, scratch):
    rows = [("users.dat", i + 1, f"{i + 1}::M::25::1::00501") for i in range(8)]
    rows += [("movies.dat", 1, "7::Salt Road (1972)::Drama|Western"), ("movies.dat", 2, "10::Other (1990)::Action")]
    rows += [("ratings.dat", i + 1, f"{i + 1}::7::{r}") for i, r in enumerate([5, 5, 5, 5, 5, 4, 4, 4])]
    rows += [("ratings.dat", 20 + i, f"{i + 1}::10::{r}") for i, r in enumerate([5, 4])]
    out = os.path.join(scratch, "band")
    res = jobs.rating_band_job(lines_of(spark, rows), out)
    assert written(out) == ["10\tOther (1990)\tAction\t4.50", "7\tSalt Road (1972)\tDrama|Western\t4.62"]
    assert sorted(r.avg_rating for r in res.collect()) == [4.5, 4.625]


def test_zip_age_restart_reuses_stage_one(spark, scratch):
    users = spark.createDataFrame(
        [(1, "M", 10, "1", "00501", 1), (2, "F", 20, "1", "00501", 2), (3, "M", 60, "1", "75080", 3)],
        "user_id bigint, gender string, age int, occupation string, zip string, line_no bigint",
    )
    stage1 = os.path.join(scratch, "means")
    first = jobs.zip_age_restart(users, stage1, os.path.join(scratch, "r1"))
    assert sorted(tuple(r) for r in first.collect()) == [("00501", 15.0, 2), ("75080", 60.0, 1)]
    # A rerun with no input rows must still give the same report: stage 1 is read back.
    second = jobs.zip_age_restart(users.limit(0), stage1, os.path.join(scratch, "r2"))
    assert sorted(tuple(r) for r in second.collect()) == sorted(tuple(r) for r in first.collect())


def test_zip_means_read_back_exactly(spark, scratch):
    users = spark.createDataFrame(
        [(i, "M", a, "1", "z", i) for i, a in enumerate([18, 25, 25])],
        "user_id bigint, gender string, age int, occupation string, zip string, line_no bigint",
    )
    path = os.path.join(scratch, "m")
    jobs.write_zip_means(users, path)
    assert jobs.read_zip_means(spark, path).collect()[0].avg_age == (18 + 25 + 25) / 3


def test_word_count_job_over_text_folder(spark, scratch):
    src = os.path.join(scratch, "texts")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("the cat  The cat,\n\tthe dog\n\ndog\n")
    with open(os.path.join(src, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("dog\u000bcat\n")
    lines = read_lines(spark, src)
    assert sorted((r.file_name, r.line_no) for r in lines.collect()) == [
        ("a.txt", 1), ("a.txt", 2), ("a.txt", 3), ("a.txt", 4), ("b.txt", 1)
    ]
    out = os.path.join(scratch, "wc")
    res = jobs.word_count_job(lines, out)
    assert written(out) == ["The\t1", "cat\t1", "cat,\t1", "dog\t2", "dog\u000bcat\t1", "the\t2"]
    assert res.agg(F.sum("n")).first()[0] == 8


def test_load_dat_files_writes_typed_tables(spark, scratch):
    rows = [
        ("users.dat", 1, "1::M::25::4::00501"), ("users.dat", 2, ""),
        ("movies.dat", 1, "5::Orbit: Second Dawn (2000)::Action|Sci-Fi"),
        ("ratings.dat", 1, "0042::5::4::978300760"), ("ratings.dat.2", 1, "7::5::3"),
        ("README.txt", 1, "prose"),
    ]
    out = os.path.join(scratch, "loaded")
    report = jobs.load_dat_files(lines_of(spark, rows), out)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("movies.dat", "movies", 1, 0, 1), ("ratings.dat", "ratings", 1, 0, 1),
        ("ratings.dat.2", "ratings", 1, 0, 1), ("users.dat", "users", 2, 1, 1),
    ]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{out}/ratings").collect()) == [
        (7, 5, 3.0, None), (42, 5, 4.0, 978300760)
    ]
    assert spark.read.parquet(f"{out}/movies").first().title == "Orbit: Second Dawn (2000)"


def test_read_dat_folder_routes_and_types(spark, scratch):
    from marquee.sources.landing import read_dat_folder

    src = os.path.join(scratch, "export")
    os.makedirs(src)
    files = {
        "users.dat": "1::M::25::4::00501\n\n2::F::35::7::10001-1234\n",
        "movies.dat": "5::Long Winter, The (1990)::Drama|\n",
        "ratings.dat": "1::5::4::978300760\n0002::5::3\n",
        "README.txt": "prose::with::colons\n",
    }
    for name, text in files.items():
        with open(os.path.join(src, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    t = read_dat_folder(spark, src)
    assert sorted((r.user_id, r.zip, r.line_no) for r in t["users"].collect()) == [(1, "00501", 1), (2, "10001-1234", 3)]
    assert [(r.movie_id, r.genres) for r in t["movies"].collect()] == [(5, "Drama|")]
    assert sorted((r.user_id, r.ts) for r in t["ratings"].collect()) == [(1, 978300760), (2, None)]


def test_operators_count_mean_union(spark):
    from marquee.operators import count_by, mean_by, tagged_union

    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, None)], "k long, v double")
    assert sorted(tuple(r) for r in count_by(df, "k").collect()) == [(1, 2), (2, 1)]
    assert sorted(tuple(r) for r in mean_by(df, "k", "v").collect()) == [(1, 3.0), (2, None)]
    other = spark.createDataFrame([("x",)], "w string")
    u = tagged_union({"a": df, "b": other})
    assert sorted((r.source, r.k, r.w) for r in u.collect()) == [("a", 1, None), ("a", 1, None), ("a", 2, None), ("b", None, "x")]


def test_line_numbers_survive_many_splits(spark, scratch):
    src = os.path.join(scratch, "big")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("".join(f"line {i} of a\n" for i in range(1, 5001)))
    with open(os.path.join(src, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("".join(f"line {i} of b\n" for i in range(1, 301)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_lines(spark, src)
        assert lines.rdd.getNumPartitions() > 5
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 5300
    assert all(r.value == f"line {r.line_no} of {r.file_name[0]}" for r in rows)


def test_zip_restart_after_a_stop_in_stage_one(spark, scratch):
    raters = spark.createDataFrame(
        [(1, "M", 25, "1", "00501", 1), (2, "F", 35, "1", "10001", 2)],
        "user_id bigint, gender string, age int, occupation string, zip string, line_no bigint",
    )
    stage1 = f"{scratch}/means"
    os.makedirs(f"{stage1}/_temporary")  # what a stopped write leaves
    first = jobs.zip_age_restart(raters, stage1, f"{scratch}/a").collect()
    assert [(r.zip, r.avg_age) for r in sorted(first, key=lambda r: r.position)] == [("10001", 35.0), ("00501", 25.0)]
    # The complete folder beside it is used again, whatever the raters are now.
    assert jobs.zip_age_restart(raters.limit(0), stage1, f"{scratch}/b").count() == 2


@pytest.mark.parametrize("value", ["1::2::4\r", "1::2\u0085::4", "1::2::4::x9"])
def test_malformed_fields_stop_loading(spark, scratch, value):
    lines = spark.createDataFrame([("ratings.dat", 1, value)], "file_name string, line_no bigint, value string")
    with pytest.raises(Exception, match="malformed ratings line"):
        jobs.load_dat_files(lines, f"{scratch}/out")


def test_top_raters_job_keeps_an_empty_gender(spark, scratch):
    rows = [("users.dat", 1, "7::::25::1::00501"), ("ratings.dat", 1, "7::1::5")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    assert jobs.top_raters_job(lines, f"{scratch}/out").first().gender == ""
