"""A small hand-made data set (all rows invented for the tests) with known answers."""

USERS = """1::M::25::12::00501
2::F::35::7::00501
3::M::18::4::75080
4::M::1::10::75080
5::F::56::13::10001-1234
6::M::25::0::94110
7::M::18::4::94110
8::F::18::4::94110
10::M::30::1::60601"""

MOVIES = """1::Paper Harbor (1995)::Animation|Children's|Comedy
2::Iron Tide (1998)::Action|Drama
3::Long Winter, The (1990)::Drama
4::Orbit: Second Dawn (2000)::Action|Sci-Fi
5::Tide (1998)::Documentary
6::"Quiet" Rooms (1987)::Drama|Romance
7::Empty Seats (1979)::Action
20::Salt Road (1972)::Drama|Western"""

RATINGS = """1::2::5::1000
3::2::5::1001
4::2::4::1002
6::2::4::1003
7::2::4::1004
2::2::1::1005
1::3::5::1006
3::3::5::1007
10::3::4::1008
1::4::5::1009
3::4::5::1010
4::4::5::1011
10::4::4::1012
1::1::5::1013
10::1::4::1014
2::6::5::1015
5::6::4::1016
1::20::4::1017
3::20::5::1018
99::20::1::1019
2::999::3::1020"""

WORDS = "the cat  The cat,\n\tthe dog\n\ndog\n"


def _rows(text):
    return [line.split("::") for line in text.splitlines()]


def tables(spark):
    users = spark.createDataFrame(
        [(int(u), g, int(a), o, z, i + 1) for i, (u, g, a, o, z) in enumerate(_rows(USERS))],
        "user_id bigint, gender string, age int, occupation string, zip string, line_no bigint",
    )
    movies = spark.createDataFrame(
        [(int(m), t, g, i + 1) for i, (m, t, g) in enumerate(_rows(MOVIES))],
        "movie_id bigint, title string, genres string, line_no bigint",
    )
    ratings = spark.createDataFrame(
        [(int(u), int(m), float(r), int(t)) for u, m, r, t in _rows(RATINGS)],
        "user_id bigint, movie_id bigint, rating double, ts bigint",
    )
    lines = spark.createDataFrame(
        [("words.txt", i + 1, v) for i, v in enumerate(WORDS.split("\n")[:-1])],
        "file_name string, line_no bigint, value string",
    )
    return users, movies, ratings, lines
