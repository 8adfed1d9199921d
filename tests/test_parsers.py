"""Raw-line parsers on made-up lines, including malformed ones."""

from __future__ import annotations

from ratinglab.sources.lines import parse_catalog_lines, parse_rating_lines


def _lines(spark, lines):
    return spark.createDataFrame(
        [("ratings_20080101_n00.dat", i + 1, line) for i, line in enumerate(lines)],
        "file_name string, line_no long, line string",
    )


def test_rating_lines(spark):
    # Made-up drop-file lines covering each rule.
    lines = [
        "7::10::4.5::946684800",
        "\ufeff8::11::4::946684801\r\r",
        " 9 :: 12 ::\t3.5\t:: 946684802 ",
        "",
        "   ",
        "userId::movieId::rating::timestamp",
        "1::2::3",
        "1::2::3::4::5",
        "1::2::3,5::4",
        "1::2::four::4",
        "0::2::3::4",
        "1::2::5.5::4",
        "1::2::3::4.5",
        "1::99999999999999999999::3::4",
        "-1::2::3::4",
        "1\t2\t3\t4",
    ]
    rows = parse_rating_lines(_lines(spark, lines)).orderBy("line_no").collect()
    got = [(r["status"], r["reason"]) for r in rows]
    assert got == [
        ("ok", None), ("ok", None), ("ok", None),
        ("bad", "blank"), ("bad", "blank"), ("bad", "header"),
        ("bad", "fields"), ("bad", "fields"),
        ("bad", "value"), ("bad", "value"), ("bad", "value"), ("bad", "value"),
        ("bad", "value"), ("bad", "value"), ("bad", "value"), ("bad", "fields"),
    ]
    first = rows[0]
    assert (first["user_id"], first["movie_id"], first["rating"], first["ts"]) == (7, 10, 4.5, 946684800)
    assert rows[1]["rating"] == 4.0 and rows[2]["ts"] == 946684802
    assert all(r["user_id"] is None for r in rows[3:])
    assert rows[1]["line"].startswith("\ufeff")


def test_catalog_lines(spark):
    # Made-up catalogue update lines.
    lines = [
        '2::"Quoted" Title, The (1989)::Drama',
        "3::Part 2: Colon (2001)::A::B",
        "4::No genre",
        "  5 :: Padded (1990) :: Comedy \r",
        "movieId::title::genres",
        "x::Bad id::Drama",
        "6::::Drama",
        "",
    ]
    df = spark.createDataFrame([(i, None, s) for i, s in enumerate(lines)], "seq long, received_at timestamp_ntz, line string")
    rows = parse_catalog_lines(df).orderBy("seq").collect()
    assert [(r["status"], r["movie_id"], r["title"], r["genres"]) for r in rows] == [
        ("ok", 2, '"Quoted" Title, The (1989)', "Drama"),
        ("ok", 3, "Part 2: Colon (2001)", "A::B"),
        ("ok", 4, "No genre", ""),
        ("ok", 5, "Padded (1990)", "Comedy"),
        ("bad", None, None, None),
        ("bad", None, None, None),
        ("bad", None, None, None),
        ("bad", None, None, None),
    ]


def test_text_exports_round_trip(spark, scratch_dir):
    import os

    from ratinglab.sources.text import read_movie_text, read_rating_text

    # Made-up export files in the '::' format.
    with open(os.path.join(scratch_dir, "ratings.dat"), "w") as f:
        f.write("7::10::4.5::946684800\n8::10::3::946684801\nbad line\n")
    with open(os.path.join(scratch_dir, "movies.dat"), "w") as f:
        f.write('10::"Quoted" Title, The (1989)::Drama\n11::Part 2: Colon (2001)::A::B\n')
    ratings = read_rating_text(spark, os.path.join(scratch_dir, "ratings.dat")).orderBy("line").collect()
    assert [(r["status"], r["user_id"], r["rating"]) for r in ratings] == [
        ("ok", 7, 4.5), ("ok", 8, 3.0), ("bad", None, None)
    ]
    movies = read_movie_text(spark, os.path.join(scratch_dir, "movies.dat")).orderBy("movie_id").collect()
    assert [(r["movie_id"], r["title"], r["genres"]) for r in movies] == [
        (10, '"Quoted" Title, The (1989)', "Drama"), (11, "Part 2: Colon (2001)", "A::B")
    ]
