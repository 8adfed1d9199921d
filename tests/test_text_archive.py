"""Text archives: line endings, fields as they are, quarantine."""

from __future__ import annotations

from pathlib import Path

import pytest

from ratinglab.plans.archive import load_text_archive, read_archive_quarantine


# Ratings and titles are made up for the tests.
@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_line_endings_and_untrimmed_titles(spark, scratch_dir, end):
    ratings = ["1::10::4::978300760", "1::11::3.5::978300761", "1::10::4::978300760", "2::12::5::978300762", "bad", "2::11::9::1", ""]
    movies = ["10:: Left, \"Right\" ::Comedy|Drama ", "11::A::B::War", "13::Unrated::", "x::No id::War", "14"]
    folder = Path(scratch_dir)
    (folder / "ratings").mkdir()
    (folder / "ratings" / "a.dat").write_bytes(end.join(ratings[:3]).encode())
    (folder / "ratings" / "b.dat").write_bytes((end.join(ratings[3:]) + end).encode())
    (folder / "movies.dat").write_bytes(end.join(movies).encode())
    out = str(folder / "joined")
    got = load_text_archive(spark, str(folder / "ratings"), str(folder / "movies.dat"), out).collect()
    assert sorted(map(tuple, got)) == [
        (1, 10, 4.0, 978300760, ' Left, "Right" ', "Comedy|Drama "),
        (1, 10, 4.0, 978300760, ' Left, "Right" ', "Comedy|Drama "),
        (1, 11, 3.5, 978300761, "A", "B::War"),
        (2, 12, 5.0, 978300762, None, None),
    ]
    bad = {(r.line, r.reason, r.file_name.rsplit("/", 1)[1]) for r in read_archive_quarantine(spark, out).collect()}
    assert bad == {("bad", "fields", "b.dat"), ("2::11::9::1", "value", "b.dat"), ("", "blank", "b.dat")}
