"""Text files with odd lines load whole, and every job reads what was loaded. All rows are invented."""

import pytest

from trailmix.plans import checkin_jobs, post_jobs, text_jobs
from trailmix.plans.raw_files import load_text_files, raw_file_load, text_file_report
from trailmix.sources.schemas import CHECKIN_COLUMNS
from trailmix.sources.tsv import read_checkins_tsv

HEADER = "\t".join(CHECKIN_COLUMNS)
CHECKINS = [
    HEADER,
    '1\t7\t7_AA_1\t2012-5-1 10:0:0\t60\t1.5\t2.50\t"Food\tCafe ',
    HEADER,
    "2\t7\t7_AA_1\t\t\t-0.0\tx\t\t",
    '2\t7\t7_AA_1\t2012-05-01 11:00:00\t60\t0.0\t2.5\t"Food\t',
    HEADER,
]
POST = "1446502476064\tUnited States\tUS\tcity\tLakeside, AA\ten\t\thandle\t-18000\t12\t{}\t40.1\t"


@pytest.fixture()
def folder(tmp_path):
    files = {
        "checkins.tsv": CHECKINS,
        "cities.tsv": ["Lakeside\t0.5\t2\tAA\tAland\t", " Port\t60\t2\tBB\tBland\tOther"],
        "posts.tsv": [POST.format('so "good'), POST.format('so "good'), POST.format("")],
        "positive_words.txt": ["; good words", "", "good", "good "],
        "negative_words.txt": ["", "bad"],
        "text_lines.txt": ["", " a  b", "", "#c", "a\tb"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    return str(tmp_path)


def test_report_of_odd_lines(spark, folder):
    got = {(r.feed, r.column_name): tuple(r)[2:] for r in raw_file_load(spark, folder).collect()}
    assert len(got) == 9 + 6 + 13 + 3
    want = {
        ("checkins", "checkin_id"): (3, 3, 2), ("checkins", "utc_time"): (3, 2, 2), ("checkins", "lat"): (3, 3, 2), ("checkins", "lon"): (3, 3, 2),
        ("checkins", "category"): (3, 2, 1), ("checkins", "subcategory"): (3, 1, 1), ("cities", "type"): (2, 1, 1), ("cities", "name"): (2, 2, 2),
        ("posts", "text"): (3, 2, 1), ("posts", "lon"): (3, 0, 0), ("positive_words", "word"): (4, 3, 3), ("negative_words", "word"): (2, 1, 1), ("text_lines", "line"): (5, 3, 3),
    }
    assert {k: got[k] for k in want} == want


def test_jobs_read_the_loaded_tables(spark, folder):
    loaded = load_text_files(spark, folder)
    clean = checkin_jobs.checkin_ingest(spark, loaded).collect()
    assert sorted((r.checkin_id, r.category, r.subcategory) for r in clean) == [(1, '"Food', "Cafe "), (2, '"Food', "")]
    posts = post_jobs.post_ingest(spark, loaded).collect()
    assert sorted(r.text for r in posts) == ["", 'so "good']
    assert dict(text_jobs.word_count(spark, loaded).collect()) == {"": 4, "a": 1, "b": 1, "#c": 1, "a\tb": 1}
    words = {r.word for r in post_jobs.lexicon_ingest(spark, loaded).collect()}
    assert words == {"good", "good ", "bad"}
    assert {r.city_name for r in checkin_jobs.checkin_city_assignment(spark, loaded).collect()} == {"Lakeside"}


def test_empty_files_have_a_report(spark, folder, tmp_path):
    for name in ("checkins.tsv", "cities.tsv", "posts.tsv", "positive_words.txt", "negative_words.txt", "text_lines.txt"):
        (tmp_path / name).write_text("")
    got = text_file_report(spark, folder).collect()
    assert len(got) == 31 and all(tuple(r)[2:] == (0, 0, 0) for r in got)


def test_a_line_with_missing_fields_fails(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("1\t2\t3\n")
    with pytest.raises(Exception, match="expected 9 fields"):
        read_checkins_tsv(spark, str(tmp_path / "a.tsv")).collect()
