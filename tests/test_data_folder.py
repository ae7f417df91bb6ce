"""A folder of text files loaded into typed tables. All lines are made up."""

import pytest

from tastekit.plans import data_folder
from tastekit.sources.files import read_numbered_lines

FILES = {
    "movies.dat": "user::movie::rating::ts\n1::2::3::4\r\n1::2::3\r1::3::4.5::6::x\n\n",
    "books.csv": "isbn;title\n0306406152;Old\n030640615X;Other\n0306406152;New;More",
    "purchases.csv": "c,p,1.005\nc,p\n",
    "points.txt": "1 2 3\n1 2\n1e1 -2 3.5\n",
    "spam.txt": "buy now\n\n",
    "ham.txt": "",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return tmp_path


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_each_file_gives_its_table(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    assert rows(data_folder.load_data_folder(spark, str(folder), out)) == [
        ("books.csv", 4, 1, 2), ("ham.txt", 0, 0, 0), ("movies.dat", 5, 3, 2), ("points.txt", 3, 1, 2), ("purchases.csv", 2, 1, 1), ("spam.txt", 2, 0, 2),
    ]
    assert rows(spark.read.parquet(f"{out}/catalog")) == [("0306406152", "New"), ("030640615X", "Other")]
    bad = rows(spark.read.parquet(f"{out}/quarantine").select("file_name", "line"))
    assert bad == [
        ("books.csv", "isbn;title"), ("movies.dat", ""), ("movies.dat", "1::2::3"), ("movies.dat", "user::movie::rating::ts"),
        ("points.txt", "1 2"), ("purchases.csv", "c,p"),
    ]


def test_a_missing_file_is_an_error_before_anything_is_written(spark, folder, tmp_path):
    (folder / "ham.txt").unlink()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        data_folder.load_data_folder(spark, str(folder), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_line_numbers_follow_the_text_over_blocks_and_parts(spark, tmp_path):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    (tmp_path / "lines").mkdir()
    for part, since in (("b", 2000), ("a", 0)):
        (tmp_path / "lines" / part).write_text("\n".join(f"{i} {'x' * (i % 50)}" for i in range(since, since + 2000)))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        lines = read_numbered_lines(spark, str(tmp_path / "lines"))
        found = [int(r["line"].split()[0]) for r in lines.orderBy("line_id").collect()]
        assert lines.select("line_id").distinct().count() == len(found)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == list(range(4000))
