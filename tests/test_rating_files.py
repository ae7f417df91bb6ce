"""Rating text files in a folder, the user's own among them. All lines are made up."""

import pytest

from tastekit.plans import rating_files

CORPUS = "user;isbn;rating\r\n1;0306406152;5\r\n 2 ; 030640615X ;0;17\t\r\n\n1;0306406152;5;\n3;;4\n3;a;nan\n3;a;1e1;-5;more\n3;a;4;x\r3;b;2.5"


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def folder(tmp_path):
    files = tmp_path / "files"
    files.mkdir()
    (files / "a +%file.csv").write_bytes(CORPUS.encode())
    (files / "_ignored.csv").write_text("9;a;9")
    (files / ".ignored").write_text("9;a;9")
    return files


def test_lines_of_all_files_are_typed_or_quarantined(spark, folder, tmp_path):
    (folder / "personal.txt").write_text("0;a;7\n0;b;0\n0;c;-1\nbad\n")
    loaded = rows(rating_files.load_rating_files(spark, str(folder), out_dir=str(tmp_path / "out")).fillna(99))
    assert loaded == [
        ("a +%file.csv", 1, "0306406152", 5.0, 99), ("a +%file.csv", 2, "030640615X", 0.0, 17), ("a +%file.csv", 3, "a", 10.0, -5),
        ("a +%file.csv", 3, "b", 2.5, 99), ("personal.txt", 0, "a", 7.0, 99),
    ]
    bad = spark.read.parquet(str(tmp_path / "out/ratings")).where("outcome = 'rejected'").select("file_name", "line")
    assert rows(bad) == [
        ("a +%file.csv", ""), ("a +%file.csv", "1;0306406152;5;"), ("a +%file.csv", "3;;4"), ("a +%file.csv", "3;a;4;x"), ("a +%file.csv", "3;a;nan"),
        ("a +%file.csv", "user;isbn;rating"), ("personal.txt", "bad"),
    ]


@pytest.mark.parametrize("own", ["", "0;a;0\n", "nothing"])
def test_own_file_without_a_positive_rating_is_an_error(spark, folder, own):
    (folder / "personal.txt").write_text(own)
    with pytest.raises(ValueError, match="no rating above 0"):
        rating_files.load_rating_files(spark, str(folder))


def test_own_file_may_be_missing_but_not_the_folder(spark, folder):
    assert rating_files.load_rating_files(spark, str(folder)).count() == 4
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        rating_files.load_text_ratings(spark, str(folder / "gone"))


def test_error_per_bucket_equals_plain_sums(spark, tmp_path):
    # two tastes: even users like even books
    lines = [f"{u};{b};{8 if (u + b) % 2 else 2};{u * 7 + b * 3}" for u in range(30) for b in range(20) if (u * b) % 7]
    (tmp_path / "r.csv").write_text("\n".join([*lines, "900;0;5;6", "0;900;5;8"]))
    (tmp_path / "personal.txt").write_text("1000;1;9;6")
    found = {r["bucket"]: r for r in rating_files.rmse_by_bucket(spark, str(tmp_path)).collect()}
    assert {b: r["split"] for b, r in found.items()} == {6: "validation", 7: "validation", 8: "test", 9: "test"}
    given = [list(map(int, line.split(";"))) for line in [*lines, "900;0;5;6", "0;900;5;8"]]
    history = [r for r in given if r[3] % 10 < 8] + [[1000, 1, 9, 6]]
    mean = sum(r[2] for r in history) / len(history)
    for bucket, row in found.items():
        held = [r for r in given if r[3] % 10 == bucket]
        scored = [r for r in held if 900 not in r[:2]]
        assert (row["n_rows"], row["n_scored"]) == (len(held), len(scored))
        assert row["baseline_rmse"] == pytest.approx((sum((r[2] - mean) ** 2 for r in scored) / len(scored)) ** 0.5)
        assert row["rmse"] < row["baseline_rmse"] / 2
