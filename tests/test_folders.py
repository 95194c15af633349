"""Files get their names only once complete, and listings hold every file."""

import os

import pytest

from mapsheets.sources.folders import has_stamp, list_files, new_file


def test_files_are_complete_or_absent(tmp_path):
    path = f"{tmp_path}/output/a.pdf"
    with new_file(path, stamp=1_600_000_000_000_000) as file:
        file.write(b"first")
        assert not os.path.exists(path)
    with pytest.raises(KeyboardInterrupt):
        with new_file(path) as file:
            file.write(b"sec")
            raise KeyboardInterrupt
    assert os.listdir(f"{tmp_path}/output") == ["a.pdf"]
    with open(path, "rb") as file:
        assert file.read() == b"first"
    assert has_stamp([path, path, path + "x"], [1_600_000_000_000_000, 1_600_000_000_000_001, 0]) == [True, False, False]
    with new_file(f"file://{path}") as file:
        file.write(b"second")
    assert os.path.getsize(path) == 6


def test_listing_a_large_folder(spark, tmp_path):
    # made-up files, some with names that Spark's own sources skip
    sizes = {f"{'_.ab'[n % 4]}{n}.pdf": n % 7 for n in range(12_000)}
    for name, size in sizes.items():
        with open(tmp_path / name, "wb") as file:
            file.write(b"x" * size)
    os.utime(tmp_path / "a2.pdf", (1_600_000_000, 1_600_000_000))
    os.mkdir(tmp_path / "output")
    listed = list_files(spark, f"file:{tmp_path}/")
    rows = {r.path: r for r in listed.collect()}
    assert {p: r.length for p, r in rows.items()} == {f"{tmp_path}/{name}": size for name, size in sizes.items()}
    assert rows[f"{tmp_path}/a2.pdf"].modificationTime.timestamp() == 1_600_000_000
    assert list_files(spark, f"{tmp_path}/output").count() == 0
