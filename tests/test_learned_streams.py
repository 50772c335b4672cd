"""Streams of undeclared JSON files: new columns are taken in, known ones stay, no row is lost or doubled."""

from __future__ import annotations

import os

import pytest

from lakeforge.session import fresh_dir
from lakeforge.streaming import learned


def put(folder: str, name: str, *lines: str) -> None:
    folder = folder.removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as out:
        out.write("\n".join(lines))


@pytest.fixture
def folders(spark):
    return [fresh_dir(spark, f"undeclared-{name}") for name in ("feed", "table", "checkpoint")]


def test_new_and_missing_columns(spark, folders):
    feed = folders[0]
    put(feed, "1.json", '{"id": 1, "note": null, "at": {"city": "Rome"}}', '{"id": 1, "note": null, "at": {"city": "Rome"}}')
    first = learned.load_undeclared(spark, *folders)
    assert first.columns == ["at", "id", "source_file"] and first.count() == 2  # no value of note has been seen
    put(feed, "2[new].json", '{"id": 2, "note": 7, "at": {"city": "Oslo", "zip": "01"}}')
    put(feed, "3.json", "{}")
    learned.load_undeclared(spark, *folders)
    put(feed, "4.json", '{"id": 4}')
    rows = learned.load_undeclared(spark, *folders).select("id", "note", "at.city", "at.zip").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(1, None, "Rome", None), (1, None, "Rome", None), (2, 7, "Oslo", "01"), (None, None, None, None), (4, None, None, None)], key=str)
    assert learned.load_undeclared(spark, *folders).count() == 5  # nothing new


def test_stop_between_learning_and_writing(spark, folders, monkeypatch):
    feed, table, _ = folders
    put(feed, "1.json", '{"id": 1}')
    learned.load_undeclared(spark, *folders)
    put(feed, "2.json", '{"id": 2, "extra": true}')
    write = learned.write_batch

    def stop(df, root, batch_id):
        if root == table:
            raise RuntimeError("stopped for the test")
        write(df, root, batch_id)

    monkeypatch.setattr(learned, "write_batch", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        learned.load_undeclared(spark, *folders)
    monkeypatch.setattr(learned, "write_batch", write)
    rows = learned.load_undeclared(spark, *folders).select("id", "extra").collect()
    assert sorted(map(tuple, rows)) == [(1, None), (2, True)]


def test_value_that_does_not_fit_stops_the_stream(spark, folders):
    put(folders[0], "1.json", '{"id": 1}')
    learned.load_undeclared(spark, *folders)
    put(folders[0], "2.json", '{"id": "two"}')
    with pytest.raises(Exception, match="(?i)malformed|cannot parse"):
        learned.load_undeclared(spark, *folders)
