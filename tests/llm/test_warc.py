"""Damaged archives. All pages are made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from stationflow.llm.warc import read_warc, write_warc
from stationflow.session import new_folder


@pytest.mark.parametrize("keep", [0.5, 0.99])
def test_a_truncated_archive_fails_the_job(spark, keep):
    pages = spark.createDataFrame([(n, "u", f"page {n} " * 50) for n in range(40)], "page_id long, url string, html string")
    folder = new_folder(spark, "warc")
    write_warc(pages, folder, shards=1)
    assert read_warc(spark, folder).count() == 40
    (file,) = Path(folder.removeprefix("file:")).glob("*.warc.gz")
    file.write_bytes(file.read_bytes()[: int(file.stat().st_size * keep)])
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, folder).collect()


def test_a_truncated_file_between_records_is_noticed(spark):
    pages = spark.createDataFrame([(n, "u", "x") for n in range(3)], "page_id long, url string, html string")
    folder = new_folder(spark, "warc")
    write_warc(pages, folder, shards=1)
    (file,) = Path(folder.removeprefix("file:")).glob("*.warc.gz")
    data = file.read_bytes()
    file.write_bytes(data[: data.rindex(b"\x1f\x8b\x08")])
    with pytest.raises(Exception, match="2 of 3 records"):
        read_warc(spark, folder).collect()
