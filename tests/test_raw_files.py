"""Raw files: line splitting against a plain reader, and the same counts from files in a folder."""

import re
from collections import Counter
from pathlib import Path

import pytest

from lineworks.plans import raw_files
from lineworks.sources.text import stored_file_lines


def plain_lines(content):
    text = content.removeprefix(b"\xef\xbb\xbf").decode("utf-8", "replace")
    lines = re.split("\r\n|\r|\n", text)
    return lines if lines[-1] else lines[:-1]


def test_line_ends_marks_and_invalid_bytes(spark):
    # Made-up contents, several of them deliberately not UTF-8.
    contents = [
        b"", b"\xef\xbb\xbf", b"\n", b"a\r\rb\r\n\nc", b"\xef\xbb\xbf\xef\xbb\xbfx\n\xef\xbb\xbfy\n", b"one\x0btwo\xc2\x85three\xe2\x80\xa8four\n",
        b"\xf0\x90\x80 \xe2\x82\n\xc0\xaf\xed\xa0\x80\xff", b"tail \r\n", None,
    ]
    files = spark.createDataFrame([(i, "/same", c) for i, c in enumerate(contents)], "file_id long, path string, content binary")
    got = sorted((r.file_id, r.line_no, r.line) for r in stored_file_lines(files).collect())
    assert got == [(i, n, line) for i, c in enumerate(contents) if c is not None for n, line in enumerate(plain_lines(c), 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_counts_agree_between_stored_files_and_folders(spark, request, out_dir, folder):
    data_dir = request.getfixturevalue(folder)
    files = spark.read.parquet(f"{data_dir}/raw_files.parquet").collect()
    words = Counter()
    for name in ("corpus", "weather", "blotter"):
        Path(out_dir, name).mkdir()
        for f in files:
            if (f.path or "").startswith(f"/inbox/{name}/"):
                Path(out_dir, name, f"{f.file_id}.txt").write_bytes(f.content or b"")
                if name == "corpus":
                    words.update(w for line in plain_lines(f.content or b"") for w in re.findall("[^ \t\n\r\f]+", line))
    got = {(r.job, r.key): r.value for r in raw_files.raw_files_run_job(spark, data_dir).collect()}
    assert {k: n for (job, k), n in got.items() if job == "word_count_job"} == words
    folders = [f"{out_dir}/{name}" for name in ("corpus", "weather", "blotter")]
    again = raw_files.run_on_folders(spark, *folders, output=f"{out_dir}/result")
    assert {(r.job, r.key): r.value for r in again.collect()} == got
    skipped = spark.read.parquet(f"{out_dir}/result/skipped_lines")
    assert set(skipped.columns) == {"path", "status", "n"}
