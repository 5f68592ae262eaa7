"""Files read by several tasks, and streams that leave no scratch tables behind."""

from __future__ import annotations

import os
import random
import tempfile

from tests.builders import payload_rows
from transitlake.session import shared_dir
from transitlake.sources.files import landed_lines
from transitlake.sources.tables import FEED_SNAPSHOTS
from transitlake.streaming import feeds


def test_lines_keep_their_numbers_across_blocks(spark, tmp_path):
    """Invented files of short, empty and long lines, cut into blocks of 100 bytes."""
    rng = random.Random(8)
    texts = {
        "a/long one.txt": "\n".join("é" * rng.choice([0, 0, 1, 7, 300]) for _ in range(400)), "b/ends.txt": "x\r\n\ny\n", "b/empty.txt": "",
        "b/newline.txt": "\n", "c/one.txt": "no newline", "c/edge.txt": "\n".join(["z" * 99] * 20), "c/other.csv": "not read",
        "c/marked.txt": "\ufeffid\n1\n", "c/marked too.txt": "\ufeffid\n" + "1\n" * 200 + "2",
    }
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    keys = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "10"}
    old = {key: spark.conf.get(key) for key in keys}
    try:
        for key, value in keys.items():
            spark.conf.set(key, value)
        got = sorted((r["file_path"].split(f"{tmp_path}/")[1], r["line_number"], r["line"]) for r in landed_lines(spark, str(tmp_path), "*.txt").collect())
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    whole = {name: text.removesuffix("\n").split("\n") for name, text in texts.items() if text and name.endswith(".txt")}
    assert got == sorted((name, i, line) for name, lines in whole.items() for i, line in enumerate(lines, 1))


def test_batches_leave_no_scratch_tables(spark):
    base = tempfile.mkdtemp(prefix="leftovers-")
    folder = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    for i in range(5):
        payload_rows(spark, [{"payload_id": f"p{i}", "feed": "alerts", "status": 200, "content": b""}]).select(
            FEED_SNAPSHOTS.names).write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema(FEED_SNAPSHOTS).parquet(f"{base}/in")
        feeds.stream_feed(stream, "alerts", f"{base}/out", f"{base}/checkpoint", available_now=True).awaitTermination()
    assert set(os.listdir(folder)) == before
