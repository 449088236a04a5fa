"""Reading task logs from a folder tree of files made up for the test."""

import datetime as dt
import json

from sparkload.sources import logs

LINE = {"timestamp": "2025-09-01T00:00:00.5Z", "level": "info", "event": "a b\r", "logger": "l"}


def test_batch_and_stream_read_the_same_records(spark, tmp_path):
    run = "dag_id=j/run_id=scheduled__2025-09-01T00:00:00.1+00:00"
    files = {
        f"{run}/task_id=a/attempt=1.log": [json.dumps(LINE), "", "broken {", json.dumps(LINE | {"lineno": 7})],
        f"{run}/task_id=b é/map_index=3/attempt=12.log": [json.dumps(LINE | {"error_detail": [{"exc_type": "E"}]})],
        f"{run}/task_id=a/attempt=1.log.log": [json.dumps(LINE)],
        "attempt=1.log": [json.dumps(LINE)],
        f"x/{run}/task_id=a/attempt=1.log": [json.dumps(LINE)],
        f"{run}/task_id=c/attempt=1.log": [],
    }
    for path, lines in files.items():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_bytes("".join(line + "\n" for line in lines).encode())
    root = str(tmp_path / "in")
    found = logs.read_log_folder(spark, root)
    rows = sorted(found.collect(), key=lambda r: r[:6])
    run_id = "scheduled__2025-09-01T00:00:00.1+00:00"
    assert [tuple(r)[:6] for r in rows] == [("j", run_id, "a", -1, 1, 1), ("j", run_id, "a", -1, 1, 4), ("j", run_id, "b é", 3, 12, 1)]
    assert rows[0].event == LINE["event"] and rows[1].lineno == 7 and rows[2].exc_type == "E"
    assert rows[0].ts.microsecond == 500000 and isinstance(rows[0].ts, dt.datetime)

    def take(name):
        out, state = str(tmp_path / "out"), str(tmp_path / "state")
        query = logs.stream_log_folder(spark, root).writeStream.format("parquet").option("checkpointLocation", state)
        query.trigger(availableNow=True).start(out).awaitTermination()
        return sorted(spark.read.parquet(out).select(*found.columns).collect(), key=lambda r: r[:6])

    assert take("first") == rows
    late = tmp_path / "in" / run / "task_id=late" / "attempt=1.log"
    late.parent.mkdir()
    late.write_text(json.dumps(LINE) + "\n")
    assert len(take("second")) == len(rows) + 1


def test_driver_lists_no_log_files(spark, tmp_path):
    for n in range(3):
        folder = tmp_path / f"dag_id=j/run_id=r/task_id={n}"
        folder.mkdir(parents=True)
        (folder / "attempt=1.log").write_text(json.dumps(LINE) + "\n")
    found = logs.read_log_folder(spark, f"file:{tmp_path}")
    assert found.inputFiles() == [] and sorted(r.task_id for r in found.collect()) == ["0", "1", "2"]
