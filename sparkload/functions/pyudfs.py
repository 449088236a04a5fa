"""Python functions that run inside Spark's Python workers.

This module is pickled by value, so executors need not have the package
installed: the functions travel with the job.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalise_name(s: str | None) -> str | None:
    """NFKC form, lower case, white space trimmed and inner runs collapsed."""
    return None if s is None else " ".join(unicodedata.normalize("NFKC", s).lower().split())


def normal_names(names: pd.Series) -> pd.Series:
    return names.map(normalise_name)


def description_parts(batch: pd.DataFrame) -> pd.DataFrame:
    """Split each description at commas into trimmed parts, one row per part."""
    rows = batch.dropna(subset=["description"])
    parts = rows.assign(part=rows["description"].str.split(",")).explode("part")
    parts["part"] = parts["part"].str.strip()
    parts = parts[parts["part"] != ""]
    parts["part_no"] = parts.groupby(level=0).cumcount().astype("int32")
    return parts[["serial_number", "part_no", "part"]]


def each_batch(fn):
    """Wrap a batch function for ``mapInPandas``: call it on every batch and
    pass on any rows it returns."""

    def run(batches):
        for batch in batches:
            out = fn(batch)
            if out is not None and len(out):
                yield out

    return run


def quote_parity(batches):
    """Number the lines of each block, and tell for each whether an odd number of
    quotes lies before it in its block. Lines of a block follow one another."""
    current, line_no, inside = None, 0, 0
    for batch in batches:
        for key, part in batch.groupby(["file", "block"], sort=False):
            if key != current:
                current, line_no, inside = key, 0, 0
            total = part["odd"].cumsum() + inside
            yield part.assign(line_no=range(line_no, line_no + len(part)), inside=(total - part["odd"]) % 2)
            line_no, inside = line_no + len(part), int(total.iloc[-1]) % 2


def scanner(step, end):
    """A table function's handler that keeps only ``step``'s state between rows."""

    class Scanner:
        def __init__(self):
            self.state = None

        def eval(self, row):
            self.state, out = step(self.state, row)
            yield from out

        def terminate(self):
            yield from end(self.state)

    return Scanner


def alarm_steps(on: float, off: float):
    """Step and end functions that join readings in time order to alarms: one starts
    at a value of ``on`` or more and ends at the first value below ``off``."""

    def step(alarm, reading):
        value = reading["value"]
        if value is None:
            return alarm, []
        if alarm is None:
            started = (reading["location_id"], reading["time"], None, 1, value)
            return (started if value >= on else None), []
        station, start, _, n, peak = alarm
        if value < off:
            return None, [(station, start, reading["time"], n, peak)]
        return (station, start, None, n + 1, max(peak, value)), []

    def end(alarm):
        return [] if alarm is None else [alarm]

    return step, end


def http_get(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """``(status, body, error)`` of one GET request; network failures become an
    error text instead of an exception, so one bad URL does not fail a task."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace"), None
    except Exception as e:  # network, DNS and timeout failures are recorded per row
        return None, None, f"{type(e).__name__}: {e}"


def fetch_batches(transport, timeout: float):
    """A ``mapInPandas`` function that fetches each row's ``url``."""

    def run(batches):
        for batch in batches:
            results = [transport(u, timeout) for u in batch["url"]]
            out = batch[["request_id", "url"]].copy()
            out["status"] = pd.array([r[0] for r in results], dtype="Int32")
            out["body"] = [r[1] for r in results]
            out["error"] = [r[2] for r in results]
            yield out

    return run
