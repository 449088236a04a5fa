"""CSV text held in a string column, parsed with built-in functions.

Each row holds one whole CSV document (a downloaded export). The first line is
a header and is skipped. Records end in LF or CRLF; fields are separated by
commas; a field is either quoted (``"..."`` with ``""`` for a quote, and may
hold commas and line breaks) or unquoted (no comma or line break). An unquoted
empty field is NULL and ``""`` is the empty string.

Records and fields are cut with two anchored regular expressions (``\\G``
makes each match start where the previous one ended), written with possessive
quantifiers so long quoted fields cannot make the matcher backtrack. If the
record pattern stops before the end of the text, the document is not valid CSV.
All of it runs per row inside the JVM; a document never leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkload.functions.rows import evaluate_once

_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r'(?!")(?:[^,\r\n]|\r(?!\n))*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
RECORD_PATTERN = rf"\G{_FIELD}(?:,{_FIELD})*+\r?\n"
FIELD_PATTERN = rf"\G{_FIELD},"

INT_PATTERN = r"\A-?[0-9]+\z"


def _after_header(text: Column) -> Column:
    rest = F.regexp_replace(text, r"^[^\n]*+\n?", "")
    return F.when((rest == "") | rest.endswith("\n"), rest).otherwise(F.concat(rest, F.lit("\n")))


def _field_value(token: Column) -> Column:
    """A field token (with its trailing comma) as its value."""
    raw = F.substring(token, F.lit(1), F.length(token) - 1)
    quoted = raw.startswith('"')
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).when(raw != "", raw)


def split_records(text: Column) -> tuple[Column, Column]:
    """``(records, complete)``: the records after the header, each an array of
    field values, and whether the record pattern covered the whole text."""
    rest = _after_header(text)
    full = F.regexp_extract_all(rest, F.lit(RECORD_PATTERN), 0)
    covered = F.aggregate(full, F.lit(0).cast("bigint"), lambda acc, m: acc + F.length(m)) == F.length(rest)
    records = F.transform(
        full,
        lambda m: F.transform(
            F.regexp_extract_all(
                F.concat(F.regexp_replace(m, r"\r?\n$", ""), F.lit(",")), F.lit(FIELD_PATTERN), 0
            ),
            _field_value,
        ),
    )
    return records, covered


def integer_text(value: Column, type_name: str) -> tuple[Column, Column]:
    """``(typed, ok)``: empty or NULL text is NULL and ok; otherwise the text
    must be an optional '-' and digits that fit ``type_name``."""
    empty = value.isNull() | (value == "")
    typed = F.when(value.rlike(INT_PATTERN), value.try_cast(type_name))
    return F.when(~empty, typed), empty | typed.isNotNull()


def first_position(arr: Column, pred) -> Column:
    """1-based position of the first element of ``arr`` satisfying ``pred``, or NULL."""
    pos = F.array_position(F.transform(arr, pred), True)
    return F.when(pos > 0, pos.cast("int"))


def parse_documents(
    docs: DataFrame,
    text: str,
    columns: list[tuple[str, str]],
    key: str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Parse one CSV document per row into typed records and a verdict.

    ``columns`` lists ``(name, type)`` for the fields in order, where type is
    ``string``, ``int`` or ``bigint``. Adds ``records`` (array of structs with
    ``record_no`` and the typed columns), ``n_records``, ``reason`` and
    ``bad_record``. Reasons, in order: ``field_count`` (a record without
    exactly ``len(columns)`` fields, or text that is not CSV), ``bad_<name>``
    for a non-integer in an integer column, then, when ``key`` is given,
    ``null_key`` (empty key) and ``repeated_key`` (a key on a second record).
    ``bad_record`` is the first record showing the reason."""
    keep = keep if keep is not None else list(docs.columns)
    recs, covered = split_records(F.col(text))
    df = docs.withColumn("_fields", recs).withColumn("_covered", covered)
    n = len(columns)

    def typed(fields: Column, i: Column) -> Column:
        parts = [(i + 1).cast("int").alias("record_no"), F.size(fields).alias("_n")]
        for j, (name, kind) in enumerate(columns):
            v = F.get(fields, j)
            if kind == "string":
                parts.append(v.alias(name))
            else:
                value, ok = integer_text(v, kind)
                parts += [value.alias(name), ok.alias(f"_ok_{name}"), v.alias(f"_raw_{name}")]
        return F.struct(*parts)

    df = df.withColumn("_recs", F.transform("_fields", typed))
    r = F.col("_recs")
    stop = F.when(~F.col("_covered"), (F.size(r) + 1).cast("int"))
    bad_count = first_position(r, lambda x: x["_n"] != n)
    checks = [("field_count", F.least(bad_count, stop))]
    def not_ok(name: str):
        return lambda x: ~x[f"_ok_{name}"]

    for name, kind in columns:
        if kind != "string":
            checks.append((f"bad_{name}", first_position(r, not_ok(name))))
    if key is not None:
        checks.append(("null_key", first_position(r, lambda x: x[key].isNull())))
        df = df.withColumn(
            "_by_key",
            F.array_sort(
                F.transform(F.filter(r, lambda x: x[key].isNotNull()), lambda x: F.struct(x[key].alias("k"), x["record_no"].alias("no")))
            ),
        )
        byk = F.col("_by_key")
        repeats = F.filter(byk, lambda x, i: (i > 0) & (F.get(byk, i - 1)["k"] == x["k"]))
        checks.append(("repeated_key", F.array_min(F.transform(repeats, lambda x: x["no"]))))
    reason = None
    bad_record = None
    for label, pos in checks:
        reason = F.when(pos.isNotNull(), F.lit(label)) if reason is None else reason.when(pos.isNotNull(), F.lit(label))
        bad_record = F.when(pos.isNotNull(), pos) if bad_record is None else bad_record.when(pos.isNotNull(), pos)
    clean = F.transform(r, lambda x: F.struct(x["record_no"].alias("record_no"), *[x[name].alias(name) for name, _ in columns]))
    return evaluate_once(
        df,
        keep,
        records=clean,
        n_records=F.size(r).cast("int"),
        csv_reason=reason,
        bad_record=bad_record.cast("int"),
    )
