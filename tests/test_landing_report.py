"""The landing-file report on hand-built landing rows with copies.

File names, session ids and times are made up for the test.
"""

import datetime as dt

from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

from tracecost.operators.reports import landing_file_report

SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("arrived_at", TimestampType()),
    StructField("session_id", StringType()),
    StructField("collected_at", StringType()),
    StructField("spans", ArrayType(StructType([StructField("span_id", StringType())]))),
])


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, 10, hour, 0, 0)


def plain_python(rows):
    first = {}
    for f, a, s, _, _ in rows:
        first[s] = min(first.get(s, a), a)
    out = {}
    for f, a, s, c, spans in rows:
        r = out.setdefault(f, {"arrived_at": a, "sessions": 0, "spans": 0, "repeated": 0, "collected": []})
        r["sessions"] += 1
        r["spans"] += sum(1 for x in spans or [] if x is not None)
        r["repeated"] += first[s] < a
        try:
            r["collected"].append(dt.datetime.fromisoformat(c.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None))
        except (AttributeError, ValueError):
            pass
    return {
        f: (r["arrived_at"], r["sessions"], r["spans"], r["repeated"],
            (r["arrived_at"] - max(r["collected"])).total_seconds() / 3600 if r["collected"] else None)
        for f, r in out.items()
    }


def test_copies_and_repeats_match_plain_python(spark):
    hot = [("hot", "2026-03-10T01:00:00Z", [("a",), None, ("b",)])]
    rows = []
    # a hot session delivered by many files, twice inside the first one
    for i in range(12):
        rows += [(f"f{i:02d}.parquet", at(2 + i // 3), s, c, sp) for s, c, sp in hot]
    rows.append(("f00.parquet", at(2), "hot", "2026-03-10T01:30:00+00:00", [("a",)]))
    # a renamed copy landing at the same instant is not strictly later
    rows += [("g.parquet", at(5), "x", "2026-03-10T24:00:00Z", None), ("g (copy).parquet", at(5), "x", None, [])]
    rows += [("h.parquet", at(9), "x", "not a time", [None])]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["file_name"]: tuple(r)[1:] for r in landing_file_report(df).collect()}
    want = plain_python(rows)
    assert got.keys() == want.keys()
    for f, (a, n, spans, repeated, hours) in want.items():
        g = got[f]
        assert g[:4] == (a, n, spans, repeated), f
        assert (g[4] is None and hours is None) or abs(g[4] - hours) < 1e-9, f
    assert got["f00.parquet"][3] == 0 and got["f11.parquet"][3] == 1
    assert got["g (copy).parquet"][3] == 0 and got["h.parquet"][3] == 1
