"""Queries against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import functools
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tracecost.plans import queries as q
from tracecost.plans.attempts_sql import CALL_HASHES
from tracecost.plans.oracle import oracle_queries

TABLES = ["agent_sessions", "session_landing", "harness_rates", "model_rates", "model_prices"]
SQL = oracle_queries()


def normal(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(v)
    return v


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def call_hashes(calls):
    """The table of hashes that the statements read, for each call_id."""
    def text(purpose):
        return F.concat(F.lit(f"42:{purpose}:"), "call_id")

    rows = [("xxhash64", str(k), F.xxhash64("call_id", F.lit(k).cast("int"))) for k in range(42, 52)]
    for purpose in ("select", "duration", "buffer", "error_type"):
        rows.append(("crc32", purpose, F.crc32(text(purpose))))
        rows.append(("md5", purpose, F.conv(F.substring(F.md5(text(purpose)), 1, 8), 16, 10).cast("long")))
    hashes = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(key).alias("key"), h.alias("h")) for kind, key, h in rows])
    return calls.select("call_id", F.inline(hashes))


@pytest.fixture(scope="module")
def hashes_of(spark, data_dir):
    """Hashes of all calls in a folder's sessions and landing files, worked out once."""
    @functools.cache
    def hashes(scale):
        spans = [spark.read.parquet(f"{data_dir}/{scale}/{t}.parquet").select(F.explode("spans.span_id").alias("call_id")) for t in TABLES[:2]]
        return call_hashes(spans[0].union(spans[1]).dropna().distinct()).toArrow()

    return hashes


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, hashes_of, name, scale):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.register(CALL_HASHES, hashes_of(scale))
    expected = sorted((tuple(normal(v) for v in row) for row in con.execute(SQL[name]).fetchall()), key=repr)
    df = getattr(q, f"{name}_query")(spark, folder)
    cols = [c for c in df.columns if c != "passed"]
    got = sorted((tuple(normal(v) for v in row) for row in df.select(*cols).collect()), key=repr)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(same(x, y) for x, y in zip(g, e)), (g, e)


def test_hashes_match_published_vectors(spark):
    """Spark's hashes, which the statements read, give the known values for 'span1'."""
    found = {(r["kind"], r["key"]): r["h"] for r in call_hashes(spark.createDataFrame([("span1",)], "call_id string")).collect()}
    assert found["xxhash64", "42"] == 1552913944734527419
    assert (found["xxhash64", "43"] % 4000, found["xxhash64", "44"] % 9000) == (1108, 8233)
    for mode, expected in [
        ("crc32", {"select": 2629054210, "duration": 2075997818, "buffer": 787471083, "error_type": 3529202866}),
        ("md5", {"select": 3645386323, "duration": 2005438737, "buffer": 1270915552, "error_type": 3624474057}),
    ]:
        assert {key: h for (kind, key), h in found.items() if kind == mode} == expected
