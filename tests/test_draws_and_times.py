import math

from pyspark.sql import functions as F

from tracecost.config import Calibration
from tracecost.functions.draws import draws, error_type
from tracecost.functions.times import iso_utc_text, parse_iso, utc_date


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_xxhash_draws_match_vector(spark):
    d = draws(F.lit("span1"), Calibration())
    row = one(spark, d.u_select, d.duration_micros, d.buffer_micros)
    assert row[0] == 0.527419
    assert (row[1], row[2]) == (2_108_000, 9_233_000)


def test_crc32_and_md5_draws_match_vectors(spark):
    crc = draws(F.lit("span1"), Calibration(hash_mode="crc32"))
    row = one(spark, crc.u_select, crc.duration_micros, crc.buffer_micros, crc.error_index)
    assert row[0] == 2629054210 / 2**32
    assert row[1] == 1_000_000 + (4_000_000 * 2075997818) // 2**32
    assert row[2] == 1_000_000 + (9_000_000 * 787471083) // 2**32
    assert row[3] == min(3 * 3529202866 // 2**32, 2)
    md5 = draws(F.lit("span1"), Calibration(hash_mode="md5"))
    assert one(spark, md5.u_select)[0] == 3645386323 / 2**32


def test_draws_ignore_row_order_and_partitioning(spark):
    ids = spark.range(2000).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("call_id"))
    d = draws(F.col("call_id"), Calibration())
    a = {r[0]: r[1] for r in ids.select("call_id", d.u_select).collect()}
    b = {r[0]: r[1] for r in ids.repartition(7).orderBy(F.rand(3)).select("call_id", d.u_select).collect()}
    assert a == b


def test_error_types_spread_at_low_probability(spark):
    ids = spark.range(20000).select(F.concat(F.lit("call-"), F.col("id").cast("string")).alias("call_id"))
    d = draws(F.col("call_id"), Calibration(hash_mode="md5"))
    counts = dict(ids.groupBy(error_type(d.error_index).alias("e")).count().collect())
    assert set(counts) == {"rate_limit", "timeout", "malformed_response"}
    assert all(abs(n / 20000 - 1 / 3) < 0.02 for n in counts.values())


def test_parse_iso_honours_offsets_and_rejects_invalid(spark):
    texts = ["2026-03-02T12:00:00+02:00", "2026-03-02T10:00:00.250Z", "2026-03-02T10:00:00.123456+00:00",
             "2026-03-03T24:22:31Z", "2026-03-32T10:00:00Z", "not a time", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(F.unix_micros(parse_iso(F.col("t")))).collect()]
    base = 1772445600 * 1_000_000  # 2026-03-02T10:00:00Z
    assert out[:3] == [base, base + 250_000, base + 123_456]
    assert out[3:] == [None, None, None, None]


def test_utc_day_and_text_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2026-03-02T23:30:00.5+00:00",)], "t string").select(parse_iso(F.col("t")).alias("ts"))
        row = df.select(utc_date(F.col("ts")).cast("string"), iso_utc_text(F.col("ts"))).first()
        assert row[0] == "2026-03-02"
        assert row[1] == "2026-03-02T23:30:00.500000+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_half_up_rounding_of_costs(spark):
    from tracecost.functions.money import rounded_ratio

    row = spark.range(1).select(rounded_ratio(F.lit(0.0001245).cast("decimal(28,12)"), F.lit(1))).first()
    assert math.isclose(row[0], 0.000125)


def test_export_text_round_trips_many_instants(spark):
    """Seeded random instants from 1900 to 2100, whole microseconds, under a
    non-UTC session zone: the export text matches Python's UTC rendering and
    parses back to the same instant, and the UTC day matches too."""
    import datetime as dt
    import random

    rng = random.Random(11)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = [rng.randrange(-2_208_988_800_000_000, 4_102_444_800_000_000) for _ in range(2000)]
    micros += [0, -1, 1, 86_400_000_000 - 1, -86_400_000_000]
    expected = {m: epoch + dt.timedelta(microseconds=m) for m in micros}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(m,) for m in micros], "m long").select("m", F.timestamp_micros("m").alias("ts"))
        out = df.select(
            "m", iso_utc_text(F.col("ts")).alias("text"), utc_date(F.col("ts")).cast("string").alias("day"),
            F.unix_micros(parse_iso(iso_utc_text(F.col("ts")))).alias("back"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in out:
        e = expected[r["m"]]
        assert r["text"] == e.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00"), r
        assert r["day"] == e.date().isoformat() and r["back"] == r["m"], r
