"""Column helpers checked against plain-Python versions on many generated inputs."""

from __future__ import annotations

import datetime as dt
import random
import re
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from repolens.functions import floored_days, lenient_integer, parse_instant, rnd, round_ratio, strip_unicode

# Characters with the Unicode White_Space property.
WHITE = "\t\n\x0b\x0c\r \x85\xa0            " \
        "    　"


def _half_even(q: Fraction) -> int:
    f = q.numerator // q.denominator
    r = q - f
    if r > Fraction(1, 2) or (r == Fraction(1, 2) and f % 2 == 1):
        return f + 1
    return f


def test_round_ratio_is_exact_half_even(spark):
    rng = random.Random(1)
    cases = [(rng.randint(-10**7, 10**7), rng.randint(1, 4000), rng.randint(0, 4)) for _ in range(3000)]
    cases += [(1145, 100, 1), (6855, 100, 1), (-25, 10, 0), (15, 10, 0), (25, 10, 0), (1, 8, 2)]
    df = spark.createDataFrame(cases, "num long, den long, d int")
    got = []
    for d in range(5):
        got += df.filter(F.col("d") == d).select("num", "den", "d", round_ratio(F.col("num"), F.col("den"), d)
                                                 .alias("r")).collect()
    for r in got:
        want = _half_even(Fraction(r.num, r.den) * 10**r.d) / 10**r.d
        assert r.r == want, r


def test_rnd_matches_numpy(spark):
    rng = random.Random(2)
    vals = [rng.uniform(-1000, 1000) for _ in range(2000)] + [i / 1000 for i in range(-500, 500)] + [0.125, 2.5, -0.5]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for d in (0, 1, 2, 4, 6):
        out = df.select("x", rnd(F.col("x"), d).alias("r")).collect()
        for r in out:
            want = float(np.round(r.x, d)) + 0.0
            assert r.r == want and str(r.r) != "-0.0", (r.x, d, r.r, want)


def _lenient_reference(s):
    if s is None:
        return 0
    t = s.strip(WHITE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return 0
    try:
        v = int(t)
        return v if -2**63 <= v < 2**63 else 0
    except ValueError:
        v = float(t)
        if v != v or abs(v) >= 2**63:
            return 0
        return int(v)


def test_lenient_integer_matches_reference(spark):
    rng = random.Random(3)
    pieces = ["1", "2", "0", "9", ".", "e", "E", "-", "+", ",", "~", "k", "a", " ", "\t", "　", "\xa0", "5"]
    # Made-up count texts: digits, signs, separators and junk mixed at random.
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 7))) for _ in range(4000)]
    texts += ["abc", "1,234", "~5k", "12.9", "1.5e3", "-0.5", " 42", "-5", "+7", ".5", "5.", "1e400", None,
              "99999999999999999999", "　12　"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", lenient_integer(F.col("s")).alias("v")).collect():
        assert r.v == _lenient_reference(r.s), r


def test_strip_matches_python(spark):
    rng = random.Random(4)
    alphabet = WHITE + "ab cé中"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", strip_unicode(F.col("s")).alias("v")).collect():
        assert r.v == r.s.strip(WHITE), repr(r.s)


def _instant_reference(s):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?", s)
    if not m:
        return None
    y, mo, d, h, mi, se, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0),
                        int((frac or ".0")[1:7].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def test_parse_instant_and_days(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(3000):
        y, mo, d = rng.randint(1990, 2030), rng.randint(0, 13), rng.randint(0, 32)
        base = f"{y:04d}-{mo:02d}-{d:02d}"
        kind = rng.randint(0, 5)
        if kind:
            base += rng.choice("T ") + f"{rng.randint(0, 24):02d}:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}"
            if rng.random() < 0.3:
                base += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 6)))
            base += rng.choice(["", "Z", "+02:00", "-05:30"])
        texts.append(base)
    texts += ["not-a-date", "2019-02-30T10:00:00Z", "2020-02-29", " 2020-01-01", "2020-1-1"]
    as_of = dt.datetime(2026, 3, 15)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = df.select("s", parse_instant(F.col("s")).alias("t"),
                    floored_days(F.to_timestamp(F.lit("2026-03-15 00:00:00")), parse_instant(F.col("s"))).alias("d"))
    for r in out.collect():
        want = _instant_reference(r.s)
        assert r.t == want, r
        if want is not None:
            assert r.d == (as_of - want) // dt.timedelta(days=1), r
        else:
            assert r.d is None
