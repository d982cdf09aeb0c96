"""The rewritten fast forms of two patterns agree with the stated patterns on random lines."""

import random

from pyspark.sql import functions as F

from logweave.functions import extract as X

ALPHABET = ["a", "b", ".", ".", " ", "\t", "-", '"', '"', "[", "]", "/", ":", "0", "7", "9", "\r", "\n", "\x0b", "é"]


def random_lines(n=4000, seed=11):
    rnd = random.Random(seed)
    base = 'a.example.com - - [05/Mar/2024:10:15:30 -0400] "GET /x HTTP/1.0" 200 512'
    out = []
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.4:
            host = "".join(rnd.choice(["a", ".", "b", "1"]) for _ in range(rnd.randint(1, 12)))
            line = base.replace("a.example.com", host)
        elif kind < 0.7:
            chars = list(base)
            for _ in range(rnd.randint(1, 4)):
                chars[rnd.randrange(len(chars))] = rnd.choice(ALPHABET)
            line = "".join(chars)
        else:
            line = "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 40)))
        if rnd.random() < 0.2:
            line += rnd.choice(["\n", "\r", "\r\n", " 12", "12\n", ""])
        out.append((line,))
    return out


def test_fast_forms_match_stated_patterns(spark):
    df = spark.createDataFrame(random_lines(), "s string")
    checks = df.select(
        F.col("s").rlike(X.WELL_FORMED_PATTERN).alias("wf_stated"),
        F.col("s").rlike(X.WELL_FORMED_DETERMINISTIC).alias("wf_fast"),
        F.regexp_extract("s", X.CONTENT_SIZE_PATTERN, 1).alias("size_stated"),
        F.regexp_extract("s", X.CONTENT_SIZE_ANCHORED, 1).alias("size_fast"),
    )
    assert checks.filter(F.col("wf_stated") != F.col("wf_fast")).count() == 0
    assert checks.filter(F.col("size_stated") != F.col("size_fast")).count() == 0
    assert checks.filter("wf_stated").count() > 100


def test_linear_request_form_matches_stated_pattern(spark):
    from logweave.functions.extract import extract_request

    df = spark.createDataFrame(random_lines(seed=23), "s string")
    stated = [F.regexp_extract("s", X.REQUEST_PATTERN, i) for i in (1, 2, 3)]
    linear = [F.regexp_extract("s", X.REQUEST_RUNS, 1),
              F.concat(F.regexp_extract("s", X.REQUEST_RUNS, 2), F.regexp_extract("s", X.REQUEST_RUNS, 4)),
              F.regexp_extract("s", X.REQUEST_RUNS, 3)]
    fast = extract_request(F.col("s"))
    for a, b in zip(stated, linear):
        assert df.filter(a != b).count() == 0
    diff = None
    for a, b in zip(stated, fast):
        d = a != b
        diff = d if diff is None else diff | d
    assert df.filter(diff).count() == 0
    assert df.filter(stated[0] != "").count() > 100


def test_request_extraction_is_fast_on_pathological_lines(spark):
    import time

    from logweave.functions.extract import extract_request

    # Made-up junk lines: a long run of quotes, many short quoted tokens, a truncated long request.
    lines = ['"' * 100000, '"' + "a " * 50000 + '"', '"GET /' + "q" * 100000 + " HTTP/1.0 200 5"]
    df = spark.createDataFrame([(v,) for v in lines], "s string")
    start = time.perf_counter()
    df.select(*extract_request(F.col("s"))).collect()
    assert time.perf_counter() - start < 20
