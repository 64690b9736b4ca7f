"""Personal data against a plain scan of each text; all addresses and numbers are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from loadscope.llm import personal_data

TEXTS = "doc_id long, text string, spans string, kind int"  # with names that the operator uses itself
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
            "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        total = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def scan(text):
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
                    for m in re.finditer(pattern, text or "") if valid(kind, m.group()))


def test_rules_equal_a_plain_scan_of_long_texts(spark):
    rng = random.Random(5)
    parts = ["ann@a.example", "b.c+d@mail-1.example.org", "+49 (170) 123-4567", "10.0.0.1", "300.1.1.1", "4111 1111 1111 1111",
             "4111111111111111", "12", "2019", "x@", "@y.z", "Größe", "漢字。", "word", "(at)", "-", "+", "1.2.3.4.5"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", " ", ", ", "\n", "", ";"]) for _ in range(n))
             for n in (3, 40, 900, 900, 2500) for _ in range(4)] + [None, "", " ", "7 " * 9000, "a" * 9000]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], TEXTS)
    got = personal_data.find_personal_data(docs).select("doc_id", personal_data.written("base").alias("base")).collect()
    assert {r["doc_id"]: r["base"] for r in got} == {i: scan(text) for i, text in enumerate(texts)}
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_ordinary_numbers_and_signs_are_left_alone(spark):
    usual = [f"call +49 30 12{i:05d} or mail user{i}@a.example now" if i % 2 else f"Hello user{i}@a.example and +1 (826) 555-{4000 + i}"
             for i in range(60)]
    clean = ["scores 2019 2020 2021 rose", "price 10.200.300 total", "We met @ noon.Then we left", "table 120 450 3300 units",
             "see chapter (at) page.two", "hotel 120 450 3300"]
    loose = ["call 030 1234 5678 now", "write joe (at) a (dot) example", "jürgen@bücher.example"]
    docs = spark.createDataFrame([(i, text, None, None) for i, text in enumerate([*clean, *loose, *usual])], TEXTS)
    found = personal_data.find_personal_data(docs).withColumnRenamed("spans", "found").join(docs, "doc_id")
    got = [r["t"] for r in found.orderBy("doc_id").limit(9).select(personal_data.redact(F.col("text"), F.col("found")).alias("t")).collect()]
    assert got == [*clean, "call [PHONE] now", "write [EMAIL]", "[EMAIL]"]
