"""Base spans against Python's regular expressions, and the added spans on made-up data."""

import random
import re

from pyspark.sql import functions as F

from cadenza.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def base_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            valid = {"email": lambda: True, "ip": lambda: all(int(part) <= 255 for part in found[0].split(".")),
                     "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()
            if valid:
                out.append((kind, found.start(), found.end()))
    return out


def test_base_spans_equal_plain_expressions(spark):
    rng = random.Random(1)
    # Numbers and addresses made up for the test.
    parts = ["a.b@c.de", "x_y@d-e.f.g", "@", ".", "1.2.3.4", "256.1.1.1", "010.000255.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999",
             "+49", " ", " ", "é", "🙂", "-", "0", "55", "c_d@e.f", "\n", "token = \"", "mail", "+", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += ["a" * 50_000, "1" * 50_000, "1 " * 30_000, "a@b." * 9_000, "." * 20_000 + "@x.y", "1." * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {row.doc_id: row.spans for row in personal_data.find_spans(docs).collect()}
    for i, text in enumerate(texts):
        assert [(s["kind"], s["start"], s["end"]) for s in found[i] if s["base"]] == base_spans(text), text[:200]


def test_added_spans_and_odd_rows(spark):
    rng = random.Random(2)
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = [(i, f'the token = "{secret()}" was there') for i in range(40)]  # made-up tokens
    rows += [(100 + i, f"write to user{i}@mail.example.com or call +1 (555) 010-{1000 + i}") for i in range(40)]
    rows += [(200, None), (201, ""), (None, "me@x.org"), (None, "me@x.org"), (203, "version 3.0 of 2019, page 12 and internationalisation-of-everything")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, spans int")
    out = personal_data.find_spans(docs).collect()
    assert len(out) == len(rows)
    kinds = {row.doc_id: [s["kind"] for s in row.spans] for row in out}
    assert all(kinds[i] == ["secret"] for i in range(40)) and all(kinds[100 + i] == ["email", "phone"] for i in range(40))
    assert kinds[200] == kinds[201] == kinds[203] == [] and kinds[None] == ["email"]
    assert personal_data.find_spans(docs.filter(F.lit(False))).count() == 0
