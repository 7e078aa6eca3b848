"""Personal data in texts against Python's regular expressions. All addresses and numbers are made up for the test."""

import re

from courtcast.llm.personal_data import personal_data

TEXTS = [(1, "a@b.c._x@d.e 😀 foo@bar@baz.com, x@y"), (2, None), (3, ""), (4, "1.2.3.4.5.6.7.8 300.1.1.1 4111 1111 1111 1111 +1 (555) 555-1234"),
         (5, "call (555) 123-4567 or joe [at] mail [dot] com; "), (6, "a@b.co " * 700), (7, "a" * 3000), (8, "1" * 3000 + " " + "1 " * 500),
         (9, "+1((((("), (None, "x@y.de"), (9, "+1((((("), (10, "a." * 2000 + "@b" + ".c" * 2000), (11, "order 4111111111111112"),
         (12, "card 4111111111111111, ip 10.0.0.256 and 10.0.0.255, +49 30 123456 78")]


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def strict_spans(text):
    digits = lambda m: re.sub(r"\D", "", m[0])
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, valid in rules for m in re.finditer(pattern, text or "") if valid(m)]


def test_strict_spans_equal_regular_expressions_and_stay(spark):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in TEXTS], "doc_id long, text string, row int, kind string").repartition(3)
    found = personal_data(docs).collect()
    assert sorted((str(r.doc_id), [tuple(s) for s in r.base]) for r in found) == sorted((str(i), strict_spans(t)) for i, t in TEXTS)
    for r in found:
        spans = sorted((s.start, s.end) for s in r.spans if s not in r.base)
        assert set(r.base) <= set(r.spans)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        assert all(end <= s.start or s.end <= start for start, end in spans for s in r.base)


def test_reliable_labelers_add_numbers_that_miss_their_plus(spark):
    # Made-up texts: national phone numbers after a cue, and numbers of the same form that belong to orders.
    texts = [f"phone (555) {100 + i}-{4000 + i}, please" for i in range(60)] + [f"see x#=555 {100 + i} {4000 + i}z" for i in range(60)]
    texts += [f"tel +1 (555) 555-{4000 + i} now" for i in range(60)]
    found = {r.doc_id: len(r.spans) for r in personal_data(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()}
    assert sum(found[i] for i in range(60)) == 60 and sum(found[i] for i in range(60, 120)) == 0


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
