"""Filter interactions against a direct simulation of every order, on rows made up for the test."""

import re
from itertools import permutations

from courtcast.llm.filter_audit import audit_filters, failure_counts

LONG = " ".join(f"word{i}" for i in range(250))
# Made-up texts: null, empty, copies in two languages, repeated rows, a null id, capitals, symbols, few distinct words.
TEXTS = [(1, None, "en"), (2, "", "de"), (3, LONG, "en"), (4, LONG, None), (5, LONG, "en"), (5, LONG + " $", "en"), (6, "A B C", ""),
         (7, "same " * 300, "de"), (8, LONG.upper(), "de"), (9, LONG + " |", "de"), (None, LONG, "en"), (10, "x\x85y " + LONG, "de")]
LABELS = [(1, 1, 0), (3, 1, 0), (5, 1, 1), (5, 1, 1), (7, 0, 1), (9, None, 1), (None, 1, 1)]


def simulate(rows):
    out = {}
    for part in {r[0] for r in rows}:
        own, share = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, gone = own, []
            for step, name in enumerate(order, 1):
                removed, before = [r for r in left if name in r[1]], sum(name in r[1] for r in gone)
                left, gone = [r for r in left if name not in r[1]], gone + removed
                share[name] += len(removed)
                out[part, "".join(order), step] = [len(left), len(removed), before, sum(r[1] == {name} for r in own),
                                                   sum(r[2] for r in removed), sum(r[3] for r in removed)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(share[order[step - 1]])
    return out


def test_every_order_equals_a_simulation(spark):
    docs = spark.createDataFrame([(i, t, lang, 0, "x") for i, t, lang in TEXTS], "doc_id long, text string, lang string, n int, failed string").repartition(4)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    good, toxic, seen, rows = {i for i, q, _ in LABELS if q == 1 and i}, {i for i, _, t in LABELS if t == 1 and i}, set(), []
    for i, text, lang in sorted(TEXTS, key=lambda r: (r[0] is None, r[0])):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        rows.append((lang or "", {name for name, fails in failed.items() if fails}, i in good, i in toxic))
    found = audit_filters(failure_counts(docs, labels)).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == simulate(rows)
    assert len(found) == 600 * 3


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(failure_counts(docs, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int"))).count() == 0
