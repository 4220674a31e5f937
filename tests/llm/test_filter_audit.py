"""The filter audit against running every order one filter after the other. All texts are made up for the tests."""

import random
import re
from itertools import permutations

from eligo.llm import filter_audit


def _fails(rows, i, text):
    text, words = text or "", (text or "").encode().split()
    return "".join(
        name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": any((other or "") == text and j < i for j, other, _ in rows),
        }.items() if failed
    )


def test_every_order_equals_running_the_filters(spark):
    rng = random.Random(6)
    rows = [(0, None, "a"), (1, "", "a"), (2, "\n \t", "b"), (3, "W" * 10_000, "b"), (4, "Ünit " * 250, "c")]
    for i in range(5, 80):
        text = " ".join(rng.choice(["w%d", "W%d", "w%d", "$%d"][: rng.randrange(1, 5)]) % rng.randrange(400) for _ in range(rng.randrange(150, 300)))
        rows.append((i, rng.choice([text, text, rows[i - 1][1]]), rng.choice("ab")))
    rows += [rows[9], rows[9]]  # rows that repeat count each
    labelled = {"good": {3, 9, *range(20, 50)}, "toxic": {0, 4, *range(45, 60), 999}}
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    tables = {name: spark.createDataFrame([(i,) for i in ids for _ in (0, 1)], "doc_id long") for name, ids in labelled.items()}
    failing = filter_audit.failing_ids(docs)
    failed = [(part, i, _fails(rows, i, text)) for i, text, part in rows]
    assert {name: {r.doc_id for r in ids.collect()} for name, ids in failing.items()} == {n: {i for _, i, f in failed if n in f} for n in "ABCDE"}

    expected = {}
    for part in "abc":
        everything, removed_in_all = [d for d in failed if d[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = everything
            for step, name in enumerate(order, 1):
                out, left = [d for d in left if name in d[2]], [d for d in left if name not in d[2]]
                removed_in_all[name] += len(out)
                expected[part, "".join(order), step] = (
                    len(left), len(out), sum(name in f for _, _, f in everything) - len(out), sum(f == name for _, _, f in everything),
                    *(sum(i in ids for _, i, _ in out) for ids in labelled.values()),
                )
        for key in expected:
            if key[0] == part:
                expected[key] += (removed_in_all[key[1][key[2] - 1]],)
    report = filter_audit.audit(docs, failing, tables)
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in report.collect()} == expected


def test_no_documents_give_no_report(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, part string")
    assert filter_audit.audit(docs, filter_audit.failing_ids(docs), {"good": docs.select("doc_id")}).isEmpty()
