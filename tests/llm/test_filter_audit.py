"""The filter audit against filters applied one after the other; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from demandcast.llm.filter_audit import filter_interactions, outcome_counts


def one_by_one(docs, labels):
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i,
        }
        parts[lang or ""].append((i, {name for name, failed in fails.items() if failed}))
    rows, shapley = {}, Counter()
    for part, own in parts.items():
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] += len(gone)
                failing, alone = sum(name in f for _, f in own), sum(f == {name} for _, f in own)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1)]
                rows[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), alone, *lost]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_equals_filters_applied_in_turn(spark):
    rng = random.Random(7)
    docs = []
    for i in range(150):
        words = [f"w{rng.randrange(rng.choice((60, 5000)))}" for _ in range(rng.choice((3, 199, 200, 260)))]
        words += ["ABCDE"] * rng.choice((0, 0, 8)) + ["a|b"] * rng.choice((0, 0, 1))
        docs.append((i, rng.choice(" \n\x0b").join(words), rng.choice(("xx", "yy", None))))
    docs += [(200 + i, docs[i % 3][1], rng.choice(("xx", "yy"))) for i in range(60)]
    docs += [(300, None, "xx"), (301, "", "zz"), (302, " \t\x1c", None), (303, "é" * 9000, "zz")]
    labels = {i: (rng.choice((0, 1, None)), rng.choice((0, 1, None))) for i, _, _ in docs if rng.random() < 0.7}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("outcome", F.lit("x"))
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    result = filter_interactions(outcome_counts(table.repartition(4), marks)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in result} == one_by_one(docs, labels)


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a", None), (None, "a", None), (4, "a", None), (4, "a", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(4, 1, None), (4, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_interactions(outcome_counts(docs, labels)).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.part, r.kept, r.removed, r.good_lost, r.toxic_lost) for r in rows] == [("", 1, 3, 1, 1)]
    assert filter_interactions(outcome_counts(docs.limit(0), labels)).count() == 0
