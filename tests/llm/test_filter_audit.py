"""The audit's figures equal those of applying the filters one after the other, in every order."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

from rfmspark.llm.filter_audit import audit_filters


def plain_failures(key, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": key is not None and any(k is not None and k < key and (t or "") == text for k, t, _, _ in docs),
    }


def plain_audit(docs, labels):
    failures = [plain_failures(k, t or "", docs) for k, t, _, _ in docs]
    rows, shares = {}, defaultdict(int)
    for part in {s or "" for _, _, s, _ in docs}:
        mine = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = list(mine)
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failures[i][f]]
                left = [i for i in left if not failures[i][f]]
                failing = [i for i in mine if failures[i][f]]
                alone = [i for i in failing if sum(failures[i].values()) == 1]
                good, toxic = (sum(labels.get(docs[i][0], (0, 0))[k] == 1 for i in gone) for k in (0, 1))
                rows[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), len(alone), good, toxic]
                shares[part, f] += len(gone)
    return {(*k, *v, shares[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_equals_applying_each_order(spark):
    rng = random.Random(4)
    words = ["the", "of", "Élan", "BIG", "a#b", "and", "\x0b", "naïve", "日本", "x|y", *map(str, range(60))]
    texts = [None, "", " \t\n", "A", *(" ".join(rng.choices(words[: rng.choice((9, 70))], k=rng.choice((3, 49, 50, 90)))) for _ in range(40))]
    docs = [(i, texts[i] if i < len(texts) else rng.choice(texts), rng.choice(("web", "news", None, "")), i) for i in range(120)]
    docs += [(None, texts[5], "web", 1), (None, texts[5], "web", 1)]
    rng.shuffle(docs)
    labels = {i: (rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 120, 2)}
    # A column of the input that has the name of a result column.
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, part int")
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(4, None, None)], "doc_id long, quality int, toxic int")
    got = [tuple(r) for r in audit_filters(table, known).collect()]
    assert len(got) == 3 * 120 * 5
    assert set(got) == plain_audit(docs, labels)
    assert audit_filters(table.limit(0), known).count() == 0


def test_repeated_rows_are_copies_and_unlabelled_tables_work(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(7, text, "web"), (7, text, "web"), (9, text, "web")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed, first.unique_fails, first.good_lost, first.shapley) == (1, 2, 2, 0, 240)
