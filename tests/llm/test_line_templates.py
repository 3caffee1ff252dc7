"""Recurring lines, with and without variable fields, go; others stay. All texts are made up."""

from __future__ import annotations

from rfmspark.llm.line_templates import drop_recurring_lines, keep_own_lines


def test_recurring_lines(spark):
    rows = [(k, f"own line of document {chr(97 + k)} number {chr(110 - k)}\n\nRead in {k} minutes\nall rights are reserved by the fine {w} press\ntail", "c", k)
            for k, w in enumerate(["blue", "red", "old", "new", "tall", "wide"])]
    rows += [(20, None, None, None), (21, "", None, None), (22, "Read in 99 minutes", None, None), (None, "tail\nx", None, None), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, template string, n_lines int")
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_recurring_lines(docs).collect()}
    own = {k: rows[k][1].split("\n")[0] + "\n" for k in range(6)}
    expected = {(k, own[k], 5, 3) for k in range(1, 6)} | {(20, None, 0, 0), (21, "", 1, 0), (22, "", 1, 1), (None, "tail\nx", 2, 0)}
    expected.add((0, rows[0][1].removesuffix("\ntail"), 5, 1))
    assert got == expected
    kept = keep_own_lines(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([0, 1, 1, 2, 3, 4, 5, 20, 21, None], key=str)
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_templates_keep_most_of_their_words(spark):
    """Lines with one opening that go on differently stay, and so do rows of numbers; repeats of both go."""
    tails = [[chr(97 + k) + chr(97 + i) for i in range(6)] for k in range(12)]
    for k in range(1, 12):  # two more words differ from line to line
        tails[k] = [tails[k][i] if i in (k % 6, (k + 1) % 6) else tails[k - 1][i] for i in range(6)]
    rows = [(k, f"it is said that {' '.join(t)}\nwe came here with {t[k % 6]}\n{k} {k + 1} {k * k} 7\n{k}.5\n10 20 30\nseen on day {k}")
            for k, t in enumerate(tails)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: text if k == 0 else text.rsplit("\n", 2)[0] for k, text in rows}
