"""Archives give back every page; all pages are made up."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from rfmspark.llm.warc import from_chunks, read_archives, to_chunks, write_archives


def test_pages_survive_archives(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: "".join(rng.choices("ab\r\n é<", k=n))
    rows = [(k, f"http://x/{k}", text(rng.choice([0, 5, 900, 3000])), "c") for k in range(60)]
    rows += [(100 + k, None, rows[0][2] + "y" * 1000, None) for k in range(4)] + [(200, "u\r\nv", None, None), (201, "", "\r\n\r\n", None)]
    rows += [(None, "n", rows[-3][2], None), (202, "b", "z" * 50_000, None), (203, "s", "short", None), (204, "s", "short", None)]
    rows += [(205, "w", "\r\n\r\n" * 600 + "WARC/1.1\r\n\r\r\n\r\n", None)]
    folder = os.path.join(tmp_path, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), folder, segment=700)
    last: dict[bytes, int] = {}
    for key, _, html, _ in rows:
        body = (html or "").encode()
        if key is not None:
            last[body] = max(key, last.get(body, key))
    expected = []
    for key, _, html, _ in rows:
        body = (html or "").encode()
        again = len(body) >= 1000 and key != last[body]
        expected.append((key, len(body), hashlib.sha1(body).hexdigest(), "revisit" if again else "response", last[body] if again else None, None if again else body))
    got = read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
    assert sorted((tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in got), key=str) == sorted(expected, key=str)


def test_repeated_large_pages_all_come_back(spark, tmp_path):
    big, other = "x" * 5000, "y" * 5000
    rows = [(1, "a", big), (1, "a", big), (1, "b", big), (None, "c", other), (None, "d", other), (None, "d", other), (2, "e", big)]
    folder = os.path.join(tmp_path, "repeated")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), folder, segment=700)
    got = [(r.page_id, r.url, r.payload_bytes, r.refers_to) for r in read_archives(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(((k, u, 5000, 2 if k == 1 else None) for k, u, _ in rows), key=str)


def test_no_pages_and_broken_framing(spark, tmp_path):
    folder = os.path.join(tmp_path, "none")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0
    assert from_chunks(to_chunks(b"x" * 40_000)) == b"x" * 40_000
    with pytest.raises(ValueError):
        from_chunks(b"5\r\nabc\r\n0\r\n\r\n")
