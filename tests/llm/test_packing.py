"""Packed pieces hold exactly the library's token ids and fill sequences without gaps."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from rfmspark.llm.packing import pack, pack_documents


def test_pieces_hold_the_tokens_and_fill_sequences(spark):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [
        None, "", "  \n", "Hello, WORLD!! it's Élan's naïve test", "é İstanbul ΣΑΣ ǅ ß", "a<|endoftext|>b <|ENDOFTEXT|>", "x_y__ 12ab34 don't!? 'Tis",
        "\x1ca\x1db\x85c  d", "日本語 テスト 🙂🙂", "word. " * 300, "ÀÉ×÷ÿ... a'm 'sun $%& ¼ ² ª º", "The the, THE; the\tthe",
    ]
    rows = [(i, t, "c", 1) for i, t in enumerate(texts)] + [(None, "none", None, None), (3, texts[3], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, group int")
    size = 64
    got = pack_documents(docs, tokenizer_file, size, group_size=7).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for key, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), size)):
            part = np.array(ids[at : at + size], "<u4")
            expected.append((key, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= size
    assert pack_documents(docs.limit(0), tokenizer_file).count() == 0


def test_few_sequences():
    rng = np.random.default_rng(0)
    for lengths in (rng.integers(1, 2049, 20_000), np.minimum(2048, rng.lognormal(6, 1, 20_000).astype(int) + 1)):
        sequence, _ = pack(lengths, 2048)
        assert sequence.max() + 1 <= 1.01 * lengths.sum() / 2048 + 2 or lengths.mean() > 1000
        assert np.bincount(sequence, weights=lengths).max() <= 2048
