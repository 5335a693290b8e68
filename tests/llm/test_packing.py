"""Packed pieces restore every document, and little padding is left."""

import random
import zlib
from collections import defaultdict

import numpy as np
import os
import pytest
from tokenizers import Tokenizer

from asklens.llm import packing


@pytest.fixture(scope="module")
def full():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_fast_ids_are_the_tokenizers_ids(full):
    encode = packing.encoder(os.environ["TOKENIZER_DIR"])
    odd = ["", " ", "a\n\n b  \t c", "it's 12'345 ünï", "x<|endoftext|>y", " 　 z", "漢字かな", "🙂🙂",
           " " * 3000, "ab" * 3000, "\r\n \r\n", "\x00\x01", "é"]
    for text in odd:
        assert list(encode(text)) == full.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, full):
    r = random.Random(1)
    rows = [(i, " ".join("w%d" % r.randrange(900) for _ in range(int(r.paretovariate(0.8)) + 3) if _ < 9000), 0)
            for i in range(600)]
    rows += [(None, "no id", 1), (9000, None, 1), (9001, "", 1), rows[0], rows[0]]
    df = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    got = packing.pack_documents(df).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for p in got:
        assert p.length == len(p.ids) > 0
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        sequences[p.sequence_id].append((p.offset, p.length))
        pieces[p.doc_id].append((p.start, p.ids, p.doc_tokens))
    for s in sequences.values():
        at = 0
        for offset, length in sorted(s):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(p.length for p in got)
    assert len(sequences) <= total / 1024 + 3
    for doc_id, text, _ in rows[:603]:
        want = full.encode(text or "", add_special_tokens=False).ids + [0]
        copies = 3 if doc_id == 0 else 1
        assert all(n == len(want) for *_, n in pieces[doc_id])
        assert sum(len(ids) for _, ids, _ in pieces[doc_id]) == copies * len(want)
        assert all(want[start:start + len(ids)] == ids for start, ids, _ in pieces[doc_id])
    assert packing.pack_documents(df.limit(0)).count() == 0


def test_places_where_squares_grow_least():
    p = packing.SumOfSquares(10, 100)
    ids = lambda n: np.zeros(n, dtype=np.int32)
    for n in (6, 6, 7):
        assert list(p.add(1, ids(n))) == []
    # Levels 6, 6 and 7 are open: a piece of 3 fills the 7 up or ends at 9 or 3.
    def cost(counts):
        return sum(c * c for c in counts.values())
    options = {"fill 7": {6: 2}, "on 6": {6: 1, 9: 1, 7: 1}, "new": {6: 2, 7: 1, 3: 1}}
    best = min(options, key=lambda o: cost(options[o]))
    p.add(1, ids(3)).__next__() if best == "fill 7" else list(p.add(1, ids(3)))
    assert {i: int(c) for i, c in enumerate(p.counts) if c} == options[best]


def test_early_joining_bounds_open_sequences():
    p, out = packing.SumOfSquares(10, 5), []
    for i in range(200):
        out += p.add(i, np.full(6, i, dtype=np.int32))
        assert p.counts.sum() <= 5
    out += p.finish()
    assert sum(len(ids) for s in out for _, _, ids, _ in s) == 1200
