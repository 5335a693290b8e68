"""Pack tokenised documents into training sequences of fixed length, with the sum-of-squares rule.

Whole windows of a long document fill sequences of their own.  What is left of it goes where the
squared counts of partly filled sequences, one count for each fill level, come out smallest; that
keeps the levels varied, so that later documents find a sequence they fill up.  Each task packs
the documents it reads.  Its last partly filled sequences are cut and joined, so that at most one
sequence a task needs padding.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from asklens.session import table_path

SEQUENCE_TOKENS = 1024
#: Ends every document.
END_ID = 0
#: Partly filled sequences that a task holds; beyond that it cuts and joins them early.
OPEN_SEQUENCES = 4096
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Piece = tuple[object, int, np.ndarray, int]  # document id, start, token ids, the document's tokens


@functools.cache
def encoder(folder: str):
    """A function from text to token ids by the vocabulary ``byte_bpe_50k`` in ``folder``.

    The rank file of the same vocabulary encodes several times faster.  Texts that hold a special
    token as written are left to the full tokenizer, which knows those.
    """
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, f)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = [t.content for t in full.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if any(s in text for s in special):
            return full.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


class SumOfSquares:
    """Packs pieces online; ``add`` and ``finish`` give the sequences that are complete."""

    def __init__(self, length: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES):
        self.length, self.most_open = length, most_open
        self.counts = np.zeros(length + 1, dtype=np.int64)  # partly filled sequences by fill level
        self.open: list[list[list[Piece]]] = [[] for _ in range(length)]

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        n, whole = len(ids), len(ids) // self.length * self.length
        for start in range(0, whole, self.length):
            yield [(doc_id, start, ids[start:start + self.length], n)]
        if whole == n:
            return
        size = n - whole
        # Moving a sequence from level h to h + size changes the sum of squares by twice this, and
        # one: a new sequence leaves no level, and a full one enters none.
        change = self.counts[size:] - self.counts[:self.length + 1 - size] + 1
        change[0] = self.counts[size]
        change[-1] -= self.counts[self.length]
        possible = self.counts[:self.length + 1 - size] > 0
        possible[0] = True
        levels = np.flatnonzero(possible)
        # Of equal changes, the fullest sequence.
        level = int(levels[::-1][np.argmin(change[levels][::-1])])
        sequence = self.open[level].pop() if level else []
        sequence.append((doc_id, whole, ids[whole:].copy(), n))
        self.counts[level] -= level > 0
        if level + size == self.length:
            yield sequence
        else:
            self.open[level + size].append(sequence)
            self.counts[level + size] += 1
            if self.counts.sum() > self.most_open:
                yield from self.finish()

    def finish(self) -> Iterator[list[Piece]]:
        """Cut and join all partly filled sequences; only the last may be shorter than full."""
        sequence, room = [], self.length
        for doc_id, start, ids, n in (p for level in reversed(self.open) for s in level for p in s):
            while len(ids):
                sequence.append((doc_id, start, ids[:room], n))
                taken = min(room, len(ids))
                start, ids, room = start + taken, ids[taken:], room - taken
                if not room:
                    yield sequence
                    sequence, room = [], self.length
        if sequence:
            yield sequence
        self.counts[:] = 0
        self.open = [[] for _ in range(self.length)]


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document, with its sequence and its offset there.

    ``start`` and ``length`` place the piece among the document's ``doc_tokens`` ids, the end id
    included; ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers, and
    ``ids`` holds them unless ``with_ids`` is false.  A null text is packed as an empty one, which
    is its end id alone.  Repeated rows are packed as often as they come.  ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR of the executors.
    """
    schema = ("doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long" + ", ids array<int>" * with_ids)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        packer, number = SumOfSquares(), TaskContext.get().partitionId() << 33
        columns = [c.split()[0] for c in schema.split(", ")]

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal number
            for sequence in sequences:
                offset = 0
                for doc_id, start, ids, n in sequence:
                    yield (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), n, number, offset,
                           *[ids] * with_ids)
                    offset += len(ids)
                number += 1

        for batch in batches:
            out = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = np.array([*encode(text or ""), END_ID], dtype=np.int32)
                out += rows(packer.add(doc_id, ids))
                if len(out) > 5000:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)
        yield pd.DataFrame([*rows(packer.finish())], columns=columns)

    # The id travels as text: pandas would turn whole numbers next to a null into floats.
    rows = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(pack, schema)
    return rows.withColumn("doc_id", F.col("doc_id").cast("long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole corpus."""
    return pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), with_ids=False)
