"""Identify languages by unigram pieces, summed over all ways to cut a word into pieces.

Every language has a probability for each piece of one fixed, public vocabulary.  A word's
probability is the sum over all its segmentations, found with the forward algorithm; a text's is
the product over its words.  Words repeat, so each task keeps the scores of words it has seen.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklens.session import table_path

UNKNOWN = "und"
#: Labelled documents that piece counts of a language are taken from, on average.
TRAIN_DOCS = 2000
#: Letters with the marks that belong to them; number signs are neither.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
WORD_START = "▁"
#: Runs of up to so many letters are scored together, by length; longer ones, for which the numbers
#: would grow too small, one by one with rescaling.
SHORT_LETTERS = 24
#: Added to every piece count.
SMOOTHING = 0.1
#: Probability of a letter that the vocabulary lacks, the same in all languages.
UNKNOWN_LETTER = 1e-7
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a piece's hash that select its slot in the table of pieces.
SLOT_BITS = 18
#: Word scores that a task keeps.
KNOWN_WORDS = 400_000
#: Characters of text whose words are scored together.
BLOCK_CHARS = 2_000_000


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters, however long."""
    return LETTERS.findall((text or "").lower())


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes * HASH_STEP >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row for each word."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


class PieceModel:
    """Languages, vocabulary pieces and each piece's probability in each language."""

    def __init__(self, languages: list[str], pieces: list[str], counts: np.ndarray):
        self.languages = languages
        share = (counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=0)
        # For each length, the slots that its pieces take, their sorted hashes and probabilities.
        self.pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        by_length: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            by_length.setdefault(len(piece), []).append(i)
        for n, at in by_length.items():
            hashes = np.zeros(len(at), dtype=np.uint64)
            for letter in _letters([pieces[i] for i in at]).T:
                hashes = hashes * HASH_STEP + letter
            order = hashes.argsort()
            taken = np.zeros(1 << SLOT_BITS, dtype=bool)
            taken[_slots(hashes)] = True
            self.pieces[n] = taken, hashes[order], share[np.array(at)[order]]

    def _found(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``hashes`` are pieces of this length, and their probabilities."""
        if length not in self.pieces:
            return np.empty(0, dtype=np.int64), np.empty((0, len(self.languages)))
        taken, known, share = self.pieces[length]
        hit = np.flatnonzero(taken[_slots(hashes)])
        found = np.minimum(np.searchsorted(known, hashes[hit]), len(known) - 1)
        exact = known[found] == hashes[hit]
        return hit[exact], share[found[exact]]

    def _long_score(self, word: str) -> np.ndarray:
        """Log probability of one word of any length in each language."""
        letters = _letters([word])[0]
        n, longest = len(letters), max(self.pieces)
        starts, ends, shares = [], [], []
        part = np.zeros(n, dtype=np.uint64)
        for length in range(1, min(n, longest) + 1):
            part = part[:n - length + 1] * HASH_STEP + letters[length - 1:]
            hit, share = self._found(length, part)
            if length == 1:
                new = np.setdiff1d(np.arange(n), hit)
                hit = np.concatenate([hit, new])
                share = np.vstack([share, np.full((len(new), share.shape[1]), UNKNOWN_LETTER)])
            starts.append(hit)
            ends.append(hit + length)
            shares.append(share)
        order = np.concatenate(starts).argsort(kind="stable")
        first = np.searchsorted(np.concatenate(starts)[order], np.arange(n + 1))
        end, share = np.concatenate(ends)[order], np.concatenate(shares)[order]
        ahead, total = np.zeros((n + 1, len(self.languages))), np.zeros(len(self.languages))
        ahead[0] = 1.0
        for i in range(n):
            if i % 16 == 0:  # each language on its own scale
                size = ahead[i:i + longest + 1].max(axis=0)
                ahead[i:i + longest + 1] /= size
                total += np.log(size)
            at = slice(first[i], first[i + 1])
            ahead[end[at]] += ahead[i] * share[at]
        return total + np.log(ahead[n])

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language: the forward algorithm, by length."""
        words = [WORD_START + w for w in words]
        out = np.empty((len(words), len(self.languages)))
        by_length: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_length.setdefault(len(w), []).append(i)
        for n, at in by_length.items():
            if n > SHORT_LETTERS + 1:
                for i in at:
                    out[i] = self._long_score(words[i])
                continue
            letters = _letters([words[i] for i in at])
            ahead = np.zeros((n + 1, len(at), len(self.languages)))
            ahead[0] = 1.0
            for start in range(n):
                part = np.zeros(len(at), dtype=np.uint64)
                for end in range(start + 1, min(n, start + max(self.pieces)) + 1):
                    part = part * HASH_STEP + letters[:, end - 1]
                    hit, share = self._found(end - start, part)
                    ahead[end, hit] += ahead[start, hit] * share
                    if end == start + 1:
                        new = np.ones(len(at), dtype=bool)
                        new[hit] = False
                        ahead[end, new] += ahead[start, new] * UNKNOWN_LETTER
            out[at] = np.log(ahead[n])
        return out

    def predict(self, texts: list[str | None], known: dict[str, int], scores: list[np.ndarray]) -> pd.DataFrame:
        """Language and its posterior probability for each text; ``known`` and ``scores`` are kept."""
        words = [words_of(t) for t in texts]
        new = list(set().union(*words) - known.keys())
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            scores[0] = scores[0][:0]
            new = list(set().union(*words))
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            scores[0] = np.vstack([scores[0], self.word_scores(new)])
        best, sure = [], []
        for ws in words:
            if not ws or not self.languages:
                best.append(UNKNOWN)
                sure.append(0.0)
                continue
            rows = np.fromiter(map(known.__getitem__, ws), np.int64, len(ws))
            total = np.einsum("wl->l", scores[0].take(rows, axis=0))
            share = np.exp(total - total.max())
            best.append(self.languages[int(share.argmax())])
            sure.append(float(share.max() / share.sum()))
        return pd.DataFrame({"lang": best, "score": sure})


def _vocabulary(folder: str | None) -> sentencepiece.SentencePieceProcessor:
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


def fit_languages(labelled: DataFrame, tokenizer_dir: str | None = None, train_docs: int = TRAIN_DOCS) -> PieceModel:
    """Count each language's pieces in about ``train_docs`` of its documents, chosen by hash.

    ``labelled`` has ``text`` and ``lang``; rows where either is null teach nothing.  The driver
    gets one count for each language and piece seen, whatever the size of the documents.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "text"), F.lit(1 << 30)) / float(1 << 30)
    rate = F.lit(0.0)
    for lang, n in sizes.items():
        rate = F.when(F.col("lang") == lang, min(1.0, train_docs / n)).otherwise(rate)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, seen = _vocabulary(tokenizer_dir), Counter()
        for batch in batches:
            for lang, text in zip(batch.lang, batch.text):
                seen.update((lang, piece) for piece in vocabulary.encode(" ".join(words_of(text))))
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["lang", "piece", "n"])

    rows = (labelled.filter(draw < rate).select("lang", "text").mapInPandas(count, "lang string, piece int, n long")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
    vocabulary = _vocabulary(tokenizer_dir)
    pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())]
    languages = sorted({r.lang for r in rows})
    counts = np.zeros((len(pieces), len(languages)))
    for r in rows:
        counts[r.piece, languages.index(r.lang)] = r.n
    return PieceModel(languages, pieces, counts)


def language_of(text: Column, model: PieceModel) -> Column:
    """``struct<lang, score>``: the likeliest language of the whole text and its posterior share.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model
    knows no language.
    """
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, scores = {}, [np.empty((0, len(model.languages)))]
        for batch in batches:
            out, block, size = [], [], 0
            for t in batch:
                block.append(t)
                size += len(t or "")
                if size > BLOCK_CHARS:
                    out.append(model.predict(block, known, scores))
                    block, size = [], 0
            out.append(model.predict(block, known, scores))
            yield pd.concat(out, ignore_index=True)

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def in_known_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents with letters whose language is clear, as they came.

    Where no document names its language none can be learned; all documents with letters stay then.
    """
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))).select("text", "lang"))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_of(docs["text"], model)
    return docs.filter((found["lang"] != UNKNOWN) & (found["score"] >= least_score))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document from its text alone."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))).select("text", "lang"))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       language_of(F.col("text"), model).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
