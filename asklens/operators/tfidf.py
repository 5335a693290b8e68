"""TF-IDF over archived questions, in relational form.

Every archive row is a document, unparsable and null-question rows
included, so ``N`` is the row count.  The text is the letters-only cleaning
with stop words removed.  For each word, ``df`` counts the documents that
contain it and ``cf`` its occurrences; the capped vocabulary keeps words
with ``df >= min_df`` (the empty word never), ordered by ``cf`` descending
then word.  A word's weight in a document is ``tf * ln((N + 1) / (df + 1))``,
and its mean weight over the documents containing it has the closed form
``(cf / df) * ln((N + 1) / (df + 1))``, so no vectors are materialised.

Terms are counted inside each document first, so term statistics come from
one aggregation with partial counts of ``(word, tf)`` rows.  The vocabulary is bounded by its cap, which is what makes it safe
to broadcast for the per-document lookups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asklens.functions.text import clean_letters
from asklens.operators.indexing import global_index
from asklens.sources.catalog import StopList

VOCAB_SIZE = 22_300
MIN_DF = 3


def term_counts(text: Column, stop: StopList) -> Column:
    """The different terms of a cleaned text, stop words left out, each with ``tf``: how often the text has it."""
    dropped = ["", *sorted(stop.words)]

    @F.arrow_udf("array<struct<word:string,tf:bigint>>")
    def counted(texts: pa.Array) -> pa.Array:
        tokens = pc.split_pattern(texts, " ")
        coded = pc.dictionary_encode(tokens.flatten())
        words = len(coded.dictionary)
        kept = ~pc.is_in(coded.dictionary, pa.array(dropped, "string")).to_numpy(zero_copy_only=False)
        row, code = np.repeat(np.arange(len(texts)), np.diff(tokens.offsets.to_numpy())), coded.indices.to_numpy()
        pairs, tf = np.unique((row * words + code)[kept[code]], return_counts=True)
        ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * words)
        terms = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(pairs % max(words, 1))), pa.array(tf, "int64")],
                                           ["word", "tf"])
        return pa.ListArray.from_arrays(pa.array(ends, "int32"), terms)

    return counted(text)


def documents(records: DataFrame, stop: StopList, text_col: str = "question",
              keep: tuple[str, ...] = ("question",)) -> DataFrame:
    """``(doc_id, *keep, terms)``: one document per row with its different terms and their counts.

    ``doc_id`` is unique per row and stable within one run.
    """
    return records.select(F.monotonically_increasing_id().alias("doc_id"), *keep,
                          term_counts(clean_letters(F.col(text_col)), stop).alias("terms"))


def term_runs(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, word, tf)``: each document's different terms and how often it has them."""
    return docs.select(*keep, F.inline("terms"))


def term_statistics(docs: DataFrame) -> DataFrame:
    """``(word, df, cf)`` for every non-empty term."""
    return term_runs(docs).groupBy("word").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))


def vocabulary(stats: DataFrame, vocab_size: int = VOCAB_SIZE, min_df: int = MIN_DF) -> DataFrame:
    """``(index, word, df, cf)``: the capped vocabulary in ``cf`` then word order."""
    cand = stats.where((F.col("df") >= min_df) & (F.col("word") != ""))
    order = [F.col("cf").desc(), F.col("word").asc()]
    indexed = global_index(cand.orderBy(*order).limit(vocab_size), order)
    return (indexed
            .select(F.col("index").cast("int"), "word", "df", "cf"))


def mean_tfidf(vocab: DataFrame, n_docs) -> DataFrame:
    """``(word, avg_tfidf)``: mean weight over the documents containing each word."""
    idf = F.log((F.lit(n_docs) + 1) / (F.col("df") + 1))
    return vocab.select("word", ((F.col("cf") / F.col("df")) * idf).alias("avg_tfidf"))


def document_weights(docs: DataFrame, vocab: DataFrame, n_docs,
                     keep: tuple[str, ...] = ("question",)) -> DataFrame:
    """``(doc_id, *keep, word, tf, tfidf)`` for each vocabulary word of each document.

    Term frequencies are counted inside each document, so documents
    are never shuffled; the vocabulary, which its cap bounds, is broadcast to them.
    """
    joined = term_runs(docs, ("doc_id", *keep)).join(F.broadcast(vocab.select("word", "df")), "word")
    idf = F.log((F.lit(n_docs) + 1) / (F.col("df") + 1))
    return joined.select("doc_id", *keep, "word", "tf", (F.col("tf") * idf).alias("tfidf"))


def top_keywords(weights: DataFrame, n: int = 3, keep: tuple[str, ...] = ("question",)) -> DataFrame:
    """The ``n`` greatest-weight words of each document, ties by word; ``rank`` 1..n."""
    w = Window.partitionBy("doc_id").orderBy(F.col("tfidf").desc(), F.col("word").asc())
    ranked = weights.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("doc_id", *keep, F.col("rank").cast("int"), "word", "tfidf")
