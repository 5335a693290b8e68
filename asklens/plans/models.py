"""Named jobs for TF-IDF terms and the topic model, each a function of (spark, tables_dir)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from asklens.functions.text import split_words
from asklens.operators import tfidf, topics
from asklens.operators.words import count_by, tag_occurrences, top_per_group
from asklens.plans import common, jobs
from asklens.session import state_folder, table_path
from asklens.sinks import snapshot_overwrite
from asklens.sinks.versions import next_version, release
from asklens.sources.feed import ARCHIVE_TOPIC, feed_records, read_feed


# DuckDB SQL over the label_catalog table stating exactly what
# ``label_catalog_entries`` returns; the tests compare the two.
LABEL_CATALOG_ENTRIES_SQL = r"""
SELECT DISTINCT ON (prediction)
       CAST(regexp_extract(line, '^\s*(\d+):(.*?) \((.*)\)\s*$', 1) AS INTEGER) AS prediction,
       regexp_extract(line, '^\s*(\d+):(.*?) \((.*)\)\s*$', 2) AS label_text,
       regexp_extract(line, '^\s*(\d+):(.*?) \((.*)\)\s*$', 3) AS description
FROM label_catalog WHERE regexp_matches(line, '^\s*(\d+):(.*?) \((.*)\)\s*$')
ORDER BY prediction, label_text, description
"""


def _terms(spark: SparkSession, tables_dir: str):
    recs = common.records(spark, tables_dir)
    docs = tfidf.documents(recs, common.stop_list(spark, tables_dir), keep=("question",))
    n_docs = recs.count()
    return docs, n_docs


def term_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capped vocabulary with document frequency, occurrences and index."""
    docs, _ = _terms(spark, tables_dir)
    return tfidf.vocabulary(tfidf.term_statistics(docs))


def document_term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's TF-IDF weight for every vocabulary word it contains."""
    docs, n = _terms(spark, tables_dir)
    vocab = tfidf.vocabulary(tfidf.term_statistics(docs))
    return tfidf.document_weights(docs, vocab, n)


def question_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most distinctive vocabulary words of each question."""
    docs, n = _terms(spark, tables_dir)
    vocab = tfidf.vocabulary(tfidf.term_statistics(docs))
    return tfidf.top_keywords(tfidf.document_weights(docs, vocab, n))


def hashed_term_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token the topic model sees, with its hash bucket and occurrences."""
    return topics.hashed_tokens(topics.training_rows(common.records(spark, tables_dir)))


def train_topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save, report and export the topic model; ``(question, prediction)`` per row.

    The model is saved, over any earlier one, where the scoring and report
    jobs of this archive look for it, so they reuse it instead of refitting.
    """
    archive = table_path(tables_dir, common.ARCHIVE)
    base = common.model_folder(spark, archive)
    return jobs.train_topic_model_job(
        spark, archive, model_path=f"{base}/model",
        loss_path=f"{base}/loss", export_path=f"{base}/export",
        predictions_path=f"{base}/predictions")


def label_question_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived questions scored with the saved model and named from the catalogue."""
    return jobs.label_topics_job(
        spark, table_path(tables_dir, common.ARCHIVE), common.topic_model_path(spark, tables_dir),
        table_path(tables_dir, common.LABELS),
        next_version(spark, state_folder(spark, "labelled", table_path(tables_dir, common.ARCHIVE))))


def label_catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label catalogue parsed into id, name and description."""
    return common.labels(spark, tables_dir)


def cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero bucket weights of each centre of the saved model."""
    return topics.center_weights(spark, common.topic_model(spark, tables_dir))


def topic_model_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squared errors against the saved centres, with k and rows."""
    target = common.topic_model_path(spark, tables_dir).rsplit("/", 1)[0] + "/loss"
    snapshot_overwrite(topics.loss(common.training_predictions(spark, tables_dir), topics.K), target)
    return spark.read.parquet(target)


def question_cluster_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training question with its cluster and squared distance to that centre."""
    return common.training_predictions(spark, tables_dir).select(
        "question", "prediction", "squared_error")


def cluster_sizes_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled questions per cluster with the cluster's catalogue name."""
    labelled = jobs.labelled_questions(
        spark, table_path(tables_dir, common.ARCHIVE), common.topic_model_path(spark, tables_dir),
        table_path(tables_dir, common.LABELS))
    return labelled.groupBy("prediction", "label_text").agg(
        F.count(F.lit(1)).alias("questions"))


def cluster_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words of each cluster (clustering tokens, stop words dropped)."""
    rows = common.training_predictions(spark, tables_dir)
    stop = common.stop_list(spark, tables_dir)
    tokens = F.filter(split_words(F.col(topics.CLEAN_COL)), lambda t: t != "")
    occ = rows.select("prediction", F.explode(tokens).alias("word"))
    if stop.words:
        occ = occ.where(~F.col("word").isin(sorted(stop.words)))
    return top_per_group(count_by(occ, ["prediction", "word"]), "prediction", 10)


def cluster_tag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised tag occurrences per cluster."""
    rows = common.training_predictions(spark, tables_dir)
    occ = tag_occurrences(rows, normalize=True, keep=("prediction",))
    return count_by(occ, ["prediction", "tag"])


def cluster_representative_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five distinct questions closest to each centre."""
    rows = common.training_predictions(spark, tables_dir)
    best = rows.groupBy("prediction", "question").agg(F.min("squared_error").alias("squared_error"))
    w = Window.partitionBy("prediction").orderBy(F.col("squared_error").asc(), F.col("question").asc())
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
    return ranked.select("prediction", F.col("rank").cast("int"), "question", "squared_error")


def kmeans_k_sweep(spark: SparkSession, tables_dir: str, ks: range = range(2, 21), at_once: int = 4) -> DataFrame:
    """Loss of the topic model for each k, recomputed against the final centres.

    Features are computed once and persisted for all fits, of which several run at a time.
    """
    rows = topics.training_rows(topics.spread(common.records(spark, tables_dir).select("question")))
    feats = Pipeline(stages=topics.feature_stages()).fit(rows)
    featurised = feats.transform(rows).select(topics.FEATURES_COL).persist(
        StorageLevel.MEMORY_AND_DISK)

    def fit(k: int) -> tuple:
        km = topics.fit_kmeans(featurised, k=k)
        errs = topics.squared_errors(spark, PipelineModel(stages=[km]), km.transform(featurised))
        r = topics.loss(errs, k).first()
        return k, r["rows"], r["loss"]

    try:
        featurised.count()
        with ThreadPoolExecutor(at_once) as pool:
            out = list(pool.map(inheritable_thread_target(spark)(fit), ks))
    finally:
        featurised.unpersist()
    return spark.createDataFrame(out, "k int, rows bigint, loss double")


def _retrain(spark: SparkSession, tables_dir: str) -> str:
    """Fit a candidate on the archive and the archive topic's messages; the folder that holds it."""
    archive = table_path(tables_dir, common.ARCHIVE)
    recent = feed_records(read_feed(spark, table_path(tables_dir, common.FEED)).where(
        F.col("topic") == ARCHIVE_TOPIC)).select("question")
    rows = common.records(spark, tables_dir).select("question").unionByName(recent)
    target = next_version(spark, state_folder(spark, "topic-model-candidate", archive))
    jobs.retrain_topic_model_job(spark, rows, common.topic_model_path(spark, tables_dir),
                                 table_path(tables_dir, common.LABELS), target)
    release(spark, target)
    return target


def retrain_topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the topic model with the messages archived since; a row for each cluster of the candidate."""
    return spark.read.parquet(f"{_retrain(spark, tables_dir)}/report")


def cluster_assignment_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions whose topic changes if the served model gives way to one retrained on all messages so far."""
    candidate = _retrain(spark, tables_dir)
    return jobs.compare_topic_models_job(spark, table_path(tables_dir, common.ARCHIVE),
                                         common.topic_model_path(spark, tables_dir), f"{candidate}/model",
                                         f"{candidate}/comparison")
