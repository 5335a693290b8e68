"""The batch jobs as a data team runs them: read paths, write targets.

Each job reads the archive with its declared schema (never inferring one),
computes its result with the operators, and replaces its snapshot.  Every
function returns the result DataFrame as well, so callers can inspect or
chain it.  ``archive_format`` says how the archive is stored: ``parquet``,
``json`` (the lines that the live archiver writes) or ``records`` (the typed
table of ``store_records_job``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from asklens.operators import records as rec_ops
from asklens.operators import tfidf, topics
from asklens.operators.words import rank_by_count, tag_counts, word_counts
from asklens.sinks import cluster_export, snapshot_keyed, snapshot_overwrite
from asklens.sources.archive import archive_records
from asklens.sources.catalog import UNKNOWN_LABEL, load_stop_list, read_label_catalog


def store_records_job(spark: SparkSession, archive_path: str, target: str,
                      archive_format: str = "parquet") -> DataFrame:
    """Parse the raw archive once and store typed records as Parquet for the batch jobs."""
    snapshot_overwrite(archive_records(spark, archive_path, archive_format), target)
    return spark.read.parquet(target)


def word_count_job(spark: SparkSession, archive_path: str, stop_words_path: str, target: str,
                   fmt: str = "parquet", options: dict | None = None,
                   archive_format: str = "parquet") -> DataFrame:
    """Occurrences of each content word, ranked; replaces the word-count snapshot."""
    stop = load_stop_list(spark, stop_words_path)
    counts = rank_by_count(word_counts(archive_records(spark, archive_path, archive_format), stop), key="word")
    snapshot_overwrite(counts, target, fmt, options)
    return counts


def tag_count_job(spark: SparkSession, archive_path: str, target: str,
                  fmt: str = "parquet", options: dict | None = None,
                  archive_format: str = "parquet") -> DataFrame:
    """Occurrences of each normalised tag, ranked; replaces the tag-count snapshot."""
    counts = rank_by_count(tag_counts(archive_records(spark, archive_path, archive_format)), key="tag")
    snapshot_overwrite(counts, target, fmt, options)
    return counts


def calendar_index(records: DataFrame) -> DataFrame:
    """One record per URL with month, year and month_year of its creation date."""
    latest = rec_ops.latest_per_url(records.select(
        "url", "index_question", "question", "tags", "created_date"))
    return rec_ops.with_calendar(latest).select(
        "url", "question", "tags", "created_date", "month", "year", "month_year")


def calendar_job(spark: SparkSession, archive_path: str, target: str,
                 fmt: str = "parquet", options: dict | None = None,
                 archive_format: str = "parquet") -> DataFrame:
    """Index one record per URL with calendar parts, keyed by URL."""
    index = calendar_index(archive_records(spark, archive_path, archive_format))
    snapshot_keyed(index, target, "url", fmt, options)
    return index


def tfidf_job(spark: SparkSession, archive_path: str, stop_words_path: str,
              target: str | None = None, vocab_size: int = tfidf.VOCAB_SIZE,
              min_df: int = tfidf.MIN_DF, fmt: str = "parquet",
              options: dict | None = None,
              archive_format: str = "parquet", statistics_path: str | None = None) -> DataFrame:
    """Words ranked by mean TF-IDF; the snapshot is written only when a target is given.

    With ``statistics_path`` the counts of all terms are stored too, so that later records can be added to them.
    """
    stop = load_stop_list(spark, stop_words_path)
    recs = archive_records(spark, archive_path, archive_format)
    docs = tfidf.documents(recs, stop, keep=())
    n_docs = recs.count()
    stats = tfidf.term_statistics(docs)
    if statistics_path:
        snapshot_overwrite(stats, statistics_path)
        stats = spark.read.parquet(statistics_path)
    vocab = tfidf.vocabulary(stats, vocab_size, min_df)
    ranked = rank_by_count(tfidf.mean_tfidf(vocab, n_docs), "avg_tfidf", key="word")
    if target:
        snapshot_overwrite(ranked, target, fmt, options)
    return ranked


def train_topic_model_job(spark: SparkSession, archive_path: str, model_path: str,
                          loss_path: str, export_path: str, predictions_path: str | None = None,
                          k: int = topics.K, seed: int = topics.SEED,
                          max_iter: int = topics.MAX_ITER,
                          archive_format: str = "parquet") -> DataFrame:
    """Fit the topic model, save it, write its loss report and export questions by cluster.

    Returns ``(question, prediction)`` for every training row.  With
    ``predictions_path`` the scored training rows (with tags and squared
    error) are also stored, for the cluster reports.
    """
    records = archive_records(spark, archive_path, archive_format).select("question", "tags")
    rows = topics.training_rows(topics.spread(records))
    # The rows are parsed and featurised once; fitting and scoring both read
    # the persisted features.
    features = Pipeline(stages=topics.feature_stages()).fit(rows)
    featurised = features.transform(rows).drop(topics.TOKENS_COL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        km = topics.fit_kmeans(featurised, k=k, seed=seed, max_iter=max_iter)
        model = PipelineModel(stages=[*features.stages, km])
        model.write().overwrite().save(model_path)
        scored = topics.squared_errors(spark, model, km.transform(featurised))
        keep = scored.select("question", "tags", topics.CLEAN_COL, "prediction", "squared_error")
        if predictions_path:
            snapshot_overwrite(keep, predictions_path)
            keep = spark.read.parquet(predictions_path)
    finally:
        featurised.unpersist()
    snapshot_overwrite(topics.loss(keep, k), loss_path)
    cluster_export(keep.select("question", "prediction"), export_path)
    return keep.select("question", "prediction")


def label_topics_job(spark: SparkSession, archive_path: str, model_path: str,
                     catalog_path: str, target: str, catalog_format: str = "parquet",
                     fmt: str = "parquet", options: dict | None = None,
                     archive_format: str = "parquet") -> DataFrame:
    """Score archived questions with the saved model and name each cluster."""
    out = labelled_questions(spark, archive_path, model_path, catalog_path, catalog_format, archive_format)
    snapshot_overwrite(out, target, fmt, options)
    return spark.read.parquet(target) if fmt == "parquet" else out


def labelled_questions(spark: SparkSession, archive_path: str, model_path: str, catalog_path: str,
                       catalog_format: str = "parquet", archive_format: str = "parquet") -> DataFrame:
    """``(question, prediction, label_text)`` for every archived question, by a saved model."""
    model = PipelineModel.load(model_path)
    rows = topics.training_rows(archive_records(spark, archive_path, archive_format)).select("question")
    scored = topics.assign(model, rows).select("question", "prediction")
    labelled = topics.with_labels(scored, read_label_catalog(spark, catalog_path, catalog_format))
    return labelled.select("question", "prediction", "label_text")


def retrain_topic_model_job(spark: SparkSession, records: DataFrame, served_path: str, catalog_path: str,
                            target: str, catalog_format: str = "parquet") -> DataFrame:
    """Fit a candidate beside the served topic model and carry the topic names over to its clusters.

    The served model and its catalogue stay as they are.  Under ``target`` go the candidate
    (``model``), its ``catalog``, ``loss`` and the ``report`` that is returned: for each cluster of the
    candidate the served one that shares most questions with it, one to one, that one's name, and how
    many questions the cluster has, how many agree, and their squared distances to its centre.
    """
    served = PipelineModel.load(served_path)
    rows = topics.training_rows(topics.spread(records.select("question")))
    # As in the first training, the rows are parsed and featurised once, for fitting and for both models' scores.
    features = Pipeline(stages=topics.feature_stages()).fit(rows)
    featurised = features.transform(rows).select("question", topics.FEATURES_COL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        PipelineModel(stages=[*features.stages, topics.fit_kmeans(featurised)]).write().save(f"{target}/model")
        candidate = PipelineModel.load(f"{target}/model")
        scored = topics.score_features(featurised.withColumn("rows", F.lit(1)), served, candidate)
        texts = scored.groupBy([c for c in scored.columns if c != "rows"]).agg(F.sum("rows").alias("rows"))
        snapshot_overwrite(texts, f"{target}/scored")
    finally:
        featurised.unpersist()
    scored = spark.read.parquet(f"{target}/scored")
    clusters = [len(topics.kmeans_stage(m).clusterCenters()) for m in (served, candidate)]
    matched = topics.matched_clusters(scored, max(clusters))
    pairs = [(new, matched[new] if matched[new] < clusters[0] else None) for new in range(clusters[1])]
    names = read_label_catalog(spark, catalog_path, catalog_format).groupBy(
        F.col("prediction").alias("served_prediction")).agg(F.min("label_text").alias("label_text"))
    named = spark.createDataFrame(pairs, "prediction int, served_prediction int").join(
        names, "served_prediction", "left")
    agree = F.col("served_prediction") == F.col("_served")
    counts = scored.withColumnsRenamed({"new_prediction": "prediction", "served_prediction": "_served"})
    report = named.join(counts, "prediction", "left").groupBy("prediction", "served_prediction", "label_text").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("questions"),
        F.coalesce(F.sum(F.when(agree, F.col("rows"))), F.lit(0)).alias("agreeing"),
        F.coalesce(F.sum(F.col("rows") * F.col("squared_error")), F.lit(0.0)).alias("loss"))
    snapshot_overwrite(report.withColumn("label_text", F.coalesce("label_text", F.lit(UNKNOWN_LABEL))).select(
        "prediction", "served_prediction", "label_text", "questions", "agreeing", "loss"), f"{target}/report")
    report = spark.read.parquet(f"{target}/report")
    line = F.format_string("%d:%s (cluster %d of the model before)", "prediction", "label_text", "served_prediction")
    snapshot_overwrite(report.where(F.col("label_text") != UNKNOWN_LABEL).select(line.alias("line")), f"{target}/catalog")
    snapshot_overwrite(report.agg(F.lit(clusters[1]).alias("k"), F.sum("questions").alias("rows"),
                                  F.sum("loss").alias("loss")), f"{target}/loss")
    return report


def compare_topic_models_job(spark: SparkSession, archive_path: str, served_path: str, candidate_path: str,
                             target: str, archive_format: str = "parquet") -> DataFrame:
    """Questions whose topic changes if one saved model gives way to another; neither is trained.

    The share of archived questions that change is stored under ``target``.
    """
    served, candidate = PipelineModel.load(served_path), PipelineModel.load(candidate_path)
    records = archive_records(spark, archive_path, archive_format)
    snapshot_overwrite(topics.scored_by_both(records, served, candidate), f"{target}/scored")
    scored = spark.read.parquet(f"{target}/scored")
    changed = topics.changed_assignments(
        scored, max(len(topics.kmeans_stage(m).clusterCenters()) for m in (served, candidate)))
    share = changed.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("changed")).join(
        scored.agg(F.sum("rows").alias("rows")))
    snapshot_overwrite(share.withColumn("share", F.col("changed") / F.col("rows")), f"{target}/share")
    return changed


def unparsable_job(spark: SparkSession, archive_path: str, target: str,
                   archive_format: str = "parquet") -> DataFrame:
    """Quarantine archive rows that are not one JSON object."""
    from asklens.sources.archive import read_archive

    bad = rec_ops.unparsable_rows(read_archive(spark, archive_path, archive_format))
    snapshot_overwrite(bad, target)
    return spark.read.parquet(target)


#: Each snapshot of ``batch_refresh_job`` with the SQL control sum that its report gives.
REFRESH_TOTALS = {
    "records": "count(question)",
    "word_counts": "sum(count)",
    "tag_counts": "sum(count)",
    "calendar_index": "count(month_year)",
    "distinctive_words": "sum(avg_tfidf)",
}


def batch_refresh_job(spark: SparkSession, archive_path: str, stop_words_path: str, target: str,
                      archive_format: str = "parquet") -> DataFrame:
    """Parse the archive once, rebuild every serving snapshot from the typed records, and report.

    Snapshots go under ``target``, each in a folder of its own name, over the earlier ones.  The
    report has ``(snapshot, rows, total)``, read back from what was stored.
    """
    store_records_job(spark, archive_path, f"{target}/records", archive_format)
    snapshots_from_records(spark, stop_words_path, target)
    reports = [spark.read.parquet(f"{target}/{name}").agg(
        F.lit(name).alias("snapshot"), F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.expr(total).cast("double"), F.lit(0.0)).alias("total"))
        for name, total in REFRESH_TOTALS.items()]
    return reduce(DataFrame.unionByName, reports)


def snapshots_from_records(spark: SparkSession, stop_words_path: str, target: str) -> None:
    """Write the four serving snapshots under ``target`` from the typed records stored there."""
    stored = {"archive_path": f"{target}/records", "archive_format": "records"}
    word_count_job(spark, stop_words_path=stop_words_path, target=f"{target}/word_counts", **stored)
    tag_count_job(spark, target=f"{target}/tag_counts", **stored)
    calendar_job(spark, target=f"{target}/calendar_index", **stored)
    tfidf_job(spark, stop_words_path=stop_words_path, target=f"{target}/distinctive_words",
              statistics_path=f"{target}/term_statistics", **stored)


def refresh_with_added_records(spark: SparkSession, stop_words_path: str, earlier: str, added: DataFrame,
                               target: str) -> None:
    """Write under ``target`` what a refresh of the records under ``earlier`` and the added ones would give.

    Words, tags and terms are counted in the added records only, and their counts joined to the earlier
    ones, which must come from the same stop list.
    """
    snapshot_overwrite(added, f"{target}/added")
    added = archive_records(spark, f"{target}/added", "records")
    snapshot_overwrite(archive_records(spark, f"{earlier}/records", "records").unionByName(added), f"{target}/records")
    records = archive_records(spark, f"{target}/records", "records")
    stop = load_stop_list(spark, stop_words_path)

    def summed(name: str, counts: DataFrame, key: str) -> DataFrame:
        both = spark.read.parquet(f"{earlier}/{name}").unionByName(counts)
        return both.groupBy(key).agg(*[F.sum(c).alias(c) for c in counts.columns if c != key])

    snapshot_overwrite(rank_by_count(summed("word_counts", word_counts(added, stop), "word"), key="word"),
                       f"{target}/word_counts")
    snapshot_overwrite(rank_by_count(summed("tag_counts", tag_counts(added), "tag"), key="tag"), f"{target}/tag_counts")
    snapshot_keyed(calendar_index(records), f"{target}/calendar_index", "url")
    terms = tfidf.term_statistics(tfidf.documents(added, stop, keep=()))
    snapshot_overwrite(summed("term_statistics", terms, "word"), f"{target}/term_statistics")
    vocab = tfidf.vocabulary(spark.read.parquet(f"{target}/term_statistics"))
    snapshot_overwrite(rank_by_count(tfidf.mean_tfidf(vocab, records.count()), "avg_tfidf", key="word"),
                       f"{target}/distinctive_words")


#: The key of each serving snapshot.
SNAPSHOT_KEYS = {"word_counts": "word", "tag_counts": "tag", "calendar_index": "url", "distinctive_words": "word"}


def release_report(spark: SparkSession, served: str, new: str) -> DataFrame:
    """Rows of each serving snapshot in two releases, and the keys added, removed and changed.

    A null key is a key.  Mean weights count as changed if they move by more than a billionth.
    """
    def compare(name: str, key: str) -> DataFrame:
        sides = []
        for new_side, path in enumerate((served, new)):
            rows = spark.read.parquet(f"{path}/{name}")
            sides.append(rows.select(F.col(key).alias("key"), F.lit(new_side == 1).alias("new"),
                                     F.struct(*[c for c in rows.columns if c != key]).alias("value")))
        keys = sides[0].unionByName(sides[1]).groupBy("key").agg(
            F.max(F.when(~F.col("new"), F.col("value"))).alias("old"), F.max(F.when(F.col("new"), F.col("value"))).alias("now"))
        same = F.col("old").eqNullSafe(F.col("now"))
        if name == "distinctive_words":
            same = F.abs(F.col("old.avg_tfidf") - F.col("now.avg_tfidf")) <= 1e-9 * F.abs("old.avg_tfidf")
        old, now = F.col("old").isNotNull(), F.col("now").isNotNull()
        return keys.agg(F.lit(name).alias("snapshot"), F.count_if(old).alias("served_rows"),
                        F.count_if(now).alias("new_rows"), F.count_if(~old).alias("added"),
                        F.count_if(~now).alias("removed"), F.count_if(old & now & ~same).alias("changed"))

    return reduce(DataFrame.unionByName, [compare(name, key) for name, key in SNAPSHOT_KEYS.items()])


__all__ = [n for n in dir() if n.endswith("_job")] + [
    "calendar_index", "refresh_with_added_records", "release_report", "snapshots_from_records"]
