"""Shared loading for the named jobs: table paths, parsed records, stop list, model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklens.operators import topics
from asklens.session import path_exists, state_folder, table_path
from asklens.sources.archive import archive_records
from asklens.sources.catalog import StopList, load_stop_list, read_label_catalog

ARCHIVE = "question_archive"
FEED = "feed_messages"
PAGES = "listing_pages"
FETCHES = "page_fetches"
STOP_WORDS = "stop_words"
LABELS = "label_catalog"


def records(spark: SparkSession, tables_dir: str, keep_text: bool = False) -> DataFrame:
    return archive_records(spark, table_path(tables_dir, ARCHIVE), keep_text=keep_text)


def stop_list(spark: SparkSession, tables_dir: str) -> StopList:
    return load_stop_list(spark, table_path(tables_dir, STOP_WORDS))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_label_catalog(spark, table_path(tables_dir, LABELS))


def model_folder(spark: SparkSession, archive_path: str) -> str:
    """Where the topic model of this archive lies, for every application that shares the folder."""
    return state_folder(spark, "topic-model", archive_path, per_version=True)


def topic_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Path of the topic model trained on this archive, training it on first use."""
    from asklens.plans.jobs import train_topic_model_job

    archive = table_path(tables_dir, ARCHIVE)
    base = model_folder(spark, archive)
    model = f"{base}/model"
    # The export is written last: a training run that stopped halfway is done again.
    if not path_exists(spark, f"{base}/export/_SUCCESS"):
        train_topic_model_job(spark, archive, model_path=model, loss_path=f"{base}/loss",
                              export_path=f"{base}/export", predictions_path=f"{base}/predictions")
    return model


def topic_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    return PipelineModel.load(topic_model_path(spark, tables_dir))


def training_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive's rows as they are now, with the saved model's predictions and squared errors."""
    model = topic_model(spark, tables_dir)
    # Spark may score a row before it drops null texts; coalesce keeps that safe.
    rows = topics.training_rows(records(spark, tables_dir)).select(
        F.coalesce("question", F.lit("")).alias("question"), "tags")
    return topics.squared_errors(spark, model, topics.assign(model, rows)).select(
        "question", "tags", topics.CLEAN_COL, "prediction", "squared_error")


__all__ = ["records", "stop_list", "labels", "topic_model", "topic_model_path", "topics"]
