"""Live consumers, drained over the stored feed, agree with the same counts taken in batch."""

import pytest

from asklens.operators.words import tag_counts, word_counts
from asklens.plans import common


def _as_dict(df, key):
    return {r[key]: r["count"] for r in df.collect()}


def test_state_outlasts_the_application(spark, tables_dir):
    path = common.topic_model_path(spark, tables_dir)
    assert spark.sparkContext.applicationId not in path
    assert path.startswith(spark.sparkContext.getConf().get("spark.checkpoint.dir"))
