import os
import sys
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (SparkSession.builder.master("local[4]")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
         .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def tables(name: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1) or of the odd-rows copy."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request):
    path = tables(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def archive_texts(tables_dir: str) -> list:
    return list(pd.read_parquet(os.path.join(tables_dir, "question_archive.parquet")).json_str)


def stop_set(tables_dir: str) -> set:
    return set(pd.read_parquet(os.path.join(tables_dir, "stop_words.parquet")).word.dropna())


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}
