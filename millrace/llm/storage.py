"""Intermediate tables in the cluster's shared folder, and models sent to all tasks."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from millrace.session import work_path


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back: later steps start
    from the files, so a lost executor costs only its own tasks."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size with the code of its class; tasks read it with ``load_model``."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(model))


def load_model(sent: Broadcast) -> Any:
    return pickle.loads(sent.value)
