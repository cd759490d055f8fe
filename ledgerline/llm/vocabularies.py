"""Tokenizer files, read once by the driver and sent to the executors as they are."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in the given folder, or else in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_file(spark: SparkSession, path: str) -> Broadcast:
    """The file's bytes on every executor. Vocabularies have a few megabytes, whatever the data."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
