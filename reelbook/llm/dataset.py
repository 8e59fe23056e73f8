"""Locate a dataset's corpus tables and tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from reelbook.llm.texts import limit_arrow_batch_size
from reelbook.sources.dataset import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``conversations``, and limit the Arrow batch size for long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file, under ``$TOKENIZER_DIR`` by default. Only the driver reads it."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
