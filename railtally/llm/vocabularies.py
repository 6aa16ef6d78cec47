"""Locate and read the vocabulary files of public tokenizers."""

import os

from pyspark.sql import SparkSession

from railtally.sources import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{directory}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a local file or URI as text. Executors receive the contents by broadcast and don't need the file."""
    return files.read_text(
        spark, path if ":/" in path else f"file://{os.path.abspath(path)}"
    )
