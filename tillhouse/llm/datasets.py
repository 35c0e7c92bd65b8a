"""Corpus table readers and the settings shared by the predefined queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.llm.bpe import Vocabulary
from tillhouse.llm.mixing import Marginal

VOCABULARY_FILE = "byte_bpe_50k.json"
# Target size of the training mix, as a fraction of the corpus's tokens.
MIX_FRACTION = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.load(os.path.join(tokenizer_dir, VOCABULARY_FILE))


def training_marginals(topic: Column | str) -> list[Marginal]:
    """Return target marginals that flatten the source distribution most, language less, and topic only slightly."""
    return [
        Marginal(topic, exponent=0.9),
        Marginal("lang", exponent=0.7),
        Marginal("source", exponent=0.5),
    ]
