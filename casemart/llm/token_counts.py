"""Token counts of whole texts by byte-pair merging, without making token ids."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm import bpe
from casemart.llm.tables import text_or_empty

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def definition(tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Text of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row, whole texts.

    ``tokenizer`` is the text of a tokenizer file.  Null texts count as empty:
    no bytes and no tokens.  A special string inside a text is one token.
    Repeated rows are counted each on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(texts: pd.Series) -> pd.Series:
        known = bpe.load(shared.value)
        return pd.Series([known.count(t) for t in texts], dtype="int64")

    text = text_or_empty(text_col)
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                          F.pandas_udf(count, "long")(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
