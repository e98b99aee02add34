"""Token counts by source, language and tokenizer, kept up to date from changes.

A batch of changes is summed to signed deltas, which are appended to a ledger; the totals are
the sums of the deltas, so a batch costs as much as its changes, whatever the corpus holds.
A batch has an id and counts once: committing it again does nothing, and if two runs of it get
through at the same time, readers take one of them.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.bpe import Vocabulary, encode
from erpflow.sources.mirror import committed, list_children

KEYS = ("source", "lang", "tokenizer")
_LEDGER = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens`` and the name of the ``tokenizer``."""
    encoded = encode(docs, vocabulary, text_col, "__ids").drop(text_col)
    return (encoded.withColumn("n_tokens", F.expr("cast(octet_length(__ids) div 4 as long)"))
            .withColumn("tokenizer", F.lit(vocabulary.name)).drop("__ids"))


def deltas(changes: DataFrame) -> DataFrame:
    """Signed ``documents`` and ``tokens`` by source, language and tokenizer.

    ``change`` is ``insert``, ``delete`` or ``revise``; a revision has the new count in
    ``n_tokens`` and the old one in ``old_n_tokens``.  A null count is 0, null keys are a group
    of their own, and every row counts, repeated ones too.  Other kinds of change are an error.
    """
    new, old = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("n_tokens", "old_n_tokens"))
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null"))))
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).when(F.col("change") == "revise", 0)
    signed = changes.withColumn("__sign", F.coalesce(sign, unknown.cast("int")))
    return signed.groupBy(*KEYS).agg(F.sum("__sign").cast("long").alias("documents"),
                                     F.sum(F.when(F.col("__sign") == 0, new - old).otherwise(F.col("__sign") * new)).alias("tokens"))


def _attempts(spark: SparkSession, path: str, batch: str) -> list[str]:
    """Finished attempts at a batch: folders in which Spark left its success marker last of all."""
    return [f"{path}/{batch}/{name}" for name in list_children(spark, f"{path}/{batch}") if committed(spark, f"{path}/{batch}/{name}")]


def commit(spark: SparkSession, path: str, batch_id: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the ledger below ``path``; False if it was there already.

    Every attempt has a folder of its own and counts only once it is finished, so a crash on the way
    leaves the ledger as it was and the batch can be committed again.
    """
    batch = f"batch-{quote(batch_id, safe='')}"
    if _attempts(spark, path, batch):
        return False
    deltas(changes).write.parquet(f"{path}/{batch}/{uuid.uuid4().hex}")
    return True


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all batches; groups without documents are gone."""
    # If two attempts at a batch finished at the same time, the first by name counts.
    finished = [_attempts(spark, path, batch)[:1] for batch in list_children(spark, path)]
    paths = [p for found in finished for p in found]
    ledger = spark.read.schema(_LEDGER).parquet(*paths) if paths else spark.createDataFrame([], _LEDGER)
    return (ledger.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))
