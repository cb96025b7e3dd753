"""Select labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.operators.sampling import bounded_sample

_SEED = 0


def is_held_out() -> Column:
    """Return true for the fixed third of ids held out for evaluation; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a hash-based sample of at most ``max_examples`` ids.

    Rows with a null id, label or text are dropped. If an id has several labels, the highest is used.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    max_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled = F.broadcast(bounded_sample(max_labels, "doc_id", max_examples, _SEED))
    return (
        docs.select("doc_id", "text")
        .dropna()
        .join(sampled, "doc_id")
        .select("text", "label")
    )
