"""Bounded samples of labelled texts, to fit models on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Bytes of text in a sample, about; of long texts fewer are drawn.
SAMPLE_BYTES = 64 << 20


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    most: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(text, label) of about `most` labelled documents, or as many as fill `SAMPLE_BYTES`.

    Ids are drawn by their hash, whatever the length of their texts, so every
    source and every label keeps its share, and every label drawn keeps one text
    at least; all labels are used where they are within both limits.  Ids
    labelled more than once count once, by their largest label, and an id on
    several rows gives one text.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
    known = known.groupBy(F.col(id_column).alias("id")).agg(F.max(label).cast("int").alias("label"))
    total = known.count()
    if total > most:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(total)) < most)
    # At most `most` ids and labels: a few hundred kilobytes.
    chosen = F.broadcast(known.limit(most))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text is not null")
    sizes = texts.select("id", F.octet_length("text").alias("size")).join(chosen, "id").groupBy("id", "label").agg(F.max("size").alias("size"))
    drawn = sizes.withColumn("place", F.xxhash64("id", F.lit("place"))).toArrow().sort_by("place")
    size = drawn.column("size").to_numpy().astype(np.int64)
    keep = np.cumsum(size) - size < SAMPLE_BYTES
    keep[np.unique(drawn.column("label").to_numpy(), return_index=True)[1]] = True
    chosen = docs.sparkSession.createDataFrame(drawn.select(["id", "label"]).filter(pa.array(keep)))
    return texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.max("text").alias("text")).select("text", "label")
