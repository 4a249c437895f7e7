"""Streaming deduplication."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null integer `key`, regardless of how late duplicates arrive.

    Spark shuffles every row to the task that holds its key's state. Each Arrow batch is therefore
    deduplicated before the shuffle, so that a heavily duplicated key does not overload that task.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(
        lambda batches: map(deduplicate_batch, batches), stream_df.schema
    ).dropDuplicates([key])
