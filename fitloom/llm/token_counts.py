"""Token counting that keeps token ids local to each task and returns only the counts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from fitloom.llm.batches import flat, lengths_to_offsets, apply_text_udf
from fitloom.llm.chunks import ChunkCache
from fitloom.llm.tables import as_column
from fitloom.llm.vocabularies import TOKEN_ID_DTYPE, Tokenizer


def count_tokens(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Return the token count of the full text, exactly matching the tokenizer library, or 0 for null or empty text.

    Texts are split at boundaries that do not affect tokenization, and the distinct chunks are encoded in batches of
    equal byte size, so long texts cost no more per byte than short ones. Invalid UTF-8 is treated as U+FFFD.
    """

    def create_token_counter() -> Callable[[pa.Array], pa.Array]:
        encoder = tokenizer.load()
        count_chunk_tokens = ChunkCache(
            lambda chunks: pa.array(
                np.diff(flat(encoder.encode(chunks))[1]) // TOKEN_ID_DTYPE.itemsize
            )
        )

        def count_batch_tokens(texts: pa.Array) -> pa.Array:
            chunks, offsets = encoder.cut(texts)
            return pa.array(
                np.diff(
                    lengths_to_offsets(count_chunk_tokens(chunks).to_numpy())[offsets]
                )
            )

        return count_batch_tokens

    return apply_text_udf(
        make_valid_utf8(as_column(text)), create_token_counter, "bigint"
    )
