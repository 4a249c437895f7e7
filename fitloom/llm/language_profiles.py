"""Text-only language likelihoods, using naive Bayes over hashed byte trigrams of words."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, nullif, regexp_substr, trim

from fitloom.functions.arrow import to_double_lists
from fitloom.llm.batches import apply_text_udf
from fitloom.llm.tables import as_column, to_utf8_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 256
N_BUCKETS = 2**16
_SMOOTHING_WEIGHT = 0.05
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Translation table for UTF-8 bytes that replaces non-letter ASCII characters with spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def parse_language_code(tag: Column | str) -> Column:
    """Extract the lowercase language code from a tag such as `pt-BR`, or null if the tag specifies no language."""
    code = regexp_substr(lower(trim(as_column(tag))), lit("^[a-z]{2,8}(?![a-z])"))
    return nullif(code, lit(UNDETERMINED))


class LanguageProfiles:
    """Per-language trigram frequencies, fitted on the rows of `train_df` whose `label` specifies a language.

    The first entry in `languages` is `UNDETERMINED`. Its trigram distribution is uniform, which makes it the best fit
    for gibberish and for languages without a profile.
    """

    def __init__(self, train_df: DataFrame, label: str = "lang", text: str = "text"):
        valid_df = train_df.select(
            parse_language_code(label).alias("language"),
            to_utf8_bytes(text).alias("text"),
        ).dropna()
        language_codes = sorted(
            row[0]
            for row in valid_df.select("language").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(language_codes) > MAX_LANGUAGES:
            raise ValueError(
                f"the profiles of more than {MAX_LANGUAGES} languages are too large to broadcast"
            )
        self.languages = [UNDETERMINED, *language_codes]
        partial_counts = valid_df.mapInArrow(
            _count_trigrams, "language string, bucket bigint, n bigint"
        )
        totals = (
            partial_counts.groupBy("language", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((N_BUCKETS, len(self.languages)))
        counts[
            totals["bucket"], pc.index_in(totals["language"], pa.array(self.languages))
        ] = totals["n"]
        counts[:, 0] = 1
        probs = (1 - _SMOOTHING_WEIGHT) * counts / np.maximum(
            counts.sum(axis=0), 1
        ) + _SMOOTHING_WEIGHT / N_BUCKETS
        # Each byte appears in three trigrams, so divide by 3 to avoid triple-counting the evidence.
        self._log_shares = train_df.sparkSession.sparkContext.broadcast(
            (np.log(probs) / 3).astype(np.float32)
        )

    def likelihoods(self, text: Column | str) -> Column:
        """Return the full text's likelihood for each of `languages`, normalised to sum to 1 (all 0 if no letters)."""
        return apply_text_udf(text, self._start, "array<double>")

    def _start(self) -> Callable[[pa.Array], pa.Array]:
        log_probs = self._log_shares.value

        def compute_likelihoods(text: bytes) -> np.ndarray:
            buckets, counts = _trigram_counts(text)
            log_likelihoods = counts.astype(np.float64) @ log_probs[buckets]
            unnormalised = np.exp(log_likelihoods - log_likelihoods.max())
            return unnormalised / unnormalised.sum() * (len(buckets) > 0)

        return lambda texts: to_double_lists(
            np.array([*map(compute_likelihoods, texts.to_pylist())])
        )


def _trigram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each byte of every word and return the distinct buckets and their counts."""
    padded = f" {text.decode(errors='ignore').lower()} ".encode().translate(
        _LETTERS_ONLY
    )
    byte_values = np.frombuffer(padded, np.uint8).astype(np.uint32)
    trigrams = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    return np.unique(
        trigrams[byte_values[1:-1] != ord(" ")] * _HASH_MULTIPLIER >> 16,
        return_counts=True,
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(N_BUCKETS, np.int64))
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            buckets, counts = _trigram_counts(text.as_py())
            totals[language][buckets] += counts
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )
