"""Jobs that run each operator on a full corpus table with production settings and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    octet_length,
    sha2,
    size,
    transform,
)

from fitloom.jobs import job
from fitloom.llm.batches import limit_arrow_batch_size
from fitloom.llm.byte_bpe import BytePairCodec
from fitloom.llm.embedding_dedup import find_near_duplicate_vectors
from fitloom.llm.language_id import identify_languages, identify_pages
from fitloom.llm.language_profiles import LanguageProfiles
from fitloom.llm.lm_scoring import score_documents
from fitloom.llm.packing import pack_documents
from fitloom.llm.personal_data import PII_PATTERNS
from fitloom.llm.repeats import remove_byte_spans, find_repeats
from fitloom.llm.sanitising import WORD, sanitise
from fitloom.llm.simhash import find_near_duplicate_groups
from fitloom.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES_TABLE, to_utf8_bytes
from fitloom.llm.token_counts import count_tokens
from fitloom.llm.vocabularies import TOKEN_ID_DTYPE, Tokenizer
from fitloom.plans.execution import repartition_small_input

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
HOLDOUT_MODULUS = 10


@job
def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's near-duplicate count, the minimum id reachable from it, and whether it is kept."""
    return find_near_duplicate_vectors(EMBEDDINGS.read(spark, data_dir))


@job
def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token ids and decoded bytes."""
    codec = BytePairCodec.from_file(spark, RANKS_FILE, tokenizer_dir)
    encoded_df = _read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("token_ids")
    )
    return encoded_df.select(
        "doc_id",
        expr(f"octet_length(token_ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


@job
def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind, and its spans, including sensitive terms, as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pii_kinds = [span_pattern.name for span_pattern in PII_PATTERNS]
    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        size(filter_spans(WORD.name)).cast("bigint").alias("n_terms"),
    )


@job
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under models trained on a 90% split. Null ids are held out."""
    limit_arrow_batch_size(spark)
    is_held_out = (
        crc32(to_utf8_bytes(col("doc_id").cast("string"))) % HOLDOUT_MODULUS == 0
    )
    docs = _read_documents(spark, data_dir).select(
        "doc_id", is_held_out.alias("held_out"), "text"
    )
    return score_documents(docs, docs.filter("NOT held_out")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


@job
def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


@job
def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page, using profiles trained on the documents' labels.

    Each row has either a `doc_id` or a `page_id`. Pages also use their markup and URL; documents use their source as
    the host.
    """
    docs = _read_documents(spark, data_dir)
    profiles = LanguageProfiles(docs)
    result_columns = ["language", "confidence", "accepted"]
    doc_languages = identify_languages(docs, profiles, host="source").select(
        "doc_id", *result_columns
    )
    page_languages = identify_pages(
        repartition_small_input(PAGES_TABLE.read(spark, data_dir)), profiles
    ).select("page_id", *result_columns)
    return doc_languages.unionByName(page_languages, allowMissingColumns=True).select(
        "doc_id", "page_id", *result_columns
    )


@job
def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the token limit."""
    counts_df = _read_documents(spark, data_dir).select(
        "doc_id",
        octet_length(to_utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        count_tokens("text", Tokenizer(spark, TOKENIZER_FILE, tokenizer_dir)).alias(
            "n_tokens"
        ),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


@job
def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece in the training sequences, with a checksum of its token ids."""
    tokenizer = Tokenizer(spark, TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(
        DOCUMENTS.read(spark, data_dir), tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


@job
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes and spans of each document duplicate earlier text, with a digest of the remaining bytes."""
    return find_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(to_utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(remove_byte_spans("text", "spans"), 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(DOCUMENTS.read(spark, data_dir))
