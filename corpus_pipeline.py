"""Turn raw documents into training sequences: language ID, two deduplication passes, PII masking and packing.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last return the
documents schema. Irregular rows are handled as described in `fitloom.llm`, and extra columns are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fitloom.llm.batches import limit_arrow_batch_size
from fitloom.llm.language_id import identify_languages
from fitloom.llm.language_profiles import UNDETERMINED, LanguageProfiles
from fitloom.llm.packing import pack_documents
from fitloom.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, TOKENIZER_FILE
from fitloom.llm.repeats import remove_repeats
from fitloom.llm.sanitising import sanitise
from fitloom.llm.simhash import drop_near_duplicates
from fitloom.llm.tables import DOCUMENTS
from fitloom.llm.vocabularies import Tokenizer
from fitloom.plans.lineage import materialise_to_parquet


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the detected language, dropping documents with no letters or no confident match.

    Language profiles are built from the labels in `docs`. If there are no labels, all documents are kept.
    """
    limit_arrow_batch_size(spark)
    profiles = LanguageProfiles(docs)
    if profiles.languages == [UNDETERMINED]:
        return _to_documents_schema(docs)
    identified_df = identify_languages(docs, profiles, host="source").filter("accepted")
    return _to_documents_schema(identified_df.withColumn("lang", col("language")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping a single row with the lowest id from each cluster of near-duplicates."""
    return drop_near_duplicates(_to_documents_schema(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 100 bytes or more, and drop any document this leaves empty."""
    return _to_documents_schema(
        remove_repeats(docs).filter("size(spans) = 0 OR text != ''")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the words that disclose them. No documents are dropped."""
    return _to_documents_schema(sanitise(docs).withColumn("text", col("sanitised")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return pack_documents(
        docs, Tokenizer(spark, TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory, materialising each stage's output to Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _to_documents_schema(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENTS.columns
    )
