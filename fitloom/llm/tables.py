"""Corpus table definitions and the document keys that identify a document across the steps of a job."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from fitloom.functions.sql_text import quoted
from fitloom.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
EMBEDDINGS = InputTable(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)
PAGES_TABLE = InputTable(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}
)

DOCUMENT_KEY_COLUMNS = ("key_id", "key_hash")
_MAX_ID = 2**63 - 1


def as_column(column: Column | str) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def document_key_columns(doc_id: Column | str, text: Column | str) -> list[Column]:
    """Build the expressions for `DOCUMENT_KEY_COLUMNS`.

    The key is never null, sorts by id and distinguishes different texts that share an id.
    """
    key_exprs = coalesce(as_column(doc_id).cast("bigint"), lit(_MAX_ID)), xxhash64(
        text_or_empty(text)
    )
    return [expr.alias(name) for expr, name in zip(key_exprs, DOCUMENT_KEY_COLUMNS)]


def join_document_results(
    docs: DataFrame, results: DataFrame, doc_id: str, text: str
) -> DataFrame:
    """Left join `docs` with `results` on the document key. `results` must have at most one row per key."""
    return unpack_row_struct(
        _pack_rows_with_key(docs, doc_id, text)
        .join(results, list(DOCUMENT_KEY_COLUMNS), "left")
        .drop(*DOCUMENT_KEY_COLUMNS)
    )


def unpack_row_struct(results: DataFrame) -> DataFrame:
    """Select the input columns packed in the `_row` struct, followed by the columns the operator added."""
    added_columns = [name for name in results.columns if name != "_row"]
    input_columns = [
        name
        for name in results.schema["_row"].dataType.names
        if name.lower() not in added_columns
    ]
    return results.select(
        *(col("_row")[name].alias(name) for name in input_columns), *added_columns
    )


def select_unique_documents(
    docs: DataFrame, keys: DataFrame, doc_id: str, text: str
) -> DataFrame:
    """Return one row of `docs` for each document key in `keys`. Duplicates are dropped before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(
            xxhash64(col("_row").cast("string"))
        )
    )
    deduplicated_docs = (
        _pack_rows_with_key(docs, doc_id, text)
        .withColumn("_copy", row_number)
        .filter("_copy = 1")
    )
    return deduplicated_docs.join(keys.distinct(), list(DOCUMENT_KEY_COLUMNS)).select(
        "_row.*"
    )


def _pack_rows_with_key(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(*document_key_columns(doc_id, text), struct("*").alias("_row"))
