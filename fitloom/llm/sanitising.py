"""Information-theoretic sanitisation (Sánchez and Batet, 2016), with built-in functions only.

Masking an identifier is of little use if the words around it give it away. Each identifier is a protected *entity* e,
whose information content is -log p(e). A term t discloses the share

    PMI(e; t) / IC(e)  =  log(p(e, t) / (p(e) p(t))) / -log p(e)

of it, where p counts the documents of the whole corpus. The share is 1 for a term that never occurs without the
entity. In a document that mentions the entity, a word at or above the threshold is *generalised* to its first letters
if those stay below it, and is *removed* otherwise. A document that mentions no entity is left as it is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode_outer,
    expr,
    inline,
    isnull,
    lead,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from fitloom.llm.personal_data import (
    PII_PATTERNS,
    SpanPattern,
    find_spans,
    contains_any_span,
)
from fitloom.llm.tables import as_column, unpack_row_struct, text_or_empty
from fitloom.plans.lineage import materialise_to_parquet

MAX_DISCLOSURE = 0.95
GENERALISED_PREFIX_LENGTH = 3
WORD = SpanPattern("term", r"[\p{L}\p{M}\p{N}]++")


def sanitise(
    docs: DataFrame,
    kinds: Sequence[SpanPattern] = PII_PATTERNS,
    max_disclosure: float = MAX_DISCLOSURE,
    text: str = "text",
) -> DataFrame:
    """`docs` with their `spans`, by kind and then start, and the `sanitised` text.

    A span has a `kind`, which is `term` for a disclosing word, and a `start` and exclusive `end` in code points.
    In the sanitised text an identifier becomes `[EMAIL]` and so on, a generalised word `abc*` and a removed one `*`.
    Every word of a text with an identifier is scored, wherever it stands, so one that no other text holds is masked.
    A null or empty text has no spans and stays as it is. Equal texts get equal results, whatever their ids.
    """
    valid = make_valid_utf8(text_or_empty(text))
    keyed = docs.select(
        struct("*").alias("_row"),
        unhex(sha2(valid, 256)).alias("text_key"),
        valid.alias("text"),
    )
    mentioning = keyed.filter(contains_any_span(col("text"), kinds)).groupBy(
        "text_key", "text"
    )
    texts = materialise_to_parquet(
        mentioning.agg(expr("count(*) AS copies")), "personal-texts"
    )
    identifiers = materialise_to_parquet(
        find_spans(texts.drop("copies"), kinds), "identifiers"
    )
    mentions = _build_entity_mentions(texts, identifiers)
    suspects = _get_single_text_entity_terms(texts, mentions).unionByName(
        _get_multi_text_entity_terms(texts, mentions)
    )
    risky = _with_disclosure(suspects, keyed.select("text")).filter(
        col("share") >= max_disclosure
    )
    terms = _find_term_spans(
        texts,
        materialise_to_parquet(
            risky.select("text_key", "term").distinct(), "disclosing-terms"
        ),
        len(kinds),
    )
    spans = identifiers.withColumn(
        "mask", expr("concat('[', upper(kind), ']')")
    ).unionByName(terms)
    found = keyed.drop("text").join(
        materialise_to_parquet(_aggregate_spans_by_text(spans), "personal-spans"),
        "text_key",
        "left",
    )
    return unpack_row_struct(
        found.select(
            "_row",
            coalesce("spans", array()).alias("spans"),
            _apply_edits(col("_row")[text], col("edits")).alias("sanitised"),
        )
    )


def _generalise_word(word: Column) -> Column:
    return when(
        length(word) > GENERALISED_PREFIX_LENGTH,
        concat(word.substr(1, GENERALISED_PREFIX_LENGTH), lit("*")),
    )


def _explode_terms(texts: DataFrame) -> DataFrame:
    """In place of `text`, one row for each `term`: its distinct words in lower case and their generalisations."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(WORD.pattern), 0))
    terms = array_union("words", array_compact(transform("words", _generalise_word)))
    exploded = texts.withColumn("words", words).withColumn("term", explode_outer(terms))
    return exploded.drop("text", "words").dropna(subset="term")


def _build_entity_mentions(texts: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Each identifier with its text's `copies`, and its `entity` with that one's `entity_docs` and `support` in texts.

    Entities that occur in exactly the same texts are disclosed alike and count as one. That keeps near copies of a
    long list of addresses from pairing every address with every word.
    """
    mentions = (
        identifiers.select("text_key", "kind", "identity")
        .distinct()
        .join(texts.drop("text"), "text_key")
    )
    entities = mentions.groupBy("kind", "identity").agg(
        expr("count(*) AS support"),
        expr("sum(copies) AS entity_docs"),
        expr("bit_xor(xxhash64(text_key)) AS entity"),
    )
    return materialise_to_parquet(
        mentions.join(
            materialise_to_parquet(entities, "entities"), ["kind", "identity"]
        ),
        "mentions",
    )


def _get_single_text_entity_terms(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """The terms of each text that has an entity to itself. Only its copies hold the entity, and they hold `both`."""
    terms = _explode_terms(
        texts.join(mentions.filter("support = 1"), "text_key", "left_semi")
    )
    return terms.selectExpr(
        "text_key", "term", "copies AS entity_docs", "copies AS both"
    )


def _get_multi_text_entity_terms(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """The terms of each text for each entity that it shares with another, and the documents that hold `both`."""
    recurring = mentions.filter("support > 1")
    per_text = recurring.groupBy("text_key").agg(
        collect_set(struct("entity", "entity_docs")).alias("entities")
    )
    terms = _explode_terms(texts.join(per_text, "text_key"))
    pair = ["entity", "term"]
    meetings = materialise_to_parquet(
        terms.select("*", inline("entities")).drop("entities"), "meetings"
    )
    counts = materialise_to_parquet(
        meetings.groupBy(pair).agg(expr("sum(copies) AS both")), "pair-counts"
    )
    return meetings.join(counts, pair).select("text_key", "term", "entity_docs", "both")


def _with_disclosure(suspects: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add the `share` of the entity that the `term` discloses; null for an entity that every document holds."""
    term_docs = materialise_to_parquet(
        _explode_terms(corpus).groupBy("term").agg(expr("count(*) AS term_docs")),
        "term-counts",
    )
    share = 1 - try_divide(
        log(col("term_docs") / col("both")), log(corpus.count() / col("entity_docs"))
    )
    return suspects.join(term_docs, "term").withColumn("share", share)


def _find_term_spans(texts: DataFrame, risky: DataFrame, kind_no: int) -> DataFrame:
    """Every occurrence of the `risky` words of a text, with the `mask` that takes its place."""
    words = find_spans(
        texts.drop("copies").join(risky, "text_key", "left_semi"), [WORD]
    )
    disclosing = words.join(
        risky.toDF("text_key", "identity"), ["text_key", "identity"]
    )
    general = disclosing.withColumn("term", _generalise_word(col("identity")))
    checked = general.join(
        risky.withColumn("is_risky", lit(True)), ["text_key", "term"], "left"
    )
    mask = coalesce(when(isnull("is_risky"), col("term")), lit("*"))
    return checked.withColumns({"mask": mask, "kind_no": lit(kind_no)}).drop(
        "term", "is_risky"
    )


def _aggregate_spans_by_text(spans: DataFrame) -> DataFrame:
    """Each text's `spans`, without words inside identifiers, and its `edits`: the bytes to keep before each mask.

    A word that overlaps an identifier is removed, since its first letters could be part of that.
    """
    in_order = Window.partitionBy("text_key").orderBy("start", desc("end"), "kind_no")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    is_word = col("kind") == WORD.name
    end = col("byte_end")
    covered = zeroifnull(F.max("byte_end").over(earlier))
    is_masked = end > zeroifnull(F.max(when(~is_word, end)).over(earlier))
    overlaps = (col("byte_start") < covered) | (lead("byte_start").over(in_order) < end)
    mask = when(is_word & overlaps, "*").otherwise(col("mask"))
    marked = spans.withColumns(
        {"covered": covered, "is_masked": is_masked, "mask": mask}
    )
    marked = marked.filter(col("is_masked") | ~is_word)
    listed = sort_array(
        collect_list(struct("kind_no", struct("kind", "start", "end").alias("span")))
    )
    edit = when(col("is_masked"), struct("covered", "byte_start", "byte_end", "mask"))
    return marked.groupBy("text_key").agg(
        listed.span.alias("spans"), sort_array(collect_list(edit)).alias("edits")
    )


def _apply_edits(text: Column | str, edits: Column) -> Column:
    def apply(data: Column) -> Column:
        def kept(start: Column, end: Column) -> Column:
            return substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        pieces = transform(
            edits, lambda edit: concat(kept(edit.covered, edit.byte_start), edit.mask)
        )
        return concat_ws(
            "", pieces, kept(array_max(edits.byte_end), octet_length(data))
        )

    # As the argument of a lambda, the text is turned into bytes once instead of once per edit.
    edited = transform(array(make_valid_utf8(as_column(text)).cast("binary")), apply)[0]
    return when(edits.isNull(), as_column(text)).otherwise(edited)
