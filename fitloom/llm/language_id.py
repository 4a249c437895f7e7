"""Language identification by Bayesian fusion of a document's text, declared language tag and host.

    posterior  ∝  P(text | language)  ×  P(language | host)  ×  P(language | declared) / P(language)

The host and tag distributions are estimated from the input corpus, using each text's normalised likelihoods as soft
counts. Counts are smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards the corpus
(MacKay and Peto, 1995). An unseen `.de` host therefore starts from the `.de` distribution, and an unreliable language
tag gets little weight. Each text's own contribution is excluded from the counts used to score it (leave-one-out).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from fitloom.llm.language_profiles import (
    UNDETERMINED,
    LanguageProfiles,
    parse_language_code,
)
from fitloom.llm.tables import as_column, unpack_row_struct
from fitloom.operators.joins import lookup_join
from fitloom.plans.lineage import materialise_to_parquet

MIN_CONFIDENCE = 0.8
# Prior strength: the number of texts at which a host, domain, suffix or tag's counts weigh as much as its prior.
PRIOR_TEXTS = 10.0
# The assumed reliability of a declared language before it is updated from the corpus.
DECLARED_LANGUAGE_WEIGHT = 0.9
_MAX_PARENT_DOMAINS = 3


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text: Column | str = "text",
    host: Column | str | None = None,
    declared: Column | str | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add the most probable `language`, its posterior `confidence` and an `accepted` flag to `docs`.

    A text is accepted if its language has a profile and its confidence is at least `min_confidence`. Texts that are
    null, empty or have no letters get `und` with confidence 0. Null or omitted hosts and tags are ignored. Ties go to
    the first language in `profiles.languages`, and duplicate rows are counted separately.
    """
    null_string = lit(None).cast("string")
    n_languages = len(profiles.languages)
    features = docs.select(
        struct("*").alias("_row"),
        (null_string if host is None else lower(as_column(host))).alias("host"),
        (null_string if declared is None else parse_language_code(declared)).alias(
            "declared"
        ),
        profiles.likelihoods(text).alias("shares"),
    )
    language_counts = materialise_to_parquet(
        _sum_language_shares(features, ["host", "declared"], n_languages),
        "language-counts",
    )
    totals = _sum_language_shares(language_counts, [], n_languages).first()[0]
    corpus_prior = lit([(total + 1) / (sum(totals) + n_languages) for total in totals])
    tag_counts = _sum_language_shares(
        language_counts.dropna(subset="declared"), ["declared"], n_languages
    ).toDF("declared", "tag_counts")
    enriched = lookup_join(
        lookup_join(
            features, _count_by_domain(language_counts, n_languages), ["host"], "left"
        ),
        tag_counts,
        ["declared"],
        "left",
    )

    languages = lit(profiles.languages)
    host_probs = coalesce(
        aggregate(
            "zone_counts", corpus_prior.cast("array<double>"), _smooth_leave_one_out
        ),
        corpus_prior,
    )
    boosted_prior = zip_with(
        languages,
        corpus_prior,
        lambda language, prob: prob
        + DECLARED_LANGUAGE_WEIGHT
        * ((language == enriched.declared).cast("int") - prob),
    )
    tag_prior = when(
        array_contains(languages, enriched.declared), boosted_prior
    ).otherwise(corpus_prior)
    tag_probs = coalesce(
        _smooth_leave_one_out(tag_prior, col("tag_counts")), corpus_prior
    )
    factors = arrays_zip(
        "shares",
        host_probs.alias("host"),
        tag_probs.alias("tag"),
        corpus_prior.alias("overall"),
    )
    scored = enriched.select(
        "_row",
        transform(factors, lambda p: p.shares * p.host * p.tag / p.overall).alias(
            "joint"
        ),
    )
    max_score = array_max("joint")
    total = aggregate("joint", lit(0.0), lambda acc, x: acc + x)
    predictions = scored.select(
        "_row",
        languages[(array_position("joint", max_score) - 1).cast("int")].alias(
            "language"
        ),
        zeroifnull(try_divide(max_score, total)).alias("confidence"),
    )
    is_accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= min_confidence
    )
    return unpack_row_struct(predictions.withColumn("accepted", is_accepted))


def identify_pages(
    pages: DataFrame, profiles: LanguageProfiles, url: str = "url", html: str = "html"
) -> DataFrame:
    """Run `identify_languages` on web pages using their visible text, URL host and `<html lang>` attribute."""
    hidden_pattern = r"<(script|style)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)"
    text = regexp_replace(
        as_column(html), rf"(?is){hidden_pattern}|<[^<>]*+>|&#?\w++;", " "
    )
    host = regexp_extract(
        as_column(url), r"^\s*+(?:[\w+.-]*+:?//)?(?:[^/?#@]*+@)?([^/?#:\s]*+)", 1
    )
    declared = regexp_extract(
        as_column(html), r"""(?i)<html\b[^<>]*?\blang\s*+=\s*+["']?([\w-]++)""", 1
    )
    return identify_languages(
        pages, profiles, text, nullif(rtrim(host, lit(".")), lit("")), declared
    )


def _sum_language_shares(
    df: DataFrame, group_cols: Sequence[str], n_languages: int
) -> DataFrame:
    sums = (zeroifnull(F.sum(col("shares")[i])) for i in range(n_languages))
    return df.groupBy(*group_cols).agg(array(*sums).alias("shares"))


def _count_by_domain(language_counts: DataFrame, n_languages: int) -> DataFrame:
    """Return language counts at each domain level of a `host`, from suffix to host. IP addresses have no parents."""
    parent_domains = (
        substring_index("host", ".", -depth)
        for depth in range(1, _MAX_PARENT_DOMAINS + 1)
    )
    domains = when(col("host").rlike("^[0-9.]++$"), array("host")).otherwise(
        array(*parent_domains, "host")
    )
    host_counts = _sum_language_shares(
        language_counts.dropna(subset="host"), ["host"], n_languages
    )
    host_domains = host_counts.select(
        "*", posexplode(array_distinct(domains)).alias("depth", "zone")
    )
    domain_counts = lookup_join(
        host_domains.drop("shares"),
        _sum_language_shares(host_domains, ["zone"], n_languages),
        ["zone"],
    )
    return domain_counts.groupBy("host").agg(
        expr("sort_array(collect_list(struct(depth, shares))).shares AS zone_counts")
    )


def _smooth_leave_one_out(expected: Column, counts: Column) -> Column:
    """Return a group's language distribution, excluding this row's `shares`, smoothed towards the prior `expected`."""
    other_counts = zip_with(
        counts, "shares", lambda count, row_share: greatest(count - row_share, lit(0.0))
    )
    total = aggregate(other_counts, lit(PRIOR_TEXTS), lambda acc, x: acc + x)
    return aggregate(
        array(total),
        expected,
        lambda prior, n: zip_with(
            other_counts, prior, lambda count, p: (count + PRIOR_TEXTS * p) / n
        ),
    )
