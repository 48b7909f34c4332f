"""Identify a page's language by combining its text, markup and URL with Bayes' rule.

    posterior(language) ~ P(text | language) * P(declared | language) * prior(language | host)

The markup and URL factors are estimated from the corpus. Each page contributes a *vote*, its
text-only posterior, and the votes are aggregated to estimate:

- how often each language is declared as each other language
- the language distribution of each host, domain and suffix (such as ``fr``). Each level is smoothed
  towards its parent, and the suffix towards the whole corpus, so a new host falls back to its domain.
  Estimates are leave-one-out: each level excludes the child it is a prior for, down to the page itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.llm.addresses import normalize_host, url_host
from civicmill.llm.language_profiles import (
    UNDETERMINED,
    LanguageProfiles,
    log_likelihoods,
)
from civicmill.operators.columns import alias_columns
from civicmill.operators.joins import Lookup
from civicmill.sources.scratch import store, materialize_with_metrics

BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)

# Prior probability that a declared language is correct, before updating with corpus counts.
DECLARATION_ACCURACY = 0.8


def with_page_evidence(pages: DataFrame) -> DataFrame:
    """Add ``text`` (the ``html`` without markup or boilerplate), the ``declared`` language and the ``host``.

    Missing or null inputs produce null.
    """
    declarations = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in DECLARED_LANGUAGE_PATTERNS
    )
    evidence_cols = {
        "text": F.regexp_replace("html", BOILERPLATE_PATTERN, " "),
        "declared": F.lower(F.coalesce(*declarations)),
        "host": F.nullif(normalize_host(url_host(F.col("url"))), F.lit("")),
    }
    return pages.withColumns(evidence_cols)


def identify_languages(
    evidence: DataFrame, profiles: LanguageProfiles, prior_strength: float = 5.0
) -> DataFrame:
    """Replace ``text`` with the predicted ``language``, its ``confidence`` and the text-only ``text_language``.

    ``evidence`` has ``text``, ``declared`` and ``host`` columns. Null values are ignored, as are
    declared languages missing from the profiles. ``prior_strength`` is the pseudo-count, in pages,
    of each level's prior, and also caps a host's contribution to its domain.

    A text without letters gets text language ``und``, has no vote and is classified by the other signals.
    Ties are broken alphabetically. Duplicate rows each vote and get the same result. Empty input
    gives empty output. Other columns are preserved unless their names collide with an output column.
    """
    num_languages = len(profiles.languages)
    output_names = ("language", "confidence", "text_language")
    scored = evidence.drop(*output_names).select(
        F.struct("*").dropFields("text").alias("row"),
        "host",
        F.when(F.col("declared").isin(*profiles.languages), F.col("declared")).alias(
            "declared"
        ),
        log_likelihoods(evidence.sparkSession, profiles, F.col("text")).alias(
            "of_text"
        ),
    )
    has_text = F.array_min("of_text") < 0
    page_votes = scored.withColumn(
        "vote",
        F.when(has_text, _softmax(F.col("of_text"))).otherwise(
            F.lit([0.0] * num_languages)
        ),
    )
    page_votes, corpus_metrics = materialize_with_metrics(
        page_votes, "votes", votes=_sum_vote_arrays(F.col("vote"), num_languages)
    )
    corpus_prior = _normalize(F.lit([votes + 1.0 for votes in corpus_metrics["votes"]]))

    joined = _build_host_priors(
        page_votes, corpus_prior, num_languages, prior_strength
    ).join(page_votes, spread_by="of_text")
    joined = _build_declaration_likelihoods(
        page_votes, profiles, corpus_metrics["votes"], prior_strength
    ).join(joined, spread_by="of_text")
    prior = F.coalesce(
        _smooth_votes(
            _subtract_votes("of_host", "vote"), F.col("above_host"), prior_strength
        ),
        corpus_prior,
    )
    context_log_probs = F.zip_with(
        prior,
        F.coalesce("of_declared", F.lit([1.0] * num_languages)),
        lambda p, q: F.log(p * q),
    )
    joined = joined.withColumn(
        "joint",
        F.zip_with(
            "of_text",
            context_log_probs,
            lambda text_score, context_score: text_score + context_score,
        ),
    )

    def argmax_language(scores_col: str) -> Column:
        return F.element_at(
            F.lit(list(profiles.languages)),
            F.array_position(scores_col, F.array_max(scores_col)).cast("int"),
        )

    text_language = F.when(has_text, argmax_language("of_text")).otherwise(UNDETERMINED)
    output_cols = (
        argmax_language("joint"),
        F.array_max(_softmax(F.col("joint"))),
        text_language,
    )
    return joined.select(
        "row.*", *alias_columns(**dict(zip(output_names, output_cols)))
    )


def _build_host_priors(
    page_votes: DataFrame,
    corpus_prior: Column,
    num_languages: int,
    prior_strength: float,
) -> Lookup:
    """Build a lookup of each host's votes and its prior, estimated from other hosts in its domain and suffix."""

    def contribution_to_parent(votes_col: str) -> Column:
        return _scale_array(
            F.col(votes_col),
            prior_strength / (_array_sum(F.col(votes_col)) + prior_strength),
        )

    def sum_votes_by(df: DataFrame, key_col: str, votes: Column) -> DataFrame:
        return (
            df.select(key_col, votes.alias("v"))
            .groupBy(key_col)
            .agg(_sum_vote_arrays(F.col("v"), num_languages).alias(f"of_{key_col}"))
        )

    hosts = store(
        sum_votes_by(page_votes.dropna(subset="host"), "host", F.col("vote")), "hosts"
    )
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2))
    domains = store(
        sum_votes_by(hosts, "domain", contribution_to_parent("of_host")), "domains"
    )
    domains = domains.withColumn("suffix", F.substring_index("domain", ".", -1))
    suffixes = Lookup.of(
        sum_votes_by(domains, "suffix", contribution_to_parent("of_domain")), "suffix"
    )

    domain_prior = _smooth_votes(
        _subtract_votes("of_suffix", contribution_to_parent("of_domain")),
        corpus_prior,
        prior_strength,
    ).alias("above_domain")
    domains = suffixes.join(domains, spread_by="domain").select(
        "domain", "of_domain", domain_prior
    )
    hosts = Lookup.of(domains, "domain").join(hosts, spread_by="host")
    host_prior = _smooth_votes(
        _subtract_votes("of_domain", contribution_to_parent("of_host")),
        F.col("above_domain"),
        prior_strength,
    )
    return Lookup.of(
        hosts.select("host", "of_host", host_prior.alias("above_host")), "host"
    )


def _build_declaration_likelihoods(
    page_votes: DataFrame,
    profiles: LanguageProfiles,
    corpus_votes: list[float],
    prior_strength: float,
) -> Lookup:
    """Build a lookup of smoothed P(declared | language) estimates, keyed by declared language."""
    num_languages = len(profiles.languages)
    declared_votes = (
        page_votes.dropna(subset="declared")
        .groupBy("declared")
        .agg(_sum_vote_arrays(F.col("vote"), num_languages).alias("votes"))
    )
    mislabel_prob = (1 - DECLARATION_ACCURACY) / max(num_languages - 1, 1)
    languages = F.lit(list(profiles.languages))
    declared = F.col("declared")
    prior = F.transform(
        languages,
        lambda language: F.when(language == declared, DECLARATION_ACCURACY).otherwise(
            mislabel_prob
        ),
    )
    smoothed_counts = F.zip_with(
        "votes", prior, lambda count, prior_prob: count + prior_strength * prior_prob
    )
    likelihoods = F.zip_with(
        smoothed_counts,
        F.lit(corpus_votes),
        lambda count, total: count / (total + prior_strength),
    )
    return Lookup.of(
        declared_votes.select("declared", likelihoods.alias("of_declared")), "declared"
    )


def _sum_vote_arrays(votes: Column, num_languages: int) -> Column:
    """Sum arrays element-wise across rows, using integer millionths so the result is independent of row order."""
    totals = (F.sum((votes[i] * 1e6 + 0.5).cast("long")) for i in range(num_languages))
    return F.array(*(F.coalesce(total, F.lit(0)) / 1e6 for total in totals))


def _smooth_votes(votes: Column, prior: Column, prior_strength: float) -> Column:
    return _normalize(
        F.zip_with(
            votes, prior, lambda count, prior_prob: count + prior_strength * prior_prob
        )
    )


def _subtract_votes(total_votes: Column | str, excluded_votes: Column | str) -> Column:
    return F.zip_with(
        total_votes,
        excluded_votes,
        lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
    )


def _softmax(logits: Column) -> Column:
    return _normalize(
        F.zip_with(
            logits,
            _repeat_like(logits, F.array_max(logits)),
            lambda logit, max_logit: F.exp(logit - max_logit),
        )
    )


def _normalize(weights: Column) -> Column:
    return _scale_array(weights, 1 / _array_sum(weights))


def _scale_array(values: Column, factor: Column) -> Column:
    return F.zip_with(
        values,
        _repeat_like(values, factor),
        lambda value, multiplier: value * multiplier,
    )


def _repeat_like(values: Column, scalar: Column) -> Column:
    """Repeat ``scalar`` to the length of ``values``, to avoid re-evaluating it per element inside a lambda."""
    return F.array_repeat(scalar, F.size(values))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
