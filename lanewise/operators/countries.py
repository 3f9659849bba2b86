"""Normalize country name variants to canonical names.

The country name dictionary is converted into small hash indexes, so rows are resolved map-side,
without a shuffle. The fuzzy tiers are evaluated only for names that have no exact match.
"""

from functools import cache, lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.text import fold, null_to_unknown, strip_to_null
from lanewise.operators.joins import SkewSpec, lookup, same_names
from lanewise.sources.scratch import materialize

MIN_SIMILARITY = 92


def with_canonical_country(df: DataFrame, country_names: DataFrame) -> DataFrame:
    """Replace `country` with its canonical name or `Unknown`, and add the tier as `matched_by`.

    Match precedence: case-sensitive `alias`, `abbreviation`, `official` name, then `fuzzy`.
    """
    matched = _with_fuzzy_match(_with_exact_match(df, country_names), country_names)
    fuzzy_tier = F.when(F.col("_fuzzy").isNotNull(), "fuzzy").otherwise("none")
    return matched.select(
        *(name for name in df.columns if name != "country"),
        null_to_unknown(F.coalesce("_exact.country", "_fuzzy.country")).alias(
            "country"
        ),
        F.coalesce("_exact.kind", fuzzy_tier).alias("matched_by"),
    )


def with_line_country(lines: DataFrame, country_names: DataFrame) -> DataFrame:
    """Apply `with_canonical_country` to order lines, resolving each distinct spelling only once."""
    spellings = lines.groupBy("country").agg(F.count("*").alias("line_count"))
    spellings = spellings.withColumn("spelling", F.col("country"))
    resolved = materialize(
        with_canonical_country(spellings, country_names), "spellings"
    )
    skew = SkewSpec("line_id", resolved.select("spelling", "line_count"))
    raw_lines = lines.withColumnRenamed("country", "spelling")
    join_key = same_names("spelling")
    joined = lookup(
        raw_lines, resolved.drop("line_count"), join_key, null_is_key=True, skew=skew
    )
    return joined.drop("spelling")


def fuzzy_matches(lines: DataFrame, country_names: DataFrame) -> DataFrame:
    """Return the fuzzy match and line count for each distinct spelling with no exact match."""
    spellings = lines.groupBy(strip_to_null("country").alias("country")).count()
    unmatched = _with_exact_match(spellings, country_names).filter(
        "_name IS NOT NULL AND _exact IS NULL"
    )
    return _with_fuzzy_match(unmatched, country_names).select(
        F.col("_name").alias("raw_name"),
        null_to_unknown("_fuzzy.country").alias("country"),
        F.coalesce("_fuzzy.method", F.lit("none")).alias("method"),
        "_fuzzy.similarity",
        F.col("count").alias("line_count"),
    )


class _CountryIndexes(NamedTuple):
    aliases: DataFrame
    lower_case: DataFrame
    phrases: DataFrame
    candidates: DataFrame


@lru_cache(maxsize=4)
def _build_indexes(country_names: DataFrame) -> _CountryIndexes:
    """Build the query plans for the four indexes, memoized for jobs that match names repeatedly."""

    def filter_by_kind(*kinds: str) -> DataFrame:
        # The dictionary has only a few hundred rows; a single partition avoids a shuffle.
        return country_names.filter(F.col("kind").isin(*kinds)).coalesce(1)

    def build_exact_index(name: str, *kinds: str) -> DataFrame:
        # min(struct) deduplicates entries and prefers abbreviations over official names.
        return (
            filter_by_kind(*kinds)
            .groupBy("spelling")
            .agg(F.expr(f"min(struct(kind, country)) {name}"))
        )

    official_names = filter_by_kind("official").withColumn(
        "folded", _folded("spelling")
    )
    return _CountryIndexes(
        aliases=build_exact_index("_alias", "alias"),
        lower_case=build_exact_index("_lower", "abbreviation", "official"),
        phrases=_unambiguous_phrases(official_names),
        candidates=_candidates_by_length(official_names),
    )


def _with_exact_match(df: DataFrame, country_names: DataFrame) -> DataFrame:
    """Add the stripped `_name` and its `_exact` match as (kind, country)."""
    indexes = _build_indexes(country_names)
    df = df.withColumn("_name", strip_to_null("country"))
    df = lookup(df, indexes.aliases, {"spelling": F.col("_name")})
    df = lookup(df, indexes.lower_case, {"spelling": F.lower("_name")})
    return df.withColumn("_exact", F.coalesce("_alias", "_lower"))


def _with_fuzzy_match(df: DataFrame, country_names: DataFrame) -> DataFrame:
    """Add the `_fuzzy` match as (country, method, similarity) for rows with no `_exact` match."""
    indexes = _build_indexes(country_names)
    df = df.withColumn("_folded", F.when(F.col("_exact").isNull(), _folded("_name")))
    df = lookup(df, indexes.phrases, {"phrase": F.col("_folded")})
    df = lookup(df, indexes.candidates, {"length": F.length("_folded")})
    return df.withColumn("_fuzzy", F.coalesce("_words", _best_fuzzy_candidate()))


@cache
def _folded(column: str) -> Column:
    return fold(column)


def _unambiguous_phrases(official_names: DataFrame) -> DataFrame:
    """Index word n-grams, matching only those that occur in exactly one official name."""
    phrases = official_names.withColumn("words", F.split("folded", " ")).selectExpr(
        "spelling",
        "country",
        """explode(flatten(transform(words, (word, skipped) ->
               transform(sequence(1, size(words) - skipped),
                         taken -> array_join(slice(words, skipped + 1, taken), ' '))
           ))) AS phrase""",
    )
    is_unambiguous = F.min("spelling") == F.max("spelling")
    match = _match_struct(F.min("country"), "words", F.lit(None).cast("double"))
    return phrases.groupBy("phrase").agg(F.when(is_unambiguous, match).alias("_words"))


def _candidates_by_length(official_names: DataFrame) -> DataFrame:
    """Index candidate official names by input length, each with its maximum edit distance.

    The edit distance is at least the difference in length, so blocking on length loses no matches,
    and overly long invalid input gets no candidates.
    """
    lengths = official_names.selectExpr(
        "*", "explode(sequence(1, 2 * length(folded))) AS length"
    )
    eligible = lengths.selectExpr(
        "*",
        "length + length(folded) AS letters",
        f"int(letters * {100 - MIN_SIMILARITY} DIV 100) AS allowed",
    ).filter("abs(length - length(folded)) <= allowed")
    candidate = F.struct("folded", "allowed", "letters", "country")
    return eligible.groupBy("length").agg(F.collect_set(candidate).alias("_candidates"))


@cache
def _best_fuzzy_candidate() -> Column:
    """Select the candidate with the lowest normalized edit distance within the threshold.

    Ties are broken by country name.
    """

    def edit_distance(candidate: Column) -> Column:
        """Return the Levenshtein distance, or -1 as soon as it exceeds the threshold."""
        args = F.col("_folded"), candidate["folded"], candidate["allowed"]
        return F.call_function("levenshtein", *args)

    def score_candidate(candidate: Column) -> Column:
        normalized_distance = F.try_divide(
            edit_distance(candidate), candidate["letters"]
        )
        return F.struct(
            normalized_distance.alias("share"), candidate["country"].alias("country")
        )

    def to_match(scored: Column) -> Column:
        return _match_struct(scored["country"], "similar", 100 * (1 - scored["share"]))

    eligible = F.filter("_candidates", lambda candidate: edit_distance(candidate) >= 0)
    return F.get(
        F.transform(F.sort_array(F.transform(eligible, score_candidate)), to_match), 0
    )


def _match_struct(country: Column, method: str, similarity: Column) -> Column:
    return F.struct(
        country.alias("country"),
        F.lit(method).alias("method"),
        similarity.alias("similarity"),
    )
