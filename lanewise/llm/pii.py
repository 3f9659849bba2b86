"""Detects PII by weak supervision, using only SQL expressions on the executors.

1. Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each.
2. Spark counts the candidates of all documents by PII type, votes and shape features. These have
   bounded cardinality, so the aggregate stays small regardless of corpus size.
3. Expectation-maximisation on the counts estimates each labeler's accuracy, and from that the
   probability that each candidate is PII.
4. A logistic span classifier is fitted to those soft labels and applied as an expression.

No text is shuffled. See Ratner et al., "Data Programming" (2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import add, attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lanewise.functions.literals import constant_array
from lanewise.llm.array_functions import let, prefix_scan
from lanewise.llm.layout import store
from lanewise.llm.logistic import fit_logistic, sigmoid
from lanewise.llm.pii_labelers import PII_TYPES, LABELERS, PiiType, votes

_CONTEXT_CHARACTERS = 48
# Binary features of a span's value and its preceding context. No labeler votes on these.
_VALUE_FEATURE_PATTERNS = ("^.{12}", "^.{20}", " ", r"[\p{Punct}]", r"\p{Lu}")
_CONTEXT_FEATURE_PATTERNS = (r"(?:^|[.!?\n])\s*$", r"[:=]\W*$")

# Priors: a labeler is correct in 17 of 20 cases, and a candidate on which every labeler abstains
# is more likely than not to be non-PII.
_ASSUMED_CASES = 20
_ASSUMED_RELIABILITY = 0.85
_ASSUMED_SHARE = 0.3
_RELIABILITY_RANGE = (0.55, 0.99)
_SHARE_RANGE = (0.2, 0.35)
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class PiiTypeModel:
    """Estimated labeler accuracies and classifier weights for one of `PII_TYPES`."""

    reliabilities: dict[str, float]
    weights: list[float]


def detect_pii(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each row's `keep` columns and the PII `spans` detected in its full `text`.

    The model is fitted on the same documents, which are scanned once. A span has a `kind`, a
    `start` and an exclusive `end` in code points, a `probability`, and a `base` flag for
    well-formed e-mail addresses, IP addresses, cards and international phone numbers. Those are
    always reported. Other spans are reported if the classifier accepts them and no earlier span
    contains them. Spans are sorted by type, in `PII_TYPES` order, then by start.

    A null or empty text has no spans. Each input row yields one output row, so ids may be null or
    duplicated. Columns outside `keep` are ignored, and a kept column named `spans` is overwritten.
    """
    candidate_spans = candidates(F.col("text")).alias("found")
    candidates_df = documents.select(F.struct(*keep).alias("row"), candidate_spans)
    candidates_df = store(candidates_df, "span-candidates")
    models = fit_span_models(candidates_df.select(F.inline("found")))
    output_row = F.col("row").withField(
        "spans", select_accepted_spans(F.col("found"), models)
    )
    return candidates_df.select(F.inline(F.array(output_row)))


def candidates(text: Column) -> Column:
    """Extract all candidate spans, with `kind` (type index), `start`, `end`, `votes`, `shape`."""
    matches_by_trigger = [
        F.when(
            text.rlike(trigger),
            F.concat(
                *(_find_pattern_matches(text, pii_type) for pii_type in pii_types)
            ),
        )
        for trigger, pii_types in groupby(PII_TYPES, attrgetter("trigger"))
    ]
    return F.concat(*(F.coalesce(matches, F.array()) for matches in matches_by_trigger))


def fit_span_models(candidates_df: DataFrame) -> list[PiiTypeModel]:
    """Fit labeler accuracies and a span classifier per PII type on a table of all `candidates`."""
    count_rows = sorted(
        candidates_df.groupBy("kind", "votes", "shape").count().collect()
    )
    return [
        _fit_pii_type_model([row for row in count_rows if row.kind == type_index])
        for type_index in range(len(PII_TYPES))
    ]


def estimate_labeler_accuracies(
    label_matrix: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Estimate each labeler's accuracy when it votes, and each vote pattern's PII probability.

    Row i of `label_matrix` was observed `counts[i]` times. Labeler errors are assumed independent,
    so accuracy is inferred from agreement; rows with a single vote carry no information about it.
    """
    accuracies = np.full(label_matrix.shape[1], _ASSUMED_RELIABILITY)
    class_prior = _ASSUMED_SHARE
    overlap_counts = counts * (np.count_nonzero(label_matrix, axis=1) > 1)
    vote_counts = overlap_counts @ (label_matrix != 0)
    for _ in range(_MAX_ITERATIONS):
        previous_params = [*accuracies, class_prior]
        posteriors = sigmoid(
            _log_odds(class_prior) + label_matrix @ _log_odds(accuracies)
        )
        correct = (overlap_counts * posteriors) @ (label_matrix > 0) + (
            overlap_counts * (1 - posteriors)
        ) @ (label_matrix < 0)
        accuracies = _smoothed_rate(
            correct, vote_counts, _ASSUMED_RELIABILITY, _RELIABILITY_RANGE
        )
        class_prior = _smoothed_rate(
            counts @ posteriors, counts.sum(), _ASSUMED_SHARE, _SHARE_RANGE
        )
        if np.allclose(previous_params, [*accuracies, class_prior]):
            break
    return accuracies, posteriors


def select_accepted_spans(
    candidate_spans: Column, models: Sequence[PiiTypeModel]
) -> Column:
    """Score a text's `candidates` and return the spans to report."""
    weights = constant_array([model.weights for model in models], "array<double>")
    is_base = constant_array([pii_type.base for pii_type in PII_TYPES], "boolean")
    type_names = constant_array([pii_type.name for pii_type in PII_TYPES], "string")

    def classify_span(span: Column) -> Column:
        features = F.concat(span.votes, F.array(F.lit(1)), span.shape)
        terms = F.zip_with(
            features, weights[span.kind], lambda value, weight: value * weight
        )
        log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        well_formed = span.votes[LABELERS.index("format")] > 0
        accepted = F.when(is_base[span.kind], well_formed).otherwise(log_odds > 0)
        # This field order sorts an enclosing span before the spans it contains.
        fields = {
            "start": span.start,
            "shortness": -span.end,
            "kind": span.kind,
            "end": span.end,
            "probability": 1 / (1 + F.exp(-log_odds)),
        }
        return F.when(accepted, _named_struct(fields))

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            prefix_scan(spans.end, F.greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: is_base[span.kind]
                | (i == 0)
                | (F.get(max_ends, i - 1) < span.end),
            ),
        )

    def to_output_span(span: Column) -> Column:
        fields = {name: span[name] for name in ("kind", "start", "end", "probability")}
        return _named_struct({**fields, "base": is_base[span.kind]})

    spans = let(
        F.sort_array(F.array_compact(F.transform(candidate_spans, classify_span))),
        drop_nested_spans,
    )
    sorted_spans = F.sort_array(F.transform(spans, to_output_span))
    return F.transform(
        sorted_spans, lambda span: span.withField("kind", type_names[span.kind])
    )


def _fit_pii_type_model(count_rows: list[Row]) -> PiiTypeModel:
    shape_count = len(_VALUE_FEATURE_PATTERNS) + len(_CONTEXT_FEATURE_PATTERNS)
    features = np.array([[*row.votes, 1, *row.shape] for row in count_rows])
    features = features.reshape(-1, len(LABELERS) + 1 + shape_count)
    counts = np.array([row["count"] for row in count_rows], float)
    accuracies, soft_labels = estimate_labeler_accuracies(
        features[:, : len(LABELERS)], counts
    )
    prior = np.array(
        [*_log_odds(accuracies), _log_odds(_ASSUMED_SHARE), *[0.0] * shape_count]
    )
    weights = fit_logistic(features, soft_labels, counts, prior, stiffness=5.0)
    return PiiTypeModel(dict(zip(LABELERS, accuracies.tolist())), weights.tolist())


def _find_pattern_matches(text: Column, pii_type: PiiType) -> Column:
    """Return the leftmost non-overlapping matches of a PII type's pattern as candidate spans.

    Spark returns matches without their offsets, so offsets are derived from the lengths of the
    matches and of the gaps between them.
    """

    def to_candidate(value: Column, gap: Column, end: Column) -> Column:
        preceding_text = F.substring(gap, -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS)
        return let(
            preceding_text,
            lambda context: _build_candidate(pii_type, value, context, end),
        )

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(lengths, add),
            lambda ends: F.transform(
                values, lambda value, i: to_candidate(value, gaps[i], ends[i])
            ),
        )

    def build_spans(values: Column) -> Column:
        gaps_expr = F.when(F.size(values) > 0, F.split(text, pii_type.pattern))
        return let(gaps_expr, lambda gaps: locate_matches(values, gaps))

    return let(F.regexp_extract_all(text, F.lit(pii_type.pattern), 0), build_spans)


def _build_candidate(
    pii_type: PiiType, value: Column, context: Column, end: Column
) -> Column:
    shape = [
        *map(value.rlike, _VALUE_FEATURE_PATTERNS),
        *map(context.rlike, _CONTEXT_FEATURE_PATTERNS),
    ]
    fields = {
        "kind": F.lit(PII_TYPES.index(pii_type)),
        "start": end - F.length(value),
        "end": end,
        "votes": votes(pii_type, value, context),
        "shape": F.array(*shape).cast("array<int>"),
    }
    return _named_struct(fields)


def _named_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float, bounds: tuple[float, float]
) -> np.ndarray:
    return np.clip(
        (successes + _ASSUMED_CASES * prior) / (trials + _ASSUMED_CASES), *bounds
    )


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
