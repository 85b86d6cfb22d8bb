"""Classifies PII candidates with boosted trees and calibrated thresholds, and redacts the detected spans."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import wrap_in_struct, select_text_columns, sanitize_text
from reelmill.llm.pii.boosting import BoostedTrees
from reelmill.llm.pii.candidates import (
    LOOSE_PATTERNS,
    STRICT_PATTERNS,
    build_matches_sql,
)
from reelmill.llm.pii.features import FEATURES, FEATURE_VECTOR_SQL
from reelmill.llm.pii.sqltext import bind_variable, cumulative_aggregate

_KINDS_SQL = (
    f"array({', '.join(repr(kind) for kind in (*STRICT_PATTERNS, *LOOSE_PATTERNS))})"
)
# Features are clipped to this value during training, so no split distinguishes larger values.
_MAX_FEATURE_VALUE = 255


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees that score candidates, with a minimum log-odds for redaction per PII kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, confidence: float = 0.7, max_candidates: int = 50_000
    ) -> "PiiDetector":
        """Train on rows of ``text`` and ground-truth ``spans``, an array of ``(start, end, kind)``.

        A candidate is positive if it overlaps a ground-truth span of the same kind. Up to ``max_candidates`` are
        sampled by hash and collected. Three quarters of the texts train the trees, and the rest are held out for
        calibration: a kind's threshold is the score at which the isotonic estimate of the positive rate reaches
        ``confidence``. A kind that never reaches it is never selected.
        """
        is_positive = "exists(spans, span -> span.kind = match.kind AND span.start < match.end AND match.start < span.end)"
        candidates = _add_digit_flag(
            examples.select(sanitize_text().alias("text"), "spans")
        )
        candidates = candidates.selectExpr(
            "xxhash64(text) AS draw",
            "spans",
            f"explode({build_matches_sql(LOOSE_PATTERNS)}) AS match",
        )
        labelled = candidates.selectExpr(
            "draw",
            "match.kind",
            f"{FEATURE_VECTOR_SQL} AS features",
            f"{is_positive} <=> true AS right",
        )
        sample = labelled.orderBy(*labelled.columns).take(max_candidates)

        features = np.array([row.features for row in sample], np.int64).reshape(
            -1, len(FEATURES)
        )
        labels = np.array([row.right for row in sample], bool)
        kinds = np.array([row.kind for row in sample], str)
        held_out = np.array([row.draw % 4 == 0 for row in sample], bool)
        trees = BoostedTrees.fit(
            features[~held_out].clip(max=_MAX_FEATURE_VALUE), labels[~held_out]
        )
        scores = trees.predict(features)
        calibration_masks = {
            kind: held_out & (kinds == kind) for kind in LOOSE_PATTERNS
        }
        return cls(
            trees,
            {
                kind: _calibrate_threshold(scores[mask], labels[mask], confidence)
                for kind, mask in calibration_masks.items()
            },
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, spans)`` for each row. An empty text has no spans.

        A span is ``(start, end, kind, strict)``, in code points with ``end`` exclusive. Spans are sorted by start,
        then kind. They include all strict matches and every accepted candidate not contained in a strict match.
        """
        return _add_digit_flag(select_text_columns(docs)).selectExpr(
            "doc_id", f"{self._spans()} AS spans"
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

        Overlapping spans are merged and take the kind of the first. Null text and text without spans are unchanged.
        """
        rows = _add_digit_flag(
            wrap_in_struct(docs).select("row", sanitize_text("row.text").alias("text"))
        )
        running_max_end = f"concat(array(0), {cumulative_aggregate('spans.end', 'greatest({}, {})'.format)})"
        gap = (
            "array_join(slice(characters, reached[i] + 1, span.start - reached[i]), '')"
        )
        placeholder = "'[' || upper(span.kind) || ']'"
        parts = f"transform(spans, (span, i) -> if(span.start < reached[i], '', {gap} || {placeholder}))"
        concatenated = (
            f"array_join({parts}, '') || substr(text, element_at(reached, -1) + 1)"
        )
        rewritten = bind_variable(
            "characters",
            "split(text, '')",
            bind_variable("reached", running_max_end, concatenated),
        )
        redacted = bind_variable(
            "spans", self._spans(), f"if(size(spans) = 0, row.text, {rewritten})"
        )
        # Expand the struct with a generator rather than a projection so the text is computed once, not per column.
        return rows.select(
            F.inline(F.array(F.col("row").withField("text", F.expr(redacted))))
        )

    def _spans(self) -> str:
        threshold_cases = " ".join(
            f"WHEN '{kind}' THEN double('{threshold}')"
            for kind, threshold in self.thresholds.items()
        )
        meets_threshold = (
            bind_variable("x", FEATURE_VECTOR_SQL, self.trees.sql("x"))
            + f" >= CASE match.kind {threshold_cases} END"
        )
        within_strict_match = "exists(strict, known -> known.start <= match.start AND match.end <= known.end)"
        accepted = f"filter({build_matches_sql(LOOSE_PATTERNS)}, match -> {meets_threshold} AND NOT {within_strict_match})"
        sort_key = f"struct(match.start AS start, int(array_position({_KINDS_SQL}, match.kind)) AS rank, match.end AS end)"
        sorted_spans = bind_variable(
            "strict",
            build_matches_sql(STRICT_PATTERNS),
            f"sort_array(transform(concat(strict, {accepted}), match -> {sort_key}))",
        )
        kind_fields = f"element_at({_KINDS_SQL}, span.rank) AS kind, span.rank <= {len(STRICT_PATTERNS)} AS strict"
        return f"transform({sorted_spans}, span -> struct(span.start AS start, span.end AS end, {kind_fields}))"


def _add_digit_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("has_digit", F.col("text").rlike("[0-9]"))


def _calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, confidence: float
) -> float:
    """Return the score threshold at which isotonic regression crosses ``confidence``.

    This maximizes the sum of ``label - confidence`` over the accepted candidates. Between two adjacent scores, the
    threshold is placed as close as possible to the uncalibrated one, ``logit(confidence)``.
    """
    unique_neg_scores, inverse = np.unique(-scores, return_inverse=True)
    gains = np.append(0, np.bincount(inverse, labels - confidence).cumsum())
    if (cutoff_index := gains.argmax()) == 0:
        return np.inf
    lower_bound = (
        np.nextafter(-unique_neg_scores[cutoff_index], np.inf)
        if cutoff_index < len(unique_neg_scores)
        else -np.inf
    )
    return float(
        np.clip(
            np.log(confidence / (1 - confidence)),
            lower_bound,
            -unique_neg_scores[cutoff_index - 1],
        )
    )
