"""DataFrame-to-DataFrame operators: tokens, distances, statistics, ranking."""

from proxlex.operators.distance import exact_distances, lagged_distances, nearest_distance
from proxlex.operators.ranking import cap_ties, top_words, top_words_per_group
from proxlex.operators.stats import (
    aggregate_stats,
    cooccurrence_counts,
    merge_stats,
    multi_weight_stats,
    score_words,
    vocabulary,
    weighted_occurrences,
    word_stats,
)
from proxlex.operators.tokens import target_positions, tokenize

__all__ = [
    "aggregate_stats", "cap_ties", "cooccurrence_counts", "exact_distances",
    "lagged_distances", "merge_stats", "multi_weight_stats", "nearest_distance",
    "score_words", "target_positions", "tokenize", "top_words",
    "top_words_per_group", "vocabulary", "weighted_occurrences", "word_stats",
]
