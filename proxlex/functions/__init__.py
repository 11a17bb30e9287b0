"""Column-level building blocks: tokens, weights and scores."""

from proxlex.functions.scoring import association_score
from proxlex.functions.text import (
    DOCUMENT_MARKER,
    content_id,
    normalize_target,
    tokens,
)
from proxlex.functions.weights import resolve as resolve_weight

__all__ = [
    "DOCUMENT_MARKER",
    "association_score",
    "content_id",
    "normalize_target",
    "resolve_weight",
    "tokens",
]
