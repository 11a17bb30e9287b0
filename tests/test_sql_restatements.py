"""Each job against its DuckDB restatement, on the sf0.01 tables and the odd-rows tables."""

from __future__ import annotations

import pytest

from proxlex import jobs
from proxlex.operators import distance, sketches, stats, tokens
from proxlex.plans import associate, audit, ledger, requests, stages
from proxlex.sources import import_tree
from proxlex.testing.compare import duckdb_rows, same_rows

CASES = [
    (jobs.associate_presence, associate.PRESENCE_TOP_WORDS_SQL),
    (jobs.associate_inverse, associate.INVERSE_TOP_WORDS_SQL),
    (jobs.associate_sqrt, associate.SQRT_TOP_WORDS_SQL),
    (jobs.associate_custom_weight, associate.INVERSE_SQUARE_TOP_WORDS_SQL),
    (jobs.associate_as_coded, associate.CODED_CAPPED_SCORES_SQL),
    (jobs.word_scores_unranked, associate.UNRANKED_PRESENCE_STATS_SQL),
    (jobs.scores_inverse, associate.INVERSE_SCORES_SQL),
    (jobs.multi_weight_scores, associate.MULTI_WEIGHT_SCORES_SQL),
    (jobs.distance_mode_diff, associate.MODE_DIFF_SQL),
    (jobs.association_by_collection, associate.COLLECTION_TOP_WORDS_SQL),
    (jobs.association_by_newsgroup, associate.NEWSGROUP_TOP_WORDS_SQL),
    (jobs.association_by_month, associate.MONTH_TOP_WORDS_SQL),
    (jobs.association_shift_between_collections, associate.COLLECTION_SHIFT_SQL),
    (jobs.heavy_hitter_words, sketches.FREQUENT_WORDS_SQL),
    (jobs.validate_requests, requests.VALIDATED_REQUESTS_SQL),
    (jobs.batch_associate_requests, requests.BATCH_TOP_WORDS_SQL),
    (jobs.target_frequency_by_collection, requests.TARGET_FREQUENCY_SQL),
    (jobs.tokenize, tokens.TOKENS_SQL),
    (jobs.target_positions, tokens.TARGET_POSITIONS_SQL),
    (jobs.nearest_distance, distance.NEAREST_DISTANCE_SQL),
    (jobs.nearest_distance_lagged, distance.LAGGED_DISTANCE_SQL),
    (jobs.distance_histogram, distance.DISTANCE_HISTOGRAM_SQL),
    (jobs.near_words_within, distance.NEAR_WORDS_SQL),
    (jobs.distance_weights, stats.INVERSE_WEIGHTS_SQL),
    (jobs.word_stats, stats.INVERSE_WORD_STATS_SQL),
    (jobs.cooccurrence_counts, stats.COOCCURRENCE_SQL),
    (jobs.vocabulary_counts, stats.VOCABULARY_SQL),
    (jobs.corpus_profile, audit.CORPUS_PROFILE_SQL),
    (jobs.documents_with_target, audit.DOCUMENTS_WITH_TARGET_SQL),
    (jobs.duplicate_content_report, audit.DUPLICATE_CONTENT_SQL),
    (jobs.collection_overlap, audit.COLLECTION_OVERLAP_SQL),
    (jobs.content_id_audit, audit.CONTENT_ID_AUDIT_SQL),
    (jobs.posted_at_quarantine, audit.POSTED_AT_QUARANTINE_SQL),
    (jobs.corpus_dedup, audit.CORPUS_DEDUP_SQL),
    (jobs.rank_interim_scores, stages.TOP_STORED_SCORES_SQL),
    (jobs.cap_ties, stages.CAPPED_STORED_SCORES_SQL),
    (jobs.rank_all_words, stages.ALL_STORED_RANKS_SQL),
    (jobs.interim_scores_audit, stages.STORED_SCORES_AUDIT_SQL),
    (jobs.merge_stats, stages.MERGED_SHARD_STATS_SQL),
    (jobs.stats_upsert, stages.MERGED_SHARD_STATS_SQL),
    (jobs.score_from_stats, stages.SHARD_SCORES_SQL),
    (jobs.shard_coverage_report, stages.SHARD_COVERAGE_SQL),
    (jobs.scores_seq_roundtrip, stages.STORED_SCORES_ROUNDTRIP_SQL),
    (jobs.import_reconcile, ledger.RECONCILE_SQL),
    (jobs.file_discovery, import_tree.FILE_SELECTION_SQL),
    (jobs.basename_collisions, import_tree.NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    df = job(spark, folder)
    cols, want = duckdb_rows(folder, sql)
    assert df.columns == cols
    ok, msg = same_rows([tuple(r) for r in df.collect()], want)
    assert ok, msg
