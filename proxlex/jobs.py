"""Ready-made jobs over a folder of corpus tables.

Each job takes a session and the folder holding ``posts.parquet``,
``raw_files.parquet``, ``import_log.parquet``, ``requests.parquet``,
``stat_shards.parquet``, ``interim_scores.parquet`` and
``archive_pieces.parquet``, and returns a lazy DataFrame with the job's result.  Parameters have the defaults a user of
the command line gets; target words are checked before any data is read.
Jobs that keep state (streams, incremental tables) work in a fresh folder
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxlex.functions import weights
from proxlex.functions.text import normalize_target
from proxlex.operators import distance as dist_ops
from proxlex.operators import sketches
from proxlex.operators import stats as stat_ops
from proxlex.operators.partitioning import materialize, sample_by_key
from proxlex.operators.ranking import top_words, top_words_per_group
from proxlex.operators.tokens import target_positions as positions_of
from proxlex.operators.tokens import tokenize as tokenize_docs
from proxlex.plans import associate as assoc
from proxlex.plans import (audit, context, corpus, keywords, ledger, long_texts, positions, post_fields,
                           requests as req_plans, stages, topics)
from proxlex.plans import thesaurus as thesauri
from proxlex.plans.timeutil import utc_trunc
from proxlex.session import work_dir
from proxlex.sources import import_tree
from proxlex.sources.sinks import write_ranked, write_ranked_files
from proxlex.sources.tables import read_table, stream_table

DEFAULT_TARGET = "capital"
ROW_KEY = ["source_file", "record_no"]


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_files")


# Association rankings -------------------------------------------------------

def associate_presence(spark, tables_dir, target=DEFAULT_TARGET, n=100):
    """Top words by presence weight: every occurrence in a row holding the target counts 1."""
    normalize_target(target)
    return assoc.associate(_posts(spark, tables_dir), target, 0, n)


def associate_inverse(spark, tables_dir, target=DEFAULT_TARGET, n=100):
    """Top words by inverse-distance weight 1 + 1/d."""
    normalize_target(target)
    return assoc.associate(_posts(spark, tables_dir), target, 1, n)


def associate_sqrt(spark, tables_dir, target=DEFAULT_TARGET, n=100):
    """Top words by square-root weight 1 + sqrt(d)."""
    normalize_target(target)
    return assoc.associate(_posts(spark, tables_dir), target, 2, n)


def associate_custom_weight(spark, tables_dir, target=DEFAULT_TARGET, n=100,
                            weight=weights.inverse_square):
    """Top words under a user-supplied weight of distance (default 1 + 1/d^2)."""
    normalize_target(target)
    return assoc.associate(_posts(spark, tables_dir), target, weight, n)


def associate_as_coded(spark, tables_dir, target=DEFAULT_TARGET, n=100):
    """Compatibility ranking: lagging cursor distance, cap per distinct score."""
    normalize_target(target)
    return assoc.associate_as_coded(_posts(spark, tables_dir), target, 1, n)


def word_scores_unranked(spark, tables_dir, target=DEFAULT_TARGET, weight=0):
    """Every non-target word with weight sum, occurrences and score, unranked."""
    normalize_target(target)
    scores = assoc.association_scores(_posts(spark, tables_dir), target, weight)
    return scores.select("word", "weight_sum", "occurrences", "score")


def _scores(spark, tables_dir, target, weight):
    normalize_target(target)
    return assoc.association_scores(_posts(spark, tables_dir), target, weight).select(
        "word", "score")


def scores_presence(spark, tables_dir, target=DEFAULT_TARGET):
    """Unranked presence scores of every non-target word."""
    return _scores(spark, tables_dir, target, 0)


def scores_inverse(spark, tables_dir, target=DEFAULT_TARGET):
    """Unranked inverse-distance scores of every non-target word."""
    return _scores(spark, tables_dir, target, 1)


def scores_sqrt(spark, tables_dir, target=DEFAULT_TARGET):
    """Unranked square-root scores of every non-target word."""
    return _scores(spark, tables_dir, target, 2)


def multi_weight_scores(spark, tables_dir, target=DEFAULT_TARGET):
    """Scores under all three built-in weights from one distance pass."""
    normalize_target(target)
    return assoc.multi_weight_scores(_posts(spark, tables_dir), target)


def distance_mode_diff(spark, tables_dir, target=DEFAULT_TARGET):
    """Words whose inverse score differs between exact and cursor distances."""
    normalize_target(target)
    return assoc.distance_mode_diff(_posts(spark, tables_dir), target)


def association_by_collection(spark, tables_dir, target=DEFAULT_TARGET, n=100):
    """Top presence words per collection."""
    normalize_target(target)
    return assoc.associate_by_group(_posts(spark, tables_dir), target, "collection", n,
                                    group_name="collection")


def association_by_newsgroup(spark, tables_dir, target=DEFAULT_TARGET, n=20):
    """Top presence words per newsgroup (trimmed, lower-cased; NULL left out)."""
    normalize_target(target)
    group = F.lower(F.regexp_replace(F.col("newsgroup"), r"^\s+|\s+$", ""))
    return assoc.associate_by_group(_posts(spark, tables_dir), target, group, n,
                                    group_name="newsgroup")


def association_by_month(spark, tables_dir, target=DEFAULT_TARGET, n=20):
    """Top presence words per UTC calendar month of posting (NULL times left out)."""
    normalize_target(target)
    group = utc_trunc(spark, "month", F.col("posted_at"))
    return assoc.associate_by_group(_posts(spark, tables_dir), target, group, n,
                                    group_name="month")


def association_shift_between_collections(spark, tables_dir, target=DEFAULT_TARGET):
    """Presence scores and full ranks of each word in 2005 and in 2006."""
    normalize_target(target)
    return assoc.association_shift(_posts(spark, tables_dir), target, "collection",
                                   "2005", "2006")


def associate_sampled(spark, tables_dir, target=DEFAULT_TARGET, fraction=0.25, seed=7, n=100):
    """Top inverse-distance words from a seeded random sample of the rows.

    A hash of its key decides on a row, so the sample does not depend on how the rows are split.
    """
    normalize_target(target)
    sample = sample_by_key(_posts(spark, tables_dir), ROW_KEY, fraction, seed)
    return assoc.associate(sample, target, 1, n)


def association_two_hop(spark, tables_dir, target=DEFAULT_TARGET, n=10):
    """The target's top words, and for each of them its own top words."""
    normalize_target(target)
    return assoc.two_hop(_posts(spark, tables_dir), target, n)


def association_chain(spark, tables_dir, target=DEFAULT_TARGET, steps=5):
    """From the target, repeatedly move to the best word not yet visited."""
    normalize_target(target)
    return assoc.chain(_posts(spark, tables_dir), target, steps)


def associate_phrase_window(spark, tables_dir, phrase="capital gains", k=5, n=100):
    """Top words standing within ``k`` tokens of a two-word phrase."""
    return context.associate_phrase(_posts(spark, tables_dir), phrase, k, n)


def concordance(spark, tables_dir, target=DEFAULT_TARGET, k=5):
    """Every occurrence of the target as written, with the text around it."""
    return context.concordance(_posts(spark, tables_dir), target, k, keep=ROW_KEY)


def newsgroup_keywords(spark, tables_dir, n=20):
    """Words that set each newsgroup (trimmed, lower-cased) apart from all other posts."""
    group = F.lower(F.regexp_replace(F.col("newsgroup"), r"^\s+|\s+$", ""))
    posts = _posts(spark, tables_dir).select(group.alias("newsgroup"), "text")
    return keywords.group_keywords(posts, "newsgroup", n)


def stop_word_profile(spark, tables_dir):
    """Per collection, every word by frequency with its share of all tokens, alone and summed up."""
    return keywords.word_shares(_posts(spark, tables_dir), "collection")


# Requests -------------------------------------------------------------------

def validate_requests(spark, tables_dir):
    """Every request normalised, with the first reason it cannot run."""
    return req_plans.validate_requests(read_table(spark, tables_dir, "requests"))


def batch_associate_requests(spark, tables_dir):
    """The top words of every valid request, all answered in one pass."""
    return req_plans.batch_associate(read_table(spark, tables_dir, "requests"),
                                     _posts(spark, tables_dir))


def stored_ranking_drift(spark, tables_dir, n=100):
    """Words whose rank moved between each request's stored top list and a fresh run."""
    return req_plans.ranking_drift(read_table(spark, tables_dir, "requests"),
                                   _posts(spark, tables_dir),
                                   read_table(spark, tables_dir, "interim_scores"), n)


def target_frequency_by_collection(spark, tables_dir):
    """Rows and occurrences of each requested target per collection, zeros included."""
    reqs = req_plans.validate_requests(read_table(spark, tables_dir, "requests"))
    targets = reqs.where(F.col("reason").isNull() | (F.col("reason") != "target"))
    return audit.target_frequency(_posts(spark, tables_dir), targets.select("target"))


# Tokens and distances ------------------------------------------------------

def tokenize(spark, tables_dir):
    """One row per token occurrence with its row identity and position."""
    return tokenize_docs(_posts(spark, tables_dir), keep=ROW_KEY)


def target_positions(spark, tables_dir, target=DEFAULT_TARGET):
    """Every position of the target in every row."""
    return positions_of(_posts(spark, tables_dir), target, keep=ROW_KEY)


def nearest_distance(spark, tables_dir, target=DEFAULT_TARGET):
    """Distance of every non-target occurrence to the nearest target in its row."""
    normalize_target(target)
    return dist_ops.nearest_distance(_posts(spark, tables_dir), normalize_target(target),
                                     keep=ROW_KEY)


def nearest_distance_lagged(spark, tables_dir, target=DEFAULT_TARGET):
    """Distance of every non-target occurrence as the lagging cursor measures it."""
    return dist_ops.nearest_distance(_posts(spark, tables_dir), normalize_target(target),
                                     keep=ROW_KEY, mode="lagged")


def distance_weights(spark, tables_dir, target=DEFAULT_TARGET, weight=1):
    """Weight of every non-target occurrence under the chosen function."""
    normalize_target(target)
    return stat_ops.weighted_occurrences(_posts(spark, tables_dir), target, weight,
                                         keep=ROW_KEY, with_position=True)


def word_stats(spark, tables_dir, target=DEFAULT_TARGET, weight=1):
    """Weight sum and occurrences per non-target word."""
    normalize_target(target)
    return stat_ops.word_stats(_posts(spark, tables_dir), target, weight)


def cooccurrence_counts(spark, tables_dir, target=DEFAULT_TARGET):
    """Occurrences per word in rows holding the target, and overall."""
    normalize_target(target)
    return stat_ops.cooccurrence_counts(_posts(spark, tables_dir), target)


def distance_histogram(spark, tables_dir, target=DEFAULT_TARGET):
    """Non-target occurrences per distance to the nearest target (NULL: no target)."""
    t = normalize_target(target)
    d = dist_ops.exact_distances(_posts(spark, tables_dir), t)
    return d.groupBy("distance").agg(F.count(F.lit(1)).alias("occurrences"))


def near_words_within(spark, tables_dir, target=DEFAULT_TARGET, k=5):
    """Per word, occurrences within ``k`` tokens of the target, and all occurrences."""
    t = normalize_target(target)
    d = dist_ops.exact_distances(_posts(spark, tables_dir), t)
    per_word = d.groupBy("word").agg(F.count_if(F.col("distance") <= k).alias("near"),
                                     F.count(F.lit(1)).alias("occurrences"))
    return per_word.where(F.col("near") > 0)


# Corpus profiles and checks -------------------------------------------------

def vocabulary_counts(spark, tables_dir):
    """Occurrences and rows holding each word."""
    return audit.vocabulary_counts(_posts(spark, tables_dir))


def documents_with_target(spark, tables_dir, target=DEFAULT_TARGET):
    """Rows holding the target with its count and their token count."""
    normalize_target(target)
    return audit.documents_with_target(_posts(spark, tables_dir), target)


def corpus_profile(spark, tables_dir):
    """Per collection: rows, ids, empty and non-ASCII texts, tokens, vocabulary, bytes."""
    return audit.corpus_profile(_posts(spark, tables_dir))


def duplicate_content_report(spark, tables_dir):
    """Content ids shared by several rows, with files, texts and collections spanned."""
    return audit.duplicate_content_report(_posts(spark, tables_dir))


def collection_overlap(spark, tables_dir):
    """Content ids present in both the 2005 and the 2006 collection."""
    return audit.collection_overlap(_posts(spark, tables_dir))


def content_id_audit(spark, tables_dir):
    """Recomputed content ids against the stored ones."""
    return audit.content_id_audit(_posts(spark, tables_dir))


def posted_at_quarantine(spark, tables_dir):
    """Rows with a missing or out-of-year posting time, with the reason."""
    return audit.posted_at_quarantine(_posts(spark, tables_dir))


def corpus_dedup(spark, tables_dir):
    """The corpus with rows imported twice kept once."""
    return audit.corpus_dedup(_posts(spark, tables_dir))


def vocabulary_size_approx(spark, tables_dir):
    """Estimated distinct words per collection."""
    return sketches.approx_distinct_words(_posts(spark, tables_dir), "collection")


def distinct_content_approx(spark, tables_dir):
    """Estimated distinct content ids per collection."""
    return sketches.approx_distinct_values(_posts(spark, tables_dir), "collection", "doc_id",
                                           "distinct_doc_ids")


def heavy_hitter_words(spark, tables_dir, support=0.001):
    """Words above ``support`` of all tokens, with their counts."""
    return sketches.heavy_hitters(_posts(spark, tables_dir), support)


def doc_length_quantiles(spark, tables_dir):
    """Estimated quantiles 0.5, 0.9, 0.99 and 0.999 of row length in tokens."""
    return sketches.length_quantiles(_posts(spark, tables_dir))


# Import tree ----------------------------------------------------------------

def file_discovery(spark, tables_dir):
    """Every file of the tree with whether the importer takes it and whether it is bzip2."""
    return import_tree.with_file_flags(_files(spark, tables_dir)).select(
        "path", "name", "selected", "compressed")


def basename_collisions(spark, tables_dir):
    """Selected file names shared by several folders, with their total size."""
    return corpus.basename_collisions(_files(spark, tables_dir))


def import_bz2(spark, tables_dir):
    """Sizes and line counts of the bzip2 files after decompression."""
    return corpus.bzip2_report(_files(spark, tables_dir))


def read_raw_lines(spark, tables_dir):
    """Cleaned lines of the selected files with marker flags."""
    return import_tree.read_lines(_files(spark, tables_dir))


def marker_anomalies(spark, tables_dir):
    """Lines holding the marker that are not exactly a marker line."""
    return corpus.marker_anomalies(_files(spark, tables_dir))


def high_byte_report(spark, tables_dir):
    """Per selected file: lines, lines with high bytes, and high bytes."""
    return corpus.high_byte_report(_files(spark, tables_dir))


def duplicate_raw_files(spark, tables_dir):
    """Selected files whose decompressed bytes equal another's, which would import twice."""
    return corpus.duplicate_raw_files(_files(spark, tables_dir))


def split_documents(spark, tables_dir):
    """Candidate documents of the selected files, flagged closed and kept."""
    return corpus.split_documents(_files(spark, tables_dir))


def import_text_tree(spark, tables_dir):
    """The corpus the importer makes from the tree, with content ids."""
    return corpus.import_documents(_files(spark, tables_dir))


def import_large_archives(spark, tables_dir):
    """Documents of raw files too large for one value, read from their pieces."""
    return corpus.import_archives(read_table(spark, tables_dir, "archive_pieces"))[0]


def import_stats(spark, tables_dir):
    """Documents and text bytes per selected file."""
    return corpus.import_stats(_files(spark, tables_dir))


def import_totals(spark, tables_dir):
    """Grand totals of an import of the tree."""
    return corpus.import_totals(_files(spark, tables_dir))


def import_reconcile(spark, tables_dir):
    """Status of each selected or logged path against the import ledger."""
    return ledger.reconcile(_files(spark, tables_dir), read_table(spark, tables_dir, "import_log"))


def incremental_import(spark, tables_dir):
    """Documents of the files still due for import after the logged runs."""
    return ledger.incremental_documents(_files(spark, tables_dir),
                                        read_table(spark, tables_dir, "import_log"))


def import_then_associate(spark, tables_dir, target=DEFAULT_TARGET, n=100):
    """Import the tree, then rank inverse-distance associations over its documents."""
    normalize_target(target)
    docs = corpus.import_documents(_files(spark, tables_dir))
    return assoc.associate(docs, target, 1, n)


# Stage-one outputs ----------------------------------------------------------

def rank_interim_scores(spark, tables_dir, n=100):
    """Each request's top stored scores."""
    return stages.rank_interim_scores(read_table(spark, tables_dir, "interim_scores"), n)


def cap_ties(spark, tables_dir, n=100):
    """At most ``n`` words per distinct stored score of each request."""
    return stages.cap_interim_ties(read_table(spark, tables_dir, "interim_scores"), n)


def rank_all_words(spark, tables_dir):
    """Every stored word of each request, ranked."""
    return stages.rank_all_interim(read_table(spark, tables_dir, "interim_scores"))


def interim_scores_audit(spark, tables_dir):
    """Repeats, zero encodings and impossible signs per request."""
    return stages.audit_interim_scores(read_table(spark, tables_dir, "interim_scores"))


def merge_stats(spark, tables_dir):
    """Shard statistics merged per request and word, each shard once."""
    return stages.merge_shard_stats(read_table(spark, tables_dir, "stat_shards"))


def score_from_stats(spark, tables_dir):
    """Scores from merged shard statistics."""
    return stages.score_shard_stats(read_table(spark, tables_dir, "stat_shards"))


def shard_coverage_report(spark, tables_dir):
    """Shards, redeliveries, words and occurrences per request."""
    return stages.shard_coverage(read_table(spark, tables_dir, "stat_shards"))


# Stateful jobs: incremental stores, streams and file round trips ------------

def _hash_bucket(col: str, buckets: int):
    """Deterministic bucket 0..buckets-1 of a column's hash; every row is in one bucket."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets))


def stats_upsert(spark, tables_dir, batches=3):
    """Shard statistics folded batch by batch into a cumulative store, each shard once.

    The shards arrive in ``batches`` hash buckets of their ids, and the first
    bucket is delivered a second time; the store ignores the repeat.
    """
    from proxlex.plans.incremental import StatsStore

    shards = read_table(spark, tables_dir, "stat_shards")
    store = StatsStore(spark, work_dir(spark, "stats_upsert"), ["request_id", "word"],
                       ["weight_sum", "occurrences", "shards"], "shard_id", "long")
    order = [*range(batches), 0]
    for b in order:
        part = stages.distinct_shard_rows(shards.where(_hash_bucket("shard_id", batches) == b))
        store.apply(part.withColumn("shards", F.lit(1).cast("long")))
    return store.current().select("request_id", "word", "weight_sum",
                                  F.col("occurrences").cast("long"),
                                  F.col("shards").cast("long"))


def incremental_association(spark, tables_dir, target=DEFAULT_TARGET, n=100, batches=3):
    """Inverse-distance ranking kept current as rows arrive in batches.

    Rows arrive in ``batches`` hash buckets of their source file; each batch's
    word statistics are upserted into a stored table once (the first batch
    is delivered twice), and the ranking is rewritten after every batch.
    """
    from proxlex.plans.incremental import StatsStore

    t = normalize_target(target)
    posts = read_table(spark, tables_dir, "posts")
    root = work_dir(spark, "incremental_association")
    store = StatsStore(spark, root, ["word"], ["weight_sum", "occurrences"], "batch")
    for i, b in enumerate([*range(batches), 0]):
        part = posts.where(_hash_bucket("source_file", batches) == b)
        stats = stat_ops.word_stats(part, t, 1)
        version = store.apply(stats.withColumn("batch", F.lit(f"bucket-{b}")))
        ranking = top_words(stat_ops.score_words(store.current()), n)
        write_ranked(ranking, f"{root}/rankings/v={version}-{i}")
    return top_words(stat_ops.score_words(store.current()), n)


def _latest_of_stream(spark, tables_dir: str, table: str, purpose: str, build,
                      result_key: list[str]):
    """Run an update-mode aggregate over the files of ``table``; the latest value of every key."""
    from proxlex.streaming import runner

    root = work_dir(spark, purpose)
    stream = stream_table(spark, tables_dir, table)
    runner.run_updates(build(stream), f"{root}/checkpoint", f"{root}/updates")
    return runner.latest_values(spark, f"{root}/updates", result_key)


def streaming_association(spark, tables_dir, target=DEFAULT_TARGET, n=100):
    """Live presence ranking over a posts stream."""
    from proxlex.streaming.association import streaming_word_stats

    t = normalize_target(target)
    snap = _latest_of_stream(spark, tables_dir, "posts", "streaming_association",
                             lambda s: streaming_word_stats(s, t), ["word"])
    return top_words(stat_ops.score_words(snap), n)


def windowed_association_stream(spark, tables_dir, target=DEFAULT_TARGET, n=10):
    """Per UTC posting day, the top presence words of a posts stream."""
    from proxlex.streaming.association import streaming_daily_word_stats

    t = normalize_target(target)
    snap = _latest_of_stream(spark, tables_dir, "posts", "windowed_association_stream",
                             lambda s: streaming_daily_word_stats(s, t), ["day", "word"])
    return top_words_per_group(stat_ops.score_words(snap), ["day"], n)


def streaming_vocabulary_counts(spark, tables_dir):
    """Running occurrences of every word over a posts stream."""
    from proxlex.streaming.association import streaming_vocabulary

    return _latest_of_stream(spark, tables_dir, "posts", "streaming_vocabulary_counts",
                             streaming_vocabulary, ["word"])


def streaming_stats_merge(spark, tables_dir):
    """Shard statistics merged as shards stream in, repeated deliveries once."""
    from proxlex.streaming.association import streaming_shard_merge

    snap = _latest_of_stream(spark, tables_dir, "stat_shards", "streaming_stats_merge",
                             streaming_shard_merge, ["request_id", "word"])
    return snap.select("request_id", "word", "weight_sum", "occurrences",
                       F.col("shards").cast("long"))


def streaming_import(spark, tables_dir):
    """Documents of files imported as they arrive."""
    from proxlex.streaming import runner
    from proxlex.streaming.association import import_batch

    root = work_dir(spark, "streaming_import")
    schema = "path string, doc_no long, doc_id string, text string"
    stream = stream_table(spark, tables_dir, "raw_files")
    runner.run_append(stream, import_batch, f"{root}/checkpoint", f"{root}/corpus")
    return runner.appended(spark, f"{root}/corpus", schema).select(
        "path", "doc_no", "doc_id", "text")


def corpus_seq_roundtrip(spark, tables_dir):
    """The corpus written as block-compressed (id, text) SequenceFiles and read back."""
    from proxlex.sources.seqfile import read_corpus_seq, write_corpus_seq

    path = f"{work_dir(spark, 'corpus_seq_roundtrip')}/corpus.seq"
    write_corpus_seq(read_table(spark, tables_dir, "posts"), path)
    return read_corpus_seq(spark, path)


def scores_seq_roundtrip(spark, tables_dir):
    """Stage-one scores stored as SequenceFiles per request and read back, true sign."""
    from proxlex.sources.seqfile import read_scores_seq, write_scores_seq

    root = f"{work_dir(spark, 'scores_seq_roundtrip')}/scores"
    write_scores_seq(read_table(spark, tables_dir, "interim_scores"), root)
    return read_scores_seq(spark, root)


# The whole vocabulary -------------------------------------------------------

def association_thesaurus(spark, tables_dir, k=thesauri.WINDOW, n=thesauri.LISTED):
    """For every word, the words most associated with it nearby, from a table stored for lookup by target."""
    path = f"{work_dir(spark, 'thesaurus')}/table"
    thesauri.write_thesaurus(thesauri.thesaurus(_posts(spark, tables_dir), k, n), path)
    return spark.read.parquet(path)


def word_concepts(spark, tables_dir, k=thesauri.WINDOW, partners=thesauri.PARTNERS):
    """Groups of words that are among each other's closest associations."""
    return thesauri.word_concepts(thesauri.thesaurus(_posts(spark, tables_dir), k, partners), partners)


def corpus_phrases(spark, tables_dir):
    """Two-word phrases, strongest first; the ranking is also written as text in rank order."""
    ranked = materialize(thesauri.phrases(_posts(spark, tables_dir)), "phrases")
    write_ranked_files(ranked, f"{work_dir(spark, 'phrases')}/text", ["strength", "first_word", "second_word"])
    return ranked


def word_topics(spark, tables_dir, k=topics.TOPICS):
    """Weights of all words in the topics of the posts; the model and each post's shares are stored beside them."""
    return topics.write_topics(_posts(spark, tables_dir), f"{work_dir(spark, 'topics')}/posts", k)


def search_posts(spark, tables_dir):
    """The posts that best match each requested word or phrase, from a stored index of word positions."""
    path = f"{work_dir(spark, 'positions')}/index"
    positions.write_positions(_posts(spark, tables_dir), path)
    return positions.search_phrases(spark, path, read_table(spark, tables_dir, "requests"), [*ROW_KEY, "doc_id"])


def associate_long_texts(spark, tables_dir, target=DEFAULT_TARGET, n=100):
    """Top words by inverse distance in whole files, however large; also written as text, with the files left out."""
    normalize_target(target)
    ranked, state = long_texts.associate_long(read_table(spark, tables_dir, "archive_pieces"), target, 1, n)
    root, ranked = work_dir(spark, "long_texts"), materialize(ranked, "long_texts")
    write_ranked(ranked, f"{root}/ranked")
    state.where("reason IS NOT NULL").write.parquet(f"{root}/left_out")
    return ranked


def import_post_fields(spark, tables_dir):
    """Raw posts with sender, subject and date, without quoted lines, from a table written once."""
    return materialize(post_fields.posts_with_fields(_files(spark, tables_dir)), "post_fields")
