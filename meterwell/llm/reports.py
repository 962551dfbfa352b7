"""Reports that run each operator on a full corpus table with production settings.

Each report has one compact row per document, with digests in place of texts and token lists, so that two runs or
two versions of a corpus can be compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.llm import bpe, neighbours
from meterwell.llm.curriculum import build_diverging_schedule, mix_sources
from meterwell.llm.decontamination import (
    index_benchmark,
    remove_contaminated_spans,
    normalised_word_count,
)
from meterwell.llm.documents import utf8_bytes, word_count, words
from meterwell.llm.lexicon_learning import learn_lexicon
from meterwell.llm.line_templates import drop_recurring_lines
from meterwell.llm.manifest import audit_corpus, build_manifest
from meterwell.llm.quality import clean_lines, add_text_metrics
from meterwell.llm.secret_scan import BASE_RULES, find_secrets
from meterwell.llm.sharding import shuffle_into_shards
from meterwell.llm.simhash import near_duplicate_groups
from meterwell.llm.substrings import remove_repeated_spans
from meterwell.llm.tables import read_corpus_table
from meterwell.llm.toxicity import Lexicon, score_toxicity
from meterwell.llm.whitening import (
    fit_whitening,
    identity_error,
    is_finite_vector,
    whiten,
)

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def corpus_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the 50,000-token vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out() -> Column:
    """Return true for the third of documents whose labels are held out from training, and false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def corpus_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Extend the seed lexicon using the labels of ``docs``, excluding the held-out set."""
    return learn_lexicon(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Report each document's raw text metrics and whether it passes the length, repetition and line quality checks."""
    cleaned_df = clean_lines(add_text_metrics(_read_texts(spark, data_dir)))
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | too_repetitive
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        F.size("failed_rules").alias("n_lines_removed"),
        "lost_share",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text with recurring lines removed, plus the line number and template of each removed line."""
    cleaned_df = drop_recurring_lines(_read_texts(spark, data_dir))
    return cleaned_df.withColumn(
        "n_lines_removed", F.size("dropped_lines").cast("long")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids (32-bit little-endian) and decoded text."""
    tokens_df = bpe.encode(
        _read_texts(spark, data_dir), corpus_tokenizer(tokenizer_dir)
    )
    return tokens_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        "decoded_sha256",
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter(F.col("vec_id") % query_every == 0),
        k,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, window_words: int = 50
) -> DataFrame:
    """Report each document's word count, how many words duplicate an earlier document, and a digest of the rest."""
    deduped_df = remove_repeated_spans(
        _read_texts(spark, data_dir), window_words
    ).withColumn("kept", words("text"))
    return deduped_df.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Report each document's shard and slot, with the size (bytes plus a separator) and checksum of its text.

    ``law`` records that shards are balanced by row count. ``grown_shard`` is null because adding a shard
    reshuffles all rows.
    """
    return shuffle_into_shards(_read_texts(spark, data_dir), shards).select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + 1).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = _read_texts(spark, data_dir)
    return score_toxicity(docs, corpus_lexicon(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        "n_hits",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint as 16 hex digits and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document and its positions in the training stream."""
    docs = read_corpus_table(spark, data_dir, "documents")
    row_id = F.monotonically_increasing_id().alias("row")
    sized_df = docs.select(
        row_id, "doc_id", "source", "text", word_count("text").alias("size")
    )
    mixed_df = mix_sources(
        sized_df,
        build_diverging_schedule(docs),
        size=F.col("size"),
        identity=["doc_id", "size"],
        keep_unused=True,
    )
    words_used = F.when(F.col("position").isNotNull(), word_count("text")).otherwise(0)
    return (
        mixed_df.groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(
            F.sum(words_used).alias("taken"),
            F.sort_array(F.collect_list("position")).alias("positions"),
        )
        .drop("row")
    )


def manifest_audit(
    docs: DataFrame, copy: DataFrame, manifest_path: str | None = None
) -> DataFrame:
    """Build the manifest of ``docs`` and verify each row of ``copy`` against it.

    Any change to a row fails verification for that row only. ``proof_sha256`` is a digest of the sibling hashes
    in the row's Merkle proof.
    """
    sibling_hashes = F.flatten(
        F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    )
    proof_sha256 = F.sha2(F.array_join(sibling_hashes, ""), 256).alias("proof_sha256")
    audit_df = audit_corpus(build_manifest(docs, manifest_path), copy)
    return audit_df.select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, "folded_root", "verified"
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Report each document's word count, how many words decontamination removed, and the benchmark items matched."""
    index = index_benchmark(
        read_corpus_table(spark, data_dir, "benchmark"), window_words
    )
    return remove_contaminated_spans(_read_texts(spark, data_dir), index).select(
        "doc_id",
        (normalised_word_count("text") + F.col("n_hit")).alias("n_words"),
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Report one row per finite embedding and leading component, with diagnostics for validating the fit.

    A vector with no whitened coordinates produces one row with a null component. ``deviation`` is null if it
    overflows a long.
    """
    vectors = (
        read_corpus_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .filter(is_finite_vector())
    )
    model = fit_whitening(vectors, components)
    coordinates_df = whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode_outer("whitened")
    )
    return coordinates_df.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(identity_error(model)).alias("identity_error"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
