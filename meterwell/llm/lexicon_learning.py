"""Extend a toxicity lexicon and fit its threshold using labelled documents.

Only single words and their stems are learnt. For scripts written without spaces, these are single characters.
"""

import math
from dataclasses import replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwell.functions.numeric import total
from meterwell.llm.documents import iter_values, list_array, sanitise_utf8
from meterwell.llm.toxicity import Lexicon, toxicity_metrics, spelling_variants
from meterwell.operators.joins import join_salted, join_summary
from meterwell.scratch import checkpoint, shuffle_cleanup_enabled

# Word prefixes of these lengths are also tried as stems, to match inflections not seen in the examples.
STEM_LETTERS = (5, 7)

# Minimum support (number of toxic examples) and precision required to learn a term.
MIN_TOXIC_EXAMPLES = 3
MIN_PRECISION = 0.9

# Examples are near-duplicates if the Jaccard similarity of their shingles reaches the threshold. Each example is
# bucketed by its smallest shingle hashes and compared with the first example in each bucket.
SHINGLE_WORDS = 5
COPY_SIMILARITY = 0.8
NUM_COMPARED_HASHES = 4

# Weights are quantised to multiples of 1 / _PARTS so that their sums do not depend on row order.
_PARTS = 1 << 24


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = Lexicon(),
    max_examples: int = 200_000,
) -> Lexicon:
    """Extend ``seed_lexicon`` with terms that predict a ``toxic`` label of 1, and fit the toxic density threshold.

    Trains on the full text of every example from :func:`sample_weighted_examples` and adds every qualifying term.
    Ties between thresholds resolve to the lowest. If either class has no examples, the seed is returned unchanged.
    """
    with shuffle_cleanup_enabled(docs.sparkSession):
        examples = sample_weighted_examples(docs, labels, max_examples)
        class_totals = dict(examples.groupBy("toxic").sum("weight").collect())
        if len(class_totals) < 2:
            return seed_lexicon
        candidates = sorted(_find_candidate_terms(examples).collect())

    def build_lexicon(held_out_toxic: int = 0, held_out_clean: int = 0) -> Lexicon:
        terms = dict(seed_lexicon.terms)
        for term, toxic_count, clean_count in candidates:
            weight = _term_weight(
                toxic_count - held_out_toxic,
                max(clean_count - held_out_clean, 0),
                class_totals[True] / sum(class_totals.values()),
            )
            if weight > terms.get(term, 0):
                terms[term] = weight
        return replace(seed_lexicon, terms=terms)

    # Leave-one-out: score each example as if it and its duplicates were held out, to simulate unseen text.
    toxic_densities = _compute_densities(
        examples.filter("toxic"), build_lexicon(held_out_toxic=1)
    )
    clean_densities = _compute_densities(
        examples.filter("not toxic"), build_lexicon(held_out_clean=1)
    )
    return replace(
        build_lexicon(),
        toxic_density=_find_best_threshold(toxic_densities.union(clean_densities))
        or seed_lexicon.toxic_density,
    )


def sample_weighted_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by hash and return their rows' ``text``, ``toxic`` and ``weight``.

    Verified near-duplicates with the same label share a total weight of 1; otherwise every rare word in a heavily
    duplicated text would become a term. Labels with a null id or value are ignored, an id with several labels is
    toxic if any of them is, and null text is treated as empty.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = checkpoint(
        docs.select("doc_id", sanitise_utf8("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("example", F.xxhash64("doc_id", "text"))
        .withColumn("shingles", F.arrow_udf(_shingle_hashes, "array<int>")("text"))
    )
    duplicate_groups = checkpoint(_find_duplicate_examples(examples))
    weights = duplicate_groups.groupBy("original").agg(
        (F.ceil(_PARTS / F.sum("rows")) / _PARTS).alias("weight")
    )
    downweighted = join_summary(
        duplicate_groups, weights, ["original"], spread_by="example"
    ).filter(F.col("weight") < 1)
    weighted = join_summary(
        examples,
        downweighted.select("example", "weight"),
        ["example"],
        "left",
        spread_by="text",
    )
    return weighted.select(
        "text", "toxic", F.coalesce("weight", F.lit(1.0)).alias("weight")
    )


def _find_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Return each ``example`` with its count of ``rows`` and its ``original``: its lowest-id match, or itself."""
    bucket_cols = ["toxic", "shingle"]
    bucketed = examples.select(
        "example",
        "toxic",
        F.explode(F.slice("shingles", 1, NUM_COMPARED_HASHES)).alias("shingle"),
    )
    bucket_bounds = bucketed.groupBy(*bucket_cols).agg(
        F.min("example").alias("original"), F.max("example").alias("last")
    )
    shared_buckets = bucket_bounds.filter(F.col("original") < F.col("last")).drop(
        "last"
    )
    candidate_pairs = (
        join_summary(bucketed, shared_buckets, bucket_cols, spread_by="example")
        .select("example", "original")
        .distinct()
    )
    candidates = checkpoint(
        join_summary(
            examples.select("example", "shingles"),
            candidate_pairs,
            ["example"],
            spread_by="shingles",
        )
    )

    is_original = F.col("example") == F.col("original")
    originals = (
        candidates.filter(is_original)
        .groupBy("original")
        .agg(F.first("shingles").alias("of_original"))
    )
    intersection_size = F.size(F.array_intersect("shingles", "of_original"))
    verified_pairs = join_salted(
        candidates.filter(~is_original), originals, "original", spread_by="example"
    ).filter(
        intersection_size
        / (F.size("shingles") + F.size("of_original") - intersection_size)
        >= COPY_SIMILARITY
    )
    return (
        examples.select(
            "example", F.col("example").alias("original"), F.lit(1).alias("rows")
        )
        .union(verified_pairs.select("example", "original", F.lit(0)))
        .groupBy("example")
        .agg(F.min("original").alias("original"), F.sum("rows").alias("rows"))
    )


def _shingle_hashes(texts: pa.Array) -> pa.Array:
    hash_arrays = []
    for text in iter_values(texts):
        words = text.encode().split()
        shingles = (
            zip(*(words[start:] for start in range(SHINGLE_WORDS)))
            if len(words) > SHINGLE_WORDS
            else [words]
        )
        hash_arrays.append(
            np.unique(
                np.fromiter(map(crc32, map(b" ".join, shingles)), np.uint32).view(
                    np.int32
                )
            )
        )
    return list_array(np.concatenate(hash_arrays), list(map(len, hash_arrays)))


def _find_candidate_terms(examples: DataFrame) -> DataFrame:
    """Return the terms that qualify with one clean example held out, with their weighted toxic and clean counts."""
    toxic = F.col("toxic")
    clean = F.col("clean")
    weight = F.col("weight")
    return (
        examples.select(
            toxic,
            weight,
            F.explode_outer(F.arrow_udf(_extract_terms, "array<string>")("text")).alias(
                "term"
            ),
        )
        .groupBy("term")
        .agg(
            total(F.when(toxic, weight)).alias("toxic"),
            total(F.when(~toxic, weight)).alias("clean"),
        )
        .filter(
            (toxic >= MIN_TOXIC_EXAMPLES)
            & (toxic >= MIN_PRECISION * (toxic + clean - 1))
        )
        .dropna()
    )


def _extract_terms(texts: pa.Array) -> pa.Array:
    term_arrays = []
    for text in iter_values(texts):
        words = set().union(*spelling_variants(text))
        stems = {
            f"{word[:length]}*"
            for length in STEM_LETTERS
            for word in words
            if len(word) >= length
        }
        term_arrays.append(pa.array([*words, *stems], pa.string()))
    return list_array(
        pa.concat_arrays(term_arrays), [len(terms) for terms in term_arrays]
    )


def _term_weight(
    toxic_count: float, clean_count: float, base_rate: float, z: float = 3.0
) -> float:
    """Score a term from 0 to 1 by how far the Wilson lower bound of its precision exceeds the base rate."""
    n = toxic_count + clean_count
    if toxic_count < max(MIN_TOXIC_EXAMPLES, MIN_PRECISION * n):
        return 0.0
    lower_bound = (
        toxic_count + z**2 / 2 - z * math.sqrt(toxic_count * clean_count / n + z**2 / 4)
    ) / (n + z**2)
    return max(lower_bound - base_rate, 0.0) / (1 - base_rate)


def _compute_densities(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each example's ``density`` and ``cost``, the change in weighted error if the threshold rises above it."""
    cost = F.when(F.col("toxic"), F.col("weight")).otherwise(-F.col("weight"))
    return examples.select(
        toxicity_metrics("text", lexicon)["density"].alias("density"),
        cost.alias("cost"),
    )


def _find_best_threshold(examples: DataFrame) -> float | None:
    """Return the midpoint between adjacent densities that minimises the weighted classification error."""
    costs = examples.groupBy("density").sum("cost").toArrow().sort_by("density")
    densities = costs[0].to_numpy()
    errors = costs[1].to_numpy().cumsum()[:-1]
    return float(densities[errors.argmin() :][:2].mean()) if len(errors) else None
