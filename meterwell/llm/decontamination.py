"""Finding and removing the passages of a benchmark in training documents, with built-in functions only.

The benchmark's items are normalised and cut into windows of words, and the set of the windows' 64-bit hashes is
broadcast. Every window of every document is looked up in that set where the document is read. Only the few that
are found go on, to be verified word for word, so a hash collision never costs a document anything.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.functions.numeric import ascending_sequence, total
from meterwell.llm.documents import (
    ascii_lower,
    document_key,
    pack,
    unpack,
    sanitise_utf8,
)
from meterwell.operators.joins import join_salted
from meterwell.scratch import checkpoint, checkpoint_with_metrics

# Every ASCII character but the letters and digits divides words. All other characters belong to them.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# A benchmark with more windows is cut into sets of about this size, and the documents are scanned once per set.
MAX_SET_HASHES = 1 << 22

# The windows' words, and the findings per document, are broadcast up to this size and shuffled beyond it.
MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 96


@dataclass(frozen=True)
class BenchmarkIndex:
    """Each distinct ``window`` with its ``hash`` and ``item_ids``, and the windows' number, size and lengths."""

    windows: DataFrame
    count: int
    size: int
    lengths: Sequence[int]


def normalised_words(text: Column | str) -> Column:
    """The words of a text, with A to Z in lower case; none for null."""
    return F.regexp_extract_all(
        ascii_lower(sanitise_utf8(text)), F.lit(f"[^{SEPARATORS}]+"), 0
    )


def normalised_word_count(text: Column | str) -> Column:
    """The number of :func:`normalised_words`, for which case does not matter."""
    return F.regexp_count(sanitise_utf8(text), F.lit(f"[^{SEPARATORS}]+")).cast("long")


def index_benchmark(items: DataFrame, window_words: int = 10) -> BenchmarkIndex:
    """Cut each item's ``text`` into windows of so many words. A shorter item is one window, unless it has no word.

    Items with the same ``item_id`` are one item. One with a null id is searched for, but never listed.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    words, length = F.col("words"), F.col("length")
    windows = (
        items.select(
            F.col("item_id").cast("string"), normalised_words("text").alias("words")
        )
        .withColumn("length", F.least(F.size(words), F.lit(window_words)))
        .withColumn("start", F.explode(F.when(length > 0, _window_starts())))
        .groupBy(
            _hash(window_words).alias("hash"), _window_text().alias("window"), length
        )
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    size = total(
        _ROW_BYTES + F.octet_length("window") + _estimate_array_bytes("item_ids")
    )
    stored, measures = checkpoint_with_metrics(
        windows, count=F.count("*"), size=size, lengths=F.collect_set(length)
    )
    return BenchmarkIndex(
        stored.drop("length"),
        measures["count"],
        measures["size"],
        sorted(measures["lengths"]),
    )


def find_contamination(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Add what each whole ``text`` shares with the benchmark.

    A word is hit if it lies inside any occurrence of a window. ``hit_spans`` are the maximal runs of hit words, as
    a ``start`` from 0 and an ``end`` past the last; ``n_hit`` counts those words, and ``contaminated`` tells
    whether there are any. ``item_ids`` lists the items whose windows occur, as sorted strings.

    Null and empty texts are clean. Repeated rows and rows with a null or reused id all get their own result. The
    work and memory for a text grow in proportion to its length.
    """
    hit = F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)
    findings = (
        _verify_candidates(_find_candidate_windows(docs, index), index)
        .groupBy("key")
        .agg(
            _array_union_agg(hit).alias("hit"),
            _array_union_agg(F.col("item_ids")).alias("item_ids"),
        )
        .select(
            "key",
            "item_ids",
            _consecutive_runs(F.col("hit")).alias("spans"),
            F.size("hit").cast("long").alias("n_hit"),
        )
    )
    size = total(
        _ROW_BYTES
        + 32 * F.size("spans").cast("long")
        + _estimate_array_bytes("item_ids")
    )
    findings, measures = checkpoint_with_metrics(findings, size=size)
    strategy = "broadcast" if measures["size"] <= MAX_BROADCAST_BYTES else "merge"
    return unpack(
        pack(docs, key=document_key()).join(findings.hint(strategy), "key", "left"),
        hit_spans=F.coalesce("spans", F.array()),
        n_hit=F.zeroifnull("n_hit"),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.isnotnull("n_hit"),
    )


def remove_contaminated_spans(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """:func:`find_contamination`, and cut each hit word out of ``text`` with the separators that follow it.

    Everything else stays as it was written, and no row is removed. Spans refer to the text as it came.
    """
    text = F.col("doc.text")
    spans = F.col("doc.hit_spans")
    pieces = F.col("pieces")
    word_and_gap = F.regexp_extract_all(
        sanitise_utf8(text), F.lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0
    )
    marked = pack(find_contamination(docs, index)).withColumn(
        "pieces", F.when(F.col("doc.contaminated"), word_and_gap)
    )
    between_spans = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.size(pieces)),
        lambda start, end: F.array_join(F.slice(pieces, start + 1, end - start), ""),
    )
    kept = F.concat(
        F.regexp_extract(text, f"^[{SEPARATORS}]*", 0), F.array_join(between_spans, "")
    )
    return unpack(marked, text=F.when(pieces.isNotNull(), kept).otherwise(text))


def drop_contaminated_documents(
    docs: DataFrame, index: BenchmarkIndex, max_hit_words: int = 0
) -> DataFrame:
    """:func:`find_contamination`, and keep only the rows with at most ``max_hit_words`` hit words."""
    return find_contamination(docs, index).filter(F.col("n_hit") <= max_hit_words)


def _find_candidate_windows(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """The documents' windows whose hash is in the benchmark's set.

    From the words to the lookup is one generated loop, so a window that is not found never becomes a row.
    """
    probes = (
        docs.select(
            document_key().alias("key"), normalised_words("text").alias("words")
        )
        .withColumn("length", F.explode(F.lit(list(index.lengths)).cast("array<int>")))
        .withColumn("start", F.explode(_window_starts()))
        .withColumn("hash", _hash(max(index.lengths, default=1)))
    )
    sets = max(math.ceil(index.count / MAX_SET_HASHES), 1)

    def found_in(number: int) -> DataFrame:
        hashes = index.windows.filter(
            F.pmod(F.hash("window"), F.lit(sets)) == number
        ).select("hash")
        found = probes.join(F.broadcast(hashes), "hash", "left_semi")
        return found.select("key", "start", "length", _window_text().alias("window"))

    # Storing each scan's finds lets go of its set before the next one is broadcast.
    return (
        found_in(0)
        if sets == 1
        else reduce(DataFrame.union, (checkpoint(found_in(n)) for n in range(sets)))
    )


def _verify_candidates(candidates: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """The candidates whose very words are a window of the benchmark, with its items."""
    windows = index.windows.select("window", "item_ids")
    if index.size <= MAX_BROADCAST_BYTES:
        return candidates.join(F.broadcast(windows), "window")
    return join_salted(checkpoint(candidates), windows, "window", spread_by="key")


def _window_starts() -> Column:
    return ascending_sequence(F.lit(0), F.size("words") - F.col("length"))


def _hash(longest: int) -> Column:
    """The hash of ``length`` words from ``start``, taken in place; the nulls past its end do not count."""
    places = range(longest)
    return F.xxhash64(
        *(
            F.when(F.col("length") > place, F.get("words", F.col("start") + place))
            for place in places
        )
    )


def _window_text() -> Column:
    return F.concat_ws(" ", F.slice("words", F.col("start") + 1, F.col("length")))


def _array_union_agg(values: Column) -> Column:
    """An aggregate of arrays: their distinct elements, sorted."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(values))))


def _consecutive_runs(places: Column) -> Column:
    """The runs of consecutive numbers in a sorted array."""
    starts = F.filter(
        places, lambda place, at: ~F.get(places, at - 1).eqNullSafe(place - 1)
    )
    lasts = F.filter(
        places, lambda place, at: ~F.get(places, at + 1).eqNullSafe(place + 1)
    )
    return F.zip_with(
        starts,
        lasts,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def _estimate_array_bytes(strings: str) -> Column:
    return F.octet_length(F.concat_ws("", strings)) + 16 * F.size(strings).cast("long")
