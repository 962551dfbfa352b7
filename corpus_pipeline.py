"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a Spark session, the output of the previous stage, and the corpus table directory. Stage output
is written to the cluster's shared storage and read back, so losing an executor never recomputes a completed stage.

    python corpus_pipeline.py /data/corpus /data/out/tokens
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.llm import bpe
from meterwell.llm.curriculum import build_diverging_schedule, mix_sources
from meterwell.llm.documents import utf8_bytes
from meterwell.llm.line_templates import drop_recurring_lines
from meterwell.llm.reports import corpus_lexicon, corpus_tokenizer
from meterwell.llm.simhash import drop_near_duplicates
from meterwell.llm.tables import read_corpus_table
from meterwell.llm.toxicity import score_toxicity
from meterwell.scratch import scratch_path
from meterwell.session import build_session
from meterwell.sources.files import check_not_exists
from meterwell.sources.tables import write_table

# Columns passed between stages; all others are dropped. Empty input produces empty output, and every stage
# processes texts without truncation, at a cost linear in their length.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Stored tables do not preserve row order, so these columns record the training order from the mixing stage onwards.
ORDER_COLUMNS = ["position", "epoch"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labelled corpus.

    Null texts, empty texts and duplicate rows are retained.
    """
    lexicon = corpus_lexicon(read_corpus_table(spark, sf_dir, "documents"), sf_dir)
    return (
        score_toxicity(docs.select(DOCUMENT_COLUMNS), lexicon)
        .filter(~F.col("toxic"))
        .select(DOCUMENT_COLUMNS)
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines with a recurring template and recompute ``n_chars`` for the modified documents.

    The document with the smallest id retains the lines; null ids sort first, and a text hash breaks ties. All rows
    are preserved, even if their text becomes empty. Null texts stay null, and duplicate rows are counted once and
    cleaned identically.
    """
    cleaned_df = drop_recurring_lines(docs.select(DOCUMENT_COLUMNS))
    n_chars = F.when(F.size("dropped_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    Exact duplicates also collapse to one row. Null and empty texts form a single group.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its training ``position`` (0 to 1) and ``epoch``.

    Training order is by position, then source. A null source is treated as a separate source, texts without words
    are dropped, and duplicate rows count as separate documents.
    """
    return mix_sources(
        docs.select(DOCUMENT_COLUMNS), build_diverging_schedule(docs)
    ).select(DOCUMENT_COLUMNS + ORDER_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether they round-trip to the original bytes.

    Null texts produce no token ids. Duplicate rows are encoded separately. Training order columns are preserved
    if present.
    """
    order_columns = [name for name in ORDER_COLUMNS if name in docs.columns]
    return bpe.encode(
        docs.select(DOCUMENT_COLUMNS + order_columns), corpus_tokenizer()
    ).select(
        "doc_id",
        "lang",
        "source",
        *order_columns,
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded_sha256") == F.sha2(utf8_bytes("text"), 256)).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final table, written to the new path ``output`` if given."""
    if output:
        check_not_exists(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = output if output and stage is tokenise else scratch_path(spark, name)
        docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token table")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
