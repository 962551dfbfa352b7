"""Read the objects of a large JSON array in parallel, with one task per file split.

Spark's text reader splits the file on opening braces. A task that starts mid-file tries to parse an object at each
brace. A brace inside a string cannot cause a false match: parsed from there, the keys that follow would be unquoted.
The same scan recovers after malformed input. Each task emits the objects from its first to its last confirmed array
element; only the text outside that range is shuffled, then concatenated with the adjacent text and parsed in turn.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.scratch import checkpoint

# Each task scans its split in chunks of at least this many characters, and fewer than twice as many.
CHUNK_CHARACTERS = 1 << 22

_OBJECT, _HEAD, _TAIL = 0, 1, 2
_PARTS_SCHEMA = "file string, block long, chunk long, part int, text string"
_LIST_END = re.compile(r"\s*\]")


@dataclass(frozen=True)
class JsonList:
    """Reader for the JSON array under the key ``name``, whose elements are identified by ``is_element``.

    An element may contain a nested array of matching objects, provided that array is shorter than a chunk and a split.
    """

    name: str
    is_element: Callable[[dict], bool]

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Return the ``file`` and ``text`` of every array element in the files under ``path``.

        Unparsed text between elements is also returned as rows, so that corrupt records can be reported. A null
        ``text`` means the document is missing the array, or was truncated without leaving an unparsed fragment.
        """
        pieces_df = spark.read.text(path, lineSep="{").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.make_valid_utf8("value").alias("piece"),
        )
        parts_df = checkpoint(pieces_df.mapInArrow(self._parts, _PARTS_SCHEMA))

        # A seam is the boundary text from a chunk's tail to the next confirmed element. Sort only positions per file.
        position_cols = ["block", "chunk", "part"]
        is_object = F.col("part") == _OBJECT
        file_window = Window.partitionBy("file")
        seams_df = parts_df.filter(~is_object).select(
            "file",
            *position_cols,
            F.count_if(F.col("part") == _TAIL)
            .over(file_window.orderBy(*position_cols))
            .alias("seam"),
            F.count_if(F.col("part") == _TAIL).over(file_window).alias("last_seam"),
        )

        @F.arrow_udf("array<string>")
        def parse_seams(
            texts: pa.Array, is_file_start: pa.Array, is_file_end: pa.Array
        ) -> pa.Array:
            elements = map(
                self._elements,
                texts.to_pylist(),
                is_file_start.to_pylist(),
                is_file_end.to_pylist(),
            )
            return pa.array(elements, pa.list_(pa.string()))

        text = F.array_join(
            F.sort_array(F.collect_list(F.struct(*position_cols, "text")))["text"], ""
        )
        seam_text_df = (
            parts_df.join(seams_df, ["file", *position_cols])
            .groupBy("file", "seam", "last_seam")
            .agg(text.alias("text"))
        )
        seam_elements = parse_seams(
            "text", F.col("seam") == 0, F.col("seam") == F.col("last_seam")
        )
        return (
            parts_df.filter(is_object)
            .select("file", "text")
            .union(seam_text_df.select("file", F.explode(seam_elements)))
        )

    def _parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for (file, block), split_rows in groupby(rows, lambda row: row[:2]):
            for chunk_index, pieces in enumerate(
                _iter_chunks(piece for _, _, piece in split_rows)
            ):
                is_file_start = block == chunk_index == 0
                head, objects, tail = self._cut(
                    "{".join(pieces if is_file_start else ["", *pieces]), is_file_start
                )
                kinds = (
                    [_HEAD, *[_OBJECT] * len(objects), _TAIL] if objects else [_HEAD]
                )
                metadata = {
                    "file": [file] * len(kinds),
                    "block": [block] * len(kinds),
                    "chunk": [chunk_index] * len(kinds),
                }
                texts = [head, *objects, tail] if objects else [head]
                yield pa.record_batch(
                    {**metadata, "part": pa.array(kinds, pa.int32()), "text": texts}
                )

    def _cut(self, text: str, is_file_start: bool) -> tuple[str, list[str], str]:
        """Split a chunk into its head, the records from the first to the last confirmed element, and its tail.

        A run of consecutive objects is unconfirmed if its array opens or closes within the chunk, since it may be
        nested in an object that crosses the chunk boundary. The run that starts the target array is always confirmed.
        """
        runs = []
        scan_start = self._list_start(text) if is_file_start else 0
        for start, end in (
            self._spans(text, scan_start) if scan_start is not None else ()
        ):
            if runs and text[runs[-1][-1][1] : start].strip() == ",":
                runs[-1].append((start, end))
            else:
                runs.append([(start, end)])

        def is_confirmed(start: int, end: int) -> bool:
            if _before(text, start) == "[":
                return is_file_start and not text[scan_start:start].strip()
            return not _LIST_END.match(text, end)

        confirmed_indices = [
            index
            for index, run in enumerate(runs)
            if is_confirmed(run[0][0], run[-1][1])
        ]
        if not confirmed_indices:
            return text, [], ""
        spans = list(
            chain.from_iterable(runs[confirmed_indices[0] : confirmed_indices[-1] + 1])
        )
        return (
            text[: spans[0][0]],
            _extract_spans_and_fragments(text, spans),
            text[spans[-1][1] :],
        )

    def _elements(
        self, text: str, is_file_start: bool, is_file_end: bool
    ) -> list[str | None]:
        """Extract a seam's elements and unparsed fragments, skipping document fields before and after the array."""
        scan_start = self._list_start(text) if is_file_start else 0
        if scan_start is None:
            return [None]
        spans = [(scan_start, scan_start)]
        is_well_formed = True
        for start, end in self._spans(text, scan_start):
            if is_file_end and is_well_formed and _LIST_END.match(text, spans[-1][1]):
                break
            is_well_formed &= not _unparsed_fragments(text[spans[-1][1] : start])
            spans.append((start, end))
        remainder = text[spans[-1][1] :]
        is_closed = (
            is_file_end
            and _LIST_END.match(remainder)
            and remainder.rstrip().endswith("}")
        )
        return _extract_spans_and_fragments(text, spans)[1:] + (
            [] if is_closed else _unparsed_fragments(remainder) or [None] * is_file_end
        )

    def _list_start(self, text: str) -> int | None:
        start_match = re.search(rf'"{re.escape(self.name)}"\s*:\s*\[', text)
        return start_match and start_match.end()

    def _spans(self, text: str, scan_start: int) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) offsets of complete objects that follow ``[`` or ``,`` and satisfy ``is_element``."""
        decoder, end = json.JSONDecoder(), scan_start
        while (start := text.find("{", end)) >= 0:
            end = start + 1
            if _before(text, start) in ("[", ","):
                with suppress(ValueError, RecursionError):
                    candidate, candidate_end = decoder.raw_decode(text, start)
                    if self.is_element(candidate):
                        end = candidate_end
                        yield start, end


def _before(text: str, place: int) -> str:
    """Return the last non-whitespace character before offset ``place``, or an empty string if there is none."""
    while place and text[place - 1].isspace():
        place -= 1
    return text[place - 1] if place else ""


def _unparsed_fragments(gap: str) -> list[str]:
    return [gap.strip(", \t\r\n")] if gap.strip(", \t\r\n") else []


def _extract_spans_and_fragments(text: str, spans: list[tuple[int, int]]) -> list[str]:
    gaps = (text[end:start] for (_, end), (start, _) in pairwise(spans))
    return [
        *(text[start:end] for start, end in spans),
        *chain.from_iterable(map(_unparsed_fragments, gaps)),
    ]


def _iter_chunks(pieces: Iterable[str]) -> Iterator[list[str]]:
    """Group pieces into chunks, buffering each until the next is full so a short remainder can be merged into it."""
    pending_chunk, current_chunk, size = [], [], 0
    for piece in pieces:
        current_chunk.append(piece)
        size += len(piece) + 1
        if size >= CHUNK_CHARACTERS:
            if pending_chunk:
                yield pending_chunk
            pending_chunk = current_chunk
            current_chunk = []
            size = 0
    yield pending_chunk + current_chunk
