"""Line-first quality cleaning, in built-in functions only and without a shuffle.

Each line is held against navigation, boilerplate and punctuation rules. Lines that fail are removed, and a
document is rejected if that costs it too much of its text.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.llm.documents import SPACE, WORD, null_to_empty, pack, unpack, words

SYMBOL = r"[#*$%&|<>]"

# What may end a sentence, closing quotes and brackets included.
TERMINAL_MARKS = ".!?…。！？؟।\"'”’“»)"

# What stands between the items of a menu or a breadcrumb trail.
MENU_SEPARATOR = rf"[{SPACE}][|>»›•·](?![^{SPACE}])"

# Labels of links that make up a whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "next page",
    "previous page",
    "read more",
    "click here",
    "back to top",
    "skip to content",
)

# Phrases that mark a short line as a legal or technical notice.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """When a line fails. Lines without a word never do, so paragraphs stay apart."""

    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    max_menu_item_chars: int = 30
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    terminal_marks: str = TERMINAL_MARKS
    max_symbol_share: float = 0.1

    def first_failed(self, line: Column) -> Column:
        """The name of the first rule that the line fails, or null."""
        return (
            F.when(~line.rlike(WORD), F.lit(None))
            .when(self._is_navigation(line), "navigation")
            .when(self._is_boilerplate(line), "boilerplate")
            .when(self._is_badly_punctuated(line), "punctuation")
        )

    def _is_navigation(self, line: Column) -> Column:
        """A link's label on its own, or three or more short items in a row."""
        items = F.regexp_count(line, F.lit(MENU_SEPARATOR)) + 1
        is_menu = items >= F.greatest(
            F.lit(3), F.length(line) / self.max_menu_item_chars
        )
        return is_menu | line.rlike(
            rf"(?iU)^\W*+{_alternation_pattern(self.navigation_labels)}\W*+$"
        )

    def _is_boilerplate(self, line: Column) -> Column:
        """A notice; a paragraph that only mentions one of the phrases is longer than that."""
        return (F.length(line) <= self.max_notice_chars) & line.rlike(
            f"(?iu){_alternation_pattern(self.boilerplate_phrases)}"
        )

    def _is_badly_punctuated(self, line: Column) -> Column:
        """Not ended like a sentence, or riddled with symbols."""
        last = F.right(F.rtrim(line, F.lit(" \t\v\f\r")), F.lit(1))
        return ~last.isin(*self.terminal_marks) | (
            _count_symbols(line) > self.max_symbol_share * F.length(line)
        )


def clean_lines(
    docs: DataFrame, rules: LineRules = LineRules(), max_lost_share: float = 0.3
) -> DataFrame:
    """Remove the failing lines from ``text`` and judge each document by what it lost.

    Adds ``failed_rules`` (one name per removed line), ``lost_share`` (of the characters in its lines) and
    ``kept``, which is true if a word is left and at most ``max_lost_share`` was lost. Null and empty texts
    stay as they are, lose nothing and are not kept. Every row, repeated or not, is judged on its own, in time
    and memory that grow with its length.
    """
    lines = F.transform(
        F.split(null_to_empty("text"), "\n"),
        lambda line: F.struct(
            line.alias("line"), rules.first_failed(line).alias("failed")
        ),
    )
    sorted_out = pack(docs, lines=lines).select(
        "doc",
        F.array_join(
            F.filter("lines", lambda line: line["failed"].isNull())["line"], "\n"
        ).alias("cleaned"),
        F.filter("lines", lambda line: line["failed"].isNotNull()).alias("removed"),
        (F.length(null_to_empty("doc.text")) - F.size("lines") + 1).alias("line_chars"),
    )
    lost_share = F.length(F.array_join("removed.line", "")) / F.greatest(
        "line_chars", F.lit(1)
    )
    return unpack(
        sorted_out,
        text=F.when(F.col("doc.text").isNotNull(), F.col("cleaned")),
        failed_rules=F.col("removed.failed"),
        lost_share=lost_share,
        kept=F.col("cleaned").rlike(WORD) & (lost_share <= max_lost_share),
    )


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add counts that describe each whole text; all are 0 for a null or empty one.

    ``n_words``; ``word_chars``, the code points in them; ``n_symbols``; ``n_dup_lines``, the lines with a word
    that equal an earlier line; and ``n_repeat_words``, the words in a run of three that occurs more than once.
    The runs of a text are sorted in memory, which takes some tens of bytes per word.
    """
    worded_lines = F.filter(
        F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD)
    )
    split = pack(docs, words=words("text"), lines=worded_lines)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count_symbols(null_to_empty("doc.text")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(F.col("trigrams")),
    }
    return unpack(
        split.withColumn("trigrams", _sorted_trigrams(F.col("words"))),
        **{name: count.cast("long") for name, count in counts.items()},
    )


def _sorted_trigrams(tokens: Column) -> Column:
    """Every run of three words with its start, sorted so that equal runs are neighbours."""
    count = F.greatest(F.size(tokens) - 2, F.lit(0))
    runs = F.arrays_zip(*(F.slice(tokens, first, count) for first in (1, 2, 3)))

    def placed(run: Column, start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", run["0"], run["1"], run["2"]).alias("words"),
            start.alias("start"),
        )

    return F.sort_array(F.transform(runs, placed))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def covered(left: Column, right: Column) -> Column:
        positions = (
            trigram["start"] + offset
            for trigram in (left, right)
            for offset in range(3)
        )
        return F.when(left["words"] == right["words"], F.array(*positions))

    pairs = F.zip_with(trigrams, F.slice(trigrams, 2, F.size(trigrams)), covered)
    return F.size(F.array_distinct(F.flatten(F.array_compact(pairs))))


def _count_symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOL))


def _alternation_pattern(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"
