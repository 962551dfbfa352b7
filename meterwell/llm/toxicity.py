"""Toxicity scoring with a weighted lexicon.

Text is normalised to undo homoglyph and leetspeak obfuscation. A single Aho-Corasick pass then finds all terms
and exception phrases. The weights of the terms outside exception phrases are summed and normalised for text
length. Scoring requires no shuffle.
"""

import math
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.llm.documents import iter_values, pack, unpack, sanitise_utf8

TOXIC_SCORE = 0.7

# Common English insults, weighted higher when benign use is rare. A trailing * matches any suffix.
SEED_TERMS = {
    **dict.fromkeys(
        (
            "asshole*",
            "bastard",
            "bastards",
            "bitch",
            "cretin*",
            "dimwit*",
            "fuck*",
            "idiot*",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "imbecile*",
            "moron*",
            "scumbag*",
            "go to hell",
            "kill yourself",
            "piece of shit",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "dumb",
            "jerk",
            "loser",
            "losers",
            "pathetic",
            "scum",
            "stupid",
            "worthless",
            "shut up",
        ),
        0.5,
    ),
}

# Allowlist of phrases in which an insult has a benign meaning.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
    "winners and losers",
)

# Maps each Latin letter to the Cyrillic, Greek and small-capital letters, digits and symbols that resemble it.
HOMOGLYPHS = {
    "a": "АаΑαᴀ4@",
    "b": "ВвΒβʙ8",
    "c": "Ссᴄ",
    "d": "ԁᴅ",
    "e": "ЕеΕεᴇ3",
    "g": "ɡɢ9",
    "h": "НнһΗʜ",
    "i": "ІіΙιıɪ1!",
    "j": "Јј",
    "k": "КкΚκᴋ",
    "l": "ӏʟ",
    "m": "МмΜᴍ",
    "n": "Νηɴ",
    "o": "ОоΟοᴏ0",
    "p": "РрΡρᴘ",
    "r": "ʀ",
    "s": "Ѕѕ5$",
    "t": "ТтΤτᴛ7",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝᴡ",
    "x": "ХхΧχ",
    "y": "УуΥʏ",
    "z": "Ζᴢ",
}

# The soft hyphen and the zero-width characters, which can split a word invisibly.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

_CHAR_REPLACEMENTS = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
} | dict.fromkeys(INVISIBLE_CHARS, "")
_OBFUSCATED_CHAR = re.compile(f"[{re.escape(''.join(_CHAR_REPLACEMENTS))}]")
# Symbols count as letters only inside a word, or as a single leading $. Elsewhere they are punctuation.
_PUNCTUATION = re.compile(
    r"[@$!](?:(?<=[^\W_].)[@$!]*+(?![^\W_])|(?<![^\W_].)(?<![@$!].)(?!(?<=\$)[^\W_])[@$!]*+)"
)
_ASCII_WORD = re.compile("[a-z0-9]+")
_WORD = regex.compile(r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*")
# Unicode blocks of scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
_UNSPACED_LETTER = regex.compile(rf"[{_UNSPACED}]\p{{M}}*")
_ACCENT = re.compile("[\u0300-\u036f]")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms (words, phrases and stems), exception phrases, and the density threshold for toxic text.

    Density is the sum of the matched weights divided by the square root of the word count. A few insults score
    lower in a long text than in a short one, but padding dilutes them less than it would a plain average.
    """

    terms: Mapping[str, float] = field(default_factory=lambda: SEED_TERMS)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    toxic_density: float = 0.1


def normalise_words(text: str) -> list[str]:
    """Tokenise text into lowercase words, replacing homoglyphs.

    Because 1 can represent either i or l, both letters map to i. Accents and other combining marks stay in their
    words. In scripts without spaces, each character is a token, so a term can match anywhere in a sentence.
    """
    cleaned = _PUNCTUATION.sub(" ", unicodedata.normalize("NFKC", text))
    normalised = (
        _OBFUSCATED_CHAR.sub(lambda match: _CHAR_REPLACEMENTS[match[0]], cleaned)
        .lower()
        .replace("l", "i")
    )
    if normalised.isascii():
        return _ASCII_WORD.findall(normalised)
    segmented = (
        _UNSPACED_LETTER.sub(r" \g<0> ", normalised)
        if _HAS_UNSPACED.search(normalised)
        else normalised
    )
    return _WORD.findall(segmented, concurrent=False)


def spelling_variants(text: str) -> list[list[str]]:
    """Return the normalised words, plus an accent-stripped variant if any word has an accent.

    This stops added accents from hiding a term, without letting an accented term match an unaccented word.
    """
    words = normalise_words(text)
    unaccented, accent_count = _ACCENT.subn(
        "", unicodedata.normalize("NFD", " ".join(words))
    )
    return (
        [words, unicodedata.normalize("NFC", unaccented).split(" ")]
        if accent_count
        else [words]
    )


class LexiconMatcher:
    """Matches a lexicon against normalised, space-delimited words using an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self.automaton = ahocorasick.Automaton()
        sorted_terms = sorted(lexicon.terms.items(), key=lambda entry: entry[1])
        for term, weight in [
            *sorted_terms,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if normalised := " ".join(normalise_words(term)):
                pattern = f" {normalised}" if term.endswith("*") else f" {normalised} "
                self.automaton.add_word(pattern, (len(pattern), weight))
        self.automaton.make_automaton()

    def measure(self, text: str) -> tuple[int, float]:
        """Return the hit count and density, counting only the highest-weighted term that starts at each word."""
        hits, exempt_positions = {}, set()
        for words in spelling_variants(text):
            for start, end, weight in self._matches(words):
                if weight is None:
                    exempt_positions.update(range(start, end))
                else:
                    hits[start] = max(weight, hits.get(start, 0))
        weights = [
            weight for start, weight in hits.items() if start not in exempt_positions
        ]
        return len(weights), sum(weights) / math.sqrt(len(words) or 1)

    def _matches(self, words: list[str]) -> Iterator[tuple[int, int, float | None]]:
        """Yield the word range and weight of each match. The weight is ``None`` for an exception phrase."""
        matches = (
            list(self.automaton.iter(f" {' '.join(words)} "))
            if len(self.automaton)
            else []
        )
        space_offsets = (
            list(accumulate((len(word) + 1 for word in words), initial=0))
            if matches
            else []
        )
        for end_index, (length, weight) in matches:
            yield bisect_left(space_offsets, end_index + 1 - length), bisect_left(
                space_offsets, end_index
            ), weight


def toxicity_metrics(text: Column | str, lexicon: Lexicon) -> Column:
    """Return a struct column with the text's ``hits`` and ``density``."""

    @F.arrow_udf("hits int, density double")
    def measure_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        result_type = pa.struct({"hits": pa.int32(), "density": pa.float64()})
        for texts in batches:
            yield pa.array(map(matcher.measure, iter_values(texts)), result_type)

    return measure_udf(sanitise_utf8(text))


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add ``n_hits``, ``score`` and ``toxic`` columns, computed solely from each row's full ``text``.

    The score rises from 0 towards 1 and equals ``TOXIC_SCORE`` at the lexicon's density threshold. ``toxic`` is true
    at or above that score. Null and empty texts score 0, and duplicate rows get the same score. Time and memory
    are linear in the text length.
    """
    score = 1 - F.pow(1 - TOXIC_SCORE, F.col("found.density") / lexicon.toxic_density)
    docs_with_metrics = pack(docs).withColumn(
        "found", toxicity_metrics("doc.text", lexicon)
    )
    return unpack(
        docs_with_metrics,
        n_hits=F.col("found.hits"),
        score=score,
        toxic=score >= TOXIC_SCORE,
    )
