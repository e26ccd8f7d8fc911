"""Match terms from a weighted lexicon in potentially obfuscated text."""

import math
import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Map Cyrillic and Greek homoglyphs and leetspeak characters to Latin letters.
_CYRILLIC_HOMOGLYPHS = str.maketrans("авекмнорстухѕіјһӏԁԛԝ", "abekmhopctyxsijhldqw")
_GREEK_HOMOGLYPHS = str.maketrans("ΖΗΜΝΥαβεικνορτυχ", "zhmnyabeikvoptux")
_LEET_SUBSTITUTIONS = str.maketrans("0134578@$", "oieastbas")
_COMBINING_MARKS = range(0x300, 0x370)
_NUMBER_PATTERN = re.compile(r"[0-9@$](?<![\w@$].)[0-9@$]*+(?!\w)")

# Added to every word count, so that a single match doesn't dominate the score of a short text.
SMOOTHING_WORDS = 40


class _NormalisationTable(dict):
    """Lazy translation table that lowercases, drops invisible characters and maps separators to spaces."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        category = unicodedata.category(chr(code))
        if character != character.lower():
            self[code] = character.lower().translate(self)
        elif category == "Cf" or code in _COMBINING_MARKS:
            self[code] = ""
        else:
            self[code] = character if category[0] in "LMN" else " "
        return self[code]


_NORMALISATION_TABLE = _NormalisationTable(
    _CYRILLIC_HOMOGLYPHS | _GREEK_HOMOGLYPHS | _LEET_SUBSTITUTIONS
)


def normalise_text(text: str) -> str:
    """Lowercase `text`, replace homoglyphs and leetspeak, and join its words with single spaces.

    Standalone numbers are dropped rather than read as leetspeak. Accented letters are preserved.
    """
    cleaned = _NUMBER_PATTERN.sub(" ", unicodedata.normalize("NFKC", text))
    return " ".join(cleaned.translate(_NORMALISATION_TABLE).split())


@dataclass(frozen=True)
class Lexicon:
    """Term `weights`, plus `exceptions`: phrases within which matches are ignored.

    A term is a word or phrase; a trailing `*` makes it a prefix match. The log-odds of a text are
    `bias` plus its total match weight per 100 words, with `SMOOTHING_WORDS` added to the word count.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0


class Matcher:
    """Aho-Corasick matcher that finds all terms and exceptions in a single pass over a text."""

    def __init__(self, lexicon: Lexicon):
        self._bias = lexicon.bias
        self._weights = list(lexicon.weights.values())
        patterns: dict[str, list[int | None]] = {}
        for term_id, entry in [
            *enumerate(lexicon.weights),
            *((None, e) for e in lexicon.exceptions),
        ]:
            if normalised := normalise_text(entry):
                pattern = f" {normalised}" if entry.endswith("*") else f" {normalised} "
                patterns.setdefault(_merge_confusables(pattern), []).append(term_id)
        self._automaton = ahocorasick.Automaton()
        for pattern, term_ids in patterns.items():
            self._automaton.add_word(pattern, (len(pattern), term_ids))
        self._automaton.make_automaton()

    def matches(self, normalised_text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (term index, start, end) for each match outside exceptions. Spans cover whole words."""
        padded = _merge_confusables(f" {normalised_text} ")
        candidates = []
        for last_index, (length, term_ids) in (
            self._automaton.iter(padded) if len(self._automaton) else ()
        ):
            start, end = last_index + 1 - length, padded.index(" ", last_index) - 1
            candidates += [
                (start, -1 if term_id is None else term_id, end) for term_id in term_ids
            ]
        exception_end = 0
        for start, term_id, end in sorted(candidates):
            if term_id < 0:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                yield term_id, start, end

    def score(self, text: str) -> float:
        """Return the probability that `text` is toxic."""
        normalised_text = normalise_text(text)
        weight = sum(
            self._weights[term_id] for term_id, _, _ in self.matches(normalised_text)
        )
        return (
            1 + math.tanh((self._bias + weight * match_density(normalised_text)) / 2)
        ) / 2


def match_density(normalised_text: str) -> float:
    """Return the contribution of a single match to the smoothed match rate per 100 words."""
    return 100 / (normalised_text.count(" ") + 1 + SMOOTHING_WORDS)


def _merge_confusables(normalised_text: str) -> str:
    """Replace "l" with "i" for matching, since the digit 1 can stand for either."""
    return normalised_text.replace("l", "i")
