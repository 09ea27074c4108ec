"""Dense text features for the toxicity classifier."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import filterfalse

import numpy as np

# Common English insults and profanity. Other words and languages are learned from labels.
INSULTS = frozenset("""
    asshole bastard bitch bullshit creep cretin dickhead dumb dumbass freak fuck fucking idiot
    idiots imbecile jerk loser losers moron morons scum scumbag shit slut stupid whore
    """.split())

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset("""
    you your yours yourself yourselves you're u ur
    du dich dir dein deine euch
    tu toi ton vous votre
    tú tus usted ustedes vosotros
    """.split())

# Map leetspeak digits and symbols to letters, and remove separators inserted between letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_")
_OBFUSCATED_WORD_PATTERN = re.compile(
    r"[a-z]+(?:[013457@$!*]+[a-z]+)+|[a-z](?:[._-][a-z]){3,}"
)
_SPACED_LETTERS_PATTERN = re.compile(r" (?:[a-z] ){4,}")
_REPEATED_LETTER_PATTERN = re.compile(r"([a-z])\1\1+")

_STRIP_CHARS = string.punctuation + "“”„‘’«»¡¿…"
_UPPERCASE = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()

STEM_LENGTHS = (3, 4, 5, 6, 7)
PROXIMITY_WINDOW = 5

_LEXICON_FEATURES = (
    "total_weight",
    "top_weight",
    "second_weight",
    "density",
    "weighted_density",
)
FEATURES = (
    "log_words",
    "insult_hits",
    "insult_density",
    *(f"{kind}_{name}" for kind in ("word", "stem") for name in _LEXICON_FEATURES),
    "second_person_rate",
    "second_person_closeness",
    "addressed_share",
    "capital_rate",
    "shouted_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)


def normalize_words(text: str) -> tuple[list[str], int]:
    """Return lowercase, deobfuscated words and the number of obfuscations, such as ``id1ot``."""
    text, n_spaced = _SPACED_LETTERS_PATTERN.subn(
        lambda m: f" {m[0].replace(' ', '')} ", f" {text.lower()} "
    )
    text, n_elongated = _REPEATED_LETTER_PATTERN.subn(r"\1", text)
    words = [word for token in text.split() if (word := token.strip(_STRIP_CHARS))]
    obfuscated = list(
        filter(_OBFUSCATED_WORD_PATTERN.fullmatch, filterfalse(str.isalpha, words))
    )
    if obfuscated:
        replacements = {word: _deobfuscate(word) for word in obfuscated}
        words = [replacements.get(word, word) for word in words]
    return words, n_spaced + n_elongated + len(obfuscated)


def extract_terms(text: str) -> list[str]:
    """Return candidate lexicon terms: the distinct words and their stems, such as ``stupi-``."""
    words = set(normalize_words(text)[0])
    stems = {
        word[:length]
        for length in STEM_LENGTHS
        for word in words
        if len(word) >= length
    }
    return [*words, *(f"{stem}-" for stem in stems)]


class Featurizer:
    """Computes :data:`FEATURES` using a learned ``lexicon`` that maps terms to weights."""

    def __init__(self, lexicon: Mapping[str, float]) -> None:
        self._words = {term: w for term, w in lexicon.items() if not term.endswith("-")}
        self._stems = {
            term[:-1]: w for term, w in lexicon.items() if term.endswith("-")
        }
        self._beginnings = {stem[: STEM_LENGTHS[0]] for stem in self._stems}

    def __call__(self, text: bytes) -> list[float]:
        decoded = text.decode(errors="replace")
        words, n_obfuscations = normalize_words(decoded)
        n_words = max(len(words), 1)
        n_bytes = max(len(text), 1)
        counts = Counter(words)
        insults = counts.keys() & INSULTS
        insult_hits = sum(counts[word] for word in insults)
        stem_weights = self._weights_by_stem(counts)
        offensive_words = (
            insults | (counts.keys() & self._words.keys()) | stem_weights.keys()
        )
        n_pronouns = sum(counts[word] for word in counts.keys() & SECOND_PERSON)
        return [
            math.log1p(len(words)),
            insult_hits,
            insult_hits / n_words,
            *_lexicon_features(counts, self._words, n_words),
            *_lexicon_features(counts, stem_weights, n_words),
            n_pronouns / n_words,
            *(
                _proximity_features(words, offensive_words)
                if n_pronouns and offensive_words
                else (0, 0)
            ),
            _count_chars(text, _UPPERCASE) / n_bytes,
            sum(map(str.isupper, decoded.split())) / n_words,
            _count_chars(text, b"!?") / n_words,
            _count_chars(text, _PUNCTUATION) / n_bytes,
            n_obfuscations / n_words,
        ]

    def _weights_by_stem(self, words: Iterable[str]) -> dict[str, float]:
        """Map each word that starts with a lexicon stem to its highest matching stem weight."""
        weights = {
            word: max(self._stems.get(word[:length], 0) for length in STEM_LENGTHS)
            for word in words
            if word[: STEM_LENGTHS[0]] in self._beginnings
        }
        return {word: weight for word, weight in weights.items() if weight}


def _deobfuscate(word: str) -> str:
    normalized = word.translate(_LEETSPEAK_TABLE)
    matches = (
        insult
        for insult in INSULTS
        if len(insult) == len(normalized)
        and all(a in ("*", b) for a, b in zip(normalized, insult))
    )
    return min(matches, default=normalized)


def _lexicon_features(
    counts: Counter, weights: Mapping[str, float], n_words: int
) -> list[float]:
    matched_terms = counts.keys() & weights.keys()
    hits = sum(counts[term] for term in matched_terms)
    weighted_hits = math.fsum(counts[term] * weights[term] for term in matched_terms)
    sorted_weights = sorted(
        [*(weights[term] for term in matched_terms), 0, 0], reverse=True
    )
    return [
        sum(sorted_weights),
        *sorted_weights[:2],
        hits / n_words,
        weighted_hits / n_words,
    ]


def _proximity_features(
    words: list[str], offensive_words: set[str]
) -> tuple[float, float]:
    """Measure the proximity of offensive words to second-person pronouns.

    Return ``1 / (1 + minimum distance)`` and the fraction of offensive words within
    :data:`PROXIMITY_WINDOW` words of a pronoun.
    """
    hit_pos = np.flatnonzero([word in offensive_words for word in words])
    pronoun_pos = np.flatnonzero([word in SECOND_PERSON for word in words])
    next_idx = pronoun_pos.searchsorted(hit_pos)
    distances = np.abs(
        pronoun_pos.take([next_idx - 1, next_idx], mode="clip") - hit_pos
    ).min(axis=0)
    return 1 / (1 + distances.min()), (distances <= PROXIMITY_WINDOW).mean()


def _count_chars(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))
