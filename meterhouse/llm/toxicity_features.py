"""Dense features for toxicity classification. They depend only on the text and a lexicon."""

import re
import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.llm.texts import CHARACTER_CLASSES, Words, count_character_classes

# A lexicon holds whole words and stems. A stem is a word prefix of one of these lengths, followed by STEM_MARK.
STEM_LENGTHS = (3, 4, 5, 6, 7)
STEM_MARK = " "

# A lexicon term's strength ranges from 0 to 1; these are the lower bounds of the weak, medium and strong tiers.
STRENGTH_THRESHOLDS = (0.2, 0.4, 0.65)

# Common insults and swear words in English, German, French and Spanish. Other terms are learned from the labels.
INSULTS = """
    arsehole asshole bastard bitch clown cretin crap dickhead disgusting dumb dumbass fool freak fuck fucker
    fucking idiot idiots imbecile jackass jerk loser losers moron morons pathetic prick scum scumbag shit stupid
    trash twat ugly useless wanker worthless
    abschaum arschloch depp drecksack dummkopf miststück scheiße trottel versager vollidiot
    abruti connard connasse crétin débile imbécile merde ordure salaud salope
    cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you you're you've you'll your yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros
""".split()

# Maps leetspeak characters to the letters they resemble and strips separators.
_LEET_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")

_REPEATED_LETTERS = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATED = (
    rf"[a-z][0-9@$!*]+[a-z]|^[0-9][a-z]{{3}}|^(?:[a-z][-._*]){{3}}|{_REPEATED_LETTERS}"
)

# In words: the maximum distance from a pronoun for an insult to count as targeted, and the window for peak hit counts.
_PROXIMITY_WINDOW = 5
_PASSAGE_WORDS = 100


class Lexicon:
    """Word and stem strengths, with vectorized lookup over a vocabulary."""

    def __init__(self, strengths: Mapping[str, float]):
        stems = {
            term.removesuffix(STEM_MARK): value
            for term, value in strengths.items()
            if term.endswith(STEM_MARK)
        }
        words = {
            term: value
            for term, value in strengths.items()
            if not term.endswith(STEM_MARK)
        }
        self._words, self._stems = (
            (pa.array(t, pa.string()), np.array([*t.values(), 0.0]))
            for t in (words, stems)
        )

    def strengths(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each entry's maximum strength across its whole-word and stem matches."""
        stem_strengths = [
            self._look_up(pc.utf8_slice_codeunits(vocabulary, 0, n), *self._stems)
            for n in STEM_LENGTHS
        ]
        return np.max(
            [self._look_up(vocabulary, *self._words), *stem_strengths], axis=0
        )

    @staticmethod
    def _look_up(queries: pa.Array, terms: pa.Array, values: np.ndarray) -> np.ndarray:
        return values[pc.index_in(queries, terms).fill_null(-1).to_numpy()]


def deobfuscate_vocabulary(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the plain vocabulary with spellings like ``1d10t`` or ``i.d.i.o.t`` decoded, and a mask of those entries."""
    vocabulary = words.plain_vocabulary()
    is_obfuscated = pc.match_substring_regex(vocabulary, _OBFUSCATED)
    decoded = [
        re.sub(r"(.)\1{2,}", r"\1", word.translate(_LEET_TABLE))
        for word in vocabulary.filter(is_obfuscated).to_pylist()
    ]
    return pc.replace_with_mask(
        vocabulary, is_obfuscated, pa.array(decoded, vocabulary.type)
    ), _flags(is_obfuscated)


def dense_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute the features of each text, keyed by feature name. Texts with no words get zeros."""
    words = Words(texts)
    vocabulary, is_obfuscated = deobfuscate_vocabulary(words)
    is_insult = _flags(pc.is_in(vocabulary, pa.array(INSULTS)))
    strength = np.maximum(lexicon.strengths(vocabulary), is_insult)
    num_words = np.maximum(words.counts, 1)

    def count_matches(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows[mask[words.codes]], minlength=len(texts))

    features = {"log_words": np.log1p(words.counts)}
    lexicon_masks = {"listed": is_insult} | {
        f"tier_{tier}": strength >= threshold
        for tier, threshold in enumerate(STRENGTH_THRESHOLDS)
    }
    for name, mask in lexicon_masks.items():
        features[f"{name}_hits"] = count_matches(mask)
        features[f"{name}_density"] = features[f"{name}_hits"] / num_words
    features["strength_density"] = (
        np.bincount(words.rows, (strength**2)[words.codes], len(texts)) / num_words
    )

    is_pronoun = _flags(pc.is_in(vocabulary, pa.array(SECOND_PERSON)))
    features["second_person_density"] = count_matches(is_pronoun) / num_words
    features |= _proximity_features(
        words,
        (strength >= STRENGTH_THRESHOLDS[1])[words.codes],
        is_pronoun[words.codes],
    )

    class_counts = count_character_classes(texts)
    class_shares = dict(
        zip(CHARACTER_CLASSES, class_counts.T / np.maximum(class_counts.sum(axis=1), 1))
    )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.vocabulary),
        pc.greater(pc.utf8_length(words.vocabulary), 2),
    )
    return features | {
        "capital_share": class_shares["upper"],
        "shouted_share": count_matches(_flags(is_all_caps)) / num_words,
        "punctuation_share": class_shares["punctuation"],
        "symbol_share": class_shares["symbol"],
        "exclamation_share": count_matches(_flags(pc.ends_with(words.vocabulary, "!")))
        / num_words,
        "obfuscated_share": count_matches(is_obfuscated) / num_words,
        "obfuscated_hits": count_matches(
            is_obfuscated & (strength >= STRENGTH_THRESHOLDS[1])
        ),
    }


def _proximity_features(
    words: Words, is_hit: np.ndarray, is_pronoun: np.ndarray
) -> dict[str, np.ndarray]:
    """Measure the proximity of lexicon hits to second-person pronouns and to each other."""
    # Offset each text's word positions so that no window crosses a text boundary.
    positions = np.arange(len(words.rows)) + words.rows * _PASSAGE_WORDS
    hit_pos = positions[is_hit]
    hit_rows = words.rows[is_hit]
    pronoun_pos = np.concatenate([[-np.inf], positions[is_pronoun], [np.inf]])
    next_idx = np.searchsorted(pronoun_pos, hit_pos)
    distances = np.minimum(
        pronoun_pos[next_idx] - hit_pos, hit_pos - pronoun_pos[next_idx - 1]
    )
    is_targeted = distances <= _PROXIMITY_WINDOW

    proximity, max_window_hits = np.zeros((2, len(words.counts)))
    np.maximum.at(
        proximity, hit_rows[is_targeted], 1 / np.maximum(distances[is_targeted], 1)
    )
    np.maximum.at(
        max_window_hits,
        hit_rows,
        np.searchsorted(hit_pos, hit_pos + _PASSAGE_WORDS) - np.arange(len(hit_pos)),
    )
    targeted_hits = np.bincount(hit_rows[is_targeted], minlength=len(words.counts))
    return {
        "aimed_hits": targeted_hits,
        "second_person_closeness": proximity,
        "densest_passage": max_window_hits,
    }


def _flags(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
