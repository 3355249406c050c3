"""Check whether a text's spelling matches the sampled languages, using the byte trigrams of its words.

A closed-set classifier assigns all probability to its known languages, so it cannot reject unknown ones.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinetally.llm.arrays import get_bytes_and_offsets

# Exclude a sample's rarest trigrams so that noise does not enter the set of known trigrams.
TRIGRAM_COVERAGE = 0.95
MIN_RELATIVE_COVERAGE = 0.5
NON_ASCII_NON_LETTER_PATTERN = r"[^\x00-\x7f\p{L}\p{M}]+"
LETTER_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class Spelling:
    """Known trigrams of all languages (``familiar``) and their expected coverage per language (``usual``)."""

    familiar: np.ndarray
    usual: np.ndarray

    @classmethod
    def learn(cls, samples: Iterable[pa.Array]) -> "Spelling":
        """Fit on sample texts for each language, using a 50% holdout to estimate coverage of unseen text."""
        known_trigrams = np.zeros(0, np.uint32)
        expected_coverage = []
        for texts in samples:
            trigrams, _ = _extract_trigrams(texts)
            trigrams = trigrams[trigrams > 0]
            train, holdout = np.array_split(trigrams, 2)
            expected_coverage.append(
                np.isin(holdout, _most_common_trigrams(train)).sum()
                / max(len(holdout), 1)
            )
            known_trigrams = np.union1d(known_trigrams, _most_common_trigrams(trigrams))
        return cls(known_trigrams, np.array(expected_coverage))

    def fits(self, texts: pa.Array, language_indices: np.ndarray) -> np.ndarray:
        """Check whether each text has at least half the trigram coverage expected for its language.

        A text with n trigrams gets a tolerance of sqrt(n), so short texts are not rejected by chance.
        """
        trigrams, offsets = _extract_trigrams(texts)
        is_known = np.zeros(1 << 24, bool)
        is_known[self.familiar] = True
        known_counts = np.add.reduceat(is_known[trigrams], offsets[:-1], dtype=np.int32)
        total_counts = np.add.reduceat(trigrams > 0, offsets[:-1], dtype=np.int32)
        return (
            known_counts + np.sqrt(total_counts)
            >= MIN_RELATIVE_COVERAGE * self.usual[language_indices] * total_counts
        )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded trigram centred on each byte (0 between words) and the per-text offsets."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_NON_LETTER_PATTERN, " "
    )
    data, offsets = get_bytes_and_offsets(normalised)
    letters = LETTER_BYTES[np.insert(data, offsets[1:], 0)]
    trigrams = np.roll(letters, 1) << 16 | letters << 8 | np.roll(letters, -1)
    trigrams *= letters > 0
    return trigrams, offsets + np.arange(len(offsets))


def _most_common_trigrams(trigrams: np.ndarray) -> np.ndarray:
    values, counts = np.unique(trigrams, return_counts=True)
    sorted_counts = np.sort(counts)[::-1]
    top_counts = sorted_counts[
        sorted_counts.cumsum() - sorted_counts < TRIGRAM_COVERAGE * len(trigrams)
    ]
    return values[counts >= top_counts.min(initial=len(trigrams))]
