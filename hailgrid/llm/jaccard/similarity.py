"""The Jaccard similarity threshold and the filter bounds derived from it, in integer arithmetic."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Similarity:
    """Two sets of `shingle_words`-word shingles match if 100 * intersection >= `percent` * union."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 10 to 100"
            )

    def links(self, size, other_size, distance):
        """Return whether sets differing in `distance` shingles match. Accepts arrays or columns."""
        return (100 + self.percent) * distance <= (100 - self.percent) * (
            size + other_size
        )

    def least_size(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can match a set of the given size."""
        return -(-self.percent * size // 100)

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def meetings(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the minimum number of posting lists that two matching sets share.

        The shortest safe prefix guarantees one shared token. A slightly longer one guarantees
        many, which prunes sets that only share an incidental phrase with others.
        """
        return 1 + smaller_size // 25

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        return np.minimum(size - self.least_size(size) + self.meetings(size), size)
