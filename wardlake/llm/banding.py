"""Selection of MinHash LSH parameters: the number of bands and rows per band."""

from __future__ import annotations

from typing import NamedTuple


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if their signatures match in all rows of any band."""

    bands: int
    rows: int

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, min_recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding that reaches `min_recall` at similarity `threshold`.

    More rows per band give fewer false positives but require more bands. This maximizes the rows
    per band within `max_hashes`, then uses the fewest bands that meet the recall target.
    """
    if not 0 < threshold <= 1 or not 0 < min_recall < 1:
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1).")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if (banding := Banding(bands, rows)).recall(threshold) >= min_recall:
                return banding
    raise ValueError(
        f"{max_hashes} hashes can't reach a recall of {min_recall} at {threshold}."
    )
