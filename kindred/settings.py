"""Defaults shared by all jobs."""

from dataclasses import dataclass

# Minimum Jaccard similarity for two playlists to count as similar or loosely related, respectively.
THRESHOLD = 0.5
LOOSE_THRESHOLD = 0.3

# Shorter playlists produce spurious matches, so they are excluded from pair search.
MIN_ENTRIES = 20

# MinHash signature length, neighbours per top-k result, and slices extracted per archive.
NUM_HASHES = 128
TOP_K = 10
SLICES_PER_ARCHIVE = 20

# Parquet compression codec. Track URIs and bucket hashes are high-entropy strings that Snappy compresses poorly.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Banding:
    """LSH configuration: `bands` consecutive bands of `rows` signature values, starting at offset `first_seed`.

    Two sets collide if their signatures match on every row of at least one band. Using more bands with
    fewer rows increases recall but generates more false positive candidates.
    """

    bands: int
    rows: int
    first_seed: int = 0

    def __post_init__(self) -> None:
        if self.bands < 1 or self.rows < 1 or self.first_seed < 0:
            raise ValueError(
                f"bands and rows must be positive and first_seed not negative: {self}"
            )

    @property
    def num_hashes(self) -> int:
        """The signature length required by this banding."""
        return self.first_seed + self.bands * self.rows

    @property
    def s_star(self) -> float:
        """The approximate S-curve threshold: the similarity at which collision probability rises sharply."""
        return (1 / self.bands) ** (1 / self.rows)


DEFAULT_BANDING = Banding(bands=16, rows=8)
