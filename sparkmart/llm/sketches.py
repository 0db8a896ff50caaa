"""Document fingerprints that keep a fixed fraction of all shingle hashes.

Because every text keeps the hashes below the same threshold, sketches of very unequal texts
can be compared, and the union of two sketches is the sketch of both texts together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

FRACTION = 0.25
WORDS = 5


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def sketches(texts: list[str | None], words: int = WORDS, fraction: float = FRACTION) -> list[np.ndarray]:
    """The distinct shingle hashes below ``fraction`` of their range, or else the lowest one, in order, for each text."""
    from xxhash import xxh64_intdigest

    hashes: list[int] = []
    counts = []
    for text in texts:
        found = (text or "").encode("utf-8", "surrogatepass").lower().split()
        hashes += map(xxh64_intdigest, found)
        if 0 < len(found) < words:  # a short text is one shingle
            hashes += [0] * (words - len(found))
        counts.append(max(len(found), words) if found else 0)
    flat = np.array([*hashes, *[0] * words], np.uint64)
    shingles = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        shingles = mix(shingles + flat[i : i + len(hashes)])
    limit = np.uint64(int(fraction * 2**64) - 1)
    out, at = [], 0
    for count in counts:
        own = shingles[at : at + max(0, count - words + 1)]
        low = own[own <= limit]
        out.append(np.unique(low if len(low) else own.min(keepdims=True) if len(own) else own).view(np.int64))
        at += count
    return out


@F.pandas_udf(ArrayType(LongType()))
def sketch(texts: pd.Series) -> pd.Series:
    """The sketch of a text column: hashes of five-word shingles in lower case. Null and empty texts have none."""
    return pd.Series([found for at in range(0, len(texts), 500) for found in sketches(texts[at : at + 500].tolist())], dtype=object)


def likeness(a: str, b: str) -> Column:
    """The share of the smaller sketch that the other has too (0 to 1); two empty ones are alike."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))
