"""MinHash sketches of trigram sets for text similarity search (Broder, 1997)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caregrid.operators.tasks import shipped

BITMAP_COLUMNS = ["bits0", "bits1", "bits2", "bits3"]

# A code point takes 21 bits, so a trigram fits in one integer without collisions.
_CODE_POINT_BITS = 21


def trigram_sketches(df: DataFrame, bands: int, hashes_per_band: int) -> DataFrame:
    """Compute a MinHash sketch for each row of ``df`` (integer ``id``, ``text``) with at least one trigram.

    A sketch holds the distinct trigrams as integer ``tokens``, their bitmap in :data:`BITMAP_COLUMNS`, and LSH
    keys in ``bands``. Two texts collide in each band with probability ``similarity ** hashes_per_band``.
    """
    bitmap_schema = ", ".join(f"{name} long" for name in BITMAP_COLUMNS)
    sketch_partition = partial(
        _sketch_batches, bands=bands, hashes_per_band=hashes_per_band
    )
    valid_df = df.filter("length(text) >= 3").selectExpr("bigint(id) AS id", "text")
    return valid_df.mapInArrow(
        sketch_partition,
        f"id long, tokens array<long>, bands array<long>, {bitmap_schema}",
    )


@shipped
def _sketch_batches(
    batches: Iterator[pa.RecordBatch], bands: int, hashes_per_band: int
) -> Iterator[pa.RecordBatch]:
    multipliers = (
        _splitmix64(np.arange(1, bands * hashes_per_band + 1, dtype=np.uint64)).reshape(
            bands, -1
        )
        | 1
    )
    for batch in batches:
        tokens, offsets = _extract_trigrams(batch["text"].to_pylist())
        hashes, starts = _splitmix64(tokens), offsets[:-1]
        keys = np.zeros((batch.num_rows, bands), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                keys[:, band] = _splitmix64(
                    keys[:, band] + np.minimum.reduceat(hashes * multiplier, starts)
                )
        masks = np.uint64(1) << (hashes & 63)
        word_indices = (hashes >> 6) % len(BITMAP_COLUMNS)
        columns = {
            "id": batch["id"],
            "tokens": pa.ListArray.from_arrays(offsets, tokens.view(np.int64)),
            "bands": pa.ListArray.from_arrays(
                np.arange(0, keys.size + 1, bands), keys.ravel().view(np.int64)
            ),
        }
        for word_index, name in enumerate(BITMAP_COLUMNS):
            columns[name] = np.bitwise_or.reduceat(
                masks * (word_indices == word_index), starts
            ).view(np.int64)
        yield pa.record_batch(columns)


def _extract_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct trigrams in one flat array, along with the per-text offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    trigrams = (
        code_points[:-2] << 2 * _CODE_POINT_BITS
        | code_points[1:-1] << _CODE_POINT_BITS
        | code_points[2:]
    )
    ends = np.cumsum([len(text) for text in texts])
    trigram_sets = [
        np.unique(trigrams[end - len(text) : end - 2])
        for text, end in zip(texts, ends, strict=True)
    ]
    return np.concatenate(trigram_sets), np.cumsum([0, *map(len, trigram_sets)])


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
