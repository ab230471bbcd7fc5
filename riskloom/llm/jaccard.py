"""Exact Jaccard similarity join on word shingles, using parity sketches.

A sketch is an array of cells, and each shingle's hash is XORed into one of them. Shared shingles cancel out, so the
Hamming distance between two sketches is at most the size of the sets' symmetric difference, which the threshold bounds
by some d. By the pigeonhole principle, any d + 1 cells of one sketch include one that matches the other. Sets in a size
band share a sketch width and are joined on their d + 1 rarest cells (prefix filtering), so shared boilerplate produces
no candidates. Candidates are filtered by a second sketch with one-bit cells, then verified by exact intersection size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import quote_identifier
from riskloom.llm.exchange import to_records, to_record_batch, group
from riskloom.llm.linking import (
    cluster_duplicates,
    find_shared_keys,
    assign_exact_duplicates,
)
from riskloom.llm.tables import (
    deduplicate_by_id,
    checkpoint_id_table,
    with_group_aggregates,
)
from riskloom.llm.texts import (
    WordSpans,
    combine_hashes,
    iter_text_chunks,
    enumerate_runs,
    mix64,
    lengths_to_offsets,
)

_BAND_RATIO = Fraction(3, 2)
# Cells beyond the d + 1 required by the pigeonhole principle let a sketch skip its most frequent ones.
_CELLS_PER_DIFFERENCE, _SPARE_CELLS = 1.5, 32
_BITS_PER_SHINGLE = 4


def build_shingle_sets(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle fingerprints in one flat array, and the set size per text."""
    words = WordSpans([text.lower() for text in texts])
    fingerprints = np.insert(
        words.fingerprints(), np.repeat(words.offsets[1:], width - 1), 0
    )
    hashes = fingerprints
    for shift in range(1, width):
        hashes = combine_hashes(hashes[:-1], fingerprints[shift:])

    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    doc_indices, positions = enumerate_runs(counts)
    hashes = hashes[words.offsets[doc_indices] + doc_indices * (width - 1) + positions]
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    is_first = (hashes != np.roll(hashes, 1)) | (positions == 0)
    return hashes[is_first], np.bincount(doc_indices[is_first], minlength=len(texts))


def _build_parity_bitmaps(
    row_indices: np.ndarray, bits: np.ndarray, num_rows: int, width: int
) -> np.ndarray:
    """Build one bitmap of ``width`` bits per row, toggling each listed bit once per occurrence."""
    bitmaps = np.zeros((num_rows, width // 64 + 1), np.uint64)
    np.bitwise_xor.at(
        bitmaps.reshape(-1),
        row_indices * bitmaps.shape[1] + bits // 64,
        1 << (bits % 64).astype(np.uint64),
    )
    return bitmaps


def _popcount_rows(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


@dataclass(frozen=True)
class _Sketcher:
    width: int
    threshold: Fraction

    def max_difference(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference the threshold allows for two sets of the given combined size."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return total_sizes * ratio.numerator // ratio.denominator

    def profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each shingle set's size and two checksums that together identify it."""
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                hashes, sizes = build_shingle_sets(texts, self.width)
                checksums = (
                    np.diff(
                        np.insert(np.cumsum(values), 0, 0)[lengths_to_offsets(sizes)]
                    )
                    for values in (hashes, mix64(hashes))
                )
                records = to_records(batch["id"][rows].to_numpy(), sizes, *checksums)
                yield to_record_batch(records, ["id", "size", "sum", "mixed_sum"])

    def cells(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield cells for each set's band and that of its largest possible match; pairs join in the larger set's band."""
        for rows, texts in iter_text_chunks(batch["text"]):
            ids, (hashes, sizes) = batch["id"][rows].to_numpy(), build_shingle_sets(
                texts, self.width
            )
            max_match_sizes = (
                sizes * self.threshold.denominator // self.threshold.numerator
            )
            band_edges = [1]
            while band_edges[-1] <= max_match_sizes.max():
                band_edges.append(
                    math.ceil(band_edges[-1] * max(_BAND_RATIO, 1 / self.threshold))
                )
            base_bands, probe_bands = np.searchsorted(
                band_edges, [sizes, max_match_sizes], "right"
            )
            for bands, mask in (
                (base_bands, sizes > 0),
                (probe_bands, probe_bands > base_bands),
            ):
                band_maxima = np.take(band_edges, bands[mask]) - 1
                max_diffs = self.max_difference(
                    sizes[mask] + np.minimum(band_maxima, max_match_sizes[mask])
                )
                yield self._cells(
                    ids[mask],
                    hashes[np.repeat(mask, sizes)],
                    sizes[mask],
                    band_maxima,
                    max_diffs,
                )

    def _cells(
        self,
        ids: np.ndarray,
        hashes: np.ndarray,
        sizes: np.ndarray,
        band_maxima: np.ndarray,
        max_diffs: np.ndarray,
    ) -> np.ndarray:
        """Return a record per non-empty cell: join key, id, the band's maximum size and the number of skippable cells."""
        sketch_widths = (
            self.max_difference(2 * band_maxima) * _CELLS_PER_DIFFERENCE + _SPARE_CELLS
        ).astype(np.uint64)
        doc_indices, positions = enumerate_runs(sizes)
        cells = ((hashes >> 32) * sketch_widths[doc_indices]) >> 32
        cell_starts = np.flatnonzero((cells != np.roll(cells, 1)) | (positions == 0))
        num_skippable = (
            np.bincount(doc_indices[cell_starts], minlength=len(ids)) - max_diffs - 1
        )
        # Matching sets that share only empty cells both have too few non-empty ones. One sentinel key covers all empty cells.
        sparse_docs = np.flatnonzero(num_skippable < 0)
        cell_values = np.append(
            np.bitwise_xor.reduceat(mix64(hashes), cell_starts),
            np.zeros(len(sparse_docs), np.uint64),
        )
        doc_indices = np.append(doc_indices[cell_starts], sparse_docs)
        return to_records(
            combine_hashes(cell_values, band_maxima[doc_indices].astype(np.uint64)),
            ids[doc_indices],
            band_maxima[doc_indices],
            num_skippable[doc_indices],
        )

    def compare(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        hashes, sizes = build_shingle_sets(
            tile["text"].cast(pa.large_binary()).to_pylist(), self.width
        )
        doc_indices = np.repeat(np.arange(len(sizes)), sizes)
        num_bits = _BITS_PER_SHINGLE * len(hashes) // len(sizes)
        parities = _build_parity_bitmaps(
            doc_indices,
            (hashes % np.uint64(num_bits)).astype(np.int64),
            len(sizes),
            num_bits,
        )
        shingle_ids, _ = group(hashes)
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        shingle_ids, representatives = group(hashes[is_shared])
        membership = _build_parity_bitmaps(
            doc_indices[is_shared], shingle_ids, len(sizes), len(representatives)
        )

        links = np.zeros((len(left), len(right)), bool)
        for row, left_doc in enumerate(left):
            total_sizes = sizes[left_doc] + sizes[right]
            max_diffs = self.max_difference(total_sizes)
            candidates = np.flatnonzero(
                _popcount_rows(parities[left_doc] ^ parities[right]) <= max_diffs
            )
            links[row, candidates] = (
                total_sizes[candidates]
                - 2
                * _popcount_rows(membership[left_doc] & membership[right[candidates]])
                <= max_diffs[candidates]
            )
        return links


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``n_shingles``, ``component_id`` and ``n_links`` per integer id.

    Each text becomes a set of 64-bit fingerprints of its ``width``-word shingles, with A-Z lowercased; a shorter text
    is a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``, which is read
    as a decimal and compared in integer arithmetic, so ties match. There are no false negatives. ``component_id`` is
    the smallest id in the connected component. If ``count_links`` is false, ``n_links`` is omitted and documents
    linked to the leader of a large group need not be compared pairwise.

    Null texts and texts without words are never linked. Rows with a null id are dropped, and duplicate ids keep the
    greatest text. Other columns are not read, and empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"need a width of at least 1 and a threshold in (0, 1], not {width} and {threshold}"
        )
    sketcher = _Sketcher(width, Fraction(threshold).limit_denominator(1_000_000))
    texts = deduplicate_by_id(
        docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")),
        "id",
        "text",
    )

    profiles = texts.mapInArrow(
        sketcher.profiles, "id long, size long, sum long, mixed_sum long"
    )
    digest = F.struct(
        "size",
        "sum",
        F.when(F.col("size") > 0, F.col("mixed_sum")).otherwise(F.col("id")),
    )
    exact_duplicates = assign_exact_duplicates(
        profiles.select("id", "size", digest.alias("digest"))
    )

    cells_per_band = (
        F.col("size") * (1 / threshold - 1) * _CELLS_PER_DIFFERENCE + _SPARE_CELLS
    )
    estimated_cells = 2 * (
        exact_duplicates.agg(F.sum(F.least("size", cells_per_band))).first()[0] or 0
    )
    cells = find_shared_keys(
        texts, sketcher.cells, estimated_cells, exact_duplicates, ("band", "spare")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("id", "band").orderBy(F.desc("holders"), "key")
    )
    ranked_cells = with_group_aggregates(
        cells, "key", F.count("*").alias("holders")
    ).withColumn("commonness", frequency_rank)
    rarest_cells = checkpoint_id_table(
        ranked_cells.filter("commonness > spare and holders > 1").select(
            "key", "id", "size", "copies"
        )
    )

    # By the triangle inequality, two sets within half the allowed Jaccard distance of a third also match each other.
    strict_sketcher = (
        replace(sketcher, threshold=(1 + sketcher.threshold) / 2)
        if count_links
        else sketcher
    )
    clusters = cluster_duplicates(
        texts, rarest_cells, exact_duplicates, sketcher.compare, strict_sketcher.compare
    )
    count_cols = ["n_links"] if count_links else []
    return clusters.select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        "component_id",
        *count_cols,
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_by_jaccard`` cluster, preserving all columns."""
    clusters = cluster_by_jaccard(docs, width, threshold, key, text, count_links=False)
    duplicate_ids = checkpoint_id_table(
        clusters.filter(F.col(key) != F.col("component_id")).select(key)
    )
    deduplicated = deduplicate_by_id(docs, key, text).join(
        duplicate_ids.hint("shuffle_hash"), key, "left_anti"
    )
    return deduplicated.select(*map(quote_identifier, docs.columns))
