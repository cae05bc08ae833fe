"""Latent semantic analysis of passages, using randomised SVD with distributed matrix products.

Documents are given as packed `terms`: one term ID per word, with 0 for out-of-vocabulary words.
Passages are overlapping windows over these terms, and form the rows of a TF-IDF matrix A that is
never materialised. Following Halko, Martinsson and Tropp (2011), a random basis is repeatedly
multiplied by A'A; only vocabulary-by-rank matrices are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from namepoll.llm.batches import expand_runs, sizes_to_offsets, run_starts, sum_arrays

_OVERSAMPLING = 16

# Number of sparse matrix entries multiplied per batch, small enough to fit in the CPU cache.
_ENTRY_BATCH_SIZE = 4096


def pack_terms(terms: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack each text's terms into a binary value, which Spark transfers far faster than an array."""
    buffers = [
        pa.py_buffer(part.astype(np.int32))
        for part in (4 * sizes_to_offsets(counts), terms)
    ]
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, *buffers])


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with `height` rows, in coordinate (COO) format sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        row_nnz = np.bincount(self.rows, minlength=self.height)
        row_offsets = sizes_to_offsets(row_nnz)
        order = np.argsort(row_nnz)
        batch_ids = row_nnz[order] + np.cumsum(row_nnz[order]) // _ENTRY_BATCH_SIZE
        product = np.empty((self.height, dense.shape[1]), dense.dtype)
        for rows in np.split(order, run_starts(batch_ids))[1:]:
            entry_idx = row_offsets[rows, None] + np.arange(row_nnz[rows[0]])
            factors = dense.take(self.columns[entry_idx], axis=0)
            product[rows] = (self.values[entry_idx[:, None]] @ factors)[:, 0]
        return product

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the Gram matrix A'A by a dense matrix."""
        order = np.argsort(self.columns)
        transposed = SparseMatrix(
            self.columns[order], self.rows[order], self.values[order], len(dense)
        )
        return transposed.times(self.times(dense))


@dataclass(frozen=True)
class Passages:
    """Ranges `starts` to `ends` in the concatenated `terms` of texts delimited by `bounds`."""

    terms: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def windows(cls, texts: pa.Array, width: int, stride: int) -> "Passages":
        """Cover each text with sliding windows, shifting the last back to full width if possible."""
        terms = np.frombuffer(b"".join(texts.to_pylist()), np.int32)
        lengths = pc.binary_length(texts).to_numpy().astype(np.int64) // terms.itemsize
        text_idx, window_idx = expand_runs(
            np.maximum(-((width - lengths) // stride), 0) + (lengths > 0)
        )
        offsets = sizes_to_offsets(lengths)
        ends = np.minimum(
            offsets[text_idx] + window_idx * stride + width, offsets[text_idx + 1]
        )
        return cls(
            terms, offsets, text_idx, np.maximum(ends - width, offsets[text_idx]), ends
        )

    def weighted(self, idf: np.ndarray) -> SparseMatrix:
        """Build the TF-IDF matrix with log-scaled term frequencies, omitting zero-weight terms."""
        nonzero_idx = np.flatnonzero(idf.take(self.terms))
        row_starts = nonzero_idx.searchsorted(self.starts)
        rows, positions = expand_runs(nonzero_idx.searchsorted(self.ends) - row_starts)
        cell_keys = np.sort(
            rows << 32 | self.terms[nonzero_idx][row_starts[rows] + positions]
        )
        unique_idx = run_starts(cell_keys)
        frequencies = np.diff(unique_idx, append=len(cell_keys)).astype(np.float32)
        rows = cell_keys[unique_idx] >> 32
        columns = cell_keys[unique_idx] & 0xFFFFFFFF
        return SparseMatrix(
            rows, columns, (1 + np.log(frequencies)) * idf[columns], len(self.starts)
        )


def compute_passage_frequencies(
    docs: DataFrame, term_count: int, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed fraction and the count of corpus passages that contain each term."""
    is_term = (np.arange(term_count) > 0).astype(np.float32)

    def count_passages(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        matrix = Passages.windows(batch["terms"], width, stride).weighted(is_term)
        passage_counts = np.bincount(matrix.columns, minlength=term_count)
        return {"holders": passage_counts, "passages": np.array([matrix.height])}

    totals = sum_arrays(docs.select("terms"), "terms", count_passages)
    passage_counts = totals.get("holders", np.zeros(term_count))
    return (passage_counts + 1) / (totals.get("passages", 0) + 2), passage_counts


def fit_latent_basis(
    docs: DataFrame,
    targets: SparseMatrix,
    idf: np.ndarray,
    window_params: tuple[int, int],
    rank: int,
    passes: int,
) -> np.ndarray:
    """Compute the top right singular vectors of the corpus passages stacked with `targets`.

    The targets (the query passages) are scaled to have the same total weight as the corpus.
    Otherwise a large corpus would dominate the basis and suppress the rare terms that distinguish
    the targets.
    """
    num_columns = min(rank + _OVERSAMPLING, len(idf))
    gram_product = np.random.default_rng(0).standard_normal((len(idf), num_columns))
    for _ in range(passes):
        basis = np.linalg.qr(gram_product)[0].astype(np.float32)
        gram_product = targets.gram_times(basis) / max(
            targets.values @ targets.values, 1e-9
        )
        gram_product += _multiply_corpus_gram(docs, basis, idf, window_params)
    _, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
    return np.linalg.qr(gram_product @ eigenvectors[:, ::-1][:, :rank])[0].astype(
        np.float32
    )


def _multiply_corpus_gram(
    docs: DataFrame, basis: np.ndarray, idf: np.ndarray, window_params: tuple[int, int]
) -> np.ndarray:
    """Multiply A'A by `basis` and divide by the squared Frobenius norm of A."""
    basis_broadcast = docs.sparkSession.sparkContext.broadcast(basis)

    def multiply_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        matrix = Passages.windows(batch["terms"], *window_params).weighted(idf)
        return {
            "image": matrix.gram_times(basis_broadcast.value),
            "energy": matrix.values @ matrix.values,
        }

    totals = sum_arrays(docs.select("terms"), "terms", multiply_batch)
    basis_broadcast.destroy()
    if not totals:
        return np.zeros_like(basis)
    return totals["image"].reshape(basis.shape) / max(totals["energy"][0], 1e-9)
