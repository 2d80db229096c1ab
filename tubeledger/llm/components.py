"""Thin out the links of a large graph before its connected components are found."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LINKS_AT_ONCE = 1 << 20


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect what the given ones connect: each node and the smallest it reaches."""
    node, end = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = end[:len(a)], end[len(a):]
    label = np.arange(len(node))
    while (label[one] != label[other]).any():
        least = np.minimum(label[one], label[other])
        for side in (one, other):
            np.minimum.at(label, label[side], least)
        while (label[label] != label).any():
            label = label[label]
    inner = np.flatnonzero(label != np.arange(len(node)))
    return node[inner], node[label[inner]]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of one task, replaced by the stars they form, a bounded number of links at a time."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= LINKS_AT_ONCE:
            yield _joined(held)
            held, n = [], 0
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    links = pa.Table.from_batches(batches)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in stars(links["a"].to_numpy(), links["b"].to_numpy())], ["a", "b"])


def fewer_links(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes, without most of those that other links of their task make needless.

    Worth its cost before many links are shuffled.
    """
    return links.select("a", "b").mapInArrow(_stars, "a long, b long")
