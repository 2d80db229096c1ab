"""Find stretches of text that repeat themselves, and keep each repeated part once.

A run is a stretch of consecutive words with a period: words that far apart are the same.  Runs are found
with a dictionary of basic factors: word sequences of length 1, 2, 4, ... get a number each, those of length
2k from the numbers of their two halves.  Where a sequence of length k comes again after d words, and the
sequences from each of the next places do too, the distances d are the period of a run if d isn't above k.
Only places whose sequence occurs more than once in its document go on to the next length, so ordinary text
costs little after the first few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_TIMES = 4
_PART_BYTES = 1 << 21

RESULT = "struct<words: long, runs: array<struct<start: long, length: long, period: long>>, text: string>"


def find_runs(words: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS,
              least_times: int = LEAST_TIMES) -> np.ndarray:
    """Rows ``start, length, period`` of all maximal runs, in no order.

    ``words`` numbers the words of some documents, one after another, that start at ``bounds`` (the last
    bound is the end).  Equal words have equal numbers; runs stay inside a document.  ``period`` is the smallest, and a run lasts
    ``least_times`` periods (three at least, else some are missed) and ``least_words`` words.
    """
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places, names, size, out = np.arange(len(words)), words.astype(np.int64), 1, []
    while len(places):
        order = np.lexsort((places, names))
        at, name = places[order], names[order]
        again = (name[1:] == name[:-1]) & (document[at[1:]] == document[at[:-1]])
        first = np.flatnonzero(again)
        distance = np.zeros(len(places), dtype=np.int64)
        distance[order[first]] = at[first + 1] - at[first]
        # neighbouring places with one distance: smaller periods than size / 2 were found before
        periodic = np.flatnonzero((distance > size // 2) & (distance <= size))
        if len(periodic):
            start, period = places[periodic], distance[periodic]
            breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(period) != 0)) + 1
            begin, end = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(start)]))
            length = end - begin + size - 1 + period[begin]
            runs = np.stack((start[begin], length, period[begin]), axis=1)
            out.append(runs[length >= np.maximum(least_words, least_times * period[begin])])
        recurs = np.zeros(len(places), dtype=bool)
        recurs[order[first]] = recurs[order[first + 1]] = True
        places, names = places[recurs], names[recurs]
        # the sequence twice as long starts here if this one is followed by another that recurs
        follows = np.searchsorted(places, places + size)
        whole = follows < len(places)
        whole[whole] = (places[follows[whole]] == places[whole] + size) & (
            document[places[whole]] == document[places[whole] + size])
        if whole.any():
            pairs = np.stack((names[whole], names[follows[whole]]), axis=1)
            order = np.lexsort((pairs[:, 1], pairs[:, 0]))
            new = np.concatenate(([False], (pairs[order][1:] != pairs[order][:-1]).any(axis=1)))
            names = np.empty(len(pairs), dtype=np.int64)
            names[order] = np.cumsum(new)
        places, size = places[whole], size * 2
    return np.concatenate(out) if out else np.zeros((0, 3), dtype=np.int64)


def _collapse_part(texts: list[bytes]) -> list[dict]:
    """The result of each of some texts; their runs are searched together."""
    words = [text.split() for text in texts]
    bounds = np.cumsum([0, *map(len, words)])
    numbers = pa.array([word for text in words for word in text], pa.binary()).dictionary_encode().indices.to_numpy()
    runs = find_runs(numbers, bounds)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    # words after a run's first period are repeats
    edge = np.bincount(runs[:, 0] + runs[:, 2], minlength=bounds[-1] + 1) - np.bincount(runs[:, 0] + runs[:, 1], minlength=bounds[-1] + 1)
    kept = np.cumsum(edge) == 0
    share = np.searchsorted(runs[:, 0], bounds)
    out = []
    for i, text in enumerate(words):
        mine = runs[share[i]:share[i + 1]]
        if len(mine):
            text = [word for word, keep in zip(text, kept[bounds[i]:bounds[i + 1]].tolist(), strict=True) if keep]
        out.append({"words": len(words[i]), "text": b" ".join(text).decode("utf-8", "surrogatepass"),
                    "runs": [{"start": s - int(bounds[i]), "length": n, "period": p} for s, n, p in mine.tolist()]})
    return out


def _parts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Texts in groups of about two megabytes; a longer text stands alone."""
    part, size = [], 0
    for text in texts:
        part.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
        size += len(part[-1])
        if size >= _PART_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _collapse(texts: pa.Array) -> pa.Array:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    kind = pa.struct([("words", pa.int64()), ("runs", pa.list_(run)), ("text", pa.string())])
    parts = [pa.array(_collapse_part(part), kind) for part in _parts(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def collapse_runs(text: Column | str) -> Column:
    """A struct with a text's number of ``words``, its ``runs`` and the ``text`` without their repeats.

    Words are separated by ASCII white space.  ``runs`` holds ``start`` (a word's number, from 0),
    ``length`` and smallest ``period`` of every stretch that lasts four periods and six words at least and
    can't be extended, by start, then period.  ``text`` joins the words left by single spaces: all but those that a run contains after
    its first period.  A null text counts as empty.
    """
    return F.arrow_udf(_collapse, RESULT)(text)


def longest_run(runs: Column | str) -> Column:
    """The run that repeats most often: the greatest length per period, then the least start, then the least
    period; null without runs."""
    runs = F.col(runs) if isinstance(runs, str) else runs

    def better(best: Column, run: Column) -> Column:
        # cross products compare the fractions exactly
        more = run["length"] * best["period"] - best["length"] * run["period"]
        return F.when(best.isNull() | (more > 0), run).otherwise(best)

    # runs come by start, then period, so the first of equals stays
    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)
