"""Packs token sequences into windows of fixed length, cutting where documents or sentences end."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sparkmart.llm.wordpieces import load_word_model

SENTENCE_CUT = 8.0  # what a cut costs, in tokens of padding
OTHER_CUT = 32.0
BLOCK = 1 << 20
ROWS = 20_000
COLUMNS = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def choose_cuts(ends: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """The cuts, out of ``ends``, that give the least padding plus cut costs; the last end is always one.

    ``ends`` rise from above 0, by at most ``length`` each. The best total up to an end is a
    minimum over the ends one window before it, kept in a monotone queue.
    """
    at, cost = [0, *ends.tolist()], [0.0, *costs.tolist()]
    value, came, queue = [0.0] * len(at), [0] * len(at), deque([0])
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0]] > length:
            queue.popleft()
        came[j] = queue[0]
        value[j] = total = value[queue[0]] + length + cost[j]  # padding so far, plus `here`
        while queue and value[queue[-1]] >= total:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


class _Packer:
    """Packs the documents of one partition in their order, a block of tokens at a time."""

    def __init__(self, length: int, ends_sentence: np.ndarray, first_sequence: int):
        self.length, self.ends_sentence, self.sequence = length, ends_sentence, first_sequence
        self.tokens = np.zeros(0, np.int32)
        self.keys, self.begins, self.totals = [], np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, keys: list, ids: list[bytes]) -> None:
        totals = np.array([len(x) // 4 for x in ids], np.int64)
        self.begins = np.r_[self.begins, len(self.tokens) + np.cumsum(totals) - totals]
        self.tokens = np.r_[self.tokens, np.frombuffer(b"".join(ids), np.int32)]
        self.totals = np.r_[self.totals, totals]
        self.keys += keys

    def pieces(self, last: bool = False) -> Iterator[tuple[list, ...]]:
        """Rows of the windows that are settled; without ``last``, the end of the block waits for more."""
        if not len(self.tokens):
            return
        cost = np.full(len(self.tokens) + 1, np.inf)
        cost[1:][self.ends_sentence[self.tokens]] = SENTENCE_CUT
        cost[(self.begins + self.totals)] = 0
        cost[0] = np.inf
        cost[-1] = 0
        ends = np.flatnonzero(np.isfinite(cost))
        step = max(1, self.length // 128)
        before = np.r_[0, ends[:-1]]
        gaps = (ends - before - 1) // step  # long stretches without an end may be cut anywhere
        extra = np.repeat(before, gaps) + step * (np.arange(gaps.sum()) - np.repeat(np.cumsum(gaps) - gaps, gaps) + 1)
        cost[extra] = OTHER_CUT
        ends = np.sort(np.r_[ends, extra])
        cuts = choose_cuts(ends, cost[ends], self.length)
        if last:  # lengths that are powers of two need no padding
            at = cuts[-2] if len(cuts) > 1 else 0
            rest, tail = cuts.pop() - at, []
            while rest:
                part = 1 << (rest.bit_length() - 1)
                at, rest = at + part, rest - part
                tail.append(at)
            cuts += tail
        else:
            cuts.pop()
        if not cuts:
            return
        done = cuts[-1]
        opens = np.r_[0, np.array(cuts[:-1], np.int64)]
        at = np.union1d(opens, self.begins[(self.begins > 0) & (self.begins < done)])
        owner = np.searchsorted(self.begins, at, "right") - 1
        window = np.searchsorted(opens, at, "right") - 1
        length = np.diff(np.r_[at, done])
        for a in range(0, len(at), ROWS):
            some = slice(a, a + ROWS)
            flat = self.tokens[at[a] : at[a] + length[some].sum()].tobytes()
            ids = pa.BinaryArray.from_buffers(pa.binary(), len(at[some]), [None, pa.py_buffer((np.r_[0, np.cumsum(length[some])] * 4).astype(np.int32)), pa.py_buffer(flat)])
            yield ([self.keys[i] for i in owner[some]], at[some] - self.begins[owner[some]], length[some], ids,
                   self.totals[owner[some]], self.sequence + window[some], at[some] - opens[window[some]])
        self.sequence += len(cuts)
        keep = int(np.searchsorted(self.begins + self.totals, done, "right"))
        self.tokens = self.tokens[done:].copy()
        self.keys, self.begins, self.totals = self.keys[keep:], self.begins[keep:] - done, self.totals[keep:]


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", length: int = 4096) -> DataFrame:
    """Tokenizes whole texts, ends each with ``end_id`` and packs them into sequences of at most ``length`` tokens.

    Returns a row for each piece of a document: ``key``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Each partition packs its own rows in their order, so nothing is
    shuffled. Its last sequences have lengths that are powers of two. Null and empty texts are
    just ``end_id``; repeated rows are packed like any others. ``tokenizer`` is a file that every executor has.
    """
    kind = documents.schema[key].dataType.simpleString()
    names = [key, *(column.split()[0] for column in COLUMNS.split(", "))]
    end = np.array([end_id], "<i4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_word_model(tokenizer)
        packer = _Packer(length, model.ends_sentence, TaskContext.get().partitionId() << 33)
        key_type = None

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            for keys, *rest in packer.pieces(last):
                yield pa.RecordBatch.from_arrays([pa.array(keys, key_type), *map(pa.array, rest)], names=names)

        for batch in batches:
            key_type = batch.column(0).type
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                packer.add(some.column(0).to_pylist(), [ids + end for ids in model.encode(some.column(1).to_pylist())])
                if len(packer.tokens) >= BLOCK:
                    yield from rows(False)
        yield from rows(True)

    return documents.select(key, text).mapInArrow(pack, f"`{key}` {kind}, {COLUMNS}")
