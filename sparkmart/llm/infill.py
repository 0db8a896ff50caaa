"""Rearranges texts so that a model learns to fill in their middle."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.frames import by_batch

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINES = r"[^\n]*+\n|[^\n]++"


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", unit: str = LINES, seed: int = 7,
                   percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Cuts each text into prefix, middle and suffix between two units, by default lines, and marks the parts.

    Returns ``key``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. The form is
    ``psm`` (prefix, suffix, middle), in ``suffix_first`` percent of cases ``spm`` (suffix, prefix, middle),
    or ``plain``: the text as it is, with null lengths. Plain are empty texts, those that hold a mark,
    and all but ``percent`` percent of the rest. A null text counts as empty.

    Cuts and form depend on ``seed`` and ``key`` alone, so a rerun gives the same rows, and repeated rows
    the same output; a null key counts as an empty one. ``unit`` is a pattern whose repetitions make up
    every text. One match keeps where each repetition ends, which gives both cuts at once.
    """
    whole = regex.compile(f"({unit})*+")

    def rearrange(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for name, value in zip(*(column.to_pylist() for column in batch.columns)):
            value = value or ""
            digest = hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()
            draws = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
            ends = [0, *whole.fullmatch(value).ends(1)]
            first, last = sorted(ends[draw % len(ends)] for draw in draws[:2])
            if not value or any(mark in value for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= percent:
                rows.append((len(ends) - 1, "plain", None, None, value))
                continue
            before, after = PREFIX + value[:first], SUFFIX + value[last:]
            form = "spm" if draws[3] % 100 < suffix_first else "psm"
            parts = (after, before) if form == "spm" else (before, after)
            rows.append((len(ends) - 1, form, first, last - first, "".join(parts) + MIDDLE + value[first:last]))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        made = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays([batch.column(0), *made], names=names)

    names = [key, "n", "form", "prefix_chars", "middle_chars", "output"]
    kind = documents.select(key).schema[0].dataType.simpleString()
    return by_batch(documents.select(key, text), rearrange, f"`{key}` {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    before, after = F.when(F.col(form) == "psm", 1).otherwise(2), F.when(F.col(form) == "psm", 2).otherwise(1)
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(F.get(parts, before), F.get(parts, F.lit(3)), F.get(parts, after)))
