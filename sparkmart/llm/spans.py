"""SQL text for finding places in texts, for operators that use no Python workers."""

from __future__ import annotations

BLOCK = 256


def let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is worked out once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def running_totals(numbers: str) -> str:
    """SQL for the sums of an integer array up to and with each element.

    Appending copies an array, so totals are built in blocks; long arrays don't take time by their square.
    """
    add = "(t, v) -> array_append(t, element_at(t, -1) + v)"
    blocks = f"transform(sequence(0, int(size(numbers) / {BLOCK})), at -> slice(numbers, at * {BLOCK} + 1, {BLOCK}))"
    starts = f"aggregate(transform(blocks, b -> aggregate(b, 0, (t, v) -> t + v)), array(0), {add})"
    within = f"zip_with(blocks, slice({starts}, 1, size(blocks)), (b, start) -> slice(aggregate(b, array(start), {add}), 2, size(b)))"
    return let("numbers", numbers, let("blocks", blocks, f"flatten({within})"))


def matches(text: str, pattern: str) -> str:
    """SQL for all matches of a pattern: structs of ``start``, ``end`` (exclusive, in code points) and ``value``."""
    sizes = "flatten(zip_with(gaps, hits, (g, h) -> if(h is null, array(length(g)), array(length(g), length(h)))))"
    place = "(h, i) -> named_struct('start', ends[2 * i], 'end', ends[2 * i + 1], 'value', h)"
    found = let("gaps", f"split({text}, r'{pattern}', -1)", let("ends", running_totals(sizes), f"transform(hits, {place})"))
    return let("hits", f"regexp_extract_all({text}, r'{pattern}', 0)", f"if(size(hits) = 0, cast(array() as array<struct<start: int, end: int, value: string>>), {found})")
