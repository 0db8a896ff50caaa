"""Finds passwords, keys and other secrets in texts, with Spark SQL expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.llm.spans import let, matches

KINDS = ("assign", "access", "hex")
RANDOM = "random"
_ASSIGN = r"(?i)(password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9+/_.=-]+)"
_PATTERNS = {"assign": _ASSIGN, "access": "AKIA[A-Z0-9]{14,}+", "hex": "[0-9a-f]{16,}+"}
_VALID = {"assign": f"length(regexp_extract(x.value, r'{_ASSIGN}', 2)) >= 12"}
_SPANS = "array<struct<start: int, end: int, value: string>>"

# Strings that may be random: the characters of base64, also as used in addresses, in pieces of bounded length.
_STRING = "(?:\\G|(?<![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{20,512}+"
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ENCODINGS = {  # the first that fits is taken
    "[0-9a-f]+": _DIGITS + _LOWER[:6],
    "[0-9A-F]+": _DIGITS + _UPPER[:6],
    "[A-Z2-7]+": _UPPER + _DIGITS[2:8],
    "[0-9a-z]+": _DIGITS + _LOWER,
    "[0-9A-Z]+": _DIGITS + _UPPER,
    "[0-9A-Za-z]+": _DIGITS + _UPPER + _LOWER,
    ".*": _UPPER + _LOWER + _DIGITS + "+/",
}
# Where letters meet digits, or a capital follows a small letter.
_CHANGE = "[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"
WORDY = 0.1  # changes a character that are ordinary in names and words
DEVIATION = 3.7  # standard deviations; one random string in about 2,000 exceeds them in one of the tests
STEPS, MOST = 4, 400  # of the logarithm of chances, in which strings are counted


def secret_spans(text: str) -> Column:
    """Values assigned to names like ``password``, access key ids and long hexadecimal numbers in a text column.

    An array of structs by ``start``, then kind: ``kind``, ``start``, ``end`` (exclusive, in code points) and
    ``value``. Kinds may overlap. Null and empty texts have none.
    """
    found = {kind: f"if(`{text}` rlike r'{pattern}', filter({matches(f'`{text}`', pattern)}, x -> {_VALID.get(kind, 'true')}), cast(array() as {_SPANS}))"
             for kind, pattern in _PATTERNS.items()}
    return _in_order(found)


def _in_order(found: dict[str, str]) -> Column:
    """All spans by start, then in the order of their kinds."""
    kinds = [*KINDS, RANDOM]
    ranked = ", ".join(f"transform({spans}, x -> named_struct('start', x.start, 'rank', {kinds.index(kind)}, 'end', x.end, 'value', x.value))" for kind, spans in found.items())
    names = "array(" + ", ".join(f"'{kind}'" for kind in kinds) + ")"
    return F.expr(f"transform(array_sort(concat({ranked})), x -> named_struct('kind', {names}[x.rank], 'start', x.start, 'end', x.end, 'value', x.value))")


def _evidence(value: str) -> str:
    """SQL for how unlikely a string is to be made of words: minus the logarithm of the chance, at least 0.

    It is 0 for strings that aren't random by their own encoding either. Three tests say so: whether
    all of its characters are about equally frequent (chi-squared), how often the string crosses
    the middle of the alphabet (runs), and whether neighbours are alike (serial correlation). For the rest the
    chance is that of so many changes between kinds of characters, by Chernoff's bound.
    """
    n, k = "size(codes)", "length(alphabet)"
    counts = f"transform(sequence(0, {k} - 1), c -> size(filter(codes, x -> x = c)))"
    squares = f"aggregate({counts}, 0D, (t, x) -> t + x * x)"
    pairs = f"zip_with(slice(codes, 1, {n} - 1), slice(codes, 2, {n} - 1), (a, b) -> named_struct('a', a, 'b', b))"
    crossings = f"aggregate({pairs}, 0D, (t, p) -> t + if((2 * p.a < {k}) <> (2 * p.b < {k}), 1, 0))"
    middle = f"(({k} - 1) / 2D)"
    products = f"aggregate({pairs}, 0D, (t, p) -> t + (p.a - {middle}) * (p.b - {middle}))"
    free = f"(2D / (9 * ({k} - 1)))"
    evenness = f"(power(({k} * {squares} / {n} - {n}) / ({k} - 1), 1 / 3D) - 1 + {free}) / sqrt({free})"
    runs = f"(2 * {crossings} - ({n} - 1)) / sqrt({n} - 1D)"
    serial = f"12 * {products} / (({k} * {k} - 1) * sqrt({n} - 1D))"
    random = f"greatest(abs({evenness}), abs({runs}), abs({serial})) < {DEVIATION}D"
    alphabet = "case " + " ".join(f"when plain rlike '^{pattern}$' then '{letters}'" for pattern, letters in _ENCODINGS.items()) + " end"
    share = f"(regexp_count(plain, '{_CHANGE}') / (length(plain) - 1D))"
    chance = f"(length(plain) - 1) * (share * ln(share / {WORDY}D) + if(share < 1, (1 - share) * ln((1 - share) / {1 - WORDY:g}D), 0D))"
    tested = let("alphabet", alphabet, let("codes", "transform(split(plain, ''), c -> instr(alphabet, c) - 1)", f"if({random}, {chance}, 0D)"))
    return let("plain", f"translate({value}, '-_', '+/')", let("share", share, f"if(share > {WORDY}D, {tested}, 0D)"))


def _length_class(value: str) -> str:
    return f"int(log2(length({value}) / 20D))"


def needed_evidence(documents: DataFrame, text: str = "text", false_share: float = 0.01) -> dict[int, float]:
    """The evidence from which strings of each length class (20 characters, 40, 80 and so on) count as secrets.

    It keeps the expected share of words among them to ``false_share``, by Benjamini and Hochberg's rule
    over all strings of the class in all documents: the more of them look random, the less each has to.
    A class without secrets has no entry.
    """
    strings = documents.select(F.explode(F.expr(f"regexp_extract_all(`{text}`, r'{_STRING}', 0)")).alias("value"))
    steps = F.expr(f"least({MOST}, int({STEPS} * {_evidence('value')}))")
    counted = strings.groupBy(F.expr(_length_class("value")).alias("size"), steps.alias("step")).count()
    every = Window.partitionBy("size")
    above = every.orderBy(F.desc("step"))
    passed = F.exp(-F.col("step") / STEPS) * F.sum("count").over(every) <= false_share * F.sum("count").over(above)
    rows = counted.withColumn("passed", passed & (F.col("step") > 0)).where("passed").groupBy("size").agg(F.min("step")).collect()  # one for each length class
    return {size: step / STEPS for size, step in rows}


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text", false_share: float = 0.01) -> DataFrame:
    """``key``, ``base`` (see :func:`secret_spans`) and ``random`` (spans of other strings that look random) of every row.

    A string looks random if tests of randomness in its own encoding don't tell it from a random one, and words
    hardly ever look like it (see :func:`needed_evidence`). Strings have 20 characters or more; longer ones than 512 are tested in pieces.
    """
    needed = needed_evidence(documents, text, false_share)
    least = "case " + " ".join(f"when {_length_class('x.value')} = {size} then {least}D" for size, least in needed.items()) + " else double('infinity') end"
    known = " or ".join(f"x.value rlike '^{_PATTERNS[kind]}$'" for kind in ("access", "hex"))
    strings = f"filter({matches(f'`{text}`', _STRING)}, x -> not ({known}) and {_evidence('x.value')} >= {least})"
    spans = f"if(`{text}` rlike r'{_STRING}', {strings}, cast(array() as {_SPANS}))" if needed else f"cast(array() as {_SPANS})"
    return documents.select(key, secret_spans(text).alias("base"), _in_order({RANDOM: spans}).alias("random"))
