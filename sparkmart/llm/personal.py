"""Finds personal data in texts, and words that give it away, with Spark SQL expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.frames import join_by_key, saved, stored
from sparkmart.llm.spans import matches

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
_SPAN = "struct<kind: string, start: int, end: int, value: string>"
# Each pattern starts only where a run of its characters starts, or where the last match
# ended, and never gives characters back, so that long runs cost one pass.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, 20), 0, (s, i) -> s + int(if(i % 2 = 1,
    translate(substring(lpad({_DIGITS}, 20, '0'), i, 1), '0123456789', '0246813579'), substring(lpad({_DIGITS}, 20, '0'), i, 1)))) % 10 = 0"""
_VALID = {
    "email": "true",
    "ip": rf"x.value rlike r'^{_PART}(\.{_PART}){{3}}$'",
    "card": f"length({_DIGITS}) between 16 and 19 and {_LUHN}",
    "phone": f"length({_DIGITS}) between 8 and 15",
}
_WORDS = r"(?<!\S)\p{L}{3,}+(?![^\s.,;:!?])"
LEAST_TEXTS = 3
# What a find has in common with others: the address's owner and domain, the network, the first half of a number.
_ENTITIES = f"""array_distinct(filter(flatten(transform(spans, x -> case x.kind
    when 'email' then array(lower(x.value), concat('@', substring_index(lower(x.value), '@', -1)), regexp_extract(lower(x.value), '^([a-z]{{3,}})[^a-z]*@', 1))
    when 'ip' then array(x.value, concat(substring_index(x.value, '.', 3), '.'))
    else array({_DIGITS}, concat(x.kind, left({_DIGITS}, length({_DIGITS}) div 2))) end)), e -> e <> ''))"""


def _places(text: str, pattern: str, kind: str) -> str:
    """SQL for all matches of a pattern as spans of one kind."""
    return f"transform({matches(text, pattern)}, m -> named_struct('kind', '{kind}', 'start', m.start, 'end', m.end, 'value', m.value))"


def _tells(together: str, texts: str) -> Column:
    """How much a word tells of an entity: from 0 (nothing) to 1 (it occurs only in texts that hold the entity)."""
    return 1 - F.log(F.least(F.lit(1.0), F.col(together) / F.col(texts))) / F.log(F.col("holding") / F.col("total"))


def _texts_met(name: str) -> list[Column]:
    """In how many texts a group's rows lie, and a hash of which ones."""
    return [F.count(F.lit(1)).alias(name), F.bit_xor(F.xxhash64("same")).alias("met")]


def personal_spans(text: str) -> Column:
    """The e-mail and IP addresses, card and phone numbers of a text column, by kind and then by place.

    Each has ``kind``, ``start``, ``end`` (exclusive, in code points) and ``value``. Null and empty texts have none.
    """
    quoted = f"`{text}`"
    found = [f"if({quoted} rlike r'{_HINTS[kind]}', filter({_places(quoted, _PATTERNS[kind], kind)}, x -> {_VALID[kind]}), cast(array() as array<{_SPAN}>))" for kind in KINDS]
    return F.expr(f"if({quoted} is null, cast(array() as array<{_SPAN}>), concat({', '.join(found)}))")


def disclosing_terms(documents: DataFrame, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``same`` (the text's hash) and ``terms``: spans of words that give away personal data in the text.

    How much a word tells of an entity (an address, its owner or domain, a number or how it
    begins) is the pointwise mutual information of the two over the entity's own information.
    It is weighed over whole texts if they meet in at least three different ones, and a telling word goes
    wherever its text holds the entity. Copies of a text count once.

    Entities that the same texts hold are weighed as one, and so are words, so that long lists of
    addresses don't meet every word beside them.
    """
    texts = documents.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("same"), F.col(text).alias("text"))
    held = stored(texts.withColumn("spans", personal_spans("text")).where("size(spans) > 0").select("same", F.explode(F.expr(_ENTITIES)).alias("entity")).distinct())
    recurring = held.groupBy("entity").agg(*_texts_met("holding")).where(F.col("holding") >= LEAST_TEXTS)
    entities = stored(held.join(recurring, "entity").select("same", "holding", F.col("met").alias("entity")).distinct())
    holders = saved(join_by_key(texts, stored(entities.select(F.col("same").alias("holder")).distinct()), "same", "holder").drop("holder").dropDuplicates(["same"]))
    each_word = F.expr(f"array_distinct(transform(regexp_extract_all(text, r'{_WORDS}', 0), w -> xxhash64(lower(w))))")
    words = saved(holders.select("same", F.explode(each_word).alias("word")))
    common = saved(words.groupBy("word").agg(*_texts_met("beside")).where(F.col("beside") >= LEAST_TEXTS))
    total = F.lit(documents.count() + 1.0).alias("total")
    pairs = stored(words.join(common, "word").select("same", "met", "beside").distinct().join(entities, "same")
                   .groupBy("met", "beside", "entity", "holding").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= LEAST_TEXTS)
                   .select("*", total).where(_tells("together", "beside") >= threshold))  # no word is in fewer texts than these
    terms = stored(common.join(pairs.select("met").distinct(), "met", "left_semi").select(F.col("word").alias("term"), "met"))
    copies = stored(texts.groupBy(F.col("same").alias("copied")).count().where("count > 1"))
    weighed = join_by_key(texts, copies, "same", "copied", "left").select((1 / F.coalesce("count", F.lit(1))).alias("weight"), F.explode(each_word).alias("word"))
    everywhere = join_by_key(weighed, terms, "word", "term").groupBy("term", "met").agg(F.round(F.sum("weight")).alias("everywhere"))
    telling = stored(everywhere.join(pairs, "met").where(_tells("together", "everywhere") >= threshold).select(F.col("term").alias("word"), "entity"))
    gone = stored(words.join(telling, "word").join(entities, ["same", "entity"]).select("same", "word").distinct())
    places = (holders.join(gone.select("same").distinct(), "same").select("same", F.explode(F.expr(_places("text", _WORDS, TERM))).alias("x"))
              .withColumn("word", F.xxhash64(F.lower("x.value"))))
    return stored(places.join(gone, ["same", "word"]).groupBy("same")
                  .agg(F.array_sort(F.collect_list(F.struct("x.kind", "x.start", "x.end", F.lower("x.value").alias("value")))).alias("terms")))


def find_personal(documents: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``key``, ``base`` (see :func:`personal_spans`) and ``terms`` (spans of words that give one of them away, see
    :func:`disclosing_terms`) of every row. Null and empty texts have none."""
    terms = disclosing_terms(documents, text, threshold).withColumnRenamed("same", "_text")
    base = documents.select(F.col(key), personal_spans(text).alias("base"), F.xxhash64(text).alias("same"))
    return join_by_key(base, terms, "same", "_text", "left").select(key, "base", _outside("terms", "base").alias("terms"))


def _outside(terms: str, base: str) -> Column:
    """Terms that don't overlap a find; a null list counts as empty."""
    return F.expr(f"coalesce(filter({terms}, t -> not exists({base}, b -> b.start < t.end and t.start < b.end)), cast(array() as array<{_SPAN}>))")


def sanitise(documents: DataFrame, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """The documents with personal data replaced by its kind in angle brackets, and telling words by ``<term>``.

    All other text and columns stay as they are; null and empty texts too.
    """
    terms = disclosing_terms(documents, text, threshold).select(F.col("same").alias("_same"), F.col("terms").alias("_terms"))
    marked = join_by_key(documents.withColumn("_text", F.xxhash64(text)), terms, "_text", "_same", "left").withColumn("_base", personal_spans(text))
    spans = marked.withColumn("_spans", F.expr("array_sort(concat(_base, coalesce(_terms, array())), (a, b) -> case when a.start <> b.start then a.start - b.start else b.end - a.end end)"))
    whole = f"`{text}`"
    clean = F.expr(f"""aggregate(_spans, named_struct('at', 0, 'parts', cast(array() as array<string>)),
        (s, x) -> named_struct('at', greatest(s.at, x.end), 'parts', if(x.start < s.at, s.parts,
            concat(s.parts, array(substring({whole}, s.at + 1, x.start - s.at), concat('<', x.kind, '>'))))),
        s -> concat(array_join(s.parts, ''), substring({whole}, s.at + 1)))""")
    return spans.withColumn(text, F.when(F.size("_spans") > 0, clean).otherwise(F.col(text))).select(documents.columns)
