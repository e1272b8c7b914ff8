"""Remove personal data, and the words that give it away.

Addresses and numbers of a person follow patterns. Other words don't, yet a rare word that nearly always stands
beside the same address tells whose it is. So the corpus is asked how much each word discloses about each
protected value: the share of the word's occurrences that are beside the value, against the value's share
of the corpus, in bits. Words above the thresholds are generalised, those that point to one value
almost surely are removed.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.spans import matches, replaced
from agrolake.llm.storage import WorkTables, documents_of

KINDS = ("email", "ip", "card", "phone")
#: Different lines in which a word must stand beside a value before it can disclose it.
SUPPORT = 3
#: Least disclosure in bits, least share of a word's places for generalising it, and for removing it.
BITS, GENERALISE, REMOVE = 6.0, 0.5, 0.9

_WORD = r"[\p{L}\p{N}]+"


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_byte(part: Column) -> Column:
    number = F.ltrim(part, F.lit("0"))
    return (F.length(number) < 3) | ((F.length(number) == 3) & (number <= "255"))


def personal_spans(text: Column) -> Column:
    """Emails, IP addresses, card and phone numbers of a text, by kind, then start.

    Matches start only where a run of their characters does, or where the last match ended, and runs are
    taken whole. That finds what plain greedy patterns find without trying every place of a long run.
    """
    def fresh(run: str) -> str:
        return rf"(?:(?<!{run})|\G)"
    local, digit = r"[A-Za-z0-9._%+-]", "[0-9]"
    return F.concat(
        matches(text, rf"{fresh(local)}{local}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "email", lambda m: F.lit(True)),
        matches(text, rf"{fresh(digit)}{digit}++\.{digit}++\.{digit}++\.{digit}++", "ip",
                lambda m: F.forall(F.split(m, r"\."), _is_byte)),
        matches(text, rf"{fresh(digit)}{digit}++(?:[ -]{digit}++)*+", "card",
                lambda m: _digits(m).between(13, 19) & _luhn(m)),
        matches(text, r"\+[0-9][ ().0-9-]+[0-9]", "phone", lambda m: _digits(m).between(9, 15)))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"({_WORD})"), F.lit(1)))


def disclosing_words(docs: DataFrame, marked: DataFrame, work: WorkTables, support: int = SUPPORT) -> DataFrame:
    """Words that reveal a protected value: ``word``, ``bits``, ``share``. ``marked`` has the documents with ``spans``.

    A word stands beside a value when both are in one line, and repeated lines count once. Texts that hold the word
    only elsewhere count against it, equal ones once. So copies make no word look more or less telling.
    """
    value = F.expr("transform(spans, s -> struct(s.kind, substring(text, int(s.start) + 1, int(s.end - s.start)) AS value))")
    values = marked.select("text", F.explode(F.array_distinct(value)).alias("v"))
    lines = values.select(F.xxhash64("v").alias("value"), F.col("v.value").alias("shown"), F.xxhash64("text").alias("source"),
                          F.explode(F.split("text", "\n")).alias("line")).where("contains(line, shown)")
    holders = lines.select("value", F.xxhash64("line").alias("same"), "source").distinct()
    lines = work.keep(lines.groupBy("value", F.xxhash64("line").alias("same")).agg(
        F.first(F.expr("replace(line, shown, ' ')")).alias("line")), "lines")
    often = work.keep(lines.groupBy("value").agg(F.count("*").alias("lines")).where(F.col("lines") >= support), "often")
    near = lines.join(often, "value").select("value", "same", "lines", F.explode(_words(F.col("line"))).alias("word"))
    beside = work.keep(near.groupBy("value", "word").agg(F.count("*").alias("together"), F.first("lines").alias("lines"))
                       .where(F.col("together") >= support), "beside")
    held = (near.join(beside.select("value", "word"), ["value", "word"], "left_semi").join(holders, ["value", "same"])
            .groupBy("value", "word").agg(F.count_distinct("source").alias("held")))
    texts = docs.select("text", F.xxhash64("text").alias("source"))
    copies = work.keep(texts.groupBy("source").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    common = (texts.join(copies, "source", "left").select(F.explode(_words(F.col("text"))).alias("word"), (1 / F.coalesce("copies", F.lit(1))).alias("part"))
              .groupBy("word").agg(F.round(F.sum("part")).alias("texts")))
    told = beside.join(held, ["value", "word"]).join(common, "word")
    share = F.col("together") / (F.col("together") + F.greatest(F.col("texts") - F.col("held"), F.lit(0.0)))
    different = docs.count() - (copies.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    bits = F.log2(share * F.lit(different) / F.col("lines"))
    return work.keep(told.groupBy("word").agg(F.max(bits).alias("bits"), F.max(share).alias("share"))
                     .where((F.col("bits") >= BITS) & (F.col("share") >= GENERALISE)), "telling")


def sanitise_documents(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       support: int = SUPPORT) -> DataFrame:
    """Each document without its personal data: ``id``, ``text`` and the ``spans`` that were replaced.

    Spans have ``kind``, ``start`` and ``end`` in characters of the original text. The kinds are email, ip, card and phone, by
    kind, then start, and after them ``general`` and ``removed`` for disclosing words. Null texts are
    empty, rows without an id are left out, and each repeated row gives a row.
    """
    work = WorkTables(spark, "privacy")
    docs = documents_of(docs, id_column, text_column)
    marked = work.keep(docs.withColumn("spans", personal_spans(F.col("text"))).where("size(spans) > 0"), "marked")
    telling = disclosing_words(docs, marked, work, support)
    told = docs.select("id", F.explode(_words(F.col("text"))).alias("word")).join(telling, "word")
    told = work.keep(told.groupBy("id").agg(*[F.collect_set(F.when(level, F.col("word"))).alias(kind) for kind, level in (
        ("general", F.col("share") < REMOVE), ("removed", F.col("share") >= REMOVE))]), "told")
    text = F.col("text")
    extra = [F.when(F.size(kind) > 0, matches(text, _WORD, kind, lambda m, kind=kind: F.array_contains(kind, F.lower(m))))
             .otherwise(matches(F.lit(""), _WORD, kind, lambda m: F.lit(False))) for kind in ("general", "removed")]
    found = docs.join(told, "id", "left").select("id", "text", F.concat(personal_spans(text), *extra).alias("spans"))

    def mark(span: Column) -> Column:
        value = F.substring(text, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))
        general = F.when(value.rlike("^[0-9]+$"), "[number]").when(value.rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")
        return (F.when(span["kind"] == "removed", "").when(span["kind"] == "general", general)
                .otherwise(F.concat(F.lit("["), span["kind"], F.lit("]"))))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                   s["kind"].alias("kind"))))
    return found.select("id", replaced(text, ordered, mark).alias("text"), "spans")
