"""I-Match document fingerprints.

Very common terms say little about a document and very rare ones are often
noise, so only terms whose share of documents lies in a band are kept: the
lexicon.  A document is hashed on random parts of the lexicon.  Each part comes
in a series, every next one with half the terms; the sparsest in which the
document has a term counts, so that long and short texts leave a few terms
each.  Their sorted list is hashed, and likeness is the share of equal hashes.

Terms are counted in 2**20 slots by hash, and the lexicon is one bit a slot, so
its size is fixed at 128 KB.  With some hundred terms a document, rare terms
that share a slot add about 0.0003 of the documents to it, well below the band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BITS = 20
PARTS = 16
PART_DIGITS = 6
PUNCTUATION = ".,;:!?\"()[]\n\t\r"


def term_slots(text: Column) -> Column:
    """Distinct slots of the lower-case terms of a text."""
    terms = F.split(F.translate(F.lower(text), PUNCTUATION, " " * len(PUNCTUATION)), " ")
    return F.array_distinct(F.transform(F.filter(terms, lambda t: t != ""), lambda t: F.xxhash64(t).bitwiseAND((1 << SLOT_BITS) - 1)))


def lexicon(docs: DataFrame, rarest: float, commonest: float) -> Column:
    """The slots whose share of documents is in the band, as a constant array of 64-bit words."""
    total = docs.count()
    counts = docs.select(F.explode(term_slots(F.col("text"))).alias("slot")).groupBy("slot").count()
    kept = counts.where(F.col("count").between(max(2, rarest * total), max(2, commonest * total)))
    words = kept.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    found = {r["word"]: r["bits"] for r in words.collect()}
    return F.split(F.lit(",".join(str(found.get(w, 0)) for w in range(1 << (SLOT_BITS - 6)))), ",").cast("array<bigint>")


def with_fingerprint(docs: DataFrame, text_col: str, out_col: str, lexicon_bits: Column) -> DataFrame:
    """``docs`` with ``PARTS`` hashes of a text in hexadecimal; one without a term of the lexicon is hashed on all of its terms."""
    word = lambda s: F.get(lexicon_bits, F.shiftright(s, 6).cast("int"))
    known = F.filter("_slots", lambda s: F.getbit(word(s), s.bitwiseAND(63).cast("int")) == 1)
    place = lambda term, part: F.xxhash64(term, part).bitwiseAND((1 << 62) - 1)
    below = lambda x: F.pow(F.lit(2.0), F.length(F.bin(x))).cast("long")
    lowest = F.transform(
        F.sequence(F.lit(1), F.lit(PARTS)),
        lambda k: F.struct(k.alias("part"), below(F.array_min(F.transform("_terms", lambda t: place(t, k)))).alias("below")),
    )
    hashes = F.transform(
        lowest, lambda p: F.xxhash64(F.filter("_terms", lambda t: place(t, p["part"]) < p["below"]), p["below"])
    )
    return (
        docs.withColumn("_slots", term_slots(F.col(text_col)))
        .withColumn("_known", known)
        .withColumn("_terms", F.array_sort(F.when(F.size("_known") > 0, F.col("_known")).otherwise(F.col("_slots"))))
        .withColumn(out_col, F.array_join(F.transform(hashes, lambda h: F.right(F.lpad(F.hex(h), 16, "0"), F.lit(PART_DIGITS))), ""))
        .drop("_slots", "_known", "_terms")
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts of two fingerprints, 0 to 1."""
    same = [(F.substring(a, 1 + k * PART_DIGITS, PART_DIGITS) == F.substring(b, 1 + k * PART_DIGITS, PART_DIGITS)).cast("int") for k in range(PARTS)]
    return sum(same[1:], same[0]) / PARTS


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` and ``fingerprint`` of the next larger id as ``next_...``; the last one gets those of the first.

    Ids are cut into ranges of about equal size, each sorted in a task of its
    own; the first document of a range is also sent to the range before it.
    Null ids come first, equal ids follow each other by text.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    cuts = docs.approxQuantile("_key", [k / ranges for k in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    cuts = F.array(*[F.lit(int(c)) for c in sorted({*cuts})]).cast("array<bigint>")
    ranged = docs.withColumn("_range", F.size(F.filter(cuts, lambda c: c <= F.col("_key"))))
    firsts = ranged.groupBy("_range").agg(F.min("_key").alias("first")).orderBy("_range").collect()
    if not firsts:
        return docs.select("doc_id", "text", "fingerprint", F.col("text").alias("next_text"), F.col("fingerprint").alias("next_fingerprint"))
    before = [(F.col("_range") == r["_range"]) & (F.col("_key") == r["first"]) for r in firsts]
    target = F.coalesce(*[F.when(hit, F.lit(firsts[k - 1]["_range"])) for k, hit in enumerate(before)])
    own = F.struct(F.col("_range").alias("range"), F.lit(0).alias("sent"))
    places = F.when(target.isNotNull(), F.array(own, F.struct(target.alias("range"), F.lit(1).alias("sent")))).otherwise(F.array(own))
    dealt = ranged.select("doc_id", "text", "fingerprint", "_key", F.explode(places).alias("place")).select("*", "place.*")
    order = Window.partitionBy("range").orderBy("sent", "_key", F.xxhash64("text"))
    following = {f"next_{c}": F.lead(c).over(order) for c in ("text", "fingerprint")}
    return dealt.withColumns(following).where("sent = 0").select("doc_id", "text", "fingerprint", *following)


def fingerprints_of_edits(docs: DataFrame, rarest: float = 0.002, commonest: float = 0.1) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edit replaces the last quarter of a text by the beginning of the next
    document.  Null texts count as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bits = lexicon(docs, rarest, commonest)
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    pairs = with_next(with_fingerprint(docs, "text", "fingerprint", bits)).withColumn("edited", edited)
    marked = with_fingerprint(pairs, "edited", "edited_fingerprint", bits)
    return marked.select(
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
