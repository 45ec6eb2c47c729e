"""Personal data in texts, and the terms that give it away.

E-mail and IP addresses, card and phone numbers are found by pattern. They
are the protected entities. Other words can reveal them as well: if the
corpus holds a word mostly in texts that hold the entity too, however far
from it, then knowing the word leaves little doubt about the entity. That
doubt is -log2 P(entity | word) bits, estimated from how many different texts
hold both and how many hold the word. Words that leave at most one bit are
generalised, and those that leave none are removed.

Everything is made of DataFrame functions. Offsets count code points; ends
are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crease.session import scratch_path

# A match can't begin inside the run of characters in which the last attempt
# failed, which the (?:\G|(?<!...)) in front says: long runs cost one attempt.
# Groups repeat without going back (++): nothing follows them that could need
# it, and going back would take the JVM's stack once for every repetition.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain to hold a match; cheaper to look for.
NEEDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}

# Different texts that must hold a word and the same entity for an estimate.
LEAST_DOCUMENTS = 2
# Bits of doubt up to which a word is generalised.
MOST_DOUBT = 1.0
# Words that make up more than this part of all words of texts are few enough to be sent to every task, if they are short.
COMMON_PART, COMMON_LENGTH = 1 / 100_000, 40

SPACE = r"[\x20\x09-\x0D]+"
_SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    doubled = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, k: total + F.when(
        (F.length(digits) - k) % 2 == 1,
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(digits, k, F.lit(1)).cast("int") + 1)
    ).otherwise(F.substring(digits, k, F.lit(1)).cast("int")))
    return doubled % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda value: F.length(_digits(value)).between(13, 19) & luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def locate(text: Column, pattern: Column) -> Column:
    """All leftmost matches in order, with their offsets and the text up to the
    match before and after. The text between matches gives the offsets."""
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)

    def step(state: Column, k: Column) -> Column:
        value = F.element_at(state["found"], k)
        start = state["at"] + F.length(F.element_at(state["between"], k))
        end = start + F.length(value)
        span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"),
                        F.element_at(state["between"], k).alias("before"), F.element_at(state["between"], k + 1).alias("after"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"),
                        state["found"].alias("found"), state["between"].alias("between"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"), found.alias("found"), between.alias("between"))
    return F.aggregate(F.sequence(F.lit(1), F.size(found)), start, step, lambda state: state["spans"])


def entities(text: Column, kind: str) -> Column:
    """The valid matches of one kind; an empty array if there are none."""
    held = text.rlike(NEEDS[kind]) & (F.regexp_count(text, F.lit(PATTERNS[kind])) > 0)
    return F.when(held, F.filter(locate(text, F.lit(PATTERNS[kind])), lambda s: VALID[kind](s["value"]))).otherwise(F.array().cast(_SPANS))


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case."""
    return F.filter(F.split(F.translate(text, _UPPER, _LOWER), SPACE), lambda w: w != "")


def revealing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The revealing words of texts: text_id and terms, a map from each to its
    doubt in bits.

    ``found`` has a row per document with its entities by kind; ``docs`` has
    text_id and text. Equal texts count once. Entities that the same texts hold
    are counted as one, so that a long list of them costs no more than its first.

    What texts are joined with is stored first: Spark then knows its size and
    moves the texts only where the other side is too large to be sent to them.
    Common words that reveal nothing, most of any text, are left out before
    texts look for theirs.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "terms")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def terms(of: DataFrame, *keep: str) -> DataFrame:
        return of.select(*keep, F.explode(F.array_distinct(words(F.col("text")))).alias("term"))

    pairs = found.select("text_id", F.explode(F.transform(F.concat(*PATTERNS), lambda s: s["value"])).alias("entity")).distinct()
    repeated = (pairs.groupBy("entity").agg(F.count("*").alias("n"), F.bit_xor("text_id").alias("texts"))
                .where(F.col("n") >= LEAST_DOCUMENTS).select("entity", "texts"))
    members = stored(pairs.join(repeated, "entity").select("text_id", "texts").distinct(), "members")
    holders = docs.join(members, "text_id", "left_semi").dropDuplicates(["text_id"])
    together = terms(holders, "text_id").join(members, "text_id").groupBy("texts", "term").agg(F.count("*").alias("n"))
    # Entities don't reveal themselves, and numbers are left to the patterns.
    plain = F.col("term").rlike(r"\p{L}") & ~F.col("term").rlike(PATTERNS["email"]) & ~F.col("term").rlike(PATTERNS["ip"])
    candidates = stored(together.where((F.col("n") >= LEAST_DOCUMENTS) & plain).groupBy("term").agg(F.max("n").alias("with_entity")), "candidates")

    copies = stored(found.groupBy("text_id").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    weighed = docs.join(copies, "text_id", "left").withColumn("share", 1 / F.coalesce("copies", F.lit(1)))
    texts = stored(terms(weighed, "share").groupBy("term").agg(F.round(F.sum("share")).alias("texts")), "texts")
    doubt = F.greatest(F.lit(0.0), F.log2(F.col("texts") / F.col("with_entity")))
    revealing = stored(texts.join(candidates, "term").select("term", doubt.alias("doubt")).where(F.col("doubt") <= MOST_DOUBT), "revealing")
    least = (texts.agg(F.sum("texts")).first()[0] or 0) * COMMON_PART
    common = texts.where((F.col("texts") > least) & (F.length("term") <= COMMON_LENGTH)).join(revealing, "term", "left_anti").select("term")
    return stored(terms(docs, "text_id").join(F.broadcast(common), "term", "left_anti").join(revealing, "term").groupBy("text_id")
                  .agg(F.map_from_entries(F.collect_set(F.struct("term", "doubt"))).alias("terms")), "held")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, text_id (a hash of the text), the
    entities of each kind (email, ip, card, phone) and ``terms``, the
    revealing words; each an array of structs with start and end.

    A null text counts as an empty one and holds nothing. Rows with equal id
    and text are alike and stay repeated.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "personal-data")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("text_id", F.xxhash64("text"))
    docs.select("doc_id", "text_id", *(entities(F.col("text"), kind).alias(kind) for kind in PATTERNS)).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")

    # One pattern finds all revealing words of a text. They are in lower case, so none ends its quotation.
    any_term = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:\Q"), F.array_join(F.map_keys("terms"), r"\E|\Q"), F.lit(r"\E)(?![^\x20\x09-\x0D])"))
    held = revealing_terms(found, docs.select("text_id", "text"))
    # Texts without such words are left out by id first. Ids take little room, so that Spark need not move all texts for that.
    held.select("text_id").write.parquet(f"{path}/holding")
    holding = docs.select("text_id", "text").join(spark.read.parquet(f"{path}/holding"), "text_id", "left_semi")
    placed = (holding.join(held, "text_id").dropDuplicates(["text_id"])
              .select("text_id", F.transform(locate(F.translate("text", _UPPER, _LOWER), any_term), lambda s: F.struct(
                  s["start"].alias("start"), s["end"].alias("end"), F.element_at("terms", s["value"]).alias("doubt"))).alias("terms")))
    short = [F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(kind) for kind in PATTERNS]
    return found.select("doc_id", "text_id", *short).join(placed, "text_id", "left").select(
        "doc_id", "text_id", *PATTERNS, F.coalesce("terms", F.array().cast("array<struct<start:int,end:int,doubt:double>>")).alias("terms"))


def _written(kind: str, spans: str) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, how many entities of each kind it holds,
    a digest of their spans (kind:start:end, joined by commas), and all spans
    written like that, the revealing words' last."""
    base = [_written(kind, kind) for kind in PATTERNS]
    return find_personal_data(docs).select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(F.array_join(F.concat(*base), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*base, _written("term", "terms")), ",").alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id and text) with personal data replaced by its kind
    in brackets, words that leave some doubt by [term], and those that leave
    none removed. Of overlapping spans the first counts, and of those that
    begin together the longest."""
    found = find_personal_data(docs).distinct()

    def label(spans: str | Column, name: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), name.alias("label")))

    labelled = F.concat(*(label(kind, F.lit(f"[{kind}]")) for kind in PATTERNS),
                        label(F.filter("terms", lambda s: s["doubt"] > 0), F.lit("[term]")),
                        label(F.filter("terms", lambda s: s["doubt"] <= 0), F.lit("")))
    found = found.select("doc_id", "text_id", F.array_sort(labelled).alias("spans")).alias("f")
    text = F.coalesce(F.col("d.text"), F.lit(""))

    def step(state: Column, s: Column) -> Column:
        late = s["start"] >= state["at"]
        return F.struct(F.when(late, -s["back"]).otherwise(state["at"]).alias("at"), F.when(late, F.concat(
            state["text"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), s["label"])).otherwise(state["text"]).alias("text"))

    clean = F.aggregate("f.spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                        lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    rows = docs.alias("d").join(found, F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64(text) == F.col("f.text_id")))
    return rows.select(*(F.when(F.col("d.text").isNotNull(), clean).alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))
