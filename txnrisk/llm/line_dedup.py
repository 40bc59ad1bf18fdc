"""Drop lines whose template recurs across documents.

Lines are parsed like log messages, by a tree of fixed depth. Words that hold a digit are
variable fields. A line's leaf is its word count and its first ``LEADING_WORDS`` words. The
words after them are cut into ``STRETCHES`` stretches of equal length, and the leaf holds a
template for every choice of up to two stretches that vary while the others are the same, as
long as at least ``AGREEING`` of the line's words are fixed. So a leaf holds any number of
templates. One recurs if lines in at least ``MIN_DOCUMENTS`` families of documents match it.

A family is a set of near copies, which count as one document, so that copies don't make their
own text recur. Texts that share ``COPIED`` of their five-word shingles, by a sketch of each,
are linked, and links chain. Only texts with a line from a leaf that occurs in enough texts are
compared. Texts written without blanks have too few words for this; only equal ones are copies.

Lines of fewer than ``MIN_WORDS`` words stay. Null and empty texts stay as they are, repeated
rows get the same text, and the order of the lines left is kept. A very long text is handled
whole, within one task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.materialize import materialize
from txnrisk.llm.components import connected_components

MIN_DOCUMENTS = 5
MIN_WORDS = 4
LEADING_WORDS = 3
STRETCHES = 7
#: Share of a line's words that its template fixes.
AGREEING = 0.7
#: Share of shingles by which texts are near copies. Two copies of one text, each of which keeps 0.8 of it, share about 0.65.
COPIED = 0.6
#: Smallest shingle hashes that a text is compared by, and how many of them it is found by.
SKETCH, FOUND_BY = 64, 8


def _masked(line: Column) -> Column:
    """The line with one blank between words and ``*`` for each word with a digit.

    Most lines are tidy and have no digits, so they are only searched, not rewritten.
    """
    changes = line.rlike(r"[0-9\t-\r]") | line.contains("  ") | line.startswith(" ") | line.endswith(" ")
    plain = F.trim(F.regexp_replace(line, r"\s+", " "))
    return F.when(changes, F.regexp_replace(plain, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "*")).otherwise(line)


def _word_count(line: Column) -> Column:
    """Word count of a masked line that has words."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _lines(texts: DataFrame) -> DataFrame:
    """Every distinct long enough line of each text: ``text_key``, ``leaf``, ``line`` hash, ``masked``."""
    lines = texts.select(F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("raw"))
    lines = lines.where(F.col("raw").rlike(rf"\A\s*+(?:\S++\s++){{{MIN_WORDS - 1}}}\S"))
    lines = lines.select("text_key", _masked(F.col("raw")).alias("masked"))
    leaf = F.xxhash64(_word_count(F.col("masked")), F.substring_index("masked", " ", LEADING_WORDS))
    return lines.select("text_key", leaf.alias("leaf"), F.xxhash64("masked").alias("line"), "masked")


def _sketch(text: Column) -> Column:
    """The smallest hashes of a text's five-word shingles, without those whose second character is one of h to z."""
    shingles = F.regexp_extract_all(text, F.lit(r"\s(?=(\S[^h-z\s]\S*+(?:\s++\S++){4}))"), 1)
    return F.slice(F.sort_array(F.array_distinct(F.transform(shingles, lambda x: F.xxhash64(x)))), 1, SKETCH)


def _of(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``text_key`` and ``text`` of the texts that ``keys`` names."""
    return texts.select(F.xxhash64("text").alias("text_key"), "text").join(keys, "text_key", "left_semi")


def families(texts: DataFrame, holders: DataFrame) -> DataFrame:
    """``text_key`` and ``family`` of those ``holders`` (``text_key``) that have near copies among them."""
    # sketches are shuffled, not texts
    sketches = texts.select(F.xxhash64("text").alias("text_key"), _sketch(F.col("text")).alias("sketch")).groupBy("text_key").agg(
        F.count("*").alias("copies"), F.first("sketch").alias("sketch"))
    sketches = materialize(sketches.join(holders, "text_key"))
    # whoever shares one of the smallest hashes is compared with the text that has most copies
    member = sketches.select("text_key", "copies", F.explode(F.slice("sketch", 1, FOUND_BY)).alias("bucket"))
    leader = member.groupBy("bucket").agg(F.max(F.struct("copies", "text_key")).alias("top"), F.count("*").alias("n")).where("n > 1")
    pairs = member.join(leader.select("bucket", F.col("top.text_key").alias("b")), "bucket").where("text_key <> b").select(
        F.col("text_key").alias("a"), "b").distinct()
    pairs = pairs.join(sketches.select(F.col("text_key").alias("a"), F.col("sketch").alias("x")), "a").join(
        sketches.select(F.col("text_key").alias("b"), F.col("sketch").alias("y")), "b")
    both = F.slice(F.sort_array(F.array_union("x", "y")), 1, SKETCH)
    shared = F.size(F.array_intersect(both, F.array_intersect("x", "y")))
    links = pairs.where(shared >= COPIED * F.size(both)).select("a", "b")
    return connected_components(links).select(F.col("node").alias("text_key"), F.col("component").alias("family"))


def _templates(lines: DataFrame) -> DataFrame:
    """``line`` and the hash of every ``template`` that it matches, for lines with their ``leaf`` and ``words``."""
    count = F.size("words")
    bounds = [F.floor((count - LEADING_WORDS) * i / STRETCHES).cast("int") for i in range(STRETCHES + 1)]
    stretches = F.array(*[F.struct((b - a).alias("n"), F.xxhash64(F.slice("words", a + LEADING_WORDS + 1, b - a)).alias("hash"))
                          for a, b in zip(bounds, bounds[1:])])
    cut = lines.select("line", "leaf", count.alias("count"), stretches.alias("stretches"))
    open_ = F.explode(F.array(*[F.array(F.lit(i), F.lit(j)) for i, j in combinations(range(STRETCHES), 2)]))
    cut = cut.select("*", open_.alias("open"))
    varying = F.col("stretches")[F.col("open")[0]]["n"] + F.col("stretches")[F.col("open")[1]]["n"]
    fixed = [F.when(~F.array_contains("open", F.lit(k)), F.col("stretches")[k]["hash"]) for k in range(STRETCHES)]
    return cut.where(F.col("count") - varying >= AGREEING * F.col("count")).select(
        "line", F.xxhash64("leaf", "open", *fixed).alias("template"))


def _often(held: DataFrame, by: str, who: str) -> DataFrame:
    """Those values of ``by`` that at least ``MIN_DOCUMENTS`` different values of ``who`` have."""
    return held.select(by, who).distinct().groupBy(by).count().where(F.col("count") >= MIN_DOCUMENTS).select(by)


def recurring_lines(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Hashes (``line``) of the lines whose template recurs; ``hashes`` has ``text_key``, ``leaf`` and ``line`` of all lines."""
    keyed = materialize(hashes.join(materialize(_often(hashes, "leaf", "text_key")), "leaf").distinct())
    family = materialize(families(texts, materialize(keyed.select("text_key").distinct())))
    held = keyed.join(family, "text_key", "left").select(F.coalesce("family", "text_key").alias("family"), "leaf", "line").distinct()
    held = materialize(held)
    same = _often(held, "line", "family")
    # lines that differ, in leaves that enough families use, and one text that has each
    varied = held.join(_often(held, "leaf", "family"), "leaf").select("leaf", "line").distinct()
    varied = varied.join(varied.groupBy("leaf").count().where("count > 1").select("leaf"), "leaf").select("line")
    varied = materialize(keyed.join(varied, "line").groupBy("line").agg(F.min("text_key").alias("text_key")))
    found = _lines(_of(texts, varied.select("text_key").distinct())).join(varied.select("line"), "line")
    found = found.groupBy("leaf", "line").agg(F.min("masked").alias("masked"))
    template = materialize(_templates(found.select("leaf", "line", F.split("masked", " ").alias("words"))))
    general = _often(template.join(held.select("line", "family"), "line"), "template", "family")
    return template.join(general, "template").select("line").unionByName(same).distinct()


def drop_recurring_lines(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``row`` (the columns of ``docs``), its new ``text``, ``n_lines`` and ``n_dropped``."""
    texts = docs.select(F.col(text_col).alias("text"))
    hashes = materialize(_lines(texts).drop("masked"))
    recurring = materialize(recurring_lines(texts, hashes))
    found = materialize(hashes.join(recurring, "line").groupBy("text_key").agg(F.collect_set("line").alias("found")))
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col(f"row.{text_col}")
    # sorted at every size, so that disk use grows in step with the input
    joined = rows.join(found.hint("merge"), F.xxhash64(text) == F.col("text_key"), "left")
    left = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("found", F.xxhash64(_masked(line))))
    n_lines = F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n")))
    joined = joined.select("row", F.when(F.col("found").isNotNull(), left).alias("left"), n_lines.alias("n_lines"))
    changed = F.col("left").isNotNull()
    return joined.select("row", F.when(changed, F.array_join("left", "\n")).otherwise(text).alias("text"), "n_lines",
                         F.when(changed, F.col("n_lines") - F.size("left")).otherwise(0).alias("n_dropped"))


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, line counts, and the text without its recurring lines."""
    return drop_recurring_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "text")
