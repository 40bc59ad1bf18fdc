"""Fingerprints of documents by one-permutation MinHash, in built-in SQL functions only.

One hash of every five-word shingle serves all bins: its upper bits choose the bin and
the bin keeps its smallest hash. A bin that stays empty borrows from another one: each
bin ranks all others in a random order of its own and takes the first that isn't empty
(optimal densification), so two texts borrow alike as often as they are alike. Of every
bin eight low-order bits are stored, two hexadecimal digits. Unlike texts agree
by chance in one bin of 256, which ``likeness`` takes out.

A word is a run of characters between white space; a text of fewer than five words is
one shingle. A null or empty text, or one of white space only, has an empty fingerprint, which is like other
empty ones (1) and unlike all else (0). Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS_LOG2 = 7
BINS = 1 << BINS_LOG2
STORED_BITS = 8
SHINGLE_WORDS = 5
#: Documents are put in order within ranges of ids; so many for each shuffle partition.
RANGES_PER_PARTITION = 4


def with_fingerprint(rows: DataFrame, text_col: str, out: str) -> DataFrame:
    """Adds ``out``: the stored bits of each bin as an array, empty for a text without words.

    Each step is a projection of its own, so that no array is computed once per element.
    """
    keep = rows.columns
    step = lambda df, value: df.select(*keep, value.alias("_bins"))
    prior = F.col("_bins")
    rows = step(rows, F.transform(F.filter(F.split(F.coalesce(text_col, F.lit("")), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w)))
    following = lambda i: [F.get(prior, i + n) for n in range(1, SHINGLE_WORDS)]
    whole = F.transform(prior, lambda h, i: F.when((i == 0) | F.get(prior, i + SHINGLE_WORDS - 1).isNotNull(), F.xxhash64(h, *following(i))))
    rows = step(rows, F.sort_array(F.array_compact(whole)))
    bin_of = lambda h: F.shiftrightunsigned(h, 64 - BINS_LOG2)
    first = F.filter(prior, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(prior, i - 1))))
    rows = step(rows, F.transform(first, lambda h: bin_of(h) * (1 << STORED_BITS) + h.bitwiseAND((1 << STORED_BITS) - 1)))
    # filled bins in ascending order, and each bin's own value or null
    rows = rows.select(*keep, prior, F.transform(prior, lambda v: F.shiftright(v, STORED_BITS).cast("int")).alias("_filled"))
    order = F.sequence(F.lit(0), F.lit(BINS - 1))

    def value(i):
        own = F.get(prior, F.array_position("_filled", i).cast("int") - 1)
        borrowed = F.array_min(F.transform(prior, lambda v: F.shiftleft(F.shiftrightunsigned(F.xxhash64(i, F.shiftright(v, STORED_BITS)), 20), 16).bitwiseOR(v)))
        return (F.coalesce(own, borrowed).bitwiseAND((1 << STORED_BITS) - 1) - 128).cast("tinyint")

    bins = F.when(F.size(prior) > 0, F.transform(order, value)).otherwise(F.array().cast("array<tinyint>"))
    return rows.select(*keep, bins.alias(out))


def packed(bins: Column) -> Column:
    """The stored bits as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(bins, lambda v: F.lpad(F.hex(v.cast("int") + 128), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common, 0 to 1."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    chance = 1 / (1 << STORED_BITS)
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(
        F.greatest(F.lit(0.0), (equal - chance) / (1 - chance)))


def with_next(rows: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` of the following row by ascending id, of the first row to the last.

    Ids are cut into ranges at ids that occur. The first rows of a range also go, as
    markers, to the end of the range before, so every row finds its successor in its own range
    and each range is sorted by itself. Rows without an id come first; rows with
    equal ids follow each other by the hash of their columns.
    """
    spark = rows.sparkSession
    n = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    position = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63)))
    spread = rows.select(position.alias("id")).agg(
        F.min("id"), F.percentile_approx("id", [i / n for i in range(1, n)], 20 * n)).first()
    if spread[0] is None:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    starts = sorted({spread[0], *spread[1]})
    group = max(1, round(len(starts) ** 0.5))
    known = F.lit(starts[::group]), F.lit(starts)
    located = rows.select("*", position.alias("_position"))
    located = located.select("*", (F.size(F.filter(known[0], lambda s: s <= F.col("_position"))) - 1).alias("_group"))
    inside = F.size(F.filter(F.slice(known[1], F.col("_group") * group + 1, F.lit(group)), lambda s: s <= F.col("_position")))
    located = located.select("*", (F.col("_group") * group + inside - 1).alias("_range"))
    first = F.get(known[1], F.col("_range")) == F.col("_position")
    before = F.pmod(F.col("_range") - 1, F.lit(len(starts)))
    copies = F.when(first, F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("marker")),
                                   F.struct(before.alias("range"), F.lit(True).alias("marker")))).otherwise(
        F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("marker"))))
    tie = F.xxhash64(*rows.columns)
    order = Window.partitionBy("_at.range").orderBy("_at.marker", "_position", "_tie")
    placed = located.select("*", tie.alias("_tie"), F.explode(copies).alias("_at"))
    return placed.select(*rows.columns, "_at", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where(
        ~F.col("_at.marker")).drop("_at")


def edited_fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of its edited text, and how like they and the next document are.

    The edited text has the beginning of the next document, by ascending id, in place of its own latter half.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = with_next(with_fingerprint(rows, "text", "bins"), "doc_id", ["text", "bins"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited"), "bins", "next_bins")
    rows = with_fingerprint(rows, "edited", "edited_bins")
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), packed(F.col("bins")).alias("fingerprint"),
                       packed(F.col("edited_bins")).alias("edited_fingerprint"),
                       likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
                       likeness(F.col("bins"), F.col("next_bins")).alias("near_next"))
