"""Document fingerprints from closed syncmers, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize
from tessera.sources import read_table

# Words in a k-mer and in its inner substrings.
KMER, INNER = 4, 2
WINDOWS = KMER - INNER + 1
# The low bits of an anchor hold its place. The bit above them is free, to mark the second of two texts.
POSITION_BITS = 24
HASH_SHIFT = POSITION_BITS + 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column) -> Column:
    """All anchors of a text, as rising longs that hold a hash and the word it stands at.

    A k-mer of words is an anchor if the smallest hash of its inner substrings is at its
    first or last place (a closed syncmer). That depends on the k-mer alone, so an edit
    changes only the anchors it touches. An anchor that recurs is kept at every place.
    Blanks before the text give short texts k-mers too, and a text without a
    closed syncmer takes all its k-mers. Null counts as empty; equal texts have equal
    fingerprints. Text without spaces between words is one word.
    """
    last = (1 << POSITION_BITS) - 1

    def anchors(inner: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(inner) - WINDOWS)
        inside = lambda i: [inner[i + j] for j in range(WINDOWS)]
        closed = F.filter(starts, lambda i: F.least(*inside(i)) == F.least(inner[i], inner[i + WINDOWS - 1]))
        marked = _let(closed, lambda found: F.transform(
            F.when(F.size(found) > 0, found).otherwise(starts),
            lambda i: F.shiftleft(F.shiftright(F.xxhash64(*inside(i)), HASH_SHIFT), HASH_SHIFT)
            + F.least(i, F.lit(last)),
        ))
        return F.sort_array(marked)

    words = F.split(F.translate(F.coalesce(text, F.lit("")), "\n\t\r", "   "), " ")
    return _let(
        F.concat(F.array_repeat(F.lit(""), KMER - 1), words),
        lambda w: _let(
            F.transform(
                F.sequence(F.lit(0), F.size(w) - INNER), lambda i: F.xxhash64(*[w[i + j] for j in range(INNER)])
            ),
            anchors,
        ),
    )


def _anchor(x: Column) -> Column:
    return F.shiftright(x, HASH_SHIFT)


def _repeats(s: Column, i: Column) -> Column:
    """Whether the anchor at ``i`` of a sorted array is that of the place before."""
    return (i > 0) & (_anchor(s[i]) == _anchor(s[F.greatest(i - 1, F.lit(0))]))


def likeness(a: Column, b: Column, drift: int = 100) -> Column:
    """Share, from 0 to 1, of the different anchors of two fingerprinted texts that both have.

    Anchors count as common at matching places only: their shift from one text to the
    other, between first places, may differ from the median shift by at most ``drift`` words.
    """
    second = 1 << POSITION_BITS
    firsts = lambda x: F.filter(x, lambda _, i: ~_repeats(x, i))

    def compare(both: Column) -> Column:
        # Sorted together, an anchor of both texts stands twice in a row.
        shifts = F.filter(F.transform(both, lambda x, i: F.when(_repeats(both, i), x - both[F.greatest(i - 1, F.lit(0))])), F.isnotnull)
        return _let(F.sort_array(shifts), lambda s: F.size(
            F.filter(s, lambda x: F.abs(x - F.get(s, F.floor(F.size(s) / 2).cast("int"))) <= drift)
        ) / (F.size(both) - F.size(s)))

    return _let(F.sort_array(F.concat(firsts(a), F.transform(firsts(b), lambda x: x + second))), compare)


def as_text(anchors: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits for each anchor."""
    return F.array_join(F.transform(anchors, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def next_keys(docs: DataFrame, key: str, size: Column) -> DataFrame:
    """Rows (doc_id, size, next_id): the next lower key, and the highest after the lowest.

    Keys are range partitioned, so that each task orders its own range; one row for each
    range says where the next one goes on.
    """
    ranges = materialize(
        docs.select(F.col(key).alias("doc_id"), size.alias("size"))
        .where("doc_id is not null")
        .repartitionByRange("doc_id")
        .withColumn("part", F.spark_partition_id()),
        "keys",
    )
    highest = ranges.groupBy("part").agg(F.max("doc_id").alias("highest"))
    below = F.lag("highest").over(Window.orderBy("part"))
    top = F.max("highest").over(Window.partitionBy())
    edges = highest.select("part", F.coalesce(below, top).alias("edge"))
    lower = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranges.withColumn("lower", lower).join(edges, "part").select(
        "doc_id", "size", F.coalesce("lower", "edge").alias("next_id")
    )


def compare_edited(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, to show how fingerprints react to edits.

    The edit replaces the last third of a text's characters by as many from the start of
    the next document (in falling key order; after the last comes the first). Returns
    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next); the last two are the likeness to the edited copy and to the next document.
    A null text is empty, and rows without a key are left out. Rows that share a key are
    each compared with every row of the next key.
    """
    texts = docs.select(F.col(key).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    following = materialize(next_keys(texts, "doc_id", F.length("text")), "next-keys").distinct()
    wanted = following.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"))
    # The next text itself is sent, because it takes less space than its fingerprint.
    heads = texts.join(wanted, "doc_id").select(F.col("for_id").alias("doc_id"), F.col("text").alias("next_text"))
    edited = "concat(substring(text, 1, length(text) - {0}), substring(next_text, 1, {0}))".format("cast(floor(length(text) / 3) as int)")
    both = texts.join(heads, "doc_id").withColumn("edited", F.expr(edited))
    # A one-row generator keeps each fingerprint from being computed again where it is used.
    names = {"text": "own", "edited": "changed", "next_text": "next_print"}
    prints = F.inline(F.array(F.struct(*[fingerprint(F.col(c)).alias(name) for c, name in names.items()])))
    both = both.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), prints)
    return both.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_print")).alias("near_next"),
    )


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and their edited copies."""
    return compare_edited(read_table(spark, data_dir, "documents"))
