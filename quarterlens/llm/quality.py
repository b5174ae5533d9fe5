"""Quality rules: repetition within a text, and lines that recur across a host's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.common import WORD, let, stored, words_of
from quarterlens.llm.components import connected_components

SYMBOLS = r"[#*$%&|<>]"
# Hashes of five-word windows in a text's sketch, and how many of them look for near copies.
SKETCH = 64
PROBES = 8


def window_hashes(words: Column, length: int = 3) -> Column:
    """A hash of each run of ``length`` words (an array held by a lambda variable), in order."""
    starts = F.sequence(F.lit(0), F.size(words) - length)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))
    return F.when(F.size(words) >= length, hashes).otherwise(F.array().cast("array<bigint>"))


def words_in_repeats(hashes: Column, length: int = 3) -> Column:
    """How many words lie in a window whose hash occurs twice or more.

    The windows are sorted by hash, so equal ones are neighbours; the starts of
    those are sorted again, and each adds the words up to the next start.
    """

    def starts(ordered):
        same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
        marked = F.transform(ordered, lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["at"]))
        return F.array_sort(F.filter(marked, lambda at: at.isNotNull()))

    def covered(at):
        steps = F.transform(at, lambda x, i: F.least(F.lit(length), F.coalesce(F.get(at, i + 1) - x, F.lit(length))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        let(let(ordered, starts), covered)
    )


def text_key(source: Column, text: Column) -> Column:
    """A hash of a text and its host: equal for exact copies within the host."""
    return F.xxhash64(source.isNull(), source, text)


def line_key(source: Column, line: Column) -> Column:
    """A hash of a line, trimmed and in lower case, and its host."""
    plain = F.lower(F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""))
    return F.xxhash64(source.isNull(), source, plain)


def near_copies(texts: DataFrame, min_shared_percent: int) -> DataFrame:
    """Link texts (``key``, ``host``, ``sketch``) of a host that share most of their five-word windows.

    A sketch holds the smallest window hashes of a text. Texts that share one of
    the first ``PROBES`` are compared with the smallest key among them, so pairs
    never outnumber the probes. The smallest hashes of both sketches together
    are a random sample of both texts' windows, which tells the shared part.
    Returns ``node`` and ``root`` for all linked texts but the roots.
    """
    probes = texts.select("key", "host", F.explode(F.slice("sketch", 1, PROBES)).alias("probe"))
    firsts = probes.groupBy("host", "probe").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = probes.join(stored(firsts), ["host", "probe"]).where("key != first").select("key", "first").distinct()
    others = texts.select(F.col("key").alias("first"), F.col("sketch").alias("other"))
    sample = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch", "other"), sample))
    close = pairs.join(texts.select("key", "sketch"), "key").join(others, "first")
    close = close.where(100 * shared >= min_shared_percent * F.size(sample))
    return connected_components(close.select(F.col("key").alias("a"), F.col("first").alias("b")))


def measure_texts(docs: DataFrame) -> DataFrame:
    """What the rules need to know of each text: its measures, the keys of its lines, and its sketch."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def five_words(hashes: Column) -> Column:
        """A short hash of each five-word window, from those of its first and last three words."""
        starts = F.sequence(F.lit(0), F.size(hashes) - 3)
        wide = F.transform(starts, lambda i: F.shiftright(F.xxhash64(F.get(hashes, i), F.get(hashes, i + 2)), 32).cast("int"))
        return F.when(F.size(hashes) >= 3, wide).otherwise(F.array().cast("array<int>"))

    return (
        docs.select("source", "text", words_of(F.col("text")).alias("words"), lines.alias("lines"))
        .select(
            text_key(F.col("source"), F.col("text")).alias("key"),
            F.xxhash64(F.col("source").isNull(), "source").alias("host"),
            F.size("words").cast("long").alias("n_words"),
            F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            let(F.col("words"), window_hashes).alias("hashes"),
            F.transform(F.array_distinct("lines"), lambda line: line_key(F.col("source"), line)).alias("lines"),
        )
        .select(
            "*",
            let(F.col("hashes"), words_in_repeats).cast("long").alias("n_repeat_words"),
            F.slice(F.sort_array(F.array_distinct(let(F.col("hashes"), five_words))), 1, SKETCH).alias("sketch"),
        )
        .drop("hashes")
    )


def find_furniture(texts: DataFrame, max_line_docs: int, min_shared_percent: int) -> DataFrame:
    """The recurring lines (``furniture``, an array of line keys) of each text that has any, by its ``key``."""
    found = texts.select("key", F.explode("lines").alias("line")).distinct()
    often = found.groupBy("line").agg(F.count("*").alias("texts")).where(F.col("texts") > max_line_docs)
    found = stored(found.join(stored(often.select("line")), "line"))
    carriers = texts.select("key", "host", "sketch").join(found.select("key").distinct(), "key").dropDuplicates(["key"])
    links = near_copies(stored(carriers), min_shared_percent)
    furniture = (
        found.join(links, F.col("key") == F.col("node"), "left")
        .select("line", F.coalesce("root", "key").alias("family"))
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("families"))
        .where(F.col("families") > max_line_docs)
    )
    return found.join(furniture.select("line"), "line").groupBy("key").agg(F.collect_set("line").alias("furniture"))


def judge_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_line_docs: int = 50,
    min_left_percent: int = 50,
    min_shared_percent: int = 80,
) -> DataFrame:
    """Measure each text, remove lines that recur across documents, and decide which documents stay.

    A document fails the base rules if it has fewer than ``min_words`` words or
    if more than ``max_repeat_percent`` of them lie in three-word windows that
    recur in the text. Lines count per host (``source``), over all documents: a
    line, trimmed and in lower case, is furniture if more than
    ``max_line_docs`` different texts of the host carry it. Copies of one text
    must not make its own lines look like furniture, so exact copies count once,
    and so do texts linked by steps that share at least ``min_shared_percent``
    of their five-word windows. A document goes if removing furniture leaves
    less than ``min_left_percent`` of its words.

    Returns ``doc_id``, ``text`` (without furniture), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``n_furniture_words``, ``base_failed``, ``kept`` and ``given`` (a struct of
    the other input columns), one row per input row. All measures but the text
    are of the text as it came. A null text has no words and fails; null hosts
    are one host; repeated rows are judged alike.
    """
    texts = stored(measure_texts(docs))
    furniture = find_furniture(texts, max_line_docs, min_shared_percent)
    # Stored, so that Spark can split the join below where one text has very many copies.
    measured = stored(texts.drop("host", "lines", "sketch").dropDuplicates(["key"]).join(furniture, "key", "left"))
    given = F.struct(*[c for c in docs.columns if c != "text"])
    rows = docs.select(given.alias("given"), "text", text_key(F.col("source"), F.col("text")).alias("key"))
    recurs = lambda line: F.array_contains("furniture", line_key(F.col("given.source"), line))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~recurs(line)), "\n")
    untouched = F.col("furniture").isNull()
    n_left = F.when(untouched, F.col("n_words")).otherwise(F.regexp_count("left", F.lit(WORD)).cast("long"))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return (
        rows.join(measured, "key")
        .withColumn("left", F.when(untouched, F.col("text")).otherwise(left))
        .withColumn("n_left", n_left)
        .select(
            "given.doc_id",
            F.col("left").alias("text"),
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            (F.col("n_words") - F.col("n_left")).alias("n_furniture_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (100 * F.col("n_left") >= min_left_percent * F.col("n_words"))).alias("kept"),
            "given",
        )
    )
