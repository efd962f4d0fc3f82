"""Removing benchmark passages from training texts, with DataFrame operations only.

Texts are cut into words (letters and digits, A-Z in lower case).  Every window
of ten consecutive benchmark words is looked up by its hash among the windows
of the training texts, and a hit is verified word for word.  A benchmark item
of fewer words is one window by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import sent_if_few, stored

WINDOW_WORDS = 10
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The benchmark's distinct windows are broadcast up to this number, about 100 MB.  Beyond it, the places and hashes
# of all windows are shuffled, and words only follow for those found.
BROADCAST_WINDOWS = 400_000
BROADCAST_TEXTS = 2_000_000  # keys and hashes of contaminated texts, about 100 MB as a hash table


def _plain(word: Column) -> Column:
    """A-Z in lower case and all other letters as they are."""
    ascii_only = F.octet_length(word) == F.char_length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_IN_WORDS), ""), _plain)


def _window_hash(word_hashes: Column, first: Column, length: int) -> Column:
    """Hash of every third word of a window, which is enough to find it; hits are verified in full."""
    return F.xxhash64(*[F.get(word_hashes, first + k) for k in range(0, length, 3)])


def _words_and_hashes(text: Column, length: int) -> Column:
    """Struct of the words and the hash of the window that starts at each of them; a null ends the hashes.

    Words and their hashes are bound as lambda variables: written as plain
    expressions they would be made anew for every window.
    """

    def windows(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= length, F.sequence(F.lit(0), F.size(hashes) - length))
        found = F.transform(starts, lambda i: _window_hash(hashes, i, length))
        return F.concat(F.coalesce(found, F.array().cast("array<bigint>")), F.array(F.lit(None).cast("bigint")))

    def bound(value: Column, use) -> Column:
        return F.element_at(F.transform(F.array(value), use), 1)

    return bound(
        words_of(text),
        lambda words: F.struct(
            words.alias("words"), bound(F.transform(words, lambda w: F.xxhash64(w)), windows).alias("hashes")
        ),
    )


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of the benchmark: length, hash, words and the items that hold them."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW_WORDS))).where("length > 0")
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    passages = (
        items.select("item", "length", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.col("length")))).alias("passage"))
        .groupBy("length", "passage")
        .agg(F.collect_set("item").alias("items"))
    )
    # shorter windows are hashed as far as they go, since null adds nothing to a hash
    word_hashes = F.transform("passage", lambda w: F.xxhash64(w))
    return passages.select("length", _window_hash(word_hashes, F.lit(0), WINDOW_WORDS).alias("hash"), "passage", "items")


def _found_places(hashed: DataFrame, passages: DataFrame) -> DataFrame:
    """``hashed`` texts once for every window whose hash some passage has, and once for the null that ends them."""
    places = hashed.select("key", "text_hash", F.posexplode("hashes").alias("at", "hash")).where("hash IS NOT NULL")
    places = places.join(passages.select("hash").distinct(), "hash", "left_semi").distinct()
    places = places.select(F.col("key").alias("_key"), F.col("text_hash").alias("_text_hash"), "at", "hash")
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_text_hash"))
    found = hashed.join(places, same).select("key", "text_hash", "words", "at", "hash")
    ends = hashed.select("key", "text_hash", "words", (F.size("hashes") - 1).alias("at"), F.lit(None).cast("bigint").alias("hash"))
    return found.unionByName(ends)


def covered_words(spans: Column) -> Column:
    """Number of words inside any of the sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(
        spans,
        start,
        lambda done, s: F.struct(
            (done["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["at"], done["reach"]))).alias("words"),
            F.greatest(done["reach"], s["end"]).alias("reach"),
        ),
        lambda done: done["words"],
    )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id"
) -> DataFrame:
    """Every document with its benchmark passages: key, text_hash, n_words, n_hit, spans and items.

    ``spans`` holds the first word (from 0) of every passage found and the word
    after its last, in order; ``n_hit`` counts the words inside any of them;
    ``items`` names the benchmark items found, sorted as text.  A null text has
    no words.  Equal rows are searched together and given back each.
    """
    windows = benchmark_windows(benchmark, item)
    sizes = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}
    small = sum(sizes.values()) <= BROADCAST_WINDOWS
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = None
    for length in sorted(sizes, reverse=True) or [WINDOW_WORDS]:
        passages = windows.where(F.col("length") == length).drop("length")
        cut = texts.select("key", F.xxhash64("text").alias("text_hash"), _words_and_hashes(F.col("text"), length).alias("cut"))
        hashed = cut.select("key", "text_hash", "cut.words", "cut.hashes")
        if small:
            occurring = hashed.select("key", "text_hash", "words", F.posexplode_outer("hashes").alias("at", "hash"))
        else:
            occurring = _found_places(hashed, passages)
        window = F.array(*[F.get("words", F.col("at") + k) for k in range(length)])
        # a range, since an equality would become a join key and be computed for every window
        same = (occurring["hash"] == passages["hash"]) & window.between(F.col("passage"), F.col("passage"))
        # the null that ends a text's hashes keeps one row of every document
        last = occurring["hash"].isNull() & F.lit(found is None)
        hits = (
            occurring.join(F.broadcast(passages) if small else passages, same, "left")
            .where(last | F.col("passage").isNotNull())
            .select(
                "key",
                "text_hash",
                F.when(last, F.size("words")).cast("long").alias("n_words"),
                F.when(F.col("passage").isNotNull(), F.struct("at", (F.col("at") + length).alias("end"))).alias("span"),
                "items",
            )
        )
        found = hits if found is None else found.unionByName(hits)
    return (
        found.groupBy("key", "text_hash")
        .agg(
            F.max("n_words").alias("n_words"),
            F.count("n_words").cast("int").alias("copies"),
            F.array_sort(F.collect_set("span")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("key", "text_hash", "n_words", covered_words(F.col("spans")).alias("n_hit"), "spans", "items")
    )


def _contaminated(documents: DataFrame, benchmark: DataFrame, text: str, key: str, item: str) -> DataFrame:
    report = contamination_report(documents, benchmark, text, key, item).where(F.col("n_hit") > 0)
    return report.dropDuplicates(["key", "text_hash"]).select(
        F.col("key").alias("_key"), F.col("text_hash").alias("_text_hash"), F.col("spans").alias("_spans")
    )


def without_contaminated(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id"
) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged.

    The others are found first, so that documents are picked where they are read.
    """
    hits = _contaminated(documents, benchmark, text, key, item).select("_key", "_text_hash")
    hits = sent_if_few(stored(documents.sparkSession, hits, "contaminated"), BROADCAST_TEXTS)
    same = documents[key].eqNullSafe(hits["_key"]) & (F.xxhash64(documents[text]) == hits["_text_hash"])
    return documents.join(hits, same, "left_anti")


def without_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id"
) -> DataFrame:
    """All documents, with the words of benchmark passages cut out of their ``text``.

    What stands between two remaining words is kept; texts without a passage stay as they are.
    """
    hits = _contaminated(documents, benchmark, text, key, item)
    same = documents[key].eqNullSafe(hits["_key"]) & (F.xxhash64(documents[text]) == hits["_text_hash"])
    # every word with what stands before it; the rest of the text after the last word
    word = r"(?s)[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    parts = F.regexp_extract_all(F.col(text), F.lit(word), F.lit(0))
    kept = F.filter(parts, lambda part, i: ~F.exists("_spans", lambda s: (s["at"] <= i) & (i < s["end"])))
    tail = F.regexp_extract(F.col(text), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\z", 0)
    cleaned = F.when(F.col("_spans").isNull(), F.col(text)).otherwise(F.concat(F.array_join(kept, ""), tail))
    joined = documents.join(hits, same, "left")
    return joined.select(*[cleaned.alias(c) if c == text else documents[c] for c in documents.columns])
