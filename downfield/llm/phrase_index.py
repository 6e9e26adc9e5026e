"""Benchmark decontamination with a positional inverted index of the training documents.

The index holds one posting (term, document, position) per word. Each index file covers the
documents of one input partition and is sorted by term, so building it needs no shuffle and a
very common word is spread over all files. A phrase is looked up from its rarest words: their
postings, shifted back by the word's place in the phrase, must meet at one start. Only those
starts are then compared word by word with the document.

Phrases are joined in blocks of bounded size, so what is broadcast does not grow with them. Which
items a phrase stands in is looked up only at the end, once for each set of phrases found together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from downfield.llm.frames import written

WINDOW = 10
ANCHORS = 2
PHRASE_WORDS_PER_BLOCK = 500_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """The words of a text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def build_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the postings `term, doc_id, pos` of every word of every document at `path`."""
    postings = docs.select(F.col(key).alias("doc_id"), F.posexplode(words(text)).alias("pos", "term"))
    return written(postings.select("term", "doc_id", "pos").sortWithinPartitions("term"), path)


def phrase_windows(items: DataFrame, length: int = WINDOW, key: str = "item_id",
                   text: str = "text") -> DataFrame:
    """Every run of `length` words of each item; a shorter item is one window.

    Returns `item_id, at, terms`. Items without words have no window.
    """
    listed = items.select(F.col(key).alias("item_id"), words(text).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - length, F.lit(0)))
    return (listed.select("item_id", "w", F.explode(starts).alias("at"))
            .select("item_id", "at", F.slice("w", F.col("at") + 1, F.lit(length)).alias("terms")))


def phrase_blocks(windows: DataFrame) -> list[DataFrame]:
    """Split distinct phrases into blocks of about `PHRASE_WORDS_PER_BLOCK` words in all."""
    total = windows.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = 1 + total // PHRASE_WORDS_PER_BLOCK
    return [windows.where(F.pmod(F.xxhash64("terms"), F.lit(blocks)) == b) for b in range(blocks)]


def rarest_terms(index: DataFrame, windows: DataFrame, anchors: int = ANCHORS) -> DataFrame:
    """The `anchors` rarest words of each window: `phrase, place, term, n_anchors`.

    Rarity is the number of postings in the index. A word that stands twice in a window is
    taken at its first place.
    """
    placed = (windows.select("phrase", F.posexplode("terms").alias("place", "term"))
              .groupBy("phrase", "term").agg(F.min("place").alias("place")))
    found = (index.join(F.broadcast(placed.select("term").distinct()), "term", "left_semi")
             .groupBy("term").count())
    order = Window.partitionBy("phrase").orderBy(F.coalesce("count", F.lit(0)), "place")
    ranked = placed.join(found, "term", "left").withColumn("rank", F.row_number().over(order))
    kept = ranked.where(F.col("rank") <= anchors)
    return kept.select("phrase", "place", "term", F.count(F.lit(1)).over(
        Window.partitionBy("phrase")).alias("n_anchors"))


def phrase_starts(index: DataFrame, windows: DataFrame, anchors: int = ANCHORS) -> DataFrame:
    """Where all anchor words of a phrase stand at their places: `doc_id, phrase, start`.

    `windows` has `phrase` (a long) and `terms`. The starts include every true occurrence. Rows
    that repeat a document id add their postings to the same starts, so a start can have more
    postings than anchor words.
    """
    rare = rarest_terms(index, windows, anchors)
    met = (index.join(F.broadcast(rare), "term")
           .select("doc_id", "phrase", (F.col("pos") - F.col("place")).alias("start"), "n_anchors")
           .where(F.col("start") >= 0))
    return (met.groupBy("doc_id", "phrase", "start", "n_anchors").count()
            .where(F.col("count") >= F.col("n_anchors")).select("doc_id", "phrase", "start"))


def proximity_matches(index: DataFrame, items: DataFrame, slack: int, key: str = "item_id",
                      text: str = "text") -> DataFrame:
    """Documents where the two rarest words of an item stand at about their distance.

    Returns `doc_id, item_id, start, shift` for each pair of postings whose starts differ by
    `shift`, at most `slack` words either way; 0 is the exact distance. Items of one distinct
    word, or none, have no pair. Starts are joined by blocks of `slack` + 1 words, never all
    with all.
    """
    windows = items.select(F.col(key).alias("phrase"), words(text).alias("terms"))
    rare = rarest_terms(index, windows, 2).where(F.col("n_anchors") == 2)
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy("place"))
    met = (index.join(F.broadcast(rare.withColumn("rank", rank)), "term")
           .select("doc_id", "phrase", "rank", (F.col("pos") - F.col("place")).alias("start")))
    block = F.floor(F.col("start") / (slack + 1))
    first = met.where("rank = 1").select("doc_id", "phrase", F.col("start").alias("start"), F.explode(
        F.array(block - 1, block, block + 1)).alias("block"))
    second = met.where("rank = 2").select("doc_id", "phrase", F.col("start").alias("other"),
                                          block.alias("block"))
    shift = F.col("other") - F.col("start")
    return (first.join(second, ["doc_id", "phrase", "block"]).where(F.abs(shift) <= slack)
            .select("doc_id", F.col("phrase").alias("item_id"), "start", shift.alias("shift")))


def contamination(docs: DataFrame, items: DataFrame, folder: str, length: int = WINDOW,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Mark the words of every document that lie in a window of a benchmark item.

    Returns one row per document: `doc_id, n_words, n_hit` (words inside any occurrence of a
    window), `n_items` and `item_ids` (items with an occurrence, sorted as strings) and
    `contaminated`. Null and empty texts have no words. Items with equal windows are all
    reported. Rows that repeat a document id are one document delivered several times: each row
    is returned, compared with its own text. Documents without an id are returned as clean,
    since an index entry cannot name them. Other columns are ignored. The index and the windows
    are written under `folder`.
    """
    index = build_index(docs, f"{folder}/postings", key, text)
    cut = written(phrase_windows(items, length).select(
        F.xxhash64("terms").alias("phrase"), "terms", F.col("item_id").cast("string").alias("item_id")).distinct(),
        f"{folder}/windows")
    windows = cut.select("phrase", "terms").distinct()
    starts = None
    for block in phrase_blocks(windows):
        found = phrase_starts(index, block).join(F.broadcast(block), "phrase")
        starts = found if starts is None else starts.unionByName(found)
    per_doc = written(starts.groupBy("doc_id").agg(F.collect_set(
        F.struct("start", "terms")).alias("found")), f"{folder}/starts")

    read = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("body")).join(
        per_doc, "doc_id", "left").select("doc_id", words("body").alias("w"), "found")
    true = F.filter("found", lambda f: F.slice(
        F.col("w"), f["start"] + 1, F.size(f["terms"])) == f["terms"])
    marked = read.select("doc_id", F.size("w").cast("long").alias("n_words"), F.when(
        F.col("found").isNotNull(), true).alias("hits"))
    places = F.flatten(F.transform("hits", lambda h: F.sequence(
        h["start"], h["start"] + F.size(h["terms"]) - 1)))
    phrases = F.array_sort(F.array_distinct(F.transform("hits", lambda h: F.xxhash64(h["terms"]))))
    counted = written(marked.select(
        "doc_id", "n_words", F.greatest(F.size(F.array_distinct(places)), F.lit(0)).cast("long").alias("n_hit"),
        F.when(F.size("hits") > 0, phrases).alias("phrases")), f"{folder}/marked")
    hit = counted.where("n_hit > 0").withColumn("found", F.sha2(F.to_json("phrases").cast("binary"), 256))
    # Documents that repeat the same passages share one list of items.
    listed = (hit.groupBy("found").agg(F.first("phrases").alias("phrases"))
              .select("found", F.explode("phrases").alias("phrase")).join(cut.select("phrase", "item_id"), "phrase")
              .groupBy("found").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    none = F.array().cast("array<string>")
    return (hit.join(listed, "found").select("doc_id", "n_words", "n_hit", "item_ids")
            .unionByName(counted.where("n_hit = 0").select("doc_id", "n_words", "n_hit", none.alias("item_ids")))
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids",
                    (F.col("n_hit") > 0).alias("contaminated")))
