"""Benchmark passages in a corpus, found through a positional inverted index.

The benchmark's texts are cut into phrases of a fixed number of words. A first
pass counts how often each benchmark word occurs in the corpus, which tells
every phrase its two rarest words. A second pass stores the postings of those
rare words only: document, position and the words around it. Moved back by the
word's place in the phrase, a posting says where the phrase would start. A
start stays if the list of the second rare word has it too, and only then are
all words compared. A posting's surroundings tell which other lists meet it, so
lists are intersected where they lie. They also show phrases that were copied
with some words changed or moved. All steps are joins and aggregations on small
keys: whole texts are scanned twice and never shuffled, and common words are
never listed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertwell.llm.tables import free_name
from alertwell.session import new_workspace, state_root

PHRASE_WORDS = 10
NEAR_SHARE = 0.8  # of a phrase's different words that must stand together for a proximity match
SENT_BYTES = 64 << 20  # benchmark tables up to this size are sent to every executor
WORDS_PER_SCAN = 50_000  # benchmark words looked for at once; more take further scans
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: A-Z lower-cased, runs of ASCII letters, digits and all other characters; none for null."""
    words = F.array_remove(F.split(F.translate(text, CAPITALS, SMALL), BETWEEN_WORDS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _sent(df: DataFrame) -> DataFrame:
    """Marks a table for sending to all executors if its measured size is small; else Spark joins by shuffling."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= SENT_BYTES else df


def benchmark_phrases(items: DataFrame, id_col: str, text_col: str, phrase_words: int) -> DataFrame:
    """(``phrase_id``, ``phrase``, ``items``): each distinct run of ``phrase_words`` words, and the items that hold it.

    An item of fewer words is one phrase; one without words has none.
    """
    last = F.greatest(F.lit(0), F.size("words") - phrase_words)
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, phrase_words))
    state_root(items.sparkSession)
    return (
        items.select(F.col(f"`{id_col}`").cast("string").alias("item"), words_of(F.col(f"`{text_col}`")).alias("words"))
        .where(F.size("words") > 0)
        .select("item", F.explode(runs).alias("phrase"))
        .groupBy("phrase").agg(F.collect_set("item").alias("items"))
        .select(F.monotonically_increasing_id().alias("phrase_id"), "phrase", "items")
        .checkpoint()
    )


def _vocabularies(words: DataFrame) -> list[list[str]]:
    """The distinct words of a benchmark column, in lists short enough for one scan."""
    every = sorted(row[0] for row in words.distinct().collect())
    return [every[i : i + WORDS_PER_SCAN] for i in range(0, max(1, len(every)), WORDS_PER_SCAN)]


def rarest_words(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """(``phrase_id``, ``phrase``, ``rarest``, ``complete``): the phrases and where each has its rarest words.

    ``rarest`` lists ``word`` and ``place`` of up to two places whose words the
    corpus has least, but has. A phrase is ``complete`` if the corpus has all its
    words; others can only occur changed. Phrases without any such word are left out.
    """
    placed = phrases.select("phrase_id", F.posexplode("phrase").alias("place", "word"))
    corpus = reduce(DataFrame.unionByName, [
        texts.select(F.explode(F.filter("words", lambda w: w.isin(part))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        for part in _vocabularies(placed.select("word"))
    ])
    known = F.collect_list(F.when(F.col("n").isNotNull(), F.struct("n", "place", "word")))
    ranked = placed.join(corpus, "word", "left").groupBy("phrase_id").agg(
        F.slice(F.array_sort(known), 1, 2).alias("rarest"), F.every(F.col("n").isNotNull()).alias("complete")
    )
    return ranked.where(F.size("rarest") > 0).join(phrases.select("phrase_id", "phrase"), "phrase_id").checkpoint()


def build_index(texts: DataFrame, rare: DataFrame, reach: int) -> DataFrame:
    """A row per text with ``key``, ``n_words`` and ``postings`` of the rare words, stored in the shared folder.

    A posting has the ``word``, its position ``at`` and the words ``around``
    it, from ``reach`` before to ``reach`` after, fewer at either end.
    """

    def posting(at: Column) -> Column:
        first = F.greatest(F.lit(0), at - reach)
        return F.struct(F.get("words", at).alias("word"), at.alias("at"), F.slice("words", first + 1, at - first + reach + 1).alias("around"))

    places = F.filter(F.sequence(F.lit(0), F.size("words")), lambda at: at < F.size("words"))
    folder = new_workspace(texts.sparkSession, "word_index")
    for number, part in enumerate(_vocabularies(rare.select(F.explode("rarest.word")))):
        listed = F.transform(F.filter(places, lambda at: F.get("words", at).isin(part)), posting)
        index = texts.select("key", F.when(F.lit(number == 0), F.size("words")).alias("n_words"), listed.alias("postings"))
        index.write.mode("append").parquet(folder)
    return texts.sparkSession.read.parquet(folder)


def phrase_matches(index: DataFrame, rare: DataFrame, reach: int) -> DataFrame:
    """(``key``, ``phrase_id``, ``start``, ``n``): all places where a phrase of ``n`` words stands word for word."""
    first, second = F.get("rarest", F.lit(0)), F.get("rarest", F.lit(1))
    lists = rare.where("complete").select("phrase_id", "phrase", first["word"].alias("word"), first["place"].alias("place"), second.alias("second"))
    offset = F.least(F.col("at"), F.lit(reach)) - F.col("place")  # of the phrase's start among the words around
    meets = F.col("second").isNull() | (F.get("around", offset + F.col("second.place")) == F.col("second.word"))
    stands = F.slice("around", F.greatest(F.lit(1), offset + 1), F.size("phrase")) == F.col("phrase")
    return (
        index.select("key", F.inline("postings")).join(_sent(lists), "word")
        .where((offset >= 0) & meets & stands)
        .select("key", "phrase_id", (F.col("at") - F.col("place")).alias("start"), F.size("phrase").alias("n"))
    )


def proximity_matches(index: DataFrame, rare: DataFrame, share: float = NEAR_SHARE) -> DataFrame:
    """(``key``, ``phrase_id``): texts that have most of a phrase's words close together, in any order.

    Around one of the phrase's two rarest words, as far as the index reaches,
    stand at least ``share`` of the phrase's different words.
    """
    needed = F.ceil(F.size(F.array_distinct("phrase")) * F.lit(share))
    lists = rare.select("phrase_id", "phrase", needed.alias("needed"), F.explode(F.array_distinct("rarest.word")).alias("word"))
    near = F.size(F.array_intersect("around", "phrase")) >= F.col("needed")
    return index.select("key", F.inline("postings")).join(_sent(lists), "word").where(near).select("key", "phrase_id").distinct()


def _items_of(matches: DataFrame, phrases: DataFrame, name: str) -> DataFrame:
    """Per ``key``, the sorted ids of the items that its phrases come from."""
    items = matches.select("key", "phrase_id").distinct().join(_sent(phrases.select("phrase_id", "items")), "phrase_id")
    return items.select("key", F.explode("items").alias("item")).groupBy("key").agg(F.array_sort(F.collect_set("item")).alias(name))


def contamination(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", phrase_words: int = PHRASE_WORDS, proximity: bool = True,
) -> DataFrame:
    """Per document: ``id_col``, ``n_words``, ``n_hit`` (words inside a benchmark phrase), ``items`` and ``near_items``.

    Every row of ``docs`` has one, with zeros and empty lists if nothing
    matches, as for null texts. ``items`` holds the sorted ids, as strings, of
    benchmark rows with a phrase in the text; a row without an id marks words
    but is not named. ``near_items`` are those with a proximity match, which
    includes all ``items``; without ``proximity`` the column is left out.
    """
    text = F.col(f"`{text_col}`")
    # Rows that share an id are told apart by their text; copies of one row get the same result.
    key = F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_hash")).alias("key")
    texts = docs.select(key, words_of(text).alias("words"))
    phrases = benchmark_phrases(benchmark, item_id_col, item_text_col, phrase_words)
    rare = rarest_words(texts, phrases)
    index = build_index(texts, rare, phrase_words - 1)
    matches = phrase_matches(index, rare, phrase_words - 1).checkpoint()

    before = Window.partitionBy("key").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n")
    new = F.greatest(F.lit(0), end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(before), F.lit(0))))
    hits = matches.select("key", "start", "n").distinct().withColumn("new", new).groupBy("key").agg(F.sum("new").alias("n_hit"))
    found = hits.join(_items_of(matches, phrases, "items"), "key", "left")
    lists = ["items"]
    if proximity:
        found = found.join(_items_of(proximity_matches(index, rare), phrases, "near_items"), "key", "full")
        lists.append("near_items")
    every = index.where("n_words IS NOT NULL").select("key", "n_words").alias("d")
    same = F.col("d.key").eqNullSafe(F.col("m.key"))
    return every.join(found.alias("m"), same, "left").select(
        F.col("d.key.id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        *(F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in lists),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """The documents without any benchmark phrase, all columns unchanged; each row is judged by its own text."""
    key = free_name(docs.columns, "row_key")
    keyed = docs.withColumn(key, F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(f"`{text_col}`").alias("text_hash")))
    found = contamination(keyed, benchmark, id_col=key, text_col=text_col, proximity=False, **columns)
    return keyed.join(found.where("n_hit > 0").select(key).distinct(), key, "left_anti").select(docs.columns)
