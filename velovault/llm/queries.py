"""Each operator applied to a whole table of a folder: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velovault.llm import box_trees, byte_pairs, chat, importance, license_rules, mixing, phrases, pieces, projection_forest, simhash, token_lengths, whitening
from velovault.llm.repeated_text import without_repeats
from velovault.llm.shared import stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_text_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stood earlier in the corpus, and a digest of what remains."""
    found = without_repeats(_table(spark, tables_dir, "documents"), length=100)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates, named by the smallest id."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, radius=4)
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    return projection_forest.approximate_neighbours(_table(spark, tables_dir, "embeddings"), "id % 20 = 0", k=20)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents remixed, so that sources share the output by the square root of their size."""
    return balanced(_table(spark, tables_dir, "documents"))


def balanced(docs: DataFrame) -> DataFrame:
    """``docs`` mixed by the square root of each source's characters, at the same total size."""
    size = F.coalesce(F.length("text"), F.lit(0))
    return mixing.mix(docs, mixing.tempered_weights(docs, "source", size, 0.5), size=size)


def selected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that importance resampling selects, with their log weights."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = importance.select_documents(docs, quality_labels(spark, tables_dir))
    return found.select("row.doc_id", "log_weight", "n_grams", "key")


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id``, ``good``: the documents whose quality is known."""
    labels = _table(spark, tables_dir, "labels").where("quality IS NOT NULL")
    return labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences mentioned in each document, and where the plain phrases stand."""
    found = license_rules.scan(_table(spark, tables_dir, "documents"))
    plain = F.filter("found", lambda f: f["phrase"])
    first = F.transform(plain, lambda f: f["first_word"])
    counted = F.filter("found", lambda f: f["phrase"] | ~f["suppressed"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda f: f["label"]))), ",")

    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size(plain).cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        labels(plain).alias("base_labels"),
        labels(counted).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["certainty"])), F.lit(0.0)).alias("score"),
    )


def formatted_turns(events: DataFrame) -> DataFrame:
    """Digests of what reads back from the rendered conversations: all turns, and the text under the loss mask.

    ``events`` is a chat log: ``conv_id``, ``seq``, ``event``, ``role``, ``text``.
    """
    texts = chat.rendered(chat.rebuilt(events))
    turns = chat.read_back(F.col("formatted"))
    learned = chat.learned_text(F.col("formatted"), F.col("loss_spans"))
    back = texts.select("id", "formatted", turns.alias("turns"), learned.alias("learned"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def highest_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly the 20 highest integer inner products of every twentieth embedding."""
    return box_trees.highest_products(_table(spark, tables_dir, "embeddings"), "id % 20 = 0", k=20, scale=64)


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens within every context limit."""
    counts = token_lengths.token_counts(_table(spark, tables_dir, "documents"))
    return token_lengths.totals_by_limit(token_lengths.length_histogram(counts))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of each document, and the text they decode to."""
    return encoded(_table(spark, tables_dir, "documents"))


def encoded(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``pieces``, ``n_pieces`` and ``text``, decoded from the pieces as stored."""
    back = pieces.decode_texts(stored(pieces.encode_texts(docs), "pieces"))
    return back.select(F.col("id").alias("doc_id"), "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "text")


def byte_pair_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes they decode to."""
    back = byte_pairs.decode_ids(byte_pairs.encode_texts(_table(spark, tables_dir, "documents")))
    return back.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding along the four main components, whitened."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"), components=4, scale=256).withColumnRenamed("id", "vec_id")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language."""
    return phrases.collocations(_table(spark, tables_dir, "documents"), longest=5, least=100, top=2000)
