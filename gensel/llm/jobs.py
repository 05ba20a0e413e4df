"""The operators on the tables of a data folder, one job for each.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
table per name, reads its table whole and returns one result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gensel.llm import (
    chat,
    language_model,
    licenses,
    mixing,
    packing,
    pii,
    prefix_trie,
    quality,
    simhash,
    token_counts,
    toxicity,
    vectors,
    whitening,
)
from gensel.llm.common import stored, words_of


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A row's fold, from a checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def vocabulary() -> str:
    """The tokenizer that packing uses, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _toxicity_model(spark: SparkSession, base_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    sample = toxicity.labelled_sample(docs, table(spark, base_dir, "labels"), fold("doc_id", 5) != 0)
    return toxicity.fit_toxicity(*sample)


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out of the training."""
    docs = table(spark, base_dir, "documents")
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), _toxicity_model(spark, base_dir, docs))
    return scored.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document: exact places, labels and the best match's closeness."""
    found = licenses.find_notices(table(spark, base_dir, "documents"))
    phrases = [n.phrase for n in licenses.NOTICES[:4]]
    exact = F.filter("notices", lambda m: m["phrase"].isin(phrases) & (m["edits"] == 0))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda m: m["label"]))), ",")
    closeness = F.transform("notices", lambda m: 1 - m["edits"] / F.length(m["phrase"]))
    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(F.transform("exact", lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform("exact", lambda m: m["first_word"])).alias("last_word"),
        labels(F.col("exact")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
    )


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, base_dir, "documents"), vocabulary())


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, base_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def check_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality.with_quality(table(spark, base_dir, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base = F.lit(False)
    for rule in quality.BASE_RULES:
        base = base | F.array_contains("quality.failed", rule.name)
    return judged.select(
        "doc_id", *[f"quality.{c}" for c in counts], base.alias("base_failed"), F.col("quality.kept").alias("kept")
    )


def score_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out of the training."""
    held_out = fold("doc_id", 7) == 2
    scored = language_model.score_texts(table(spark, base_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def _mixing_plan(docs: DataFrame) -> DataFrame:
    """Copies per document for sources that weigh 5, 2 and 1 in turn; ``docs`` has (key, source, size)."""
    return mixing.copy_plan(docs, mixing.repeating_weights(docs, (5, 2, 1)))


def _sizes(docs: DataFrame) -> DataFrame:
    size = F.size(words_of(F.col("text"))).cast("long").alias("size")
    return stored(docs.select(F.col("doc_id").alias("key"), "source", size), "document-sizes")


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    sizes = _sizes(table(spark, base_dir, "documents"))
    plan = _mixing_plan(sizes).withColumnsRenamed({"key": "k", "source": "s"})
    same = sizes["key"].eqNullSafe(plan["k"]) & sizes["source"].eqNullSafe(plan["s"])
    return sizes.join(plan, same).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = pii.with_spans(docs, pii.fit_pii(pii.sample_texts(docs)))
    base = ("email", "ip", "card", "phone")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[of(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*base))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def search_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    return vectors.nearest_neighbours(table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: digests of all turns and of the text that the loss covers."""
    formatted = chat.format_chats(conversations, "conv_id", "turn")
    read = formatted.withColumn("turns", chat.parse(F.col("formatted")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.zip_with("turns", "loss_mask", lambda t, m: F.when(m, t["text"]).otherwise(F.lit("")))
    read = read.withColumns({"all": F.array_join(said, ""), "loss": F.array_join(learned, "")})
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.col("all").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = token_counts.with_token_counts(table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What conversations share from their first turn on; ``conversations`` also names those without turns."""
    return prefix_trie.prefix_trie(turns, others=conversations)


def whiten_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened components of every vector."""
    found = whitening.whiten(table(spark, base_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the toxicity model accepts."""
    scored = toxicity.with_toxicity(docs, _toxicity_model(spark, base_dir, docs), score="_toxicity")
    return scored.where("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with personal data replaced, and ``n_chars`` to match."""
    clean = pii.redact(docs, pii.fit_pii(pii.sample_texts(docs)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mix_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document as often as the mix takes it."""
    plan = _mixing_plan(_sizes(docs)).where("copies > 0").select("key", F.col("source").alias("_s"), "copies")
    same = docs["doc_id"].eqNullSafe(plan["key"]) & docs["source"].eqNullSafe(plan["_s"])
    taken = docs.join(plan, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select(*[docs[c] for c in docs.columns])


def pack_mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token pieces of all documents, with their ids and their places in sequences."""
    return packing.pack_documents(docs, vocabulary(), with_ids=True)
