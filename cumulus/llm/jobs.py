"""The operators applied to whole tables, one compact result row per input row.

Every function takes a session and the folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import (
    chat, credentials, embeddings, leaks, mixing, pages, personal, prefix_trie,
    quality, repeats, set_join, tokens, whitening)
from cumulus.session import run_dir
from cumulus.sources.tables import table_path

ACCEPTED = 0.3  # least quality score of a document that is kept


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the default mix takes from each document, with its source's target."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.with_copies(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats chats and reads them back: digests of their turns and of the
    text to learn from."""
    chats = chat.formatted(chat.canonical_turns(conversations))
    turns = chat.read_turns(F.col("chat"))
    learned = chat.read_learned_text(F.col("chat"), F.col("mask"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        chats.select("conversation", "chat", turns.alias("turns"), learned.alias("learned"))
        .select(F.col("conversation").alias("conv_id"),
                F.size("turns").cast("long").alias("n_turns"),
                F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
                F.char_length("learned").cast("long").alias("loss_chars"),
                F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                F.char_length("chat").cast("long").alias("formatted_chars")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    found = table(spark, data_dir, "pages").select(
        "page_id", "url", pages.main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def listed(spans: Column | str) -> Column:
    """Spans as one text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what the fixed
    patterns match, and all spans with those found by likeness."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs, personal.fit_field(docs))
    marked = F.filter("spans", lambda s: s["marked"])
    count = lambda kind: F.size(F.filter(marked, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in personal.KINDS],
                        F.sha2(listed(marked).cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def whitened_components(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """Whitened coordinates of all embeddings, one row per vector and component."""
    rows = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    found = whitening.whitened_vectors(rows, k=k)
    return found.select("vec_id", "n", "deviation", "explained", "identity_error",
                        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.col("explained")[F.col("at")].alias("explained"), "identity_error")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of conversations that begin alike, with a digest of those that end at
    each node. ``turns`` as from ``prefix_trie.numbered_turns``."""
    tree = prefix_trie.conversation_tree(turns, conversations)
    ends = prefix_trie.members_digest(prefix_trie.last_nodes(turns, conversations))
    return tree.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_words").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the strong spans, and
    all spans with the linked weak ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    strong = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*strong))
    return credentials.find_credentials(docs).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in strong],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, by id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.RuleModel:
    """Rules fitted on the labelled documents that are not held out."""
    return quality.fit_rules(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, table(spark, data_dir, "labels"))
    return quality.scored(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as a token file and reads their places and
    checksums back. The tokenizer file comes from the folder TOKENIZER_DIR."""
    return tokenized(table(spark, data_dir, "documents"))


def tokenized(docs: DataFrame) -> DataFrame:
    path = f"{run_dir(docs.sparkSession, 'tokens')}/tokens"
    tokens.write_tokens(docs.select("doc_id", "text"), path,
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.read_token_index(docs.sparkSession, path)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return embeddings.linked_vectors(table(spark, data_dir, "embeddings"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return set_join.similar_documents(table(spark, data_dir, "documents"),
                                      set_join.Similarity(words=3, percent=90))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edits and place in words."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = leaks.with_leaks(docs, table(spark, data_dir, "benchmark"))
    # an inner explode would filter on the searched column, and so search twice
    return (found.select("doc_id", F.explode_outer("leaks").alias("leak"))
            .select("doc_id", "leak.*").where("item_id is not null"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes seen before."""
    return repeats.without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
