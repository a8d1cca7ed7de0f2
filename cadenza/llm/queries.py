"""The corpus operators applied to a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import byte_bpe, language_model, leaks, line_dedup, main_text, mixing, personal_data, quality, similar_texts, toxicity, url_filter, whitening
from cadenza.llm.url_filter import Rule

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of each document's ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(spark, vocabulary or vocabulary_path())
    encoded = byte_bpe.encode(table(spark, root, "documents").select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode(encoded.select("doc_id", "ids"), ranks)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    texts = main_text.extract(table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl or keep each page, by its url's rule or else by the standing of its host."""
    return url_filter.judge_urls(table(spark, root, "pages").select("page_id", "url", "html"), URL_RULES).drop("url")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, distances to the corpus's languages and the verdict of the quality rules, per document."""
    return quality.judge(table(spark, root, "documents").select("doc_id", "text", "lang")).drop("lang")


def deduped_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the runs of lines that earlier documents have, and how many lines went."""
    return line_dedup.dedupe_lines(table(spark, root, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_texts.similar_groups(table(spark, root, "documents").select("doc_id", "text"))


def toxic_scores(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Toxicity of each document, by a model that has seen no label of one fold in five."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = toxicity.fold(F.col("doc_id"), folds) == 0
    model = toxicity.train(docs, docs.join(table(spark, root, "labels").select("doc_id", "toxic"), "doc_id").filter(~held_out))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in each document, and a digest of those that fixed patterns find."""
    found = personal_data.find_spans(table(spark, root, "documents").select("doc_id", "text"))
    written = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    base = F.filter("spans", lambda s: s["base"])
    fixed = F.transform(base, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE]
    return found.select("doc_id", *counts, F.sha2(F.array_join(fixed, ",").cast("binary"), 256).alias("base_sha256"), F.array_join(written, ",").alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item that a document holds, also reworded, with how well it matches."""
    marked = leaks.mark_leaks(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", F.col("leak.item").alias("item_id"), "leak.cosine", "leak.overlap")


def model_scores(spark: SparkSession, root: str, folds: int = 7) -> DataFrame:
    """How likely each document is under a language model that has read six documents in seven."""
    docs = table(spark, root, "documents").select("doc_id", "text", (toxicity.fold(F.col("doc_id"), folds) == 2).alias("held_out"))
    return language_model.score_documents(docs, docs.filter("NOT held_out"))


def whitened_embeddings(spark: SparkSession, root: str, steps: int = 256, components: int = 4) -> DataFrame:
    """Each embedding on the principal components of all distinct ones, one row per vector and component.

    Entries are first rounded down to ``steps`` a unit, so copies that differ
    by rounding count once and sums are exact.  ``deviation``, the sum over
    the entries x of (n * x - their sum over the n distinct vectors) squared,
    is null where it exceeds a long.
    """
    usable = whitening.usable(table(spark, root, "embeddings").select("vec_id", "embedding"), "embedding")
    vectors = usable.select("vec_id", F.transform("embedding", lambda e: F.floor(e.cast("double") * steps)).alias("vector"))
    model = whitening.fit(vectors.select("vector").distinct(), components=components)
    # Multiplied out, so that only a few products per row need decimals.
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<long>")
    squares = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: F.try_add(a, F.try_multiply(x, x)))
    crossed = F.aggregate(F.zip_with("vector", sums, F.try_multiply), F.lit(0).cast("long"), F.try_add)
    n, wide = F.lit(model.rows).cast("decimal(13,0)"), "decimal(24,0)"
    inner = F.try_subtract(F.try_multiply(squares.cast(wide), n), 2 * crossed.cast(wide))
    deviation = F.try_add(F.try_multiply(inner, n), F.lit(str(sum(int(s) ** 2 for s in model.sums))).try_cast("decimal(38,0)"))
    rows = whitening.apply(vectors.withColumn("deviation", deviation.try_cast("long")), model)
    shares = F.array(*(F.lit(float(share)) for share in model.shares)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", shares.alias("explained"))).alias("at", "part")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "part.whitened", "part.explained",
        F.lit(model.error).alias("identity_error"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix in which sources weigh 1, 2 and 3 in turn."""
    docs = table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def quality_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return quality.keep(docs)


def line_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without repeated runs of lines, ``n_chars`` counted anew."""
    shorter = line_dedup.dedupe_lines(docs, into="__removed")
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def duplicate_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, the one of smallest id."""
    return similar_texts.one_of_each(docs)


def leak_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    marked = leaks.mark_leaks(docs, table(spark, root, "benchmark"), into="__leaks")
    return marked.filter("size(__leaks) = 0").select(*docs.columns)


def encode_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the packed token ids of every document as column ``ids``."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(spark, vocabulary_path()))
