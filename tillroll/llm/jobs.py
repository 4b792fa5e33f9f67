"""Jobs that apply each operator to its whole table in a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.ball_tree import top_inner_products
from tillroll.llm.bpe_automaton import tokenise
from tillroll.llm.context_mixing import score_texts
from tillroll.llm.exact_dedup import duplicate_groups
from tillroll.llm.length_buckets import pack_by_length
from tillroll.llm.license_scan import scan_licences
from tillroll.llm.lexical_search import build_segments, search
from tillroll.llm.merkle_manifest import folded_root, leaf_hash, merkle_manifest, siblings_text
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.repeated_passages import drop_repeated_passages
from tillroll.llm.site_lines import drop_site_lines
from tillroll.llm.stages import ascii_lower
from tillroll.llm.toxicity import score_toxicity, train_toxicity
from tillroll.llm.url_filter import judge_urls
from tillroll.sources.tables import read_table


def _in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a document's id leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def length_buckets_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A batch of similar lengths for every document."""
    return pack_by_length(read_table(spark, sf_dir, "documents"))


def site_lines_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The text of every page without its site's boilerplate lines."""
    return drop_site_lines(read_table(spark, sf_dir, "pages"))


def top_products_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def exact_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return duplicate_groups(read_table(spark, sf_dir, "documents"))


def near_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near duplicates of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def tokenise_job(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return tokenise(read_table(spark, sf_dir, "documents"), file.read(), keep_ids=False)


def licence_scan_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licences(read_table(spark, sf_dir, "documents"))


def url_filter_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to allow or block every page's address."""
    return judge_urls(read_table(spark, sf_dir, "pages"))


def toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned on four of five folds."""
    docs, held_out = read_table(spark, sf_dir, "documents"), _in_fold(5, 0)
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def text_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log probability of every document, learned on six of seven folds."""
    return score_texts(read_table(spark, sf_dir, "documents"), held_out=_in_fold(7, 2))


def repeated_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    spans = F.col("spans")
    return drop_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def lexical_search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    segments = build_segments(read_table(spark, sf_dir, "documents"))
    return search(segments, read_table(spark, sf_dir, "benchmark"), k=10)


def merkle_manifest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Merkle tree over all documents, checked with every proof.

    Every fifth document is altered first (its letters A-Z in lower case), which
    its proof must reveal unless the text had no capitals.
    """
    def leaf(text: Column) -> Column:
        return leaf_hash(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)

    altered = F.when(_in_fold(5, 0), leaf(ascii_lower(F.col("text"))))
    manifest = merkle_manifest(read_table(spark, sf_dir, "documents"), leaf(F.col("text")), keep={"altered": altered})
    checked = manifest.withColumn("folded_root", folded_root(F.coalesce("altered", "leaf"), F.col("proof")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings_text(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
