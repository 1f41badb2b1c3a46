"""Named corpus jobs: each reads its stored tables in ``data_dir`` and returns one row per item.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` rates some of them;
``benchmark`` holds test questions and ``pages`` web addresses.
"""

from __future__ import annotations

import os
import secrets
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.llm import (decontamination, divergence, language, manifest, mixing, nbsvm, neardup, pseudonyms, token_files,
                           toxicity, unigram, urls, whitening)
from ordercast.llm.tables import read_table
from ordercast.llm.tokens import MEMORY
from ordercast.session import new_work_path

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (urls.Rule("allow", "com", "/"), urls.Rule("block", "example.com", "/en/"),
             urls.Rule("allow", "www.example.com", "/en/"), urls.Rule("block", "net", "/es/"),
             urls.Rule("block", "net", "/fr/"))
WORD_TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
END_ID = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives sources their target shares."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), F.array("source"), SOURCE_WEIGHTS)
    sources = mix.sources.select(F.to_json(F.array("source")).alias("pattern"), F.col("size").alias("source_size"), "target")
    return mix.documents.join(sources, "pattern").select("doc_id", "size", "source_size", "target", "taken", "copies")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, copied or with exchanged values."""
    return decontamination.find_benchmark_items(read_table(spark, data_dir, "documents"),
                                                read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"))


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for each document."""
    return nbsvm.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of words and of unigram tokens of each document."""
    return unigram.count_tokens(read_table(spark, data_dir, "documents"), unigram.load_pieces(tokenizer_file(PIECES)))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    return language.detect_languages(read_table(spark, data_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text with personal data replaced by stand-ins.

    The secret key is taken from the environment variable ``PSEUDONYM_KEY``; set it to get the same
    stand-ins in every run.  Without it each run draws its own.
    """
    key = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)
    return pseudonyms.pseudonymize(read_table(spark, data_dir, "documents"), key)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document's text and whether it passes the quality rules."""
    return divergence.quality_rules(read_table(spark, data_dir, "documents"))


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's place and checksum."""
    return stored_tokens(spark, read_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, docs: DataFrame, memory: int = MEMORY) -> DataFrame:
    """As ``token_file_checksums`` for any documents, with ``memory`` words remembered by each Python worker."""
    path = new_work_path(spark, "token_files")
    # read by the driver and sent along, so executors need no copy of the file
    with open(tokenizer_file(WORD_TOKENIZER), encoding="utf-8") as file:
        token_files.write_token_files(docs, path, file.read(), END_ID, memory=memory)
    return token_files.read_token_checksums(spark, path)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the eight leading principal components, scaled to variance 1."""
    return (whitening.whiten(read_table(spark, data_dir, "embeddings"))
            .withColumn("deviation", F.col("deviation").cast("long")))


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned toxicity score for each document."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove each document against the dataset's root, with letters changed in a third of them to show that it is noticed."""
    docs = read_table(spark, data_dir, "documents")
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", manifest.row_digest(*others, "text").alias("leaf"),
                         F.when(tampered, manifest.row_digest(*others, lowered)).alias("seen"))
    proofs = manifest.merkle_proofs(leaves)
    return (proofs.select("doc_id", "leaf", "subroot", "root", manifest.siblings_digest("path").alias("proof_sha256"),
                          manifest.folded(F.coalesce("seen", "leaf"), "path").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
