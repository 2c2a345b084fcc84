"""Corpus reports: each applies one operator to a whole table of a folder.

Every report is a function ``(spark, folder) -> DataFrame`` over
``documents`` (``doc_id, text, lang, source``), ``pages`` (``page_id, url,
html``), ``embeddings`` (``vec_id, embedding``), ``benchmark`` (``item_id,
text``) and ``labels`` (``doc_id, toxic``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqscore.llm import code_search, decontamination, language, manifest, mixing, passages, privacy, set_join, simhash, token_alignment, toxicity, url_filter, warc
from seqscore.plans.workspace import fresh_dir, stored
from seqscore.sources.tables import read_table

#: A document counts as toxic from this score on.
TOXIC_FROM = 0.7
#: Weights of the sources of the mix, dealt in turn to the sources in code-point order.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
#: ``host/path`` rules for URLs; the longest one that fits decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How each page is stored in a web archive: written as WARC records, read back and assembled."""
    path = fresh_dir(spark, "page-archives")
    warc.write_archive(read_table(spark, folder, "pages"), path)
    captures = warc.assemble_captures(stored(warc.read_records(spark, path, with_payload=False), "archive-records"))
    page = lambda record: F.regexp_extract(record, ":([^:>]*)>$", 1).cast("long")
    return captures.select(
        F.col("metadata.fields")["capturekey"].cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.regexp_replace("response.payload_digest", "^sha1:", "").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        page(F.col("response.refers_to")).alias("refers_to"),
        F.col("target_uri"),
        F.col("request.record_id").alias("request_id"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of all sources takes from each document."""
    taken = mixing.copies(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL, by rules and else by language models."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2
    model = language.train_classifier(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "narrow")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a third of them is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    model = toxicity.train_model(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share, with their places in both."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings, by binary code, of every fiftieth one."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), code_search.binary_code(F.col("embedding")).alias("code"))
    rows = stored(rows, "embedding-codes")
    found = code_search.nearest_codes(rows, rows.where("id % 50 = 0"), k=11).where("query_id <> id")
    order = Window.partitionBy("query_id").orderBy("rank")
    return found.withColumn("rank", F.row_number().over(order)).where("rank <= 10")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark passage, verbatim or nearly so."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has e-mail or IP addresses, card or phone numbers."""
    docs = read_table(spark, folder, "documents")
    return privacy.find_personal_data(docs, privacy.train_tagger(docs))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document against a Merkle tree over all of them; about every seventh is checked with a wrong length."""
    docs = read_table(spark, folder, "documents")
    digest = lambda n_chars: manifest.leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    tampered = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 0
    rows = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("hash"), F.when(tampered, digest(F.col("n_chars") + 1)).alias("changed"))
    rows = rows.select("doc_id", "lang", "hash", F.coalesce("changed", "hash").alias("claimed"))
    return manifest.verify_rows(spark, rows, "lang", "doc_id", "claimed").withColumnRenamed("hash", "leaf")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common their links are."""
    return token_alignment.align_tokens(read_table(spark, folder, "documents"), *token_alignment.read_tokenizers())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that each one belongs to by shared five-word shingles, at a similarity of 0.8 or more."""
    return set_join.similar_sets(read_table(spark, folder, "documents"))
