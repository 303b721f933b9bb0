"""One function per job: (spark, folder of tables) to its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm import byte_bpe, exact_dedup, kd_search, packing, quality, resampling, simhash, token_files, toxicity, url_filter, warc
from creditflow.sources.tables import read_table

# Host, path prefix and verdict of the crawl's own rules.
CRAWL_RULES = """
SELECT * FROM VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five highest inner products for every fiftieth vector."""
    vectors = kd_search.quantised(read_table(spark, folder, "embeddings"))
    found = kd_search.top_products(vectors, F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hex."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"))
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"), F.crc32("packed_ids").alias("ids_crc32")
    )


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality decision of every document."""
    return quality.classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Padded batch of every token sequence."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    judged = url_filter.judge_urls(read_table(spark, folder, "pages"), spark.sql(CRAWL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def run_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents"))
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    described = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"))
    return byte_bpe.decode_ids(described).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def run_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Record type and payload digest of every page, from the payloads in archives."""
    archives = warc.write_warc(read_table(spark, folder, "pages"))
    records = warc.read_warc(spark, archives)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the quarter that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def run_target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resampling.draw_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
