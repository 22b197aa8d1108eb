"""Predefined ``query(spark, folder)`` functions, each applying one operator to a whole table."""

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metersift.llm.bpe_codec import build_lexicon, decode, encode, pack_token_ids
from metersift.llm.byte_bpe import ByteBpe
from metersift.llm.corpus import read_documents, split_words
from metersift.llm.line_chunks import dedup_lines
from metersift.llm.mixing import fit_domain_classifier, plan_mixture
from metersift.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from metersift.llm.permutation_index import build_index
from metersift.llm.quality import assess_quality
from metersift.llm.secret_scan import DETECTORS, scan_secrets
from metersift.llm.substrings import remove_repeated_passages
from metersift.llm.token_store import write_token_store
from metersift.llm.toxicity import score_toxicity
from metersift.runtime import scratch_folder

# Target fraction of tokens for each language in the training mixture.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets, using ``source`` as the owner and ``lang`` as the repository."""
    base_kinds = tuple(detector.kind for detector in DETECTORS if detector.certain)

    def count_expr(field: str, value: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.{field} = '{value}'))) AS n_{value}"

    def spans_expr(secrets: str) -> str:
        return f"concat_ws(',', transform({secrets}, s -> concat(s.kind, ':', string(s.start), ':', string(s.end))))"

    return scan_secrets(
        read_documents(spark, folder), owner="source", repository="lang"
    ).selectExpr(
        "doc_id",
        *(count_expr("kind", kind) for kind in base_kinds),
        f"sha2({spans_expr(f'filter(secrets, s -> s.kind IN {base_kinds})')}, 256) AS base_sha256",
        f"{spans_expr('secrets')} AS spans",
        *(
            count_expr("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
    )


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, its quality probability and whether it is kept."""
    return assess_quality(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
        "concat_ws(',', objections) AS objections",
    )


def soft_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling rate and copy count for a corpus-sized mixture with ``LANGUAGE_WEIGHTS``."""
    docs = read_documents(spark, folder)
    return plan_mixture(docs, fit_domain_classifier(docs, "lang"), LANGUAGE_WEIGHTS)


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of 3-word shingles, with a threshold of 0.85."""
    return find_near_duplicates(
        read_documents(spark, folder), SimilarityConfig(shingle_words=3, threshold=0.85)
    )


_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_CASE_SQL)} AS w FROM documents),
placed AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_documents(spark, folder)
    bpe = ByteBpe.from_file(tokenizer_file("byte_bpe_50k.json"))
    return encode(docs, build_lexicon(docs, bpe)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(pack_token_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(decode("ids", bpe), 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed token ids, and read back each document's offset, length and checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = tokenizer_file("word_bpe_49k.json")
    store = write_token_store(
        docs, scratch_folder(spark, "tokens"), tokenizer, end_id=1, by_word=True
    )
    return store.read(packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return removal counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        spark.read.parquet(f"{folder}/documents.parquet"), window=13
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(concat_ws(' ', {split_words('text')}), 256) AS kept_sha256",
        "bigint(size(repeats)) AS n_repeats",
    )


SUBSTRING_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS w FROM documents),
placed AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage FROM placed),
judged AS (SELECT *, place + 12 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM passages),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged),
runs AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256,
       count(*) FILTER (opens) AS n_repeats
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus from each document's text."""
    return dedup_lines(spark.read.parquet(f"{folder}/documents.parquet"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return build_index(embeddings).search(embeddings.filter("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of the documents for evaluation."""
    held_out = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(f"NOT {held_out}")
    _, scores = score_toxicity(read_documents(spark, folder), labels)
    return scores.selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "int(score >= 0.7) AS predicted"
    )
