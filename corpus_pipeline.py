"""Pipeline from raw documents to the token IDs of a filtered, deduplicated and balanced training corpus.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the columns of ``docs``. See the operator
docstrings in ``metersift.llm`` for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from metersift.llm.bpe_codec import build_lexicon, encode
from metersift.llm.byte_bpe import ByteBpe
from metersift.llm.corpus import read_corpus, read_documents
from metersift.llm.line_chunks import remove_repeated_lines
from metersift.llm.mixing import fit_domain_classifier, resample_documents
from metersift.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from metersift.llm.quality import filter_quality
from metersift.llm.queries import LANGUAGE_WEIGHTS, tokenizer_file
from metersift.runtime import scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, highly repetitive, or voted low quality by the rules."""
    return filter_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that appear earlier in the corpus, and drop documents left empty."""
    return remove_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (at least 80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to the target language weights, preserving the total token count."""
    return resample_documents(
        docs, fit_domain_classifier(docs, "lang"), LANGUAGE_WEIGHTS
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the resampled corpus, returning ``doc_id``, ``n_tokens`` and ``ids`` for every row."""
    lexicon = build_lexicon(
        docs, ByteBpe.from_file(tokenizer_file("byte_bpe_50k.json"))
    )
    return encode(docs, lexicon).selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared storage and reading it back."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = read_corpus(spark, path)
    return docs
