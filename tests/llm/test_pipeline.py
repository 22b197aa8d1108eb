"""End-to-end tests for the corpus pipeline."""

from tokenizers import Tokenizer

import corpus_pipeline
from metersift.llm.queries import tokenizer_file
from tests.llm.corpora import (
    ARTICLE,
    LONG_TEXT,
    make_corpus,
    replace_random_words,
    generate_lines,
    generate_text,
)
from tests.support import assert_same_rows


def test_each_stage_processes_previous_stage_output(spark, odd_docs, tmp_path):
    essay = generate_text("essay", 300)
    footer = generate_lines("footer", 30)
    extra_docs = {
        20: " | ".join(f"{word}###" for word in generate_text("junk", 90).split()),
        21: "\n".join(generate_lines(21, 30) + footer),
        22: "\n".join(generate_lines(22, 30) + footer),
        23: essay,
        24: replace_random_words(essay, 1, 2),
    }
    docs_df, outputs = (
        odd_docs.unionByName(
            make_corpus(spark, extra_docs.items()), allowMissingColumns=True
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = [(row.doc_id, row.text) for row in docs_df.collect()]
        assert docs_df.dtypes == odd_docs.dtypes

    assert dict(outputs["quality_rules"]).keys() == {1, 2, 3, 7, None, 21, 22, 23, 24}
    assert dict(outputs["line_dedup"]).keys() == {1, 3, 7, None, 21, 22, 23, 24}
    deduped = dict(outputs["near_dedup"])
    assert (
        deduped.keys() == {1, 3, 7, None, 21, 22, 23}
        and len(outputs["near_dedup"]) == 8
    )
    assert (deduped[1], deduped[7], deduped[21]) == (
        ARTICLE,
        LONG_TEXT,
        extra_docs[21],
    ) and footer[-1] not in deduped[22]
    assert_same_rows(outputs["mixing"], outputs["near_dedup"])

    tokenizer, (_, encode) = (
        Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")),
        corpus_pipeline.STAGES[-1],
    )
    decoded = [
        (row.doc_id, tokenizer.decode(row.ids))
        for row in encode(spark, docs_df, str(tmp_path)).collect()
    ]
    assert_same_rows(decoded, outputs["mixing"])


def test_deduplicates_sample_corpus_and_downsamples_english(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    result = (
        corpus_pipeline.run(spark, sample_dir)
        .drop("ids")
        .join(docs_df, "doc_id")
        .toPandas()
    )
    assert (
        result.text.nunique() == result.doc_id.nunique() > 80
        and (result.n_tokens > 0).all()
    )
    assert result.n_tokens[result.lang == "en"].sum() < 0.5 * result.n_tokens.sum()


def test_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_tokens", "ids"],
        [],
    )
