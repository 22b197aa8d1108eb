"""Tests for weakly supervised toxicity scoring. All abusive text is synthetic."""

import random

import pytest

from metersift.llm import queries
from metersift.llm.lexicons import find_term_matches
from metersift.llm.toxicity import score_toxicity
from metersift.runtime import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_corpus,
    replace_random_words,
    generate_text,
)
from tests.support import collect_by_key, pairwise_auc


def generate_toxic_text(seed, slurs):
    rng = random.Random(seed)
    words = generate_text(seed, 120).split()
    for slur in rng.choices(slurs, k=rng.randrange(2, 6)):
        words.insert(rng.randrange(len(words)), slur)
    return " ".join(words)


def test_terms_match_whole_words_and_stems(spark):
    docs_df = make_corpus(
        spark, [(1, "Fool! foolproof tomfool, SCUMBAG éscum shut up")]
    )
    assert docs_df.select(
        find_term_matches("text", ["fool", "scum*", "shut up"])
    ).first()[0] == [(0, 0), (25, 1), (39, 2)]


def test_held_out_labels_do_not_leak_into_training(spark, learnable_dir, tmp_path):
    labels_df = spark.read.parquet(f"{learnable_dir}/labels.parquet")
    flip_held_out_expr = "IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels_df.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{learnable_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    result = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (result.predicted == (result.score >= 0.7)).all() and pairwise_auc(
        result.toxic, result.score
    ) > 0.9
    assert (
        result.predicted[result.toxic == 1].mean() > 0.85
        and result.predicted[result.toxic == 0].mean() < 0.03
    )


def test_learns_unknown_slurs_without_overfitting_to_near_duplicates(spark):
    slurs = [f"zorg{suffix}" for suffix in ("ul", "at", "ix", "onen")]
    duplicated_text = generate_toxic_text("copied", ["zorgul"])
    docs = [
        (n, generate_toxic_text(n, slurs) if n % 8 == 0 else generate_text(n, 120))
        for n in range(400)
    ]
    docs += [
        (n, replace_random_words(duplicated_text, n, 1)) for n in range(400, 880, 8)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, int(n % 8 == 0)) for n, _ in docs[200:]], "doc_id long, toxic int"
    )
    model, scores_df = score_toxicity(make_corpus(spark, docs), labels_df)

    assert model.lexicons["learned_stems"] == ["zorg*"] and set(
        model.lexicons["learned_words"]
    ) <= set(slurs)
    assert all(
        (row.score >= 0.7) == (row.doc_id % 8 == 0) for row in scores_df.collect()
    )
    unseen = collect_by_key(
        model.score(
            make_corpus(
                spark, [(1, generate_toxic_text(-1, [*slurs, "Zorgest"])), (2, None)]
            )
        ),
        "doc_id",
    )
    assert unseen[1].score > 0.7 > 0.1 > unseen[2].score


def test_seed_lexicons_detect_toxicity_without_labels(spark):
    abusive_terms = [
        "idiot",
        "moron",
        "scum",
        "worthless",
        "drop dead",
        "you are such a",
        "bullshit",
        "f*ck",
    ]
    docs = [
        (
            n,
            (
                generate_toxic_text(n, abusive_terms)
                if n % 8 == 0
                else generate_text(n, 120)
            ),
        )
        for n in range(400)
    ]
    model, scores_df = score_toxicity(make_corpus(spark, docs))
    flagged_ids = {row.doc_id for row in scores_df.where("score >= 0.7").collect()}
    assert len(flagged_ids) >= 40 and all(doc_id % 8 == 0 for doc_id in flagged_ids)
    assert model.label_model.accuracies[model.voters.index("insults")] > 0.8


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    labels_df = create_small_dataframe(
        spark,
        [(1, 0), (1, 0), (2, 0), (2, 1), (None, 1), (4, 1), (5, None)],
        "doc_id int, toxic int",
    )
    scores = [row.score for row in score_toxicity(odd_docs, labels_df)[1].collect()]
    assert (
        scores == pytest.approx([scores[0]] * len(EDGE_CASE_DOCS))
        and 0 < scores[0] < 0.7
    )
    assert score_toxicity(no_docs, labels_df)[1].collect() == []
