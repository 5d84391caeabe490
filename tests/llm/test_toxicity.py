"""Test maximal-scoring segments against a reference, and the toxicity model on unseen texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    random_words,
    with_conflicting_columns,
)
from tillflow.llm import queries, toxicity
from tillflow.llm.words import split_alphanumeric

# Made-up insults.
TOXIC_WORDS = ("grobnik", "snarfle", "plonker", "dweezil")
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_maximal_segments(scores, offset=0) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest, then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    start, stop = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:stop]) <= 0:
        return []
    best_segment = (offset + start, offset + stop, sum(scores[start:stop]))
    left_segments = reference_maximal_segments(scores[:start], offset)
    return [
        *left_segments,
        best_segment,
        *reference_maximal_segments(scores[stop:], offset + stop),
    ]


def test_maximal_segments_match_reference(chance):
    for _ in range(400):
        scores = [chance.randint(-4, 3) for _ in range(chance.randrange(25))]
        assert toxicity.maximal_segments(
            np.array(scores, float)
        ) == reference_maximal_segments(scores)


def fit_toxicity_model(spark, chance):
    texts = [random_words(chance, chance.randrange(20, 200), 300) for _ in range(400)]
    for words in texts[::5]:
        position = chance.randrange(len(words))
        words[position:position] = chance.sample(TOXIC_WORDS, 3)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(len(texts))]
    labels += [(None, 1), (1, None), (2, 7), (0, 1), (999, 1)]
    docs = documents(spark, [" ".join(words) for words in texts] + [None])
    return toxicity.fit(docs, documents(spark, labels, LABELS_SCHEMA))


def test_detects_toxic_passages_anywhere_in_text(spark, chance):
    clean = " ".join(random_words(chance, 100_000, 300))
    first = "Grobnik, SNARFLE plonker"
    second = "dweezil w1 grobniks snarfle"
    texts = [None, "", clean, f"é🙂 {first}! {clean} {second}.", "é", "w1 w2", "w1 w2"]
    model = fit_toxicity_model(spark, chance)
    docs = with_conflicting_columns(documents(spark, texts), "score")
    scored = toxicity.score(docs, model)
    assert_conflicting_columns_preserved(scored)
    scores = collect_by_doc_id(scored, "score")
    passages = collect_by_doc_id(scored, "passages")
    assert [doc_id for doc_id, score in scores.items() if score >= 0.7] == [3]
    assert scores[0] == scores[1] == min(scores.values()) >= 0
    assert [texts[3][passage.start : passage.end] for passage in passages.pop(3)] == [
        first,
        second,
    ]
    assert not any(passages.values())

    filtered = toxicity.filter_out_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert collect_by_doc_id(filtered, "score") == {
        doc_id: "mine" for doc_id in range(7) if doc_id != 3
    }
    assert toxicity.score(documents(spark, []), model).collect() == []


def test_log_odds_e_values_and_scores_match_formulas(spark, chance):
    texts = [
        random_words(chance, 30, 3000) + [*TOXIC_WORDS[: n % 4]] * (n % 5 == 0)
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(len(texts))]
    model = toxicity.fit(
        documents(spark, map(" ".join, texts)), documents(spark, labels, LABELS_SCHEMA)
    )

    doc_freqs = [Counter(), Counter()]
    for words, (_, label) in zip(texts, labels):
        doc_freqs[label].update({*words, *(f"{word[:4]}*" for word in words)})
    vocabulary = (
        term for term, count in (doc_freqs[0] + doc_freqs[1]).items() if count > 1
    )
    counts = {
        term: np.array([doc_freqs[0][term], doc_freqs[1][term]]) for term in vocabulary
    }
    background = (sum(counts.values()) + 1) / (sum(counts.values()) + 1).sum()

    def score_word(word: str) -> float:
        stem_counts = counts.get(f"{word[:4]}*", 0) + 12 * background
        clean, toxic = counts.get(word, 0) + 12 * stem_counts / stem_counts.sum()
        log_odds = math.log(toxic / clean) - math.log(background[1] / background[0])
        std_error = math.sqrt(1 / (clean + 1) + 1 / (toxic + 1))
        return math.copysign(max(abs(log_odds) - std_error - 1, 0), log_odds) - 0.1

    words = [
        *random_words(chance, 9, 3000),
        *TOXIC_WORDS[:2],
        "unseen",
        "grobs",
        *random_words(chance, 9, 3000),
    ]
    ((*_, best_score),) = reference_maximal_segments(
        [score_word(word) for word in words]
    )
    e_value = len(words) * model.rate * math.exp(-model.decay * best_score)
    evidence = -math.log(-math.expm1(-e_value))
    row = toxicity.score(documents(spark, [" ".join(words)]), model).first()
    assert [(p.score, p.e_value) for p in row.passages] == [
        pytest.approx((best_score, e_value))
    ]
    odds = math.exp(model.intercept) * (1 + evidence) ** model.slope
    assert row.score == pytest.approx(odds / (1 + odds))


def test_learns_rare_toxic_words_in_large_vocabulary(spark):
    common_text = " ".join(f"w{i}" for i in range(300_000))
    texts = [f"{common_text} {n}" for n in range(3)] + [
        f"{TOXIC_WORDS[0]} {n}" for n in range(3, 5)
    ]
    labels = documents(spark, [(n, int(n > 2)) for n in range(5)], LABELS_SCHEMA)
    model = toxicity.fit(documents(spark, texts), labels)
    assert len(model.terms) > 300_000
    assert model.word_scores(split_alphanumeric(pa.array(TOXIC_WORDS[:1])))[0] > 0


def test_scripts_without_spaces_are_tokenized_per_character():
    words = split_alphanumeric(pa.array(["你好，世界。Naïve—ok 달빛", None, "xあy"]))
    tokens = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
    assert tokens == [*"你好世界", "naïve", "ok", "달빛", *"xあy"]
    assert words.offsets.tolist() == [0, 7, 7, 10]


@pytest.mark.parametrize(("labels", "highest"), [([], 0.5), ([(0, 0), (1, 0)], 0.3)])
def test_scores_stay_low_without_toxic_training_examples(spark, labels, highest):
    docs = documents(spark, ["a b", "b c", None])
    model = toxicity.fit(docs, documents(spark, labels, LABELS_SCHEMA))
    scores = collect_by_doc_id(toxicity.score(docs, model), "score").values()
    assert all(0 < score <= highest for score in scores)


def test_precision_and_recall_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = queries.toxicity_scores(spark, folder).filter("held_out")
    labeled = scored.join(queries.read_table(spark, folder, "labels"), "doc_id")
    true_positives, predicted_positives, actual_positives = labeled.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.85
    )
