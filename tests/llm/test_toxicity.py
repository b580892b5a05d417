import random
import zlib

import pytest
from pyspark.sql import functions as F

from docketry.llm import queries
from docketry.llm.toxic_grammar import INSULT
from docketry.llm.toxicity import ToxicityModel
from docketry.llm.transducers import Arc, Transducer
from tests.llm.support import to_multiset, make_numbered_documents, fraction_true

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic examples of abusive language: (text, expected clause patterns, is toxic).
CASES = [
    ("You are an idiot.", ["insult+target"], True),
    ("What a stupid, pathetic clown", ["insult+further_insult"], True),
    ("You are not an idiot.", ["insult+target+negation"], False),
    ("You’re not stupid, you are a moron", ["insult+further_insult+target"], True),
    ("She said that he is an idiot.", ["insult+target+reported"], False),
    ('The sign read "Go home. You loser" in red.', ["insult+target+reported"], False),
    ("She said hello but you are a loser", ["insult+target"], True),
    ("I will hurt you!", ["threat+target"], True),
    ("Go kill yourself", ["threat+target"], True),
    ("I will never hurt you.", ["threat+target+negation"], False),
    ("Frost can kill young plants.", [], False),
    ("Take out the trash.\nThank you.", ["insult"], False),
    (
        "Du bist ein Trottel. Du bist kein Versager.",
        ["insult+target", "insult+target+negation"],
        True,
    ),
]


def test_clauses_are_scored_rather_than_words(spark):
    scored_rows = (
        ToxicityModel()
        .score(make_numbered_documents(spark, (text for text, _, _ in CASES)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (text, row.clauses, row.score >= 0.7)
        for (text, _, _), row in zip(CASES, scored_rows)
    ] == CASES


def test_transducer_composition_matches_sequential_application():
    rng = random.Random(0)

    def make_random_transducer(name: str) -> Transducer:
        def transition(state: int, _: int) -> Arc:
            return Arc(rng.randrange(5), rng.randrange(4), (f"{name}{state}",))

        return Transducer.explore(0, 4, transition)

    first = make_random_transducer("a")
    second = make_random_transducer("b")
    symbols = rng.choices(range(4), k=300)
    first_path = list(first.path(symbols))
    second_path = second.path(arc.output for arc in first_path)
    expected = [
        (b.output, a.weights + b.weights) for a, b in zip(first_path, second_path)
    ]
    assert [
        (arc.output, arc.weights) for arc in first.compose(second).path(symbols)
    ] == expected


def test_held_out_accuracy(spark, data_dir, corpus):
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        for i, row in rows_by_id.items()
    )
    held_out = [doc for doc in corpus if rows_by_id[doc.doc_id].held_out]
    assert (
        fraction_true(
            rows_by_id[doc.doc_id].predicted for doc in held_out if doc.toxic == 1
        )
        > 0.85
    )
    assert (
        fraction_true(
            rows_by_id[doc.doc_id].predicted for doc in held_out if doc.toxic == 0
        )
        < 0.02
    )


def test_fit_learns_stems_but_ignores_words_from_duplicated_text(spark):
    rng = random.Random(2)
    benign_texts = [
        f"the trash goes out on day {'x' * rng.randrange(1, 9)}" for _ in range(100)
    ]
    toxic_texts = [
        f"the zorb{suffix} goes out" for suffix in "a ek ix on uly ast eth ian".split()
    ]
    duplicates = [f"zorbian quibble flummox {i}" for i in range(40)]
    labels_df = spark.createDataFrame(
        [(i, int(i >= 100)) for i in range(148)], LABEL_SCHEMA
    )
    model = ToxicityModel().fit(
        make_numbered_documents(spark, benign_texts + toxic_texts + duplicates),
        labels_df,
    )
    assert model.lexicon.keys() ^ ToxicityModel().lexicon.keys() == {"zorb*", "trash"}
    assert model.lexicon["zorb*"] == INSULT
    scored_df = model.score(
        make_numbered_documents(
            spark, ["a zorbling", "quibble trash", "fine " * 50_000 + "zorbo"]
        )
    )
    assert [row.score >= 0.7 for row in scored_df.orderBy("doc_id").collect()] == [
        True,
        False,
        True,
    ]


def test_handles_edge_case_rows(spark, odd_docs):
    labels_df = spark.createDataFrame(
        [(0, 1), (1, 0), (1, 0), (2, None), (None, 1), (12, 0), (13, 0)], LABEL_SCHEMA
    )
    scored_df = ToxicityModel().fit(odd_docs, labels_df).score(odd_docs)
    assert to_multiset(
        scored_df.filter(F.col("score").between(0, 0.7)).select("doc_id")
    ) == to_multiset(odd_docs.select("doc_id"))


def test_fit_without_labels_keeps_default_weights(spark, no_docs):
    model = ToxicityModel().fit(no_docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert model.weights == pytest.approx(ToxicityModel().weights)
    assert model.score(no_docs).isEmpty()
