"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

A lexicon maps words to classes, and the grammar runs over the class sequence of the whole text. A matched
clause's weight is the log-odds on its path, and a text's weight is the sum of its clause weights in the log
semiring. Training on labelled texts extends the lexicon with insults and insult stems in their languages, and
fits the weights along with a length normalization that discounts isolated matches in long texts. Scores depend
only on the text.

A text with no matched clause, including a null or empty one, gets the background rate. Every row is scored,
including duplicates. Training ignores rows with a null label or id, and without labels the built-in grammar is
used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from docketry.llm.batches import WordCache, map_batches, text_slices
from docketry.llm.corpus import select_ids_and_texts
from docketry.llm.toxic_grammar import (
    INSULT,
    OTHER,
    PRIOR_WEIGHTS,
    VIOLENCE,
    compile_grammar,
    match_clauses,
    seed_lexicon,
)
from docketry.llm.transducers import Transducer
from docketry.sources.scratch import checkpoint_to_parquet

WORD_PATTERN = r"[\p{L}\p{M}]+(?:'\p{L}+)?"
TOKEN_PATTERN = regex.compile(rf'{WORD_PATTERN}|[.!?;,:"“”„«»\n]')
STEM_LENGTHS = range(4, 9)
SLICE_BYTES = 1 << 20

# Length normalization has little effect on texts up to about this many tokens.
SHORT_TEXT = 100
PRIOR_VARIANCE = 4.0
# A new insult must be more likely in toxic texts than in others, and improve the label log-likelihood by this many nats.
ENTRY_COST = 10.0
# Maximum number of distinct word forms that one text contributes to a stem's hit count.
FORMS_PER_TEXT = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with a `lexicon` mapping each word or `stem*` to its class, and grammar arc `weights`.

    The log-odds that a text's clauses make it toxic are `sharpness` times the log of their summed odds, minus
    `dilution` times the log of its length. `background` is the log-odds that it is toxic for another reason.
    """

    lexicon: Mapping[str, int] = field(default_factory=seed_lexicon)
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    background: float = -4.0
    sharpness: float = 1.0
    dilution: float = 0.0

    def fit(
        self, docs: DataFrame, labels: DataFrame, max_labelled_docs: int = 20_000
    ) -> ToxicityModel:
        """Fit a model, starting from this one, on the documents whose `doc_id` has a `toxic` label of 0 or 1.

        `max_labelled_docs` caps the hash-based training sample, which bounds the data collected to the driver.
        """
        doc_labels = (
            labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")).dropna()
        )
        matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample = F.broadcast(
            matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
                max_labelled_docs
            )
        )
        examples = checkpoint_to_parquet(
            select_ids_and_texts(docs).join(sample, "doc_id")
        )
        model = replace(self, lexicon=_learn_lexicon(examples, self.lexicon))
        training_rows = (
            model.clauses(examples, "toxic")
            .select("doc_id", "toxic", "n_tokens", "clauses")
            .collect()
        )
        return _fit_weights(model, sorted(training_rows))

    def clauses(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return each row's `doc_id`, `passthrough_cols`, `n_tokens` and the patterns of its matched `clauses`."""
        texts = select_ids_and_texts(docs, *passthrough_cols)
        schema = f"{texts.drop('text').schema.toDDL()}, n_tokens bigint, clauses array<string>"
        return map_batches(
            texts,
            partial(_extract_clauses, dict(self.lexicon), compile_grammar()),
            schema,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with its toxicity probability as `score` and the `clauses` that contributed to it."""
        weights = F.create_map(
            *(F.lit(item) for pair in self.weights.items() for item in pair)
        )

        def path_weight(clause: Column) -> Column:
            return F.aggregate(
                F.split(clause, r"\+"),
                F.lit(0.0),
                lambda acc, name: acc + weights[name],
            )

        odds = F.aggregate(
            "clauses", F.lit(0.0), lambda acc, clause: acc + F.exp(path_weight(clause))
        )
        log_odds = self.sharpness * F.log(odds) - self.dilution * F.log1p(
            F.col("n_tokens") / SHORT_TEXT
        )
        nontoxic_prob = (
            1
            / (1 + F.coalesce(F.exp(log_odds), F.lit(0)))
            / (1 + F.exp(F.lit(self.background)))
        )
        return self.clauses(docs).select(
            "doc_id", (1 - nontoxic_prob).alias("score"), "clauses"
        )


def _extract_clauses(
    lexicon: Mapping[str, int], grammar: Transducer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    stems = tuple(entry[:-1] for entry in lexicon if entry.endswith("*"))

    @WordCache
    def classify_tokens(chunk: str) -> bytes:
        tokens = TOKEN_PATTERN.findall(chunk)
        return bytes(
            [
                lexicon.get(token, INSULT if token.startswith(stems) else OTHER)
                for token in tokens
            ]
        )

    def find_clauses(symbols: bytes) -> list[str]:
        return (
            match_clauses(grammar, symbols)
            if INSULT in symbols or VIOLENCE in symbols
            else []
        )

    for batch in text_slices(batches, SLICE_BYTES):
        normalized_texts = (
            text.lower().replace("’", "'") for text in batch["text"].to_pylist()
        )
        sequences = [
            b"".join(map(classify_tokens.__getitem__, text.split(" ")))
            for text in normalized_texts
        ]
        with_counts = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(map(len, sequences), pa.int64())
        )
        yield with_counts.append_column(
            "clauses", pa.array(map(find_clauses, sequences), pa.list_(pa.string()))
        )


def _find_lexicon_candidates(examples: DataFrame, insults: list[str]) -> pa.Table:
    """Collect the known `insults` and the words and stems that occur more in toxic texts than in non-toxic ones.

    Each entry lists the toxic texts that contain it, with their word form counts, and its number of occurrences
    in non-toxic texts.
    """
    text = F.replace(F.lower("text"), F.lit("’"), F.lit("'"))
    word = F.col("word")
    words = F.explode(
        F.array_distinct(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
    ).alias("word")
    stems = [
        F.when(F.length(word) >= n, F.concat(F.left(word, F.lit(n)), F.lit("*")))
        for n in STEM_LENGTHS
    ]
    entries = F.explode(F.array_compact(F.array(word, *stems))).alias("entry")

    toxic_words = (
        examples.filter("toxic")
        .select(F.xxhash64("text").alias("text_id"), words)
        .distinct()
    )
    form_count = F.least(F.count("*"), F.lit(FORMS_PER_TEXT)).alias("forms")
    postings = (
        toxic_words.select("text_id", entries)
        .groupBy("entry", "text_id")
        .agg(form_count)
    )
    toxic_stats = postings.groupBy("entry").agg(
        F.collect_list(F.struct("text_id", "forms")).alias("texts"),
        F.sum("forms").alias("hits"),
    )
    nontoxic_words = examples.filter("not toxic").select(words).groupBy("word").count()
    nontoxic_stats = (
        nontoxic_words.select(entries, "count")
        .groupBy("entry")
        .agg(F.sum("count").alias("misses"))
    )
    entry_stats = toxic_stats.join(nontoxic_stats, "entry", "full").fillna(0)
    is_candidate = (F.array_size("texts") > 1) & (F.col("hits") > F.col("misses"))
    candidates = entry_stats.filter(is_candidate | F.col("entry").isin(insults))
    return (
        candidates.select("entry", F.coalesce("texts", F.array()), "hits", "misses")
        .toArrow()
        .sort_by("entry")
    )


def _learn_lexicon(examples: DataFrame, lexicon: Mapping[str, int]) -> dict[str, int]:
    """Drop the known insults that mostly occur in non-toxic texts, and add new ones by sequential covering.

    Each new word or stem is scored only on the toxic texts that no earlier entry covers. This avoids learning
    the ordinary words of a toxic text along with its insults, however often the text is duplicated.
    """
    candidates = _find_lexicon_candidates(
        examples, [entry for entry, symbol in lexicon.items() if symbol == INSULT]
    )
    entries, hits, misses = (
        candidates["entry"].to_pylist(),
        candidates["hits"].to_numpy(),
        candidates["misses"].to_numpy(),
    )
    rejected = {
        entry
        for entry, excess_misses in zip(entries, misses - hits)
        if excess_misses > 2
    }
    learned = {
        entry: symbol for entry, symbol in lexicon.items() if entry not in rejected
    }
    base_rate = examples.agg((F.count_if("toxic") + 1) / (F.count("*") + 2)).first()[0]

    postings = candidates[1].combine_chunks()
    entry_ids = postings.value_parent_indices().to_numpy()
    text_ids, form_counts = (
        column.to_numpy() for column in postings.flatten().flatten()
    )
    selected = [i for i, entry in enumerate(entries) if learned.get(entry) == INSULT]
    while True:
        uncovered = ~np.isin(text_ids, text_ids[np.isin(entry_ids, selected)])
        entry_ids = entry_ids[uncovered]
        text_ids = text_ids[uncovered]
        form_counts = form_counts[uncovered]
        hits = np.bincount(entry_ids, form_counts, len(entries))
        precision = (hits + base_rate) / (hits + misses + 1)
        gain = hits * np.log(precision / base_rate) + misses * np.log(
            (1 - precision) / (1 - base_rate)
        )
        eligible = np.flatnonzero(
            (gain > ENTRY_COST) & (precision > max(base_rate, 0.5))
        )
        if not len(eligible):
            return learned
        # Break ties in favour of the most specific entry: a whole word, then the longest stem.
        selected = [
            max(
                eligible,
                key=lambda i: (gain[i], not entries[i].endswith("*"), len(entries[i])),
            )
        ]
        learned.setdefault(entries[selected[0]], INSULT)


def _fit_weights(model: ToxicityModel, training_rows: list[Row]) -> ToxicityModel:
    """Fit MAP weights by damped Fisher scoring, with a Gaussian prior centred on the current weights."""
    patterns = sorted({clause for row in training_rows for clause in row.clauses})
    design = np.zeros((len(patterns), len(model.weights)))
    match_counts = np.zeros((len(training_rows), len(patterns)))
    for i, pattern in enumerate(patterns):
        design[i] = [name in pattern.split("+") for name in model.weights]
        match_counts[:, i] = [row.clauses.count(pattern) for row in training_rows]
    has_match = match_counts.any(axis=1)
    log_lengths = np.log1p(
        np.array([row.n_tokens for row in training_rows]) / SHORT_TEXT
    )
    labels = np.array([row.toxic for row in training_rows])

    prior = np.array(
        [*model.weights.values(), model.background, model.sharpness, model.dilution]
    )
    params = prior.copy()
    for _ in range(100):
        *weights, background, sharpness, dilution = params
        odds = match_counts * np.exp(design @ weights)
        total_odds = np.where(has_match, odds.sum(axis=1), 1)
        clause_prob = has_match * _logistic(
            sharpness * np.log(total_odds) - dilution * log_lengths
        )
        background_prob = np.full(len(labels), _logistic(background))
        toxic_prob = 1 - (1 - clause_prob) * (1 - background_prob)
        weight_jacobian = (
            (clause_prob * sharpness / total_odds)[:, None] * odds @ design
        )
        jacobian = np.column_stack(
            [
                weight_jacobian,
                background_prob,
                clause_prob * np.log(total_odds),
                -clause_prob * log_lengths,
            ]
        )
        gradient = (
            jacobian.T @ (labels / toxic_prob - 1) - (params - prior) / PRIOR_VARIANCE
        )
        fisher_info = (
            jacobian.T * (1 / toxic_prob - 1) @ jacobian
            + np.eye(len(params)) / PRIOR_VARIANCE
        )
        step = np.linalg.solve(fisher_info, gradient)
        params += step / max(2, 2 * np.abs(step).max())
        # Keep dilution non-negative so that length can lower a score but never raise it.
        params[-1] = max(params[-1], 0)
    *weights, background, sharpness, dilution = params.tolist()
    return ToxicityModel(
        model.lexicon,
        dict(zip(model.weights, weights)),
        background,
        sharpness,
        dilution,
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
