"""A toxicity classifier trained by weak supervision.

1. *Voters* (labelling functions) fire on a text or abstain. Some are English lexicons and patterns.
   Others are lexicons of words and stems mined from labelled documents, to cover other languages.
2. The voters are applied to all documents, and a ``LabelModel`` estimates their accuracies and
   correlations from the vote pattern counts.
3. A linear classifier over words and stems is trained on that model's posterior labels. Only this
   classifier is used for scoring, and the text is its only input.

A *term* is a lower-case word, or a stem such as ``idio*``, which matches longer words.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    greatest,
    lit,
    sqrt,
    xxhash64,
)

from airtime.llm.corpus import read_corpus_table, row_key
from airtime.llm.label_model import LabelModel, logistic
from airtime.llm.tasks import TextBatch, as_lists, map_texts, with_text_columns
from airtime.llm.words import BLANK, WordSpans, normalize_texts
from airtime.workspace import Scratch

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_MAX_TERM_LENGTH = 40
_MAX_VOTERS = 24
# Added to each text's word count, so that a single match does not dominate a short text.
_LENGTH_PADDING = 100
_REPEATED_HIT_THRESHOLDS = {"hits": 1.5, "hits_per_word": 0.005}
_HIGH_PRECISION_THRESHOLD = 0.8
# The log-odds threshold at which each weighted lexicon voter fires.
_WEIGHTED_VOTERS = {"mined_lenient": -2.5, "mined_balanced": -1.0, "mined_strict": 1.0}
_L1_PENALTY = 0.2
_L2_PENALTY = 0.01
_DESCENT_STEPS = 400


class _BagsOfWords:
    """Dictionary-encoded bag-of-words representation of a batch of texts."""

    def __init__(self, texts: TextBatch) -> None:
        normalized = normalize_texts(texts)
        words = WordSpans.find(normalized, normalized.data != BLANK)
        encoded = words.strings().dictionary_encode()
        self.sizes = np.diff(words.offsets)
        self._owners = words.owners()
        self._codes = encoded.indices.to_numpy()
        self._forms = [encoded.dictionary]
        lengths = pc.utf8_length(encoded.dictionary)
        for length in _STEM_LENGTHS:
            stems = pc.utf8_replace_slice(encoded.dictionary, length, 1 << 30, "*")
            self._forms.append(pc.if_else(pc.greater(lengths, length), stems, None))

    def occurrences(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and term index of every occurrence of ``terms``."""
        term_ids = np.stack(
            [pc.index_in(form, terms).fill_null(-1) for form in self._forms], axis=1
        )
        word_indices = np.flatnonzero((term_ids >= 0).any(axis=1)[self._codes])
        matches = term_ids[self._codes[word_indices]]
        return (
            self._owners[word_indices[np.nonzero(matches >= 0)[0]]],
            matches[matches >= 0],
        )

    def features(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse (COO) document-term matrix of smoothed counts per hundred words."""
        text_indices, term_ids = self.occurrences(terms)
        pair_keys, counts = np.unique(text_indices << 32 | term_ids, return_counts=True)
        length_norms = 1 + self.sizes[pair_keys >> 32] / _LENGTH_PADDING
        return pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts / length_norms

    def term_totals(self, weights: np.ndarray) -> list[pa.Array]:
        """Return each term, its document frequency, and the total weight of texts containing it."""
        encoded = pa.concat_arrays(self._forms).dictionary_encode()
        term_ids = (
            encoded.indices.fill_null(-1).to_numpy().reshape(len(self._forms), -1)
        )
        term_ids = term_ids[:, self._codes]
        pair_keys, _ = np.unique(
            (self._owners << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        pair_term_ids = pair_keys & 0xFFFFFFFF
        return [
            encoded.dictionary,
            np.bincount(pair_term_ids),
            np.bincount(pair_term_ids, weights[pair_keys >> 32]),
        ]


@dataclass(frozen=True)
class LexiconVoter:
    """Fires if ``terms`` occur at least ``hits + hits_per_word * word_count`` times.

    If ``weights`` is set, each occurrence contributes its term's weight instead of 1.
    """

    name: str
    terms: tuple[str, ...]
    hits: float = 1
    hits_per_word: float = 0.0
    weights: tuple[float, ...] | None = None


@dataclass(frozen=True)
class PatternVoter:
    """Fires if an RE2 ``pattern`` is found in the text."""

    name: str
    pattern: str


Voter = LexiconVoter | PatternVoter

# Common English insults, words of contempt and profanities.
_INSULTS = (
    "cretin",
    "dumb",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "stupid",
)
_CONTEMPT = (
    "disgusting",
    "filth",
    "pathetic",
    "scum",
    "subhuman",
    "vermin",
    "worthless",
)
_PROFANITY = (
    "asshole",
    "bastard",
    "bitch",
    "bitch*",
    "bullshit",
    "fuck",
    "fuck*",
    "shit",
)
ENGLISH_VOTERS: tuple[Voter, ...] = (
    LexiconVoter("insult", _INSULTS),
    LexiconVoter("contempt", _CONTEMPT),
    LexiconVoter("profanity", _PROFANITY),
    LexiconVoter(
        "sustained_abuse",
        (*_INSULTS, *_CONTEMPT, *_PROFANITY),
        **_REPEATED_HIT_THRESHOLDS,
    ),
    PatternVoter(
        "name_calling", rf"(?i)\byou('re| are)?( \w+){{0,2}} ({'|'.join(_INSULTS)})\b"
    ),
    PatternVoter(
        "threat", r"(?i)\b(i('ll| will) (kill|hurt) you|kill yourself|go to hell)\b"
    ),
    PatternVoter(
        "masked_profanity", r"(?i)\b(f[*#@]+c?k|sh[*#!1]t|b[*!1]tch|[i1]d1[o0]t)"
    ),
    PatternVoter("shouting", r"([A-Z]{3,}[ ,]+){2,}[A-Z]{3,}!"),
)


def build_vote_matrix(texts: TextBatch, voters: Sequence[Voter]) -> np.ndarray:
    """Return a matrix with a row per text and a column per voter, set to 1 where it fires."""
    lexicons = [voter.terms for voter in voters if isinstance(voter, LexiconVoter)]
    terms = pa.array(sorted(set().union(*lexicons)), pa.large_string())
    bags = _BagsOfWords(texts)
    text_indices, term_ids = bags.occurrences(terms)

    def apply_voter(voter: Voter) -> np.ndarray:
        if isinstance(voter, PatternVoter):
            strings = texts.to_arrow().view(pa.large_string())
            return np.asarray(pc.match_substring_regex(strings, voter.pattern))
        term_weights = np.zeros(len(terms))
        term_weights[
            pc.index_in(pa.array(voter.terms, terms.type), terms).to_numpy()
        ] = (voter.weights or 1)
        hits = np.bincount(text_indices, term_weights[term_ids], len(texts))
        return (hits > 0) & (hits >= voter.hits + voter.hits_per_word * bags.sizes)

    return np.stack([apply_voter(voter) for voter in voters], axis=1).astype(int)


def _mine_predictive_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the most frequent terms associated with ``toxic``, with conservative precisions.

    Precision is the lower bound of the Wilson interval. It must be at least a sixth of the way from
    the sample's base rate to 1, a threshold that few rare terms reach by chance.
    """

    def compute_term_totals(texts: TextBatch, batch: pa.RecordBatch) -> list:
        return _BagsOfWords(texts).term_totals(batch["toxic"].to_numpy())

    base_rate = sample.agg(avg("toxic")).first()[0] or 0.0
    n_texts = F.sum("texts")
    n_toxic = F.sum("toxic")
    z = 2.0
    variance = greatest(n_toxic * (n_texts - n_toxic) / n_texts, lit(0.0)) + z * z / 4
    precision = (n_toxic + z * z / 2 - z * sqrt(variance)) / (n_texts + z * z)
    predictive_terms = (
        map_texts(
            sample,
            ["toxic"],
            compute_term_totals,
            "term string, texts long, toxic double",
        )
        .filter(F.length("term") <= _MAX_TERM_LENGTH)
        .groupBy("term")
        .agg(precision.alias("precision"), n_toxic.alias("support"))
        .filter(col("precision") >= base_rate + (1 - base_rate) / 6)
        .orderBy(desc("support"), "term")
    )
    return {row.term: row.precision for row in predictive_terms.take(max_terms)}


def _build_mined_voters(
    precisions: Mapping[str, float], weights: Mapping[str, float], intercept: float
) -> list[Voter]:
    """Build unweighted voters from the high-precision terms and weighted voters from all terms."""
    high_precision_terms = tuple(
        term for term in weights if precisions[term] >= _HIGH_PRECISION_THRESHOLD
    )
    voters = [
        LexiconVoter(
            "mined_words",
            tuple(term for term in high_precision_terms if not term.endswith("*")),
        ),
        LexiconVoter(
            "mined_stems",
            tuple(term for term in high_precision_terms if term.endswith("*")),
        ),
        LexiconVoter(
            "mined_sustained", high_precision_terms, **_REPEATED_HIT_THRESHOLDS
        ),
    ]
    for name, log_odds in _WEIGHTED_VOTERS.items():
        min_hits = log_odds - intercept
        terms = tuple(weights)
        term_weights = tuple(weights.values())
        voters.append(
            LexiconVoter(
                name, terms, min_hits, min_hits / _LENGTH_PADDING, term_weights
            )
        )
    return voters


def _fit_label_model(labelled_docs: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    """Fit the label model, collecting only one count per vote pattern and label to the driver."""
    voter_bits = 1 << np.arange(len(voters))

    def encode_votes(texts: TextBatch, batch: pa.RecordBatch) -> list:
        return [build_vote_matrix(texts, voters) @ voter_bits, batch["toxic"]]

    votes = map_texts(
        labelled_docs, ["toxic"], encode_votes, "pattern long, toxic double"
    )
    pattern_counts = np.array(
        votes.groupBy("pattern", "toxic").count().collect(), float
    ).reshape(-1, 3)
    patterns, labels, counts = pattern_counts[np.lexsort(pattern_counts.T)].T
    return LabelModel.fit(
        (patterns.astype(int)[:, None] & voter_bits > 0).astype(int), counts, labels
    )


def _fit_weights(examples: pa.Table, n_terms: int) -> tuple[np.ndarray, float]:
    """Fit sparse, non-negative logistic regression to soft labels by accelerated projected descent.

    The L1 penalty drops terms that only co-occur with stronger predictors, such as the other words
    of a heavily duplicated toxic text. ``examples`` has one row per distinct feature vector, with
    its count in ``texts`` and the sum of its labels in ``toxic``.
    """
    text_counts = examples["texts"].to_numpy()
    label_sums = examples["toxic"].to_numpy()
    n_rows = len(text_counts)
    # Model the intercept as an extra column of ones.
    rows = np.append(pc.list_parent_indices(examples["terms"]), np.arange(n_rows))
    columns = np.append(pc.list_flatten(examples["terms"]), np.full(n_rows, n_terms))
    values = np.append(pc.list_flatten(examples["values"]), np.ones(n_rows))

    def sum_columns(row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * row_weights[rows], n_terms + 1)

    curvature = (
        sum_columns(text_counts * np.bincount(rows, values, n_rows) / 4) + _L2_PENALTY
    )
    weights = lookahead = np.zeros(n_terms + 1)
    for step in range(_DESCENT_STEPS):
        errors = (
            text_counts
            * logistic(np.bincount(rows, values * lookahead[columns], n_rows))
            - label_sums
        )
        prev_weights = weights
        weights = (
            lookahead - (sum_columns(errors) + _L2_PENALTY * lookahead) / curvature
        )
        weights[:n_terms] = np.maximum(weights - _L1_PENALTY / curvature, 0)[:n_terms]
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:n_terms], float(weights[-1])


def _sample_deterministically(docs: DataFrame, size: int) -> DataFrame:
    """Return a reproducible sample: the ``size`` distinct rows with the smallest row keys."""
    keyed_docs = docs.select(row_key(), *docs.drop("doc_id").columns)
    sampled_keys = (
        keyed_docs.select("row_key").distinct().orderBy("row_key").limit(size)
    )
    max_key = sampled_keys.agg(F.max("row_key")).first()[0]
    return keyed_docs.filter(col("row_key") <= lit(max_key)).dropDuplicates(["row_key"])


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over terms, with the voters and label model used to train it."""

    weights: Mapping[str, float]
    intercept: float
    voters: Sequence[Voter]
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        voters: Sequence[Voter] = ENGLISH_VOTERS,
        sample_size: int = 20_000,
        max_terms: int = 10_000,
    ) -> Self:
        """Train on ``docs``. ``labels`` (``doc_id``, ``toxic``) may cover any subset or be empty.

        Lexicons are mined from at most ``sample_size`` labelled documents. The classifier uses at
        most ``max_terms`` mined terms and ``sample_size`` posterior-labelled documents. Votes are
        counted over all documents. Null labels are ignored, and the rest are averaged per doc_id.
        """
        docs = docs.select("doc_id", "text")
        doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
        doc_labels = doc_labels.agg(avg(col("toxic").cast("double")).alias("toxic"))
        doc_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(sample_size)
        with Scratch(docs.sparkSession, "toxicity") as scratch:
            doc_labels = broadcast(scratch.store(doc_labels))
            labelled_sample = scratch.store(
                _sample_deterministically(docs.join(doc_labels, "doc_id"), sample_size)
            )
            candidates = _mine_predictive_terms(labelled_sample, max_terms)
            mined_voters = _build_mined_voters(
                candidates, *_fit_classifier(labelled_sample, list(candidates))
            )
            voters = [*voters, *mined_voters]
            if len(voters) > _MAX_VOTERS:
                raise ValueError(
                    f"At most {_MAX_VOTERS} voters fit, the mined ones included."
                )
            docs_with_labels = docs.join(doc_labels, "doc_id", "left")
            label_model = _fit_label_model(docs_with_labels, voters)

            def predict_posterior(texts: TextBatch) -> list:
                return [label_model.posterior(build_vote_matrix(texts, voters))]

            training_docs = with_text_columns(
                _sample_deterministically(docs_with_labels, sample_size),
                predict_posterior,
                "posterior double",
            )
            training_docs = scratch.store(
                training_docs.withColumn("toxic", coalesce("toxic", "posterior"))
            )
            weights, intercept = _fit_classifier(
                training_docs, list(_mine_predictive_terms(training_docs, max_terms))
            )
        return cls(weights, intercept, voters, label_model)

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

        A text with no known terms, such as a null or empty one, is scored from the intercept alone.
        """
        terms = list(self.weights)
        weights = np.array(list(self.weights.values()))
        intercept = self.intercept

        def score_batch(texts: TextBatch) -> list:
            rows, columns, values = _BagsOfWords(texts).features(
                pa.array(terms, pa.large_string())
            )
            return [
                logistic(
                    intercept + np.bincount(rows, values * weights[columns], len(texts))
                )
            ]

        scored_docs = with_text_columns(docs, score_batch, "score double")
        return scored_docs.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def _fit_classifier(
    sample: DataFrame, terms: list[str]
) -> tuple[dict[str, float], float]:
    """Fit a bounded sample's ``toxic`` labels. Return the non-zero term weights and intercept."""

    def extract_features(texts: TextBatch, batch: pa.RecordBatch) -> list:
        rows, columns, values = _BagsOfWords(texts).features(
            pa.array(terms, pa.large_string())
        )
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return [as_lists(offsets, columns), as_lists(offsets, values), batch["toxic"]]

    schema = "terms array<int>, values array<double>, toxic double"
    examples = (
        map_texts(sample, ["toxic"], extract_features, schema)
        .groupBy("terms", "values")
        .agg(count("*").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    weights, intercept = _fit_weights(examples.toArrow(), len(terms))
    return {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight
    }, intercept


def is_held_out() -> Column:
    """Flag the fixed quarter of doc_ids held out for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in ``data_dir``, excluding the held-out set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir)
    scored_docs = ToxicityModel.fit(docs, read_training_labels(spark, data_dir)).score(
        docs
    )
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
