"""Licence detection with a paragraph classifier, scored using built-in Spark functions.

A multinomial logistic regression over word unigrams and bigrams labels each paragraph with a licence family or
``unknown``. It is trained on perturbed copies of each family's templates and on a sample of the corpus. A prediction is
confirmed only if the paragraph also contains enough of the bigrams of one of that family's templates.

The vocabulary is limited to the templates' n-grams, so the model is small enough to broadcast regardless of corpus
size. Only paragraphs that contain a vocabulary n-gram are shuffled, and without their text.
"""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm.frames import deterministic_sample, literal_table
from seriescast.llm.licence_templates import STOP_WORDS, HARD_NEGATIVES, TEMPLATES

UNKNOWN = "unknown"
#: Paragraph separator patterns, for text with one paragraph per line and for hard-wrapped text respectively.
LINE_BREAK, BLANK_LINE = "\n", r"\n\s*\n"

# Matches digits and lower-case Latin, Greek and Cyrillic text. Behaves the same in Python and Java regexes.
_WORD_PATTERN = "[0-9a-zÀ-ԯ]+"
_PARAGRAPH_KEY = ["doc_id", "paragraph", "version"]
_VARIANTS_PER_TEMPLATE = 48
_TRAINING_STEPS = 200
_L2_PENALTY = 1e-5

_Example = tuple[frozenset[str], str]


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier holding per-class n-gram weights (``unknown`` first) and each family's template bigrams."""

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]
    separator: str

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        separator: str = LINE_BREAK,
        sample_paragraphs: int = 2_000,
        seed: int = 0,
    ) -> LicenceModel:
        """Train on ``templates`` and up to ``sample_paragraphs`` paragraphs of ``docs``, one per sampled document.

        Sampled paragraphs that resemble no template are labelled ``unknown``. A quarter of the examples are held out
        to calibrate the confidence and the prior of ``unknown``. ``docs`` may be empty.
        """
        vocabulary = sorted(
            {
                gram
                for texts in templates.values()
                for text in texts
                for gram in _extract_ngrams(_tokenize(text))
            }
        )
        template_bigrams = {
            family: [_extract_bigrams(text) for text in texts]
            for family, texts in templates.items()
        }
        background = [
            grams
            for grams in _sample_paragraphs(
                docs, vocabulary, separator, sample_paragraphs
            )
            if not any(
                2 * len(grams.intersection(bigrams)) > len(bigrams)
                for family_bigrams in template_bigrams.values()
                for bigrams in family_bigrams
            )
        ]
        rng = random.Random(seed)
        raw_examples = _generate_examples(templates, background or [frozenset()], rng)
        examples = [
            (grams.intersection(vocabulary), label) for grams, label in raw_examples
        ]
        rng.shuffle(examples)

        classes = [UNKNOWN, *templates]
        n_holdout = len(examples) // 4
        raw_weights = _fit_weights(
            *_vectorize_examples(examples[n_holdout:], vocabulary, classes)
        )
        *weights, intercepts = (
            _calibrate_weights(
                raw_weights,
                *_vectorize_examples(examples[:n_holdout], vocabulary, classes),
            )
            .round(3)
            .tolist()
        )
        return cls(
            classes,
            intercepts,
            dict(zip(vocabulary, weights)),
            template_bigrams,
            separator,
        )

    def classify(self, docs: DataFrame, min_similarity: float = 0.6) -> DataFrame:
        """Return the paragraphs whose probability of being a licence notice exceeds 0.5.

        Each row has ``doc_id``, the zero-based ``paragraph`` index, the most likely ``family`` and its ``probability``,
        ``similarity`` (the highest fraction of a template's bigrams found in the paragraph, over that family's
        templates) and ``confirmed`` (whether the similarity reaches ``min_similarity``).
        """
        spark = docs.sparkSession
        paragraphs = docs.select(
            "doc_id",
            F.posexplode(F.split("text", self.separator)).alias("paragraph", "text"),
        )
        ngrams = _explode_known_ngrams(
            paragraphs.withColumn("version", F.xxhash64("text")), list(self.weights)
        )

        rows = [
            {"gram": gram, "weights": weights} for gram, weights in self.weights.items()
        ]
        weighted = ngrams.join(
            F.broadcast(
                literal_table(spark, rows, "gram string, weights array<double>")
            ),
            "gram",
        )
        # Round to remove floating-point differences caused by summation order.
        logits = [
            F.round(F.sum(F.col("weights")[k]) + intercept, 6)
            for k, intercept in enumerate(self.intercepts)
        ]
        scored = weighted.groupBy(*_PARAGRAPH_KEY).agg(
            F.array(*logits).alias("logits"), F.collect_list("gram").alias("grams")
        )
        scored = scored.withColumn(
            "odds",
            F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits"))),
        )
        total_odds = F.aggregate("odds", F.lit(0.0), lambda acc, odds: acc + odds)
        family_odds = F.slice("odds", 2, len(self.classes))
        predictions = scored.where(2 * F.col("odds")[0] < total_odds).select(
            "doc_id",
            "paragraph",
            F.lit(list(self.classes))[
                F.array_position(family_odds, F.array_max(family_odds))
            ].alias("family"),
            (F.array_max(family_odds) / total_odds).alias("probability"),
            "grams",
        )

        rows = [
            {"family": family, "templates": templates}
            for family, templates in self.templates.items()
        ]
        templates = F.broadcast(
            literal_table(spark, rows, "family string, templates array<array<string>>")
        )
        similarities = F.transform(
            "templates",
            lambda bigrams: F.size(F.array_intersect(bigrams, "grams"))
            / F.size(bigrams),
        )
        with_similarity = predictions.join(templates, "family").withColumn(
            "similarity", F.array_max(similarities)
        )
        confirmed = (F.col("similarity") >= min_similarity).alias("confirmed")
        return with_similarity.select(
            "doc_id", "paragraph", "family", "probability", "similarity", confirmed
        )

    def scan(self, docs: DataFrame, min_similarity: float = 0.6) -> DataFrame:
        """Return one row per ``doc_id`` with its sorted, confirmed licence ``families`` and the matching ``notices``.

        ``licence`` is the family of the notice with the highest template similarity, with ties going to the earliest
        paragraph. It is ``unknown`` if there is no notice, including for null or empty text. Other columns are ignored,
        rows with a null id are dropped, and notices from rows with the same id are combined.
        """
        docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
        notice = F.struct("paragraph", "family", "probability", "similarity")
        matches = (
            self.classify(docs, min_similarity).where("confirmed").groupBy("doc_id")
        )
        matches = matches.agg(
            F.min_by(
                "family", F.struct(-F.col("similarity"), "paragraph", "family")
            ).alias("licence"),
            F.sort_array(F.collect_set(notice)).alias("notices"),
        )
        notices = F.coalesce("notices", F.array())
        return (
            docs.select("doc_id")
            .distinct()
            .join(matches, "doc_id", "left")
            .select(
                "doc_id",
                F.coalesce("licence", F.lit(UNKNOWN)).alias("licence"),
                F.sort_array(F.array_distinct(notices["family"])).alias("families"),
                notices.alias("notices"),
            )
        )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _extract_ngrams(words: Sequence[str]) -> frozenset[str]:
    """Return the unigrams and bigrams with at least one word that is not a stop word, number or single letter."""
    ngrams = [*zip(words), *itertools.pairwise(words)]
    content_words = {
        word
        for word in words
        if word not in STOP_WORDS and len(word) > 1 and not word.isdigit()
    }
    return frozenset(
        " ".join(gram) for gram in ngrams if content_words.intersection(gram)
    )


def _extract_bigrams(template: str) -> list[str]:
    if bigrams := sorted(
        gram for gram in _extract_ngrams(_tokenize(template)) if " " in gram
    ):
        return bigrams
    raise ValueError(f"A template needs two words at least: {template!r}")


def _explode_known_ngrams(
    paragraphs: DataFrame, vocabulary: Sequence[str]
) -> DataFrame:
    """Explode ``text`` into one row per distinct in-vocabulary ``gram``."""
    keys = paragraphs.drop("text").columns
    words = paragraphs.select(
        *keys,
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias("word"),
    )
    next_words = F.slice("word", 2, F.size("word")).alias("next")
    word_pairs = words.select(*keys, F.inline(F.arrays_zip("word", next_words)))
    # Few words start a known n-gram, so filtering first avoids building most n-grams.
    word_pairs = word_pairs.where(
        F.col("word").isin(sorted({gram.split()[0] for gram in vocabulary}))
    )
    grams = word_pairs.select(
        *keys,
        F.explode(F.array("word", F.concat("word", F.lit(" "), "next"))).alias("gram"),
    )
    return grams.where(F.col("gram").isin(list(vocabulary))).distinct()


def _sample_paragraphs(
    docs: DataFrame, vocabulary: Sequence[str], separator: str, sample_size: int
) -> list[frozenset[str]]:
    def pick_by_hash(paragraphs: Column) -> Column:
        return paragraphs[F.pmod(F.xxhash64("doc_id"), F.size(paragraphs))]

    sampled_ids = deterministic_sample(
        docs.select("doc_id").dropna().distinct(), sample_size, "doc_id"
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    ngrams = _explode_known_ngrams(
        sampled_docs.select(
            "doc_id", pick_by_hash(F.split("text", separator)).alias("text")
        ),
        vocabulary,
    )
    ngram_lists = sorted(
        row[1]
        for row in ngrams.groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("gram")))
        .take(sample_size)
    )
    return [
        *map(frozenset, ngram_lists),
        *[frozenset()] * (sampled_ids.count() - len(ngram_lists)),
    ]


def _generate_examples(
    templates: Mapping[str, Sequence[str]],
    background: Sequence[frozenset[str]],
    rng: random.Random,
) -> Iterator[_Example]:
    def augment(words: Sequence[str]) -> frozenset[str]:
        """Return the n-grams after masking about 10% of the words, adding background n-grams half of the time."""
        grams = _extract_ngrams([word if rng.random() < 0.9 else "?" for word in words])
        return grams | rng.choice(background) if rng.random() < 0.5 else grams

    tokenized_templates = [
        (family, _tokenize(text))
        for family, texts in templates.items()
        for text in texts
    ]
    for _ in range(_VARIANTS_PER_TEMPLATE):
        for family, words in tokenized_templates:
            yield augment(words), family
            # Negative example: a few isolated template words are not a licence notice.
            yield frozenset(rng.sample(words, min(len(words) // 2, 4))), UNKNOWN
        yield from ((augment(_tokenize(text)), UNKNOWN) for text in HARD_NEGATIVES)
    yield from ((grams, UNKNOWN) for grams in background)


def _vectorize_examples(
    examples: Sequence[_Example], vocabulary: Sequence[str], classes: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct examples as binary n-gram features (intercept last) and frequency-weighted one-hot targets."""
    example_counts = Counter(examples)
    feature_index = {gram: column for column, gram in enumerate(vocabulary)}
    features = np.zeros((len(example_counts), len(vocabulary) + 1))
    targets = np.zeros((len(example_counts), len(classes)))
    for row, ((grams, label), count) in enumerate(example_counts.items()):
        features[row, [*map(feature_index.get, grams), -1]] = 1
        targets[row, classes.index(label)] = count / len(examples)
    return features, targets


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _fit_weights(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimize the cross-entropy with AdaGrad, whose adaptive learning rates suit sparse features."""
    weights = np.zeros((features.shape[1], targets.shape[1]))
    squared_gradient_sum = np.full_like(weights, 1e-8)
    for _ in range(_TRAINING_STEPS):
        errors = (
            np.exp(_log_softmax(features @ weights))
            * targets.sum(axis=1, keepdims=True)
            - targets
        )
        gradient = features.T @ errors + _L2_PENALTY * weights
        squared_gradient_sum += np.square(gradient)
        weights -= 0.5 * gradient / np.sqrt(squared_gradient_sum)
    return weights


def _calibrate_weights(
    weights: np.ndarray, features: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Apply the logit scale and ``unknown`` bias that minimize cross-entropy on the examples, found by grid search."""
    logits = features @ weights
    unknown_one_hot = np.eye(weights.shape[1])[0]
    grid = itertools.product(np.geomspace(0.5, 2, 13), np.linspace(-3, 3, 13))
    scale, shift = max(
        grid,
        key=lambda params: np.sum(
            targets * _log_softmax(params[0] * logits + params[1] * unknown_one_hot)
        ),
    )
    calibrated = scale * weights
    calibrated[-1] += shift * unknown_one_hot
    return calibrated
