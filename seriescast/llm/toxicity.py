"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. A document window that compresses better
with the toxic dictionary resembles toxic text. A logistic regression, fitted on out-of-fold features, converts the
bytes saved into a probability.

Toxic and non-toxic documents differ in only a few words, and spurious subword matches would mask that signal. Each
word is therefore first replaced by a fixed-width code, as in word-based compression, and each dictionary contains the
words that are discriminative for its class rather than those that are frequent in both.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.llm import arrays
from seriescast.llm.frames import deterministic_sample
from seriescast.llm.shingles import ShingleSets
from seriescast.llm.words import LOWER_CASE_TABLE, TokenizedTexts
from seriescast.operators.grouped import register_pickle_by_value
from seriescast.sources.scratch import materialize

#: Minimum score at which a document is classified as toxic.
TOXICITY_THRESHOLD = 0.3

# Lowercases A to Z and replaces ASCII punctuation with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ")
    for byte in LOWER_CASE_TABLE
)
_WINDOW_WORDS = 28
# Long texts are scored on their most toxic section of this many windows, so length cannot dilute a toxic passage.
_WINDOWS_PER_SECTION = 128
# Zero padding makes a window compressible; otherwise zstandard would store it raw and a single match would not show.
_FILLER_WORDS = 4
# Smaller differences in compressed length are rounding noise.
_MIN_COMPRESSION_SAVING = 2
_SKETCH_WORDS, _SKETCH_SIZE = 3, 12
_N_FOLDS = 4
# The lowest and highest bucket for a word's log-likelihood ratio.
_LEAST_EVIDENCE, _SURE_EVIDENCE = 5, 20
_N_FEATURES = 5
# L2 penalty per weight. The intercept is barely regularized; otherwise text length would act as a proxy for it.
_L2_PENALTIES = np.array([0.1] * _N_FEATURES + [0.001])


@dataclass(frozen=True)
class CompressionDictionaries:
    """Word codes for both dictionaries. The most discriminative come last, where back-references are cheapest."""

    toxic: bytes
    ordinary: bytes

    def measures(self, texts: pa.Array) -> np.ndarray:
        """Return log-scaled features per text: the section length in windows, the bytes saved by the toxic dictionary
        in the best section and the best window, and the bytes each dictionary saves per 100 windows in its best section.
        """
        toxic_compressor = _build_compressor(self.toxic)
        non_toxic_compressor = _build_compressor(self.ordinary)
        features = np.zeros((len(texts), _N_FEATURES))
        for rows in arrays.slices_by_size(texts):
            windows, offsets = _encode_windows(texts[rows])
            savings = _compressed_lengths(
                non_toxic_compressor, windows
            ) - _compressed_lengths(toxic_compressor, windows)
            savings[np.abs(savings) < _MIN_COMPRESSION_SAVING] = 0
            gains, n_windows = np.maximum(savings, 0), np.minimum(
                np.diff(offsets), _WINDOWS_PER_SECTION
            )
            section_gain, section_loss = (
                _max_window_sum(saved, offsets, _WINDOWS_PER_SECTION)
                for saved in (gains, gains - savings)
            )
            max_gain = _max_window_sum(gains, offsets, 1)
            features[rows] = np.column_stack(
                [
                    n_windows,
                    section_gain,
                    max_gain,
                    100 * section_gain / n_windows,
                    100 * section_loss / n_windows,
                ]
            )
        return np.log1p(features)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and logistic regression weights (feature coefficients followed by the intercept)."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_words: int = 8_192,
    ) -> ToxicityModel:
        """Train on the ``text`` of ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Uses at most ``max_examples`` labels per class and ``max_words`` words per dictionary. Other label values,
        rows with a null id and extra columns are ignored, and an id with both labels is treated as toxic. With no
        labelled documents, every text gets a low score.
        """
        valid_labels = labels.where(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
        )
        valid_labels = materialize(
            valid_labels.groupBy("doc_id").agg(
                F.max(F.col("toxic").cast("int")).alias("toxic")
            ),
            "labels",
        )
        labels_by_class = [
            valid_labels.where(F.col("toxic") == label) for label in (0, 1)
        ]
        non_toxic, toxic = (
            deterministic_sample(df, max_examples, "doc_id") for df in labels_by_class
        )
        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        train_labels = materialize(
            _deduplicate_examples(
                texts.join(F.broadcast(non_toxic.union(toxic)), "doc_id")
            ),
            "examples",
        )
        fold = F.pmod(F.xxhash64("text"), F.lit(_N_FOLDS)).cast("int").alias("fold")
        examples = texts.join(F.broadcast(train_labels), "doc_id").select(
            "text", "toxic", fold
        )

        *held_out, final_dictionaries = _train_dictionaries(examples, max_words)
        feature_table = examples.mapInArrow(
            partial(_extract_out_of_fold_features, held_out),
            "toxic int, measures array<double>",
        ).toArrow()
        features = arrays.from_list_array(feature_table["measures"].combine_chunks())[
            0
        ].reshape(-1, _N_FEATURES)
        class_weights = np.array(
            [max(df.count() / max_examples, 1) for df in labels_by_class]
        )
        targets = feature_table["toxic"].to_numpy()
        return cls(
            final_dictionaries,
            _fit_logistic_regression(features, targets, class_weights[targets]),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, using all of its windows. Null is treated as empty."""
        dictionaries, (*coefficients, intercept) = self.dictionaries, self.weights

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(dictionaries.measures(texts) @ coefficients + intercept)
            )

        # Marking the UDF nondeterministic stops the optimizer from re-evaluating it for each reference.
        return toxicity.asNondeterministic()(text)

    def classify(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Add or replace the ``score`` and ``predicted`` columns (1 at or above ``threshold``, otherwise 0)."""
        scored = docs.withColumn("score", self.score("text"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _encode_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of word codes per window, plus each text's window offsets. Every text has at least one window."""
    words = TokenizedTexts(texts, _NORMALIZATION_TABLE)
    offsets = arrays.lengths_to_offsets(
        np.maximum(-(-words.counts // _WINDOW_WORDS), 1)
    )
    codes = np.zeros((offsets[-1], _WINDOW_WORDS), "<u8")
    codes.ravel()[
        arrays.concat_ranges(offsets[:-1] * _WINDOW_WORDS, words.counts)
    ] = words.hashes()
    return np.pad(codes, [(0, 0), (0, _FILLER_WORDS)]), offsets


def _max_window_sum(values: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the maximum sum of up to ``length`` consecutive values for each text."""
    prefix_sums = arrays.lengths_to_offsets(values)
    stops = np.minimum(
        np.arange(len(values)) + length,
        offsets[1:][arrays.offsets_to_row_indices(offsets)],
    )
    return np.maximum.reduceat(prefix_sums[stops] - prefix_sums[:-1], offsets[:-1])


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=4,
    )
    # Zstandard ignores very short dictionaries and does not search a dictionary's last bytes for matches.
    padding = b"\xff" * 8
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_lengths(
    compressor: zstandard.ZstdCompressor, windows: np.ndarray
) -> np.ndarray:
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates of earlier examples in the same class and return ``doc_id`` and ``toxic`` for the rest.

    Many copies of one toxic text would make all its rare words look toxic. An example is a near-duplicate if more
    than half of its bottom-k MinHash sketch occurs in the sketches of earlier examples.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_text_size(batches):
            sets = ShingleSets.of_texts(batch["text"], _SKETCH_WORDS)
            sizes = np.minimum(sets.sizes, _SKETCH_SIZE)
            min_hashes = arrays.to_list_array(
                sets.values[arrays.concat_ranges(sets.offsets[:-1], sizes)],
                arrays.lengths_to_offsets(sizes),
            )
            yield batch.select(["doc_id", "toxic"]).append_column(
                "smallest", min_hashes
            )

    sketches = examples.mapInArrow(
        compute_sketches, "doc_id bigint, toxic int, smallest array<bigint>"
    )
    shingles = sketches.select(
        "doc_id", "toxic", F.explode_outer("smallest").alias("shingle")
    )
    is_seen = F.col("doc_id") > F.min("doc_id").over(
        Window.partitionBy("toxic", "shingle")
    )
    overlap_ratios = (
        shingles.withColumn("seen", is_seen.cast("int"))
        .groupBy("doc_id", "toxic")
        .agg(F.avg("seen").alias("seen"))
    )
    return overlap_ratios.where(F.col("seen") <= 0.5).drop("seen")


def _train_dictionaries(
    examples: DataFrame, max_words: int
) -> list[CompressionDictionaries]:
    """Return one dictionary pair per held-out fold, followed by a pair trained on all examples."""
    doc_frequencies = examples.mapInArrow(
        _count_document_frequencies, "word bigint, toxic int, fold int, n bigint"
    )

    def count_documents(label: int, fold_filter: Column) -> Column:
        return F.sum(
            F.when((F.col("toxic") == label) & fold_filter, F.col("n")).otherwise(0)
        )

    split_counts = [
        F.struct(
            F.lit(held_out_fold).alias("left_out"),
            F.lit(label).alias("label"),
            count_documents(label, F.col("fold") != held_out_fold).alias("own"),
            count_documents(1 - label, F.col("fold") != held_out_fold).alias("other"),
            count_documents(label, F.col("fold") == held_out_fold).alias("unseen_own"),
            count_documents(1 - label, F.col("fold") == held_out_fold).alias(
                "unseen_other"
            ),
        )
        for held_out_fold in range(_N_FOLDS + 1)
        for label in (0, 1)
    ]
    word_counts = materialize(
        doc_frequencies.groupBy("word").agg(F.array(*split_counts).alias("sides")),
        "word-counts",
    )
    word_counts = word_counts.select("word", F.inline("sides")).where(F.col("own") > 0)
    key_cols = ["left_out", "label"]
    totals = word_counts.groupBy(*key_cols).agg(F.sum("own").alias("total"))
    base_rate = F.col("total") / F.sum("total").over(Window.partitionBy("left_out"))
    candidates = _select_discriminative_words(
        word_counts.join(
            F.broadcast(totals.select(*key_cols, base_rate.alias("usual"))), key_cols
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.desc("evidence"), "word")
    )
    top_words = candidates.select(*key_cols, "word", rank.alias("rank")).where(
        F.col("rank") <= max_words
    )
    top_words = top_words.toArrow().sort_by([("rank", "descending")])

    def serialize_words(held_out_fold: int, label: int) -> bytes:
        selected = top_words.filter(
            (pc.field("left_out") == held_out_fold) & (pc.field("label") == label)
        )
        return selected["word"].to_numpy().astype("<i8").tobytes()

    return [
        CompressionDictionaries(serialize_words(fold, 1), serialize_words(fold, 0))
        for fold in range(_N_FOLDS + 1)
    ]


def _select_discriminative_words(word_counts: DataFrame) -> DataFrame:
    """Select the words that are discriminative for their class, with the log-likelihood ratio as ``evidence``.

    Some rare words look discriminative by chance. Words are therefore bucketed by log-likelihood ratio, and a bucket
    is kept only if its words are, in aggregate, also discriminative on the held-out folds.
    """
    class_count = F.col("own")
    other_count = F.col("other")
    base_rate = F.col("usual")

    def is_discriminative(
        class_count: Column, other_count: Column, base_rate: Column
    ) -> Column:
        """Check whether the other class accounts for at most half its expected share of the documents."""
        return 2 * other_count <= (1 - base_rate) * (class_count + other_count)

    class_rate = class_count / (class_count + other_count)
    llr = class_count * F.log(class_rate / base_rate) + F.when(
        other_count > 0, other_count * F.log((1 - class_rate) / (1 - base_rate))
    ).otherwise(0)
    bucketed = word_counts.withColumns(
        {"evidence": llr, "grade": F.least(F.floor(llr), F.lit(_SURE_EVIDENCE))}
    )
    bucketed = materialize(
        bucketed.where(
            is_discriminative(class_count, other_count, base_rate)
            & (llr >= _LEAST_EVIDENCE)
        ),
        "words",
    )
    buckets = bucketed.groupBy("label", "grade").agg(
        is_discriminative(
            F.sum("unseen_own"), F.sum("unseen_other"), F.max("usual")
        ).alias("holds")
    )
    return bucketed.join(F.broadcast(buckets.where("holds")), ["label", "grade"])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each word, by class and fold."""
    for batch in arrays.split_batches_by_text_size(batches):
        words = TokenizedTexts(batch["text"], _NORMALIZATION_TABLE)
        postings = pa.table(
            {
                "word": words.hashes().view(np.int64),
                "row": arrays.offsets_to_row_indices(words.offsets),
            }
        )
        postings = postings.group_by(["word", "row"], use_threads=False).aggregate([])
        labelled = (
            pa.table(batch.select(["toxic", "fold"]))
            .take(postings["row"])
            .add_column(0, "word", postings["word"])
        )
        counts = labelled.group_by(labelled.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _extract_out_of_fold_features(
    held_out: Sequence[CompressionDictionaries], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, dictionaries in enumerate(held_out):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            features = dictionaries.measures(fold_batch["text"])
            feature_lists = arrays.to_list_array(
                features.ravel(), _N_FEATURES * np.arange(fold_batch.num_rows + 1)
            )
            yield pa.record_batch(
                {"toxic": fold_batch["toxic"], "measures": feature_lists}
            )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, ...]:
    """Fit ridge logistic regression by Newton's method. Two all-zero, non-toxic pseudo-examples act as a prior."""
    examples = np.vstack(
        [
            np.column_stack([features, targets, sample_weights]),
            [*np.zeros(_N_FEATURES), 0, 2],
        ]
    )
    # Merging identical examples also sorts them, so the result does not depend on partitioning or task order.
    rows, counts = np.unique(examples, axis=0, return_counts=True)
    inputs = np.column_stack([rows[:, :-2], np.ones(len(rows))])
    targets = rows[:, -2]
    sample_weights = rows[:, -1] * counts
    weights = np.zeros(_N_FEATURES + 1)
    for _ in range(100):
        scores = _sigmoid(inputs @ weights)
        hessian = (
            inputs.T * sample_weights * scores * (1 - scores)
        ) @ inputs + np.diag(_L2_PENALTIES)
        step = np.linalg.solve(
            hessian,
            inputs.T @ (sample_weights * (scores - targets)) + _L2_PENALTIES * weights,
        )
        weights -= step / max(np.abs(step).max(), 1)
    return tuple(weights.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


register_pickle_by_value(__name__)
