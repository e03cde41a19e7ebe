"""Language identification using error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Each language is assigned a codeword. Each bit divides the languages into two classes, which a naive Bayes classifier
over character n-grams learns to separate. Prediction uses loss-weighted decoding (Escalera, Pujol and Radeva, TPAMI
2010): it selects the language whose codeword is nearest to the classifiers' margins, weighting each bit by its measured
reliability for that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.llm.batches import split_batches_by_size, map_batches, map_columns
from shelfkin.llm.documents import text_bytes
from shelfkin.llm.workers import distribute_library
from shelfkin.plans.sizing import repartition_for_compute
from shelfkin.plans.skew import top_k_per_key
from shelfkin.plans.workspace import materialize, scratch_scope

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1000
# Together with the number of hash slots, this bounds the size of the broadcast model.
MAX_LANGUAGES = 256
SLOT_BITS = 18
MAX_NGRAM_LENGTH = 4
BLOCK_CHARS = 1 << 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_SEPARATOR = ord(" ")
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier based on error-correcting output codes.

    Each array has one column per bit. `weights` has one row per n-gram hash slot, and the others one row per language.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
    ) -> "LanguageModel":
        """Train on `text` and `lang`, sampling by hash up to `examples_per_language` distinct full texts per language.

        Rows with a null label or null text are ignored.
        """
        labelled_df = docs.select(
            F.col("lang").cast("string"), F.col("text").cast("string")
        ).dropna()
        text_counts = dict(
            labelled_df.groupBy("lang")
            .agg(F.approx_count_distinct("text"))
            .take(MAX_LANGUAGES + 1)
        )
        if len(text_counts) > MAX_LANGUAGES:
            raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} labels.")
        languages = tuple(sorted(text_counts))
        codewords = build_codebook(len(text_counts))
        model = cls(
            languages,
            codewords,
            np.zeros((1 << SLOT_BITS, 0), np.float32),
            np.ones(codewords.shape),
        )
        if len(languages) < 2:
            return model
        with scratch_scope(docs.sparkSession):
            examples_df = _sample_examples(
                labelled_df, text_counts, examples_per_language
            )
            model = replace(
                model,
                weights=_compute_bit_weights(
                    _count_ngrams(examples_df, len(languages)), codewords
                ),
            )
            return replace(
                model, reliability=_compute_bit_reliability(model, examples_df)
            )

    def margins(self, text: bytes) -> np.ndarray | None:
        """Return the margin of each binary classifier, or None if the text contains no letters.

        Overlapping n-grams are highly correlated, so the summed weights are divided by the square root of their count.
        """
        total = np.zeros(self.weights.shape[1])
        n_ngrams = 0
        for slots in hash_ngrams(text):
            total += np.einsum("ij->j", self.weights.take(slots, axis=0))
            n_ngrams += len(slots)
        return total / sqrt(n_ngrams) if n_ngrams else None

    def decode(
        self, margins: np.ndarray | None, min_score_gap: float
    ) -> tuple[str, float, bool]:
        """Return the top language, its softmax score, and whether its gap to the runner-up is below `min_score_gap`."""
        if margins is None or not self.languages:
            return UNDETERMINED, 0.0, False
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        likelihoods = np.exp(losses.min() - losses)
        *_, second_score, best_score = (
            0.0,
            *np.sort(likelihoods / likelihoods.sum()).tolist(),
        )
        return (
            self.languages[losses.argmin()],
            best_score,
            best_score - second_score < min_score_gap,
        )

    def prediction(
        self,
        spark: SparkSession,
        text: str | Column = "text",
        min_score_gap: float = 0.2,
    ) -> Column:
        """Return a struct column `(lang_pred, score, ambiguous)` computed solely from the full text.

        Text that is null or has no letters is labelled `und` with score 0, as is all text if the model has no
        languages. Ties are marked ambiguous and resolve to the first language in sorted order.
        """
        distribute_library(spark)
        model_bc = spark.sparkContext.broadcast(self)

        @F.arrow_udf("struct<lang_pred:string,score:double,ambiguous:boolean>")
        def predict(texts: pa.Array) -> pa.Array:
            model = model_bc.value
            return pa.array(
                [
                    model.decode(model.margins(text.as_py()), min_score_gap)
                    for text in texts
                ],
                _PREDICTION_TYPE,
            )

        return predict(text_bytes(text))


def filter_by_language(
    docs: DataFrame, model: LanguageModel, languages: list[str] | None = None
) -> DataFrame:
    """Filter to rows unambiguously classified as one of `languages`, by default any language the model was trained on.

    Rows whose text is null, has no letters or is ambiguous are dropped, and the rest are returned unchanged. A model
    with no languages drops only rows without letters. Rows are classified independently, so null ids, duplicate rows
    and empty input need no special handling.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.prediction(docs.sparkSession)
    allowed_languages = (
        [name for name in model.languages if name != UNDETERMINED]
        if languages is None
        else languages
    )
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages) & ~prediction["ambiguous"]
    )


def build_codebook(n_languages: int) -> np.ndarray:
    """Return +1/-1 codewords: an exhaustive code for up to six languages, otherwise the best of 200 random codes."""
    if n_languages <= 6:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2 - 1, ceil(10 * log2(n_languages))
    )
    pairs = np.triu_indices(n_languages, 1)
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(200)),
        key=lambda code: (code @ code.T)[pairs].max(),
    )


def hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield hashed character n-grams of the lowercased text, collapsing each run of non-letters to one separator."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), np.uint32
    )
    is_letter = _build_letter_mask()[code_points]
    keep_mask = np.ones(len(code_points), bool)
    keep_mask[1:] = is_letter[1:] | is_letter[:-1]
    code_points = np.where(is_letter, code_points, _WORD_SEPARATOR)[keep_mask]
    for start in range(0, len(code_points) - 1, BLOCK_CHARS):
        block = code_points[start : start + BLOCK_CHARS + MAX_NGRAM_LENGTH - 1]
        hashes_by_order = [block * _HASH_MULTIPLIER]
        for length in range(1, MAX_NGRAM_LENGTH):
            hashes_by_order.append(
                (hashes_by_order[-1][:-1] ^ block[length:]) * _HASH_MULTIPLIER
            )
        yield np.concatenate([hashes[:BLOCK_CHARS] for hashes in hashes_by_order]) >> (
            32 - SLOT_BITS
        )


@cache
def _build_letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _sample_examples(
    labelled_df: DataFrame, text_counts: dict[str, int], limit: int
) -> DataFrame:
    """Return `(language, text)` for each language's lowest-hash texts, prefiltering by hash to limit the shuffle."""
    languages = sorted(text_counts)
    language_index = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    sample_rate = F.lit([2.0 * limit / text_counts[name] for name in languages])[
        F.col("language")
    ]
    hashed_df = labelled_df.select(
        language_index.alias("language"),
        text_bytes().alias("text"),
        F.xxhash64("text").alias("hash"),
    )
    sampled_df = hashed_df.filter(
        F.col("hash") / 2.0**64 + 0.5 <= sample_rate
    ).distinct()
    return materialize(
        repartition_for_compute(
            top_k_per_key(sampled_df, "language", ["hash"], limit), "hash"
        ).select("language", "text")
    )


def _count_ngrams(examples_df: DataFrame, n_languages: int) -> np.ndarray:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            languages = batch["language"].to_numpy()
            for language in np.unique(languages).tolist():
                counts = np.zeros(1 << SLOT_BITS, np.int64)
                for text in batch["text"].filter(languages == language).to_pylist():
                    for slots in hash_ngrams(text):
                        np.add.at(counts, slots, 1)
                nonzero_slots = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "cell": nonzero_slots + (language << SLOT_BITS),
                        "n": counts[nonzero_slots],
                    }
                )

    cell_counts = (
        map_batches(examples_df, count_batches, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(n_languages << SLOT_BITS, np.float32)
    counts[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return counts.reshape(n_languages, -1)


def _compute_bit_weights(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return each n-gram's log frequency ratio between the two classes of each bit. Unseen n-grams get weight 0."""
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    frequencies = counts / totals + 1 / totals.mean()
    ratios = [
        frequencies[bit > 0].mean(axis=0) / frequencies[bit < 0].mean(axis=0)
        for bit in codewords.T
    ]
    return np.log(np.column_stack(ratios)) * counts.any(axis=0)[:, None]


def _compute_bit_reliability(
    model: LanguageModel, examples_df: DataFrame
) -> np.ndarray:
    """Return the accuracy of each bit for each language, normalized to a mean of 1 per language."""
    model_bc = examples_df.sparkSession.sparkContext.broadcast(model)

    def find_correct_bits(languages: list[int], texts: list[bytes]) -> Iterator[tuple]:
        for language, margins in zip(languages, map(model_bc.value.margins, texts)):
            yield (
                (
                    []
                    if margins is None
                    else np.flatnonzero(
                        margins * model_bc.value.codewords[language] > 0
                    )
                ),
            )

    correct_bits_df = map_columns(
        examples_df,
        ["language"],
        ["language", "text"],
        "bits array<long>",
        find_correct_bits,
    )
    correct_counts = np.ones(model.codewords.shape)
    for language, bit, n_correct in (
        correct_bits_df.select("language", F.explode("bits"))
        .groupBy(1, 2)
        .count()
        .collect()
    ):
        correct_counts[language, bit] += n_correct
    return correct_counts / correct_counts.mean(axis=1, keepdims=True)
