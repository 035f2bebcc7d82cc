"""Quality filtering using two heuristic rules and a likelihood ratio between trusted text and the raw corpus.

Each corpus is modelled as a multinomial over hashed unigrams and bigrams, as in Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023). A document's score is the mean log ratio of its n-grams. Text similar
to the trusted corpus scores near zero or above, while text found only in the raw corpus scores far lower. All document
processing runs in Spark SQL, and only counts per hash bucket are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spokehouse.llm.expressions import (
    WORD_PATTERN,
    covered_positions,
    hash_elements,
    let,
    matches,
    null_to_empty,
    positions,
    sliding_reduce,
    span,
)

# Tokenization preserves case and splits punctuation from adjacent letters and digits.
# The JVM matches these named character classes about 20x faster than the equivalent ranges.
TOKEN_PATTERN = r"[\p{Alnum}\P{ASCII}]+|\p{Punct}+"
SYMBOL_PATTERN = "[#*$%&|<>]"

# Weights are fixed-point integers (thousandths of a nat), so sums are exact and unaffected by floating-point rounding.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds.

    ``min_score`` is in nats per n-gram: at -0.3, a typical n-gram is about 25% less likely in trusted than in raw text.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_score: float = -0.3


@dataclass(frozen=True)
class QualityModel:
    """The log ratio of trusted to raw probability for each hash bucket."""

    weights: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean weight of the text's n-grams in nats, or 0 if it has none."""
        # Send the weights to the JVM as a single string literal, which is constant-folded into an array.
        weights = split(lit(",".join(map(str, self.weights))), ",").cast("array<int>")

        def mean_weight(buckets: Column) -> Column:
            total = aggregate(
                buckets, lit(0).cast("long"), lambda acc, bucket: acc + weights[bucket]
            )
            return total / greatest(size(buckets), lit(1)) / _UNITS_PER_NAT

        return let(_ngram_buckets(text, len(self.weights)), mean_weight)


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 50_000
) -> DataFrame:
    """Return the documents labelled as high quality and not labelled as toxic.

    At most ``max_documents`` labels are sampled, by a hash of the id, to bound the broadcast size.
    """
    trusted_ids = labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    return docs.join(
        broadcast(trusted_ids.orderBy(xxhash64("doc_id")).limit(max_documents)),
        "doc_id",
        "left_semi",
    )


def fit_quality_model(
    raw_docs: DataFrame,
    trusted_docs: DataFrame,
    buckets: int = 16_384,
    prior: float = 2.0,
) -> QualityModel:
    """Fit a model from the n-gram counts of both corpora's ``text``. Only one weight per bucket is collected.

    The trusted counts are smoothed with ``prior`` pseudocounts per bucket, distributed like the raw corpus. Weights
    therefore shrink to zero as trusted text gets scarce, and with no trusted text the model rejects nothing.
    """
    texts = raw_docs.select("text", lit(False).alias("is_trusted")).union(
        trusted_docs.select("text", lit(True))
    )
    ngrams = texts.select(
        "is_trusted", explode(_ngram_buckets(col("text"), buckets)).alias("bucket")
    )
    counts = ngrams.groupBy("bucket").agg(
        (count_if(~col("is_trusted")) + 1).alias("raw"),
        count_if("is_trusted").alias("trusted"),
    )
    global_window = Window.partitionBy()
    pseudocounts = prior * buckets
    raw_prob = col("raw") / F.sum("raw").over(global_window)
    trusted_prob = (col("trusted") + pseudocounts * raw_prob) / (
        F.sum("trusted").over(global_window) + pseudocounts
    )
    weight = F.round(log(trusted_prob / raw_prob) * _UNITS_PER_NAT).cast("int")
    weights = dict(counts.select("bucket", weight).collect())
    return QualityModel(tuple(weights.get(bucket, 0) for bucket in range(buckets)))


def assess_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the quality metrics, ``score``, ``base_failed`` and ``kept`` for every row of ``docs``.

    Each row is evaluated independently on its full text, so null ids and duplicate rows are preserved, and empty input
    returns no rows. Null or empty text has no words and fails. ``min_score`` is inclusive. Other columns are ignored.
    """
    assessed = docs.select(
        "doc_id", _assess_text(null_to_empty("text"), model, rules).alias("verdict")
    )
    return assessed.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all their columns."""

    def fails_rules(words: Column) -> Column:
        return _fails_base_rules(
            size(words), _count_repeated_words(words, rules.repeat_window), rules
        )

    text = col("text")
    return docs.where(
        ~let(matches(text, WORD_PATTERN), fails_rules)
        & (model.score(text) >= rules.min_score)
    )


def _ngram_buckets(text: Column, buckets: int) -> Column:
    def hash_bigram(first: Column, second: Column) -> Column:
        # Bigrams of identical tokens share one bucket, since repetition is the same defect for any token.
        return when(first != second, xxhash64(first, second)).otherwise(0)

    ngrams = let(
        hash_elements(matches(text, TOKEN_PATTERN)),
        lambda tokens: concat(tokens, sliding_reduce(tokens, 2, hash_bigram)),
    )
    return transform(ngrams, lambda ngram: pmod(ngram, lit(buckets)).cast("int"))


def _assess_text(text: Column, model: QualityModel, rules: QualityRules) -> Column:
    def compute_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines,
                lambda all_lines: size(all_lines) - size(array_distinct(all_lines)),
            ),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        return struct(
            *(n.cast("long").alias(name) for name, n in counts.items()),
            model.score(text).alias("score"),
        )

    def apply_rules(metrics: Column) -> Column:
        base_failed = _fails_base_rules(
            metrics["n_words"], metrics["n_repeat_words"], rules
        )
        passed = ~base_failed & (metrics["score"] >= rules.min_score)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    return let(let(matches(text, WORD_PATTERN), compute_metrics), apply_rules)


def _fails_base_rules(
    n_words: Column, n_repeat_words: Column, rules: QualityRules
) -> Column:
    too_repetitive = 100 * n_repeat_words.cast(
        "long"
    ) > rules.max_repeat_percent * n_words.cast("long")
    return (n_words < rules.min_words) | too_repetitive


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by duplicate n-grams.

    A hash check rules out duplicates in most texts; the rest fall back to exact string comparison.
    """

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(words[start + offset] for offset in range(ngram_size))
        )
        return struct(ngram_text.alias("wording"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["wording"].isin(
                get(sorted_ngrams, i - 1)["wording"],
                get(sorted_ngrams, i + 1)["wording"],
            )

        spans = transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda ngram: span(ngram["start"], ngram["start"] + ngram_size),
        )
        return size(covered_positions(spans))

    all_distinct = let(
        sliding_reduce(hash_elements(words), ngram_size, xxhash64),
        lambda h: size(array_distinct(h)) == size(h),
    )
    ngrams = transform(positions(size(words) - ngram_size + 1), build_ngram)
    return when(all_distinct, 0).otherwise(let(sort_array(ngrams), count_covered_words))
