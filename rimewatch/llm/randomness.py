"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimewatch.llm.corpus import sample_texts

# Characters used in keys and identifiers. The models treat any other character as a boundary.
ALPHABET = string.ascii_letters + string.digits + "+/_-"

SAMPLE_TEXTS = 200
SAMPLES_PER_LABEL = 20_000

# Common identifier words, so the ordinary model covers code even when the corpus is all prose.
PROGRAMMING_WORDS = """
    abstract access account adapter address application array async attribute authentication backup
    base batch block body box buffer build button cache callback change check child class click
    client column command configuration connection context controller copy count create current
    customer data default delete description development display document download dynamic element
    empty environment error event example exception execute export factory field file filter find
    format framework function get global graph group handler header helper http image index input
    instance interface international item java job json key keyboard language layout length library
    link list load local lookup main manager map maximum message method minimum model module name
    network next node number object offset option order output package page parameter path payment
    policy position project property provider proxy public python query queue quick read record
    remove repository request resource response result review row schedule search security server
    service session set settings simple size snapshot source start state status storage stream
    string switch system table task test text thread time type update user util validate value
    version view visible warning web widget window with workflow wrapper write zone
""".split()

_BOUNDARY = len(ALPHABET)
_CODES = np.full(256, _BOUNDARY)
_CODES[list(ALPHABET.encode())] = range(len(ALPHABET))
# Weight of the uniform distribution in each transition probability; caps one bigram's influence.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class RandomnessModel:
    """Per-bigram log-likelihood ratios: ln P(transition | random) - ln P(transition | ordinary)."""

    log_ratios: np.ndarray

    def score(self, text: str) -> float:
        """Return the mean log-likelihood ratio per character; positive means more likely random."""
        codes = _CODES[np.frombuffer(f" {text}".encode("ascii", "replace"), np.uint8)]
        return float(self.log_ratios[codes[:-1], codes[1:]].sum()) / max(len(text), 1)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on ``text`` samples labelled by ``is_random``, ignoring nulls.

    Bigrams are counted in Spark, so this scales to large inputs: only two 67x67 count matrices are
    collected to the driver. A label with no samples falls back to the uniform model.
    """
    normalized_text = F.concat(
        F.lit(" "), F.regexp_replace("text", f"[^{ALPHABET}]", " ")
    )
    bigrams = F.explode(
        F.regexp_extract_all(normalized_text, F.lit("(?=(..))"), 1)
    ).alias("step")
    bigram_counts = (
        samples.select("is_random", bigrams)
        .dropna()
        .groupBy("is_random", "step")
        .count()
    )
    counts = np.zeros((2, _BOUNDARY + 1, _BOUNDARY + 1))
    for is_random, bigram, count in bigram_counts.collect():
        counts[int(is_random), *_CODES[list(bigram.encode())]] = count
    uniform_prob = 1 / (_BOUNDARY + 1)
    transition_probs = (counts + uniform_prob) / (counts.sum(axis=2, keepdims=True) + 1)
    ordinary_logp, random_logp = np.log(
        (1 - _SMOOTHING) * transition_probs + _SMOOTHING * uniform_prob
    )
    return RandomnessModel(random_logp - ordinary_logp)


def build_labelled_samples(
    docs: DataFrame,
    sample_size: int = SAMPLE_TEXTS,
    samples_per_label: int = SAMPLES_PER_LABEL,
) -> DataFrame:
    """Generate up to ``samples_per_label`` rows per label for a corpus without labelled secrets.

    Ordinary samples are three-word phrases formatted as identifiers: half from up to
    ``sample_size`` corpus texts, to cover the corpus languages, and half from programming terms.
    Random samples are hashes of a counter, rendered in common key encodings.
    """
    spark = docs.sparkSession
    word_trigrams = F.regexp_extract_all(
        "text", F.lit(r"\b(?:[A-Za-z]{1,30} ){2}[A-Za-z]{1,30}"), 0
    )
    phrases = (
        sample_texts(docs, sample_size)
        .select(F.explode(word_trigrams).alias("phrase"))
        .orderBy(F.xxhash64("phrase"))
        .limit(samples_per_label // 2)
        .union(_generate_programming_phrases(spark, samples_per_label // 2))
    )
    ordinary_df = phrases.select(
        _format_as_identifier(F.col("phrase")).alias("text"), F.lit(False)
    )
    random_df = spark.range(samples_per_label, numPartitions=1).select(
        _generate_random_key(F.col("id")), F.lit(True)
    )
    return ordinary_df.union(random_df).toDF("text", "is_random")


def _generate_programming_phrases(spark: SparkSession, count: int) -> DataFrame:
    words = F.split(F.lit(" ".join(PROGRAMMING_WORDS)), " ")
    sampled_words = (
        _choose_by_hash(words, F.xxhash64("id", F.lit(i))) for i in range(3)
    )
    return spark.range(count, numPartitions=1).select(F.concat_ws(" ", *sampled_words))


def _format_as_identifier(phrase: Column) -> Column:
    numeric_suffix = F.pmod(F.xxhash64(phrase, F.lit("number")), F.lit(30)).cast(
        "string"
    )
    styles = [
        *((phrase, separator) for separator in ("", "_", "-", "/")),
        *((F.initcap(phrase), separator) for separator in ("", "", "_")),
        (F.upper(phrase), "_"),
        (F.concat_ws(" ", phrase, numeric_suffix), "_"),
    ]
    variants = (
        F.replace(words, F.lit(" "), F.lit(separator)) for words, separator in styles
    )
    return _choose_by_hash(F.array(*variants), F.xxhash64(phrase, F.lit("style")))


def _generate_random_key(counter: Column) -> Column:
    hexadecimal = F.substring(F.sha2(counter.cast("string"), 256), 1, 60)
    base64 = F.base64(F.unhex(hexadecimal))
    alphanumeric = F.translate(base64, "+/", "")
    encodings = F.array(
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    )
    return _choose_by_hash(encodings, counter)


def _choose_by_hash(choices: Column, hash_value: Column) -> Column:
    return F.get(choices, F.pmod(hash_value, F.size(choices)).cast("int"))
