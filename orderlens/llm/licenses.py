"""Licence notice detection using a paragraph classifier, with predictions confirmed by template matching.

The classifier is a sparse multinomial logistic regression on binary word unigram and bigram features. It is trained
with MLlib and applied row by row using only SQL functions, so no text is shuffled and no Python runs on executors.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from orderlens.llm import license_templates
from orderlens.llm.expressions import nested_literal, let
from orderlens.runtime import materialize

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7
BACKGROUND_PARAGRAPHS = 2000
MAX_NGRAMS = 5000

# Split on a newline only after a sentence end or before a blank line, so hard-wrapped notices stay intact.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=\r?\n))"

# Corpus paragraphs containing these keywords might be notices, so they cannot be used as negative examples.
_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|rechte|droits|derechos|domain|permission|redistribut|proprietary|\bcc[ 0-]"

# Number of augmented variants per notice. Each also yields a negative example made of words sampled from the notice.
_NUM_VARIANTS = 4
# Longer paragraphs are still classified but are not sampled for training, which bounds the sample's size in bytes.
_MAX_EXAMPLE_LENGTH = 10_000

_TEMPERATURES = [2 ** (step / 4) for step in range(-8, 5)]
_UNKNOWN_OFFSETS = [step / 2 for step in range(-6, 7)]
_EPSILON = 1e-15


@dataclass(frozen=True)
class LicenseModel:
    """A trained licence classifier. Class 0 is ``unknown``.

    ``weights`` maps each n-gram with a non-zero coefficient to its per-class coefficients, most frequent n-gram first.
    """

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    template_pairs: Mapping[str, Sequence[Sequence[str]]]
    temperature: float = 1.0
    unknown_offset: float = 0.0


def train(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
) -> LicenseModel:
    """Train the classifier on each family's ``templates``, which default to the standard ones.

    The unknown class is trained on hard negatives, out-of-context words from notices, and a sample of at most
    ``background_paragraphs`` paragraphs from ``docs`` that contain no licence keywords. A quarter of the augmented and
    sampled examples is held out to calibrate the probabilities and the logit offset of the unknown class.
    """
    templates = license_templates.build_templates() if templates is None else templates
    classes = [UNKNOWN, *templates]
    notices = _build_labelled_examples(
        docs.sparkSession,
        [license_templates.build_negative_examples(), *templates.values()],
    )
    notice_rows = notices.select(
        "*", array_distinct(_bigrams(col("words"))).alias("pairs")
    ).collect()
    classes_per_word = Counter(
        word
        for word, _ in {(word, row.label) for row in notice_rows for word in row.words}
    )
    stop_words = sorted(
        word for word, count in classes_per_word.items() if count > len(classes) / 2
    )

    examples = _augment_notices(notices, stop_words).unionByName(
        _sample_background(docs, background_paragraphs)
    )
    is_held_out = (col("variant") > 0) & (
        pmod(xxhash64("grams", "variant"), lit(4)) == 0
    )
    examples = examples.select("label", "grams", is_held_out.alias("held_out"))
    # A single sorted file makes training deterministic. Its size is bounded by the templates and the sample.
    examples = materialize(
        examples.repartition(1).sortWithinPartitions(*examples.columns)
    )

    intercepts, weights = _fit(examples.where(~col("held_out")))
    bigrams = {
        family: [row.pairs for row in notice_rows if classes[row.label] == family]
        for family in templates
    }
    return _calibrated(
        LicenseModel(classes, intercepts, weights, bigrams), examples.where("held_out")
    )


def classify_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return one row per paragraph with ``doc_id``, 0-based ``paragraph_no``, ``paragraph``, and the prediction.

    ``family`` is the predicted class, ``probability`` its calibrated probability, and ``unknown_probability`` that of
    the unknown class. ``likeness`` is the highest fraction of a template's bigrams found in the paragraph, across that
    family's templates; it is null for ``unknown``. A null text is treated as one empty paragraph.
    """
    df = docs.select(
        "doc_id",
        posexplode_outer(_split_paragraphs()).alias("paragraph_no", "paragraph"),
    )
    df = df.withColumn("words", _words(col("paragraph")))
    logits = _logits(_grams(col("words")), model)
    df = df.withColumn(
        "chances", _softmax(logits, lit(model.temperature), lit(model.unknown_offset))
    )
    best_position = array_position("chances", array_max("chances")).cast("int")
    df = df.withColumn(
        "family",
        element_at(nested_literal(model.classes, "array<string>"), best_position),
    )

    templates = nested_literal(
        model.template_pairs, "map<string, array<array<string>>>"
    )[col("family")]

    def score_overlap(bigrams: Column) -> Column:
        return transform(
            templates,
            lambda tmpl: try_divide(size(array_intersect(bigrams, tmpl)), size(tmpl)),
        )

    return df.select(
        "doc_id",
        "paragraph_no",
        "paragraph",
        "family",
        array_max("chances").alias("probability"),
        col("chances")[0].alias("unknown_probability"),
        when(
            col("family") != UNKNOWN,
            array_max(let(_bigrams(col("words")), score_overlap)),
        ).alias("likeness"),
    )


def scan(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect licences, returning one row per distinct ``doc_id``. Rows with the same id, including null, are grouped.

    A paragraph's family is confirmed if it meets both thresholds. ``families`` lists the confirmed ones. ``license`` is
    the most probable of them, with its ``probability``, ``likeness`` and ``paragraph_no`` (the first on ties). If none
    is confirmed, as for null and empty texts, it is ``unknown`` and those columns are null. ``unconfirmed`` counts the
    paragraphs that were classified as notices but matched no template; these are worth reviewing manually.
    """
    is_predicted = (col("family") != UNKNOWN) & (col("probability") >= min_probability)
    is_confirmed = is_predicted & (coalesce("likeness", lit(0.0)) >= min_similarity)
    prediction = struct(
        (-col("probability")).alias("doubt"),
        "paragraph_no",
        "family",
        "probability",
        "likeness",
    )
    detections = (
        classify_paragraphs(docs, model)
        .groupBy("doc_id")
        .agg(
            F.min(when(is_confirmed, prediction)).alias("best"),
            sort_array(collect_set(when(is_confirmed, col("family")))).alias(
                "families"
            ),
            count_if(is_predicted & ~is_confirmed).alias("unconfirmed"),
        )
    )
    return detections.select(
        "doc_id",
        coalesce("best.family", lit(UNKNOWN)).alias("license"),
        "best.probability",
        "best.likeness",
        "best.paragraph_no",
        "families",
        "unconfirmed",
    )


def _build_labelled_examples(
    spark: SparkSession, texts_by_class: Sequence[Sequence[str]]
) -> DataFrame:
    classes = spark.range(0, 1, 1, 1).select(
        posexplode(nested_literal(texts_by_class, "array<array<string>>"))
    )
    texts = classes.select(col("pos").alias("label"), explode("col").alias("text"))
    return texts.select("label", _words(col("text")).alias("words"))


def _augment_notices(notices: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return each original notice (variant 0) plus variants with some ``stop_words`` dropped.

    Each variant also yields a negative example of words sampled from the notice, labelled as unknown.
    """
    variant, words = col("variant"), col("words")

    def is_sampled(position: Column) -> Column:
        return (variant > 0) & (pmod(xxhash64(words, variant, position), lit(4)) == 0)

    augmented = let(
        F.filter(words, lambda word, i: ~(word.isin(stop_words) & is_sampled(i))),
        _grams,
    )
    negative = F.filter(words, lambda _, i: is_sampled(i))
    examples = arrays_zip(
        array("label", lit(0)).alias("label"), array(augmented, negative).alias("grams")
    )
    variants = notices.withColumn(
        "variant", explode(sequence(lit(0), lit(_NUM_VARIANTS)))
    )
    return variants.select(variant, inline(examples))


def _sample_background(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample ordinary paragraphs as negatives. Documents are downsampled by hash first to keep the sort small."""
    sampled_docs = docs.where(
        pmod(xxhash64("doc_id", "text"), lit(max(docs.count(), 1))) < sample_size
    )
    paragraphs = sampled_docs.select(explode_outer(_split_paragraphs()).alias("text"))
    eligible = paragraphs.where(
        (length("text") <= _MAX_EXAMPLE_LENGTH) & ~col("text").rlike(_KEYWORD_PATTERN)
    )
    sample = eligible.distinct().orderBy(xxhash64("text")).limit(sample_size)
    ngrams = let(_words(col("text")), _grams).alias("grams")
    return sample.select(lit(1).alias("variant"), lit(0).alias("label"), ngrams)


def _fit(examples: DataFrame) -> tuple[list[float], dict[str, list[float]]]:
    """Fit intercepts and weights over the notices' n-grams, omitting those that the L1 penalty zeroes out."""
    counts = examples.select(
        "label", explode(array_distinct("grams")).alias("gram")
    ).groupBy("gram")
    counts = counts.agg(
        F.count("*").alias("everywhere"), count_if(col("label") > 0).alias("in_notices")
    )
    top_ngrams = (
        counts.where("in_notices > 1")
        .orderBy(desc("everywhere"), "gram")
        .limit(MAX_NGRAMS)
    )
    vocabulary = [row.gram for row in top_ngrams.collect()]

    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    ).transform(examples)
    lr_model = LogisticRegression(
        family="multinomial",
        regParam=2e-4,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=60,
    ).fit(vectors)
    coefficients = lr_model.coefficientMatrix.toArray().T.round(4).tolist()
    weights = {
        ngram: values
        for ngram, values in zip(vocabulary, coefficients, strict=True)
        if any(values)
    }
    return lr_model.interceptVector.toArray().tolist(), weights


def _calibrated(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Grid-search the temperature and unknown-class offset that minimize log loss on the held-out examples.

    Labels are smoothed as in Platt (1999); otherwise perfectly separable examples would make the model overconfident.
    """
    grid = (
        held_out.select("label", _logits(col("grams"), model).alias("logits"))
        .groupBy("label", "logits")
        .count()
        .withColumn(
            "doubt", 1 / (F.sum("count").over(Window.partitionBy(col("label") > 0)) + 2)
        )
        .withColumn(
            "temperature", explode(nested_literal(_TEMPERATURES, "array<double>"))
        )
        .withColumn(
            "offset", explode(nested_literal(_UNKNOWN_OFFSETS, "array<double>"))
        )
    )
    probs = _softmax(col("logits"), col("temperature"), col("offset"))
    smoothing = col("doubt")
    log_lik = let(
        probs[col("label")],
        lambda p: (1 - smoothing) * log(p + _EPSILON)
        + smoothing * log(1 - p + _EPSILON),
    )
    loss = F.sum(-col("count") * log_lik)
    losses = grid.groupBy("temperature", "offset").agg(F.round(loss, 6).alias("loss"))
    best = losses.orderBy("loss", "temperature", "offset").first()
    return (
        replace(model, temperature=best.temperature, unknown_offset=best.offset)
        if best
        else model
    )


def _split_paragraphs() -> Column:
    return split(coalesce("text", lit("")), _PARAGRAPH_BREAK)


def _words(text: Column) -> Column:
    return regexp_extract_all(
        F.replace(lower(text), lit("licenc"), lit("licens")), lit(r"[\p{L}\p{N}]+"), 0
    )


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return transform(next_words, lambda word, i: concat(words[i], lit(" "), word))


def _grams(words: Column) -> Column:
    return concat(words, _bigrams(words))


def _logits(ngrams: Column, model: LicenseModel) -> Column:
    """Compute per-class logits. N-grams are prefiltered with a hash set because Spark map lookups are linear scans."""
    weights = nested_literal(model.weights, "map<string, array<double>>")
    in_vocab = array_distinct(
        F.filter(ngrams, lambda ngram: ngram.isin(list(model.weights)))
    )
    intercepts = nested_literal(model.intercepts, "array<double>")
    return aggregate(
        in_vocab,
        intercepts,
        lambda acc, ngram: zip_with(acc, weights[ngram], lambda a, b: a + b),
    )


def _softmax(logits: Column, temperature: Column, unknown_offset: Column) -> Column:
    def exponentiate(scaled: Column) -> Column:
        return let(
            array_max(scaled),
            lambda max_logit: transform(scaled, lambda value: exp(value - max_logit)),
        )

    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda a, b: a + b)
        return let(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    scaled = transform(
        logits,
        lambda logit, i: logit / temperature + (i == 0).cast("int") * unknown_offset,
    )
    return let(let(scaled, exponentiate), normalize)
