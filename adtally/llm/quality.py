"""Quality rules by distribution divergence, in built-in functions only.

Prose in one language uses its classes of characters and its most common words in steady shares.
Shouting, markup, tables and keyword lists do not. A document is compared with the histograms of
trusted text by Jensen-Shannon distance, which runs from 0 (equal) to 1 (nothing in common).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from adtally.llm.columns import let, text_or_empty, array_sum, row_struct, split_words

# Classes of characters, apart from white space and lower-case letters, which make up the rest.
_RARE_CLASSES = {
    "capital": r"[\p{Lu}\p{Lt}]",
    "caseless": r"[\p{Lo}\p{Lm}\p{M}]",
    "digit": r"\p{N}",
    "punctuation": r"[\p{P}&&[^#*%&!_]]",
    "symbol": r"[\p{S}#*%&!_]",
    "unprintable": r"[\p{C}\p{Z}]",
}
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class LanguageReference:
    """The shares of the character classes and of the common words in one language.

    A reference that is not `shared` serves only the documents of its own `lang`.
    """

    lang: str
    characters: list[float]
    words: dict[str, float]
    shared: bool = True


@dataclass(frozen=True)
class QualityRules:
    """What a document has to meet.

    A histogram of n items in b bins diverges from its source by about b / 5n by chance alone.
    So `noise` * b / n is added to the square of each limit, and a histogram of fewer items than
    its guard is not judged at all. Chance can only scatter the common words that a text has, so one
    with fewer of them than the reference gets that much less of the allowance for words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.27
    max_word_distance: float = 0.22
    guard_chars: int = 200
    guard_words: int = 50
    noise: float = 0.22


def fit_references(
    trusted: DataFrame, common_words: int = 20, min_words: int = 1000
) -> list[LanguageReference]:
    """Count one reference per `lang` over every distinct `text` of `trusted`.

    Rows without a language, and languages of under `min_words` words, give none. Only the
    histograms are collected.
    """
    texts = trusted.select("lang", "text").dropna().distinct()
    counts = (
        texts.select("lang", explode(split_words(col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    common = (
        counts.withColumn("rank", rank)
        .filter(col("rank") <= common_words)
        .groupBy("lang")
        .agg(map_from_entries(collect_list(struct("word", "count"))).alias("words"))
    )
    sizes = counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    word_chars = F.length(regexp_replace("text", r"\s+", ""))
    class_sums = [
        F.sum(col("classes")[index]) for index in range(len(_RARE_CLASSES) + 2)
    ]
    classes = (
        texts.select(
            "lang", _count_char_classes(col("text"), word_chars).alias("classes")
        )
        .groupBy("lang")
        .agg(array(*class_sums).alias("classes"))
    )
    large_enough = sizes.filter(col("n_words") >= min_words)
    languages = large_enough.join(common, "lang").join(classes, "lang")
    return [
        LanguageReference(
            row.lang,
            [count / sum(row.classes) for count in row.classes],
            {word: count / row.n_words for word, count in sorted(row.words.items())},
        )
        for row in languages.orderBy(desc("n_words"), "lang").collect()
    ]


def evaluate_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Measure and judge every document, in one pass without a shuffle.

    Beside `doc_id` the result has `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that
    repeat an earlier one), `n_repeat_words` (words in three-word windows that occur twice),
    `base_failed` (too short or too repetitive), `kept`, and `char_distance` and `word_distance` to
    the nearest reference, so that a wrong or null `lang` costs no document its place.

    A null text counts as empty: it has zero counts and null distances, and fails. Documents whose
    `lang` has no reference are held against the shared ones. Only without any do the base rules
    decide alone. Texts are read whole, repeated rows are judged alike, and no rows give no rows.
    """
    return _with_quality_checks(docs, col("doc_id"), references, rules)


def filter_by_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The rows of `docs` that `judge` keeps."""
    return (
        _with_quality_checks(docs, row_struct(), references, rules)
        .filter("kept")
        .select("row.*")
    )


def _with_quality_checks(
    docs: DataFrame,
    carried: Column,
    references: list[LanguageReference],
    rules: QualityRules,
) -> DataFrame:
    text = text_or_empty()
    measures = transform(
        array(split_words(text)),
        lambda words: _compute_metrics(text, words, references),
    )
    # As a generator's output, the measures are not copied into filters that use them.
    measured = docs.select(
        carried, "lang", F.length(text).alias("length"), inline(measures)
    )

    def strays(
        distance: str, limit: float, bins: Column, items: Column, guard: int
    ) -> Column:
        allowed = sqrt(limit**2 + try_divide(rules.noise * bins, items))
        return (items >= guard) & coalesce(col(distance) > allowed, lit(False))

    n_words = col("n_words")
    length = col("length")
    char_bins = lit(len(_RARE_CLASSES) + 2)
    word_bins = col("coverage") * max(
        (len(each.words) for each in references), default=0
    )
    diverges = strays(
        "char_distance", rules.max_char_distance, char_bins, length, rules.guard_chars
    ) | strays(
        "word_distance", rules.max_word_distance, word_bins, n_words, rules.guard_words
    )
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | repetitive
    verdicts = {"base_failed": base_failed, "kept": ~base_failed & ~diverges}
    return measured.withColumns(verdicts).drop("lang", "length", "coverage")


def _compute_metrics(
    text: Column, words: Column, references: list[LanguageReference]
) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    dup_lines = let(lines, lambda bound: F.size(bound) - F.size(array_distinct(bound)))

    def measures(word_chars: Column, word_fit: Column) -> Column:
        char_distance = lit(None).cast("double")
        if references:
            char_distance = _char_distance(
                _count_char_classes(text, word_chars), references
            )
        return struct(
            F.size(words).cast("long").alias("n_words"),
            word_chars.alias("word_chars"),
            regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            dup_lines.cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            when(word_chars > 0, char_distance).alias("char_distance"),
            when(word_chars > 0, word_fit["distance"]).alias("word_distance"),
            word_fit["coverage"].alias("coverage"),
        )

    no_fit = lit(None).cast("struct<distance: double, coverage: double>")
    fit = _word_fit(words, references) if references else no_fit
    size = F.length(array_join(words, "")).cast("long")
    return let(
        size,
        lambda word_chars: let(fit, lambda word_fit: measures(word_chars, word_fit)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows by hash, so that equal ones are neighbours, and count the words in those."""

    def window(start: Column) -> Column:
        content = xxhash64(*(words[start + step] for step in range(_REPEAT_WINDOW)))
        return struct(content.alias("content"), start.alias("start"))

    def repeated(windows: Column) -> Column:
        return F.filter(
            windows,
            lambda each, index: (each["content"] == get(windows, index - 1)["content"])
            | (each["content"] == get(windows, index + 1)["content"]),
        )

    starts = sequence(lit(0), F.size(words) - _REPEAT_WINDOW)
    covered = transform(
        let(sort_array(transform(starts, window)), repeated),
        lambda each: sequence(each["start"], each["start"] + (_REPEAT_WINDOW - 1)),
    )
    count = F.size(array_distinct(flatten(covered)))
    return when(F.size(words) >= _REPEAT_WINDOW, count).otherwise(0)


def _count_char_classes(text: Column, word_chars: Column) -> Column:
    """White space, lower-case letters and the rare classes, which are searched in what is left."""

    def counts(rare: Column) -> Column:
        found = [regexp_count(rare, lit(pattern)) for pattern in _RARE_CLASSES.values()]
        return array(F.length(text) - word_chars, word_chars - F.length(rare), *found)

    return let(regexp_replace(text, r"[a-z\s\p{Ll}]+", ""), counts)


def _get_applicable_histograms(
    references: list[LanguageReference],
    histogram: Callable[[LanguageReference], Column],
) -> Column:
    """The histograms of the shared references and of the one for the document's own `lang`."""
    histograms = (
        (
            histogram(each)
            if each.shared
            else when(col("lang") == each.lang, histogram(each))
        )
        for each in references
    )
    return array_compact(array(*histograms))


def _char_distance(counts: Column, references: list[LanguageReference]) -> Column:
    def shares(bound: Column) -> Column:
        return let(
            array_sum(bound), lambda size: transform(bound, lambda count: count / size)
        )

    expected = _get_applicable_histograms(
        references, lambda reference: lit(reference.characters)
    )
    return let(
        let(counts, shares),
        lambda own: array_min(
            transform(expected, lambda other: js_distance(own, other))
        ),
    )


def _word_fit(words: Column, references: list[LanguageReference]) -> Column:
    """The least `distance`, and the best `coverage`: common words found over expected, up to 1.

    Each language has a bin for every one of its common words, and one for all other words.
    """

    def shares(common: Column) -> Column:
        def entry(word: Column) -> Column:
            count = F.size(common) - F.size(array_remove(common, word))
            return struct(word, count / F.size(words))

        return map_from_entries(transform(array_distinct(common), entry))

    def with_rest(bins: Column) -> Column:
        return array_append(bins, 1 - array_sum(bins, "double"))

    def compared(found: Column, usual: Column) -> Column:
        return struct(
            js_distance(with_rest(found), with_rest(usual)).alias("distance"),
            (array_sum(found, "double") / array_sum(usual, "double")).alias("coverage"),
        )

    def fit(own: Column, other: Column) -> Column:
        bins = transform(map_keys(other), lambda word: coalesce(own[word], lit(0.0)))
        return let(bins, lambda found: compared(found, map_values(other)))

    def best(fits: Column) -> Column:
        return struct(
            array_min(fits["distance"]).alias("distance"),
            least(array_max(fits["coverage"]), lit(1.0)).alias("coverage"),
        )

    vocabulary = sorted({word for reference in references for word in reference.words})
    expected = _get_applicable_histograms(
        references, lambda r: map_from_arrays(lit([*r.words]), lit([*r.words.values()]))
    )
    return let(
        let(F.filter(words, lambda word: word.isin(vocabulary)), shares),
        lambda own: let(transform(expected, lambda other: fit(own, other)), best),
    )


def js_distance(first: Column, second: Column) -> Column:
    """The Jensen-Shannon distance, to base 2, between two arrays of shares that each sum to 1."""

    def shared(p: Column, q: Column) -> Column:
        both = p * log2(p / (p + q)) + q * log2(q / (p + q))
        return when((p > 0) & (q > 0), both).otherwise(0.0)

    divergence = 1 + array_sum(zip_with(first, second, shared), "double") / 2
    return sqrt(greatest(divergence, lit(0.0)))
