"""Information-theoretic PII sanitisation, using only built-in Spark functions.

Regexes detect the protected entities: e-mail and IP addresses, card and phone numbers. Masking them
is not enough when co-occurring terms, such as a name or a street, still identify them. Following
Sánchez and Batet (2016), these terms are found from corpus statistics. An entity that occurs in a
fraction p of the documents carries -log p bits of information, and a term's disclosure is its
pointwise mutual information (PMI) with the entity. A term above the disclosure threshold is
generalised to its stem (a short prefix), or redacted if the stem also exceeds the threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_union,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    format_string,
    inline,
    inline_outer,
    left,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from adtally.llm.columns import (
    let,
    text_outside_spans,
    materialize_to_storage,
    text_key,
    text_or_empty,
    array_sum,
)
from adtally.operators.joins import lookup_join, prefilter_by_keys

# Possessive quantifiers and look-behinds keep matching linear on long runs of letters or digits.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
KINDS = [*ENTITY_PATTERNS, TERM]

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_STEM_LETTERS = 3


def sanitise(docs: DataFrame, max_disclosure: float = 0.9) -> DataFrame:
    """Return `doc_id`, PII `spans` (`kind`, `start`, `end`, `replacement`) and sanitised `text`.

    A term is sanitised in a text if it discloses more than the fraction `max_disclosure` of the
    information of an entity in that text, so texts without entities are never changed. All entities
    are considered, even those in a single text. A term that only co-occurs with an entity discloses
    it fully, and is sanitised whether it is a name or just a rare word, since counts alone cannot
    distinguish the two.

    Span offsets are in code points and end-exclusive. Spans are sorted by start, then in `KINDS`
    order. They may overlap; a nested span has an empty replacement.

    A null text has no spans and stays null. Duplicate rows all count towards document frequencies
    and get the same result. The output has one row per input row.
    """
    texts = docs.select("doc_id", text_key().alias("key"), "text")
    entities = _find_entities(texts)
    entity_texts = _get_texts_with_entities(texts, entities)
    disclosing_terms = _find_disclosing_terms(texts, entity_texts, max_disclosure)
    entity_spans = entities.withColumn(
        "replacement", format_string("[%s]", upper("kind"))
    )
    spans = entity_spans.drop("value", "copies").unionByName(
        _find_term_spans(entity_texts, disclosing_terms)
    )

    outer_spans = F.filter("spans", lambda span: span["replacement"] != "")
    gaps = text_outside_spans(split("text", ""), outer_spans)
    segments = zip_with(
        gaps, outer_spans["replacement"], lambda gap, mask: concat_ws("", gap, mask)
    )
    text = when(col("spans").isNull(), col("text")).otherwise(array_join(segments, ""))
    return lookup_join(texts, _group_spans_by_text(spans), ["key"]).select(
        "doc_id", coalesce("spans", array()).alias("spans"), text.alias("text")
    )


def _find_entities(texts: DataFrame) -> DataFrame:
    """Return the valid entity matches per distinct text, with the text's row count as `copies`."""
    text = col("text")
    match_arrays = (
        _extract_matches(text, kind, pattern)
        for kind, pattern in ENTITY_PATTERNS.items()
    )
    matches_by_text = (
        texts.filter(text.rlike("[0-9@]"))
        .groupBy("key", concat(*match_arrays).alias("matches"))
        .agg(count("*").alias("copies"))
    )
    # With a non-outer generator, Spark would infer a filter that runs all patterns on every text.
    matches = _with_match_offsets(
        matches_by_text.select("key", "copies", inline_outer("matches"))
    )
    return materialize_to_storage(
        matches.filter(_is_valid(col("kind"), col("value"))), "entities"
    )


def _is_valid(kind: Column, value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).try_cast("long")

    digits = regexp_replace(value, "[^0-9]", "")
    passes_luhn = array_sum(transform(split(reverse(digits), ""), luhn_term)) % 10 == 0
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda x: x.try_cast("int") <= 255),
        )
        .when(kind == "card", length(digits).between(12, 19) & passes_luhn)
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(kind == "email")
    )


def _extract_matches(text: Column, kind: str, pattern: str) -> Column:
    """Extract each match's index (`number`), `value` and `advance` past the previous match's end."""

    def build_match_structs(gaps: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit(pattern), 0),
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                (length(gaps[index]) + length(value)).alias("advance"),
            ),
        )

    return let(split(text, pattern), build_match_structs)


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """Add `start` and `end` offsets from the running sum of `advance` per text and kind."""
    running_window = Window.partitionBy("key", "kind").orderBy("number")
    with_end = matches.withColumn("end", F.sum("advance").over(running_window))
    return with_end.withColumn("start", col("end") - length("value")).drop(
        "number", "advance"
    )


def _get_texts_with_entities(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the distinct texts that contain entities, with their entity groups (`circles`).

    Entities that occur in exactly the same texts are disclosed by the same terms. Grouping them
    avoids pairing every entity with every word in, for example, a heavily duplicated contact list.
    """
    is_number = col("kind").isin("card", "phone")
    normalised = when(is_number, regexp_replace("value", "[^0-9]", "")).otherwise(
        lower("value")
    )
    occurrences = entities.select(
        "key", "copies", "kind", normalised.alias("name")
    ).distinct()
    group_hash = bit_xor(xxhash64("key")).alias("circle")
    group = struct(group_hash, F.sum("copies").alias("holders"))
    entity_groups = occurrences.groupBy("kind", "name").agg(group.alias("circle"))
    groups_by_text = (
        lookup_join(
            occurrences,
            materialize_to_storage(entity_groups, "names"),
            ["kind", "name"],
        )
        .groupBy("key", "copies")
        .agg(collect_set("circle").alias("circles"))
    )
    joined = lookup_join(
        texts.drop("doc_id"), materialize_to_storage(groups_by_text, "circles"), ["key"]
    )
    return materialize_to_storage(
        joined.filter("circles is not null").distinct(), "exposed"
    )


def _stem(term: Column) -> Column:
    """Generalise a term to its prefix followed by `*`, or return null if it is too short."""
    stem = concat(left(term, lit(_STEM_LETTERS)), lit("*"))
    return when(length(term) > _STEM_LETTERS, stem)


def _explode_terms() -> Column:
    """Explode a text into one row per distinct term and per distinct stem."""
    tokens = regexp_extract_all(text_or_empty(), lit(_TERM_PATTERN), 0)
    terms = transform(array_distinct(tokens), lambda term: lower(term))
    with_stems = let(terms, lambda arr: array_union(arr, transform(arr, _stem)))
    return explode(with_stems).alias("term")


def _get_term_cooccurrences(entity_texts: DataFrame) -> DataFrame:
    terms = entity_texts.select("key", "copies", "circles", _explode_terms()).filter(
        "term is not null"
    )
    return terms.select("key", "copies", "term", inline("circles"))


def _find_disclosing_terms(
    texts: DataFrame, entity_texts: DataFrame, max_disclosure: float
) -> DataFrame:
    """Return each `term` that exceeds the disclosure threshold for an entity group (`circle`).

    `must_go` flags terms to redact: they have no stem, or the stem also exceeds the threshold.
    """
    cooccurrences = materialize_to_storage(
        _get_term_cooccurrences(entity_texts)
        .groupBy("circle", "holders", "term")
        .agg(F.sum("copies").alias("both")),
        "cooccurrences",
    )
    corpus_terms = prefilter_by_keys(
        texts.select(_explode_terms()),
        cooccurrences.select("term").distinct(),
        ["term"],
    )
    doc_frequencies = materialize_to_storage(
        corpus_terms.groupBy("term").agg(count("*").alias("users")), "terms"
    )
    information = log2(lit(texts.count()) / col("holders"))
    pmi = information + log2(col("both") / col("users"))
    term_stats = lookup_join(cooccurrences, doc_frequencies, ["term"])
    disclosing = term_stats.filter(pmi > max_disclosure * information)
    disclosing = materialize_to_storage(
        disclosing.select("circle", "term", _stem(col("term")).alias("stem")), "risky"
    )

    is_stem = col("term").endswith("*")
    stems = disclosing.filter(is_stem).select(
        "circle", "stem", lit(True).alias("stem_reveals")
    )
    should_redact = coalesce("stem_reveals", col("stem").isNull()).alias("must_go")
    joined = lookup_join(disclosing.filter(~is_stem), stems, ["circle", "stem"])
    return joined.select("circle", "term", should_redact)


def _find_term_spans(entity_texts: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    redaction_flags = (
        lookup_join(
            _get_term_cooccurrences(entity_texts), disclosing_terms, ["circle", "term"]
        )
        .filter("must_go is not null")
        .groupBy("key", "term")
        .agg(bool_or("must_go").alias("must_go"))
    )
    # Repartition before exploding: whole texts shuffle far less data than words with positions.
    matches = _extract_matches(col("text"), TERM, _TERM_PATTERN)
    words = entity_texts.repartition("key").select("key", inline(matches))
    terms = _with_match_offsets(words).withColumn("term", lower("value"))
    replacement = when(col("must_go"), "[REMOVED]").otherwise(_stem(col("term")))
    return (
        lookup_join(
            terms, materialize_to_storage(redaction_flags, "verdicts"), ["key", "term"]
        )
        .filter("must_go is not null")
        .select("key", "kind", "start", "end", replacement.alias("replacement"))
    )


def _group_spans_by_text(spans: DataFrame) -> DataFrame:
    """Collect each text's spans into a sorted array, dropping term spans nested in an entity."""
    sort_key = struct("start", array_position(lit(KINDS), col("kind")).alias("rank"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_nested = coalesce(F.max("end").over(preceding_window) >= col("end"), lit(False))
    replacement = (
        when(col("inside"), "").otherwise(col("replacement")).alias("replacement")
    )
    entry = struct(sort_key, struct("kind", "start", "end", replacement).alias("span"))
    return materialize_to_storage(
        spans.withColumn("inside", is_nested)
        .filter(~col("inside") | (col("kind") != TERM))
        .groupBy("key")
        .agg(sort_array(collect_list(entry))["span"].alias("spans")),
        "spans",
    )
