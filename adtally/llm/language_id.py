"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split, left to right, into the longest phrases found in a language's reference
text. A better-matching reference yields fewer phrases: the phrase count times the logarithm of the
reference length estimates the cross entropy. Longest matches are found with suffix automata.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    row_number,
    substring,
    xxhash64,
)

from adtally.llm.batches import slices_by_size, values
from adtally.llm.columns import text_or_empty, sample_per_group
from adtally.llm.suffix_automaton import SuffixAutomaton, build_automaton

UNDETERMINED = "und"

_ASCII_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PARSE_BATCH_BYTES = 8 << 20
_LANE_BYTES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, built from the UTF-8 bytes of its reference text."""

    automata: dict[str, SuffixAutomaton]


def fit(
    labelled_df: DataFrame,
    rows_per_language: int = 1000,
    language_bytes: int = 60_000,
    total_bytes: int = 1_000_000,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Each language's reference text is a hash-based sample of its distinct texts, limited to
    `rows_per_language` texts and `language_bytes` bytes. All languages share a budget of
    `total_bytes`, which caps the model size at 68 * `total_bytes` bytes.
    """
    texts_df = labelled_df.select(
        "lang", "text", xxhash64("text").alias("draw")
    ).dropna()
    distinct_df = (
        texts_df.filter(col("text").rlike(r"\p{L}"))
        .select("lang", "draw", octet_length("text").alias("size"))
        .distinct()
    )
    sizes_df = sample_per_group(distinct_df, "lang", col("draw"), 2 * rows_per_language)
    max_bytes = min(
        language_bytes,
        total_bytes // max(sizes_df.select("lang").distinct().count(), 1),
    )
    # Sort long texts last so that a single text does not fill the budget when others are available.
    lang_window = Window.partitionBy("lang").orderBy(
        col("size") > max_bytes // 16, "draw"
    )
    selected_df = (
        sizes_df.withColumn("turn", row_number().over(lang_window))
        .filter(col("turn") <= rows_per_language)
        .withColumn("before", F.sum("size").over(lang_window) - col("size"))
        .filter(col("before") < max_bytes)
    )
    excerpt = substring("text", lit(1), (max_bytes - col("before")).cast("int"))
    sample_df = texts_df.join(broadcast(selected_df), ["lang", "draw"]).select(
        "lang", "turn", excerpt
    )
    references = {}
    for lang, _, text in sorted(sample_df.distinct().collect()):
        references[lang] = references.get(lang, b" ") + normalise(text)[1:]
    automata = {
        lang: build_automaton(text[:max_bytes]) for lang, text in references.items()
    }
    return LanguageModel(automata)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full text, in one pass without a shuffle.

    Returns `doc_id`, `lang_pred`, `score` and `bits_per_byte` for every input row. The score, from
    0 to 1, is the predicted language's normalised likelihood, where each additional phrase reduces
    the likelihood by a factor of e. Ties go to the language that sorts first. Null texts and texts
    without letters get `und` with score 0, as do all texts if the model is empty.
    """
    languages = sorted(model.automata)
    automata_bc = docs.sparkSession.sparkContext.broadcast(
        [tuple(model.automata[x]) for x in languages]
    )

    @arrow_udf("struct<lang_pred: string, score: double, bits_per_byte: double>")
    def predict_udf(texts: pa.Array) -> pa.Array:
        automata = [SuffixAutomaton(*arrays) for arrays in automata_bc.value]
        normalised = (
            normalise(text.decode(errors="replace")) for text in values(texts)
        )
        return _predict(
            pa.array(normalised, pa.large_binary(), size=len(texts)),
            languages,
            automata,
        )

    predictions_df = docs.select(
        "doc_id", predict_udf(text_or_empty().cast("binary")).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def normalise(text: str) -> bytes:
    """Return lowercase words delimited by single spaces, or empty bytes if there are no letters."""
    if not any(map(str.isalpha, text)):
        return b""
    return b" ".join(
        [b"", *text.lower().encode().translate(_ASCII_TO_SPACE).split(), b""]
    )


def count_phrases(texts: pa.Array, automaton: SuffixAutomaton) -> np.ndarray:
    """Count the phrases in each text. A byte missing from the reference counts as one phrase."""
    codes, table = _build_transition_table(automaton)
    start_state_limit = (codes.max() + 1) ** 2
    counts = []
    for rows in slices_by_size(texts, _PARSE_BATCH_BYTES):
        # References never contain a NUL byte, so appending one resets the state between texts.
        buffer = np.frombuffer(b"\0".join([*texts[rows].to_pylist(), b""]), np.uint8)
        lanes = np.pad(buffer, (0, -len(buffer) % _LANE_BYTES)).reshape(-1, _LANE_BYTES)
        is_phrase_start = (
            _run_automaton(table, codes.astype(np.uint8)[lanes.T.copy()])
            < start_state_limit
        ).T.ravel()
        offsets = np.append(0, np.flatnonzero(buffer == 0)[:-1] + 1)
        counts.append(
            np.add.reduceat(is_phrase_start[: len(buffer)], offsets, dtype=np.int32) - 1
        )
    return np.concatenate(counts)


def _predict(
    texts: pa.Array, languages: list[str], automata: list[SuffixAutomaton]
) -> pa.Array:
    sizes = np.fromiter(map(len, values(texts)), np.int64)
    lang_idx = np.full(len(texts), len(languages))
    score = np.zeros(len(texts))
    bits = np.zeros(len(texts))
    if automata:
        phrase_bits = np.log2([[automaton.length.max() + 1] for automaton in automata])
        costs = phrase_bits * [
            count_phrases(texts, automaton) for automaton in automata
        ]
        bits = costs.min(axis=0)
        lang_idx = np.where(sizes > 0, costs.argmin(axis=0), lang_idx)
        score = np.where(
            sizes > 0, 1 / np.exp((bits - costs) / phrase_bits.max()).sum(axis=0), 0.0
        )
    columns = {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(lang_idx),
        "score": pa.array(score),
        "bits_per_byte": pa.array(
            bits / np.maximum(sizes, 1), mask=lang_idx == len(languages)
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _build_transition_table(
    automaton: SuffixAutomaton,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-code lookup and a flat table where `table[state + code]` is the next state.

    The first rows, one per code, are extra states indicating that the byte started a new phrase.
    All missing transitions lead to these states. Code 0 represents any unknown byte.
    """
    alphabet = np.unique(automaton.symbol)
    n_codes = len(alphabet) + 1
    codes = np.zeros(256, np.int32)
    codes[alphabet] = np.arange(1, n_codes)
    out_degrees = np.diff(automaton.first_edge)
    table = np.tile(np.arange(n_codes, dtype=np.int32), (n_codes + len(out_degrees), 1))
    sources = np.repeat(np.arange(len(out_degrees)), out_degrees)
    table[n_codes + sources, codes[automaton.symbol]] = n_codes + automaton.target
    table[1:n_codes] = table[table[n_codes, 1:]]
    table *= n_codes
    return codes, table.ravel()


def _run_automaton(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the state after each byte of a text split into lanes (the columns of `codes`).

    A vectorized first pass assumes that every lane starts a new phrase. A second pass reruns each
    lane from the previous lane's final state until it converges with the first pass. If a lane
    never converges, as with periodic text, the few lanes after it are corrected byte by byte.
    """
    n_steps, n_lanes = codes.shape
    states = np.empty((n_steps, n_lanes), np.int32)
    state = np.zeros(n_lanes, np.int32)
    for step in range(n_steps):
        state = states[step] = table.take(state + codes[step])

    active_lanes = np.arange(1, n_lanes)
    state = states[-1, :-1].copy()
    for step in range(n_steps):
        state = table.take(state + codes[step, active_lanes])
        differs = state != states[step, active_lanes]
        active_lanes = active_lanes[differs]
        state = state[differs]
        if not len(active_lanes):
            break
        states[step, active_lanes] = state

    table_view, codes_view, states_view = map(memoryview, (table, codes, states))
    for unconverged_lane in active_lanes.tolist():
        current_state = states_view[n_steps - 1, unconverged_lane]
        for position in range((unconverged_lane + 1) * n_steps, n_lanes * n_steps):
            lane, step = divmod(position, n_steps)
            current_state = table_view[current_state + codes_view[step, lane]]
            if current_state == states_view[step, lane]:
                break
            states_view[step, lane] = current_state
    return states
