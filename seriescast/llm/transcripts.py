"""Convert plain-text transcripts to a canonical chat format, using a hidden Markov model (HMM) to infer speaker roles.

A line's hidden state is its speaker's role and whether it starts a turn. The observations are its speaker marker, if
one is detected, and its formatting. Because the whole transcript is decoded at once, a line such as "Note: ..." stays
in its turn, an unknown name gets its role from the turn order, and a turn can be detected even without its marker.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm import arrays
from seriescast.llm.frames import let
from seriescast.operators.grouped import register_pickle_by_value
from seriescast.sources.scratch import materialize

ROLES = ("system", "user", "assistant")
#: The ChatML delimiters of a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# State 2r starts a turn of role r, and state 2r + 1 continues it.
_N_STATES = 2 * len(ROLES)
_SPEAKER_NAME_PATTERN = r"\p{L}[\p{L}\p{N}]{0,19}"
# Matches "User:", "**User:**", "### User", "[user]" and "<|user|>", including the trailing space.
_SPEAKER_MARKER_PATTERN = rf"^(?:{_SPEAKER_NAME_PATTERN}:(?= |$)|\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)|#{{1,4}} {_SPEAKER_NAME_PATTERN}(?::|$)|\[{_SPEAKER_NAME_PATTERN}\]:?|<\|{_SPEAKER_NAME_PATTERN}\|>) ?"
_FEATURES = ("speaker", "entrance", "layout", "length")
_SMOOTHING = 0.01


@dataclass(frozen=True)
class _HiddenMarkovModel:
    """HMM parameters as log probabilities by state. The last row of ``transitions`` is the initial state distribution,
    and the last rows of ``emissions``, one per feature, cover out-of-vocabulary symbols (those not in ``symbols``).
    """

    symbols: list[str]
    emissions: np.ndarray
    transitions: np.ndarray

    def likeliest_states(self, transcripts: pa.ListArray) -> pa.ListArray:
        """Return the most likely state sequences using the Viterbi algorithm, vectorized across transcripts."""
        lengths = transcripts.value_lengths().fill_null(0).to_numpy()
        offsets = arrays.lengths_to_offsets(lengths)
        n_features = len(_FEATURES)
        symbol_ids = pc.index_in(
            transcripts.flatten().flatten(), pa.array(self.symbols, pa.string())
        )
        symbol_ids = symbol_ids.fill_null(-1).to_numpy().reshape(-1, n_features)
        scores = self.emissions[
            np.where(
                symbol_ids < 0, len(self.symbols) + np.arange(n_features), symbol_ids
            )
        ].sum(axis=1)

        positions = arrays.concat_ranges(0, lengths)
        order = np.argsort(positions, kind="stable")
        steps = [order[group] for group in arrays.iter_group_slices(positions[order])][
            1:
        ]
        scores[positions == 0] += self.transitions[-1]
        backpointers = np.zeros(scores.shape, np.int8)
        for lines in steps:
            path_scores = scores[lines - 1, :, None] + self.transitions[:-1]
            backpointers[lines] = path_scores.argmax(axis=1)
            scores[lines] += path_scores.max(axis=1)
        states = scores.argmax(axis=1).astype(np.int32)
        for lines in reversed(steps):
            states[lines - 1] = backpointers[lines, states[lines]]
        return arrays.to_list_array(states, offsets)


@dataclass(frozen=True)
class TranscriptModel:
    """A fitted model of role transitions and line features."""

    chain: _HiddenMarkovModel

    @classmethod
    def train(
        cls, labelled: DataFrame, max_symbols: int = 2_000, min_count: int = 5
    ) -> TranscriptModel:
        """Fit the model on all transcripts in ``labelled``, whose ``turns`` are arrays of ``role`` and raw ``text``.

        The vocabulary keeps the ``max_symbols`` most frequent symbols that occur at least ``min_count`` times. The rest,
        such as rare names, are pooled to model unseen symbols. Turns with no text or a role outside ``ROLES`` are skipped.
        Counts start from a weak prior that each role is marked by its own name, so an empty table is valid input.
        """

        def get_line_states(turn: Column) -> Column:
            start_state = (
                2 * F.array_position(F.lit(list(ROLES)), turn["role"]) - 2
            ).cast("int")
            non_blank = F.filter(_split(turn["text"]), lambda line: line.rlike(r"\S"))
            return F.transform(
                non_blank, lambda _, index: start_state + F.least(index, F.lit(1))
            )

        valid_turns = F.filter(
            "turns", lambda turn: turn["role"].isin(*ROLES) & turn["text"].isNotNull()
        )
        turns = labelled.select(valid_turns.alias("turns"))
        lines = turns.select(
            _extract_observations(F.array_join("turns.text", "\n")).alias("symbols"),
            F.flatten(F.transform("turns", get_line_states)).alias("state"),
        )
        previous = F.slice(
            F.array_prepend("state", _N_STATES), 1, F.size("state")
        ).alias("previous")
        lines = lines.select(F.inline(F.arrays_zip("symbols", "state", previous)))
        observations = lines.select(
            "previous", "state", F.posexplode("symbols").alias("feature", "symbol")
        )
        counts = materialize(
            observations.groupBy(*observations.columns).count(), "line-counts"
        )

        totals = (
            counts.groupBy("symbol")
            .agg(F.sum("count").alias("n"))
            .where(F.col("n") >= min_count)
        )
        top_symbols = [
            row.symbol
            for row in totals.orderBy(F.desc("n"), "symbol").take(max_symbols)
        ]
        symbols = sorted(
            {*top_symbols, "speaker=", *(f"speaker={role}" for role in ROLES)}
        )
        pooled = counts.withColumn(
            "symbol", F.when(F.col("symbol").isin(symbols), F.col("symbol"))
        )
        return cls(
            _estimate_hmm(
                symbols,
                pooled.groupBy(*observations.columns).agg(F.sum("count")).collect(),
            )
        )

    def format(self, transcripts: DataFrame) -> DataFrame:
        """Parse each row's full ``transcript``, adding or replacing ``turns`` and their ChatML rendering, ``chat``.

        Each turn has a ``role`` and a ``text`` stripped of its marker and surrounding whitespace. A null or blank
        transcript has no turns and an empty chat. Ties between equally likely decodings go to the earlier ``ROLES``.
        """
        hmm = self.chain

        @F.arrow_udf("array<int>")
        def viterbi(symbols: pa.Array) -> pa.Array:
            return hmm.likeliest_states(symbols)

        text = F.coalesce("transcript", F.lit(""))
        # Spark cannot run a Python UDF inside higher-order functions. The explode and the nondeterministic flag
        # stop the optimizer from collapsing these three projections.
        observations = transcripts.withColumn(
            "turns", F.explode(F.array(_extract_observations(text)))
        )
        decoded = observations.withColumn(
            "turns", viterbi.asNondeterministic()("turns")
        )
        return decoded.withColumn(
            "turns", _split_turns(text, F.col("turns"))
        ).withColumn("chat", render_chatml("turns"))


def render_chatml(turns: Column | str) -> Column:
    """Render turns as ChatML. Delimiters inside the text are escaped with a space to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<(?=\|im_(?:start|end)\|>)", "< ")
        return F.concat(
            F.lit(TURN_START), turn["role"], F.lit("\n"), text, F.lit(f"{TURN_END}\n")
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _split(text: Column) -> Column:
    return F.split(text, r"\r\n|\n|\r")


def _non_blank_lines(text: Column) -> Column:
    """Return the non-blank lines as structs of ``content`` and line ``number``."""
    numbered = F.transform(
        _split(text),
        lambda line, number: F.struct(line.alias("content"), number.alias("number")),
    )
    return F.filter(numbered, lambda line: line["content"].rlike(r"\S"))


def _extract_observations(text: Column) -> Column:
    """Return the observation symbols of each non-blank line, one per feature.

    ``entrance`` is the speaker's rank by first appearance, which keeps the roles of unknown names consistent.
    ``layout`` encodes whether the line follows a blank line, whether the transcript has any blank lines, and whether
    the line's marker is absent, matches the style of the transcript's first marker, or uses a different style.
    """

    def parse_marker(line: Column) -> Column:
        marker = F.rtrim(F.regexp_extract(line["content"], _SPEAKER_MARKER_PATTERN, 0))
        with_speaker = line.withField(
            "speaker", F.lower(F.regexp_extract(marker, _SPEAKER_NAME_PATTERN, 0))
        )
        return with_speaker.withField(
            "style", F.regexp_replace(marker, _SPEAKER_NAME_PATTERN, "_")
        )

    def with_context(lines: Column) -> Column:
        style = F.get(F.array_remove(lines["style"], ""), 0)
        has_blank_lines = F.array_max(lines["number"]) - F.array_min(
            lines["number"]
        ) >= F.size(lines)
        speakers = F.array_remove(lines["speaker"], "")
        # A first speaker who never speaks again is treated as a preamble (e.g. a system prompt) and is not ranked.
        first_speaker_recurs = F.array_contains(
            F.slice(speakers, 2, F.size(speakers)), F.get(speakers, 0)
        )
        speaker_order = F.slice(
            F.array_distinct(speakers),
            F.when(first_speaker_recurs, 1).otherwise(2),
            len(ROLES),
        )
        return F.struct(
            lines.alias("lines"),
            style.alias("style"),
            has_blank_lines.alias("spaced"),
            speaker_order.alias("cast"),
        )

    def encode_lines(context: Column) -> Column:
        def encode_line(line: Column, index: Column) -> Column:
            after_blank = (
                line["number"] - F.get(context["lines"], index - 1)["number"] > 1
            )
            style_matches = F.when(
                line["style"] != "", line["style"] == context["style"]
            )
            values = (
                line["speaker"],
                F.array_position(context["cast"], line["speaker"]),
                F.array(after_blank, context["spaced"], style_matches),
                F.floor(F.log2(F.length(line["content"]))),
            )
            symbols = (
                F.concat(F.lit(f"{name}="), value.cast("string"))
                for name, value in zip(_FEATURES, values)
            )
            return F.array(*symbols)

        return F.transform(context["lines"], encode_line)

    return let(
        let(F.transform(_non_blank_lines(text), parse_marker), with_context),
        encode_lines,
    )


def _split_turns(text: Column, states: Column) -> Column:
    """Split a transcript into turns at each non-blank line whose state starts a turn."""

    def build_turns(parts: Column) -> Column:
        def build_turn(turn_start: Column, next_start: Column) -> Column:
            start = turn_start["line"]["number"]
            stop = F.coalesce(next_start["line"]["number"], F.size(parts["lines"]))
            raw_text = F.array_join(
                F.slice(parts["lines"], start + 1, stop - start), "\n"
            )
            clean_text = F.btrim(
                F.regexp_replace(raw_text, rf"(?m)\A{_SPEAKER_MARKER_PATTERN}", ""),
                F.lit(" \t\n"),
            )
            return F.struct(
                F.lit(list(ROLES))[F.shiftright(turn_start["state"], 1)].alias("role"),
                clean_text.alias("text"),
            )

        return F.zip_with(
            parts["openings"],
            F.slice(parts["openings"], 2, F.size(parts["openings"])),
            build_turn,
        )

    decoded = F.arrays_zip(_non_blank_lines(text).alias("line"), states.alias("state"))
    turn_starts = F.filter(decoded, lambda line: line["state"] % 2 == 0)
    return let(
        F.struct(turn_starts.alias("openings"), _split(text).alias("lines")),
        build_turns,
    )


def _estimate_hmm(symbols: list[str], counts: list) -> _HiddenMarkovModel:
    """Estimate the HMM from counts by previous state, state, feature and symbol (null if out of vocabulary)."""
    symbol_ids = {symbol: index for index, symbol in enumerate(symbols)}
    emissions = np.full((len(symbols) + len(_FEATURES), _N_STATES), _SMOOTHING)
    # A turn can start from any state, but can only continue from a line with the same role.
    transitions = np.zeros((_N_STATES + 1, _N_STATES))
    for start_state, role in zip(range(0, _N_STATES, 2), ROLES):
        transitions[:, start_state] = transitions[
            start_state : start_state + 2, start_state + 1
        ] = 1
        emissions[symbol_ids[f"speaker={role}"], start_state] = emissions[
            symbol_ids["speaker="], start_state + 1
        ] = 1
    for previous, state, feature, symbol, count in counts:
        emissions[symbol_ids.get(symbol, len(symbols) + feature), state] += count
        transitions[previous, state] += count * (feature == 0)

    features = np.array([*(symbol.partition("=")[0] for symbol in symbols), *_FEATURES])
    for feature in _FEATURES:
        emissions[features == feature] /= emissions[features == feature].sum(axis=0)
    with np.errstate(divide="ignore"):
        return _HiddenMarkovModel(
            symbols,
            np.log(emissions),
            np.log(transitions / transitions.sum(axis=1, keepdims=True)),
        )


register_pickle_by_value(__name__)
