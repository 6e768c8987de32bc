"""An edit distance threshold check, built from native expressions, that usually avoids the quadratic computation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_position,
    array_repeat,
    call_function,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    levenshtein,
    lit,
    nvl,
    octet_length,
    regexp_replace,
    repeat,
    replace,
    shiftright,
    size,
    split,
    substring,
    try_divide,
    when,
    zip_with,
)

from tallyfit.functions.columns import let

_CONTEXT_WORDS = 6
_CHARACTERS_COUNTED = 24
_SEGMENT_LENGTHS = (3, 4, 6, 9, 16, 48, 144)


def within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return whether the edit distance is at most ``max_edits``. Cheaper bounds short-circuit most pairs."""
    exact_check = call_function("levenshtein", left, right, max_edits) >= 0
    early_reject = (_character_count_lower_bound(left, right) > max_edits) | (
        _character_count_lower_bound(right, left) > max_edits
    )
    early_accept = (_replacement_cost(left, right) <= max_edits) | (
        _alignment_cost(left, right) <= max_edits
    )
    prefilter = when(fails_segment_filter(left, right, max_edits), False)
    return (
        prefilter.when(early_accept, True)
        .when(early_reject, False)
        .otherwise(exact_check)
    )


def fails_segment_filter(left: Column, right: Column, max_edits: Column) -> Column:
    """Return whether more than ``max_edits`` disjoint segments of ``left`` have no match in ``right``.

    Only positions that edits could shift a segment to are searched. Each unmatched segment costs a separate edit,
    so strings within ``max_edits`` are never rejected. Segments are chosen greedily, taking the shortest unmatched
    one each time. A long common substring ends the search.
    """

    def to_ascii(text: Column) -> Column:
        is_ascii = F.length(text) == octet_length(text)
        return when(is_ascii, text).otherwise(
            regexp_replace(text, r"[^\x00-\x7F]", "?")
        )

    def scan(src: Column, dst: Column, budget: Column) -> Column:
        end = octet_length(src) + 1

        def advance(start: Column, _: Column) -> Column:
            next_start = when(start >= end, end + 1)
            for length in _SEGMENT_LENGTHS:
                segment = substring(src, start, length)
                window = substring(dst, start, budget + length)
                next_start = next_start.when(
                    ~window.cast("string").contains(segment.cast("string")),
                    start + length,
                )
            return next_start.otherwise(end + 1)

        return aggregate(array_repeat(lit(0), budget + 1), lit(1), advance) <= end

    # Any shift beyond the length difference must be undone, so each direction gets half of the remaining edits.
    padding = repeat(
        lit("\n"), shiftright(max_edits + F.length(left) - F.length(right), 1)
    )
    src = to_ascii(left).cast("binary")
    dst = concat(padding, to_ascii(right)).cast("binary")
    return let(
        src,
        lambda src: let(
            dst, lambda dst: let(max_edits, lambda budget: scan(src, dst, budget))
        ),
    )


def _replacement_cost(left: Column, right: Column) -> Column:
    """Return the fastest upper bound: the sum of edit distances between words at the same position."""

    def word_cost(src: Column, dst: Column) -> Column:
        return when(src == dst, 0).otherwise(
            coalesce(levenshtein(src, dst), F.length(nvl(src, dst)) + 1)
        )

    return aggregate(
        zip_with(split(left, " "), split(right, " "), word_cost),
        lit(0),
        lambda acc, x: acc + x,
    )


def _alignment_cost(left: Column, right: Column) -> Column:
    """Return a shift-tolerant upper bound by greedily aligning equal words. Each gap costs its longer side."""

    def make_state(
        offset: Column, n_pending: Column, gap: Column, cost: Column
    ) -> Column:
        return array(offset, n_pending, gap, cost)

    def align(right_words: Column) -> Column:
        def span_length(offset: Column, n_words: Column) -> Column:
            return F.length(
                concat_ws(" ", F.slice(right_words, offset + 1, n_words), lit(""))
            )

        def advance(state: Column, word: Column) -> Column:
            offset, n_pending, gap, cost = (state[i] for i in range(4))
            n_skipped = greatest(n_pending - _CONTEXT_WORDS, lit(0))
            zero = lit(0)

            def realign(position: Column) -> Column:
                gap_cost = greatest(gap, span_length(offset, n_skipped + position - 1))
                matched = make_state(
                    offset + n_skipped + position, zero, zero, cost + gap_cost
                )
                unmatched = make_state(
                    offset, n_pending + 1, gap + F.length(word) + 1, cost
                )
                return when(position > 0, matched).otherwise(unmatched)

            window = F.slice(
                right_words,
                offset + n_skipped + 1,
                n_pending - n_skipped + _CONTEXT_WORDS,
            )
            is_aligned = (n_pending == 0) & (get(right_words, offset) == word)
            aligned_state = make_state(offset + 1, zero, zero, cost)
            return when(is_aligned, aligned_state).otherwise(
                let(array_position(window, word).cast("int"), realign)
            )

        def finish(state: Column) -> Column:
            return state[3] + greatest(
                state[2], span_length(state[0], size(right_words))
            )

        return aggregate(split(left, " "), lit([0, 0, 0, 0]), advance, finish)

    return let(split(right, " "), align)


def _character_count_lower_bound(text: Column, other: Column) -> Column:
    """Return a lower bound: the excess count in ``text`` of characters sampled from words missing in ``other``."""

    def add_excess(total: Column, char: Column) -> Column:
        text_bytes, other_bytes = (
            octet_length(s) - octet_length(replace(s, char)) for s in (text, other)
        )
        return total + greatest(
            try_divide(text_bytes - other_bytes, octet_length(char)), lit(0.0)
        )

    diff = concat_ws("", array_except(split(text, " "), split(other, " ")))
    return aggregate(
        array_distinct(split(diff.substr(1, _CHARACTERS_COUNTED), "")),
        lit(0.0),
        add_excess,
    )
