"""Finding and redacting credentials in text, with built-in functions only.

Three patterns mark secrets outright. Every other long token is presumed to be a random key until the tests of
:mod:`tallyfit.llm.randomness` discover structure in it. Those discoveries are made by the Benjamini-Hochberg rule
over all distinct tokens of the corpus, so that at most a chosen share of the tokens that are let through are
expected to be random after all. The rule is applied apart for each encoding and each band of lengths, and the share
halves whenever the length doubles, since the tests need less leeway on more symbols. Tokens of fewer than
``MIN_TOKEN_LENGTH`` characters are left to the patterns.

That takes one pass to gather a small histogram of p-values. Spans are then found inside each row, without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    desc,
    encode,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallyfit.functions.columns import (
    ColumnOrName,
    array_literal,
    as_column,
    let,
    map_lookup,
)
from tallyfit.llm.documents import evaluate_columns_once
from tallyfit.llm.randomness import infer_encoding, randomness_p_value


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match of ``pattern`` that ends in its value, a ``group`` of ``min_length`` or more."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RANDOM = "random"
MIN_TOKEN_LENGTH = 16
# Bands double in length from here. Shorter tokens are a band of their own, at the rate of the first.
_FIRST_BAND_LENGTH = 20
_KINDS = [*(rule.kind for rule in RULES), RANDOM]
_TOKEN = f"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}"
_WORD_OR_NUMBER = r"^(?:[A-Z]?[a-z+/_-]+|[A-Z+/_-]+|[0-9+/_-]+)$"
_LEVELS_PER_HALVING = 8
_LAST_LEVEL = 64 * _LEVELS_PER_HALVING


@dataclass(frozen=True)
class SecretScanner:
    """For each stratum of encoding and length, the level of evidence from which a token counts as structured."""

    cutoffs: dict[str, float]
    false_discovery_rate: float

    @classmethod
    def fit(
        cls, docs: DataFrame, text_col: str = "text", false_discovery_rate: float = 0.02
    ) -> Self:
        """Set the cutoffs from all rows. A token counts once however often it occurs; an empty table will do."""
        if not 0 < false_discovery_rate < 1:
            raise ValueError(
                f"the false discovery rate must lie between 0 and 1, got {false_discovery_rate}"
            )
        tokens = docs.select(
            explode(regexp_extract_all(text_col, lit(_TOKEN), 0)).alias("token")
        ).distinct()
        assessed = (
            tokens.select(evaluate_columns_once(assessment=_score_token(col("token"))))
            .dropna()
            .select("assessment.*")
        )
        histogram = assessed.groupBy("stratum", "band", "level").count()

        stratum = Window.partitionBy("stratum")
        rate_per_token = (
            false_discovery_rate / 2 ** col("band") / F.sum("count").over(stratum)
        )
        needed = _evidence_level(
            F.sum("count").over(stratum.orderBy(desc("level"))) * rate_per_token
        )
        cutoff = when(col("level") >= needed, needed).otherwise(
            _evidence_level(rate_per_token)
        )
        cutoffs = (
            histogram.withColumn("cutoff", cutoff).groupBy("stratum").min("cutoff")
        )
        return cls(dict(cutoffs.collect()), false_discovery_rate)

    def spans(self, text: ColumnOrName, values_only: bool = False) -> Column:
        """An array of ``(kind, start, end)`` for the whole text, in code points with the end exclusive.

        A rule's span is its whole match, so that of an assignment begins with its name unless ``values_only`` is set.
        Spans are ordered by start, then by kind as in ``RULES``, with ``random`` last. Those of one kind never
        overlap, and a random token is left out where it is the very value of a rule. Null has no spans, like "".
        """
        text = coalesce(as_column(text), lit(""))
        start = "value_start" if values_only else "start"
        by_rule = concat(
            *(
                _as_spans(_find_rule_matches(text, rule), rule.kind, start)
                for rule in RULES
            )
        )
        random = _as_spans(
            F.filter(
                _find_matches(text, _TOKEN),
                lambda match: self._is_random(match["value"]),
            ),
            RANDOM,
        )
        found = let(
            by_rule,
            lambda ruled: concat(ruled, _exclude_duplicate_spans(random, ruled)),
        )
        return transform(
            sort_array(found),
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    def _is_random(self, token: Column) -> Column:
        def lacks_evidence(assessment: Column) -> Column:
            if_alone = _evidence_level(
                self.false_discovery_rate / 2 ** assessment["band"]
            )
            return assessment["level"] < coalesce(
                map_lookup(self.cutoffs, assessment["stratum"]), if_alone
            )

        return let(_score_token(token), lacks_evidence)


def redact(text: Column, spans: Column, placeholder: str = "[SECRET]") -> Column:
    """The text with one placeholder for each stretch that the spans, in order of their starts, cover."""

    def rewrite(ordered: Column, wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The byte order mark keeps a leading U+FEFF of the piece from being taken for one.
            piece = concat(
                lit(b"\0\0\xfe\xff"), substring(wide, 4 * start + 1, 4 * (end - start))
            )
            return when(end >= start, decode(piece, "UTF-32"))

        clear_from = array_prepend(_prefix_scan(ordered["end"], greatest), 0)
        clear_to = array_append(ordered["start"], length(text))
        return array_join(zip_with(clear_from, clear_to, between), placeholder)

    def with_spans(ordered: Column) -> Column:
        # In UTF-32 a position is found at once, where UTF-8 would be walked from its start for every span.
        rewritten = let(
            encode(make_valid_utf8(text), "UTF-32"), lambda wide: rewrite(ordered, wide)
        )
        return when(size(ordered) > 0, rewritten).otherwise(text)

    return let(spans, with_spans)


def find_secrets(
    docs: DataFrame, text_col: str = "text", false_discovery_rate: float = 0.02
) -> DataFrame:
    """Every row of ``docs`` with the column ``secrets`` set to the :meth:`SecretScanner.spans` of its text.

    Only the text is read, so nulls elsewhere and other columns pass through, and equal texts get equal spans.
    """
    return docs.withColumn(
        "secrets",
        SecretScanner.fit(docs, text_col, false_discovery_rate).spans(text_col),
    )


def redact_secrets(
    docs: DataFrame, text_col: str = "text", false_discovery_rate: float = 0.02
) -> DataFrame:
    """Every row of ``docs`` with the secrets in its text replaced. Texts without one, null included, are unchanged."""
    spans = SecretScanner.fit(docs, text_col, false_discovery_rate).spans(
        text_col, values_only=True
    )
    return docs.withColumn(text_col, redact(col(text_col), spans))


def _score_token(token: Column) -> Column:
    """A struct of the token's length ``band``, its ``stratum`` and its ``level``; null for a word or a number."""
    band = length(F.bin(floor(length(token) / _FIRST_BAND_LENGTH))) - 1
    band_name = when(length(token) < _FIRST_BAND_LENGTH, "short").otherwise(
        band.cast("string")
    )

    def in_encoding(encoding: Column) -> Column:
        stratum = concat_ws(":", encoding, band_name).alias("stratum")
        level = floor(_evidence_level(randomness_p_value(token, encoding))).alias(
            "level"
        )
        return when(encoding.isNotNull(), struct(stratum, band.alias("band"), level))

    return when(~token.rlike(_WORD_OR_NUMBER), let(infer_encoding(token), in_encoding))


def _evidence_level(p_value: Column) -> Column:
    """A p-value on a bounded logarithmic scale that rises with the evidence against randomness."""
    return least(-_LEVELS_PER_HALVING * log2(p_value), lit(_LAST_LEVEL))


def _find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """``(value, start, value_start, end)`` for the leftmost non-overlapping matches, which ``group`` must end."""

    def describe(match: Column) -> Column:
        whole, value, end = (match[name] for name in ("whole", "value", "end"))
        starts = (end - length(whole)).alias("start"), (end - length(value)).alias(
            "value_start"
        )
        return struct(value.alias("value"), *starts, end.alias("end"))

    def locate(found: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(found))
        ends = _prefix_scan(
            zip_with(gaps, found, lambda gap, match: length(gap) + length(match)),
            lambda a, b: a + b,
        )
        values = regexp_extract_all(text, lit(pattern), group) if group else found
        zipped = arrays_zip(found, values, ends).cast(
            "array<struct<whole: string, value: string, end: int>>"
        )
        located = transform(zipped, describe)
        return when(size(found) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def _find_rule_matches(text: Column, rule: Rule) -> Column:
    return F.filter(
        _find_matches(text, rule.pattern, rule.group),
        lambda match: length(match["value"]) >= rule.min_length,
    )


def _as_spans(matches: Column, kind: str, start: str = "start") -> Column:
    """Matches as structs that sort by their field ``start`` and then by kind."""
    return transform(
        matches,
        lambda match: _span(match[start], match["value_start"], match["end"], kind),
    )


def _span(start: Column, value_start: Column, end: Column, kind: str) -> Column:
    order = start.alias("start"), lit(_KINDS.index(kind)).alias("rank")
    return struct(
        *order,
        end.alias("end"),
        lit(kind).alias("kind"),
        value_start.alias("value_start"),
    )


def _exclude_duplicate_spans(random: Column, ruled: Column) -> Column:
    def places(spans: Column) -> Column:
        return transform(
            spans,
            lambda span: shiftleft(span["value_start"].cast("bigint"), 32)
            + span["end"],
        )

    def as_span(place: Column) -> Column:
        start = shiftright(place, 32).cast("int")
        return _span(start, start, (place % 2**32).cast("int"), RANDOM)

    return transform(array_except(places(random), places(ruled)), as_span)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of non-negative integers, by doubling strides instead of copying growing arrays."""

    def widen(partial: Column, stride: Column) -> Column:
        wider = transform(
            partial,
            lambda value, i: combine(value, coalesce(get(partial, i - stride), lit(0))),
        )
        return when(stride < size(partial), wider).otherwise(partial)

    return aggregate(
        array_literal([1 << power for power in range(31)], "int"),
        values.cast("array<int>"),
        widen,
    )
