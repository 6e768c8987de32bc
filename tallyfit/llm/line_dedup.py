"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

Lines are normalised to lowercase words, and identical normalised lines form one graph node. Each gets a 64-bit SimHash
of its distinct words, weighted by length to reduce the influence of short, common words. Lines are bucketed by blocks
of this fingerprint. Since that only finds very close duplicates, they are also bucketed by the n-gram keys from
:mod:`tallyfit.llm.gram_buckets`. Lines that share a bucket are candidate pairs, which become edges if they meet the
edit similarity threshold. Only the first occurrence of each connected component is kept.

The components are the same as if every candidate were verified, but pairs within a large component are never
enumerated. The first round compares each line with its best candidate and one pivot per large bucket, which resolves
nearly all components. The second only compares lines in different components. Buckets carry no text; it is joined in
for candidates only.

A line's keys are several times larger than its text. Keys and candidates are therefore processed in passes, each
about the size of the distinct lines' text, and each pass's files are deleted before the next one starts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import add, mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyfit.functions.columns import array_literal, let
from tallyfit.llm.buckets import TILE_SIZE, block_masks, masked_buckets
from tallyfit.llm.components import label_components, relabel
from tallyfit.llm.documents import ROW_KEY, evaluate_columns_once, with_row_key
from tallyfit.llm.edit_distance import within_edit_distance
from tallyfit.llm.gram_buckets import alignment_lower_bound, gram_buckets, sketch
from tallyfit.llm.scratch import ScratchDirectory, releasing_shuffles, store
from tallyfit.operators.lookup import lookup_join
from tallyfit.runtime import count_cores

_LINE_KEY = (*ROW_KEY, "line_no")
_CONTENT_KEY = ("digest", "fingerprint")
_SKETCH_COLUMNS = ("node", "length", "places")
_PAIR_KEY = ("low", "high", "n_chars")
_UNLINKED = -1
_MAX_WEIGHT = 12
_WORDS_PER_ROW = 6
_EVERY_EIGHTH_BIT = 0x0101010101010101
MIN_PASS_BYTES = 160_000_000
# Disk usage of a pass, per bucket entry and per character of a candidate pair.
_ENTRY_BYTES = 22
_CHARACTER_BYTES = 1
_LARGE_BUCKET_THRESHOLD = 16
_LINES_PER_PROBE = 256
_RUN_BITS = 5
_HOMES_PER_TILE = 4
_SIZE_CLASSES_PER_DOUBLING = 8
# Up to this length, computing the edit distance directly is cheaper than computing its bounds.
_MAX_PLAIN_LENGTH = 80


@dataclass(frozen=True)
class LineMatching:
    """Criteria for matching two distinct normalised lines as near-duplicates, independent of corpus size.

    Their similarity, ``1 - edit distance / longer length``, must be at least ``min_similarity``. Each also needs
    ``min_length`` characters or ``min_words`` distinct words, so short lines like "page 12" and "page 13" don't match.

    A pair is detected if it shares a character n-gram key at positions that can be aligned within the allowed edits,
    or ``key_blocks`` of its ``n_blocks`` fingerprint blocks, which is guaranteed up to a Hamming distance of
    ``n_blocks - key_blocks``. At similarities of 0.8 and above, this finds nearly all duplicates with changed, added
    or removed words. Scattered typos alter more n-grams, so duplicates with typos in over 10% of their characters are
    often missed. Random bucket collisions grow quadratically with the number of distinct lines.
    """

    min_similarity: float = 0.8
    min_words: int = 5
    n_blocks: int = 5
    key_blocks: int = 2
    min_length: int = 11


def line_words(line: Column) -> Column:
    """Split a line into lowercase alphanumeric tokens."""
    return array_remove(
        split(regexp_replace(lower(line), r"[^a-z \p{L}\p{M}\p{N}]+", " "), " "), ""
    )


def fingerprint_lines(keyed_docs: DataFrame, counter_bits: int) -> DataFrame:
    """Return the key, ``digest``, ``length``, ``n_words`` and SimHash ``fingerprint`` of each line containing a word.

    Each sum packs the vote counters for several bits. The fingerprint is null if a line has enough words to overflow
    them. Duplicate rows within a partition are aggregated together and require 32-bit counters.
    """
    low_bits = sum(1 << bit for bit in range(0, 64, counter_bits))
    top_bit = counter_bits - 2
    fits_counter = col("n_words") < 2 ** (top_bit + 1) // _MAX_WEIGHT
    lines = keyed_docs.select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    tokenized = lines.select(
        *_LINE_KEY, evaluate_columns_once(words=line_words(col("line")))
    )
    stats = evaluate_columns_once(
        digest=xxhash64("words"),
        length=F.length(concat_ws(" ", "words")),
        distinct=array_distinct("words"),
    )
    line_stats = (
        tokenized.select(*_LINE_KEY, stats)
        .withColumn("n_words", F.size("distinct"))
        .filter("n_words > 0")
    )
    partial_votes = _preaggregate_votes(line_stats, fits_counter).withColumn(
        "origin", spark_partition_id()
    )

    counters = {
        f"votes_{bit}": shiftrightunsigned(f"tally_{bit % 8}", bit // 8 * 8).bitwiseAND(
            255 * low_bits
        )
        for bit in range(counter_bits)
    }
    votes = partial_votes.groupBy(
        *_LINE_KEY, "digest", "length", "n_words", "origin"
    ).agg(
        F.sum("n_tallied").alias("n_votes"),
        *(F.sum(bits).alias(name) for name, bits in counters.items()),
    )
    # Bias each counter so that its top bit is set if and only if it has more than half of the votes.
    bias = (2**top_bit - 1 - shiftright("n_votes", 1)) * low_bits
    majority_bits = (
        shiftright(col(name) + bias, top_bit).bitwiseAND(low_bits) for name in counters
    )
    fingerprint = reduce(
        lambda acc, bits: acc.bitwiseOR(bits),
        map(shiftleft, majority_bits, range(counter_bits)),
    )
    return votes.select(
        *_LINE_KEY,
        "digest",
        "length",
        "n_words",
        when(fits_counter, fingerprint).alias("fingerprint"),
    )


def _preaggregate_votes(lines: DataFrame, fits_counter: Column) -> DataFrame:
    """Return a row per chunk of words, with its ``n_tallied`` votes in 8-bit counters in ``tally_0`` to ``tally_7``.

    Summing within each row first avoids most of the lookups in the subsequent aggregation.
    """
    last_word = when(fits_counter, col("n_words") - 1).otherwise(0)
    chunks = lines.withColumn(
        "start", explode(sequence(lit(0), last_word, lit(_WORDS_PER_ROW)))
    )
    words = [get("distinct", col("start") + i) for i in range(_WORDS_PER_ROW)]
    hashes = {f"hash_{i}": xxhash64(word) for i, word in enumerate(words)}
    lengths = (coalesce(octet_length(word), lit(0)) for word in words)
    weights = {
        f"weight_{i}": least(length, lit(_MAX_WEIGHT)).cast("long")
        for i, length in enumerate(lengths)
    }

    def sum_votes(bit: int) -> Column:
        bits = (
            shiftrightunsigned(name, bit).bitwiseAND(_EVERY_EIGHTH_BIT)
            for name in hashes
        )
        return reduce(add, map(mul, bits, map(col, weights)))

    votes = {"n_tallied": reduce(add, map(col, weights))} | {
        f"tally_{bit}": sum_votes(bit) for bit in range(8)
    }
    return chunks.withColumns(hashes | weights).withColumns(votes)


def _store_occurrences(
    keyed_docs: DataFrame, has_unique_ids: bool, scratch: ScratchDirectory
) -> DataFrame:
    """Materialise line fingerprints, using cheaper 16-bit counters where possible. The results are identical."""
    occurrences = scratch.store(
        fingerprint_lines(keyed_docs, counter_bits=16 if has_unique_ids else 32)
    )
    overflowed = occurrences.filter(col("fingerprint").isNull())
    if overflowed.isEmpty():
        return occurrences
    retry_keys = scratch.store(overflowed.groupBy(*ROW_KEY).count())
    recomputed = fingerprint_lines(
        lookup_join(keyed_docs, retry_keys, ROW_KEY).dropna(subset="count"),
        counter_bits=32,
    )
    return occurrences.join(retry_keys, list(ROW_KEY), "anti").unionByName(
        scratch.store(recomputed)
    )


def _count_tasks(df: DataFrame) -> int:
    """Return the shuffle partition count for rows that are expensive to process relative to their size."""
    return max(
        count_cores(df.sparkSession),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _store_texts(
    keyed_docs: DataFrame, lines: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Materialise ``(node, length, line)`` with each distinct line's normalised text, read from its first occurrence.

    Rows are sorted by length in runs of consecutive nodes, so a pass skips other lengths and its entries compress well.
    """
    firsts_by_doc = lines.select("node", "first.*").groupBy(*ROW_KEY)
    with ScratchDirectory(keyed_docs.sparkSession) as temp_dir:
        line_refs = temp_dir.store(
            firsts_by_doc.agg(collect_list(struct("node", "line_no")).alias("wanted"))
        )
        docs = lookup_join(keyed_docs.drop("row"), line_refs, ROW_KEY).dropna(
            subset="wanted"
        )
        exploded = docs.select(
            "wanted", evaluate_columns_once(lines=split("text", "\n"))
        ).select("lines", inline("wanted"))
        line = concat_ws(" ", line_words(col("lines")[col("line_no")]))
        runs = exploded.select(
            shiftright("node", _RUN_BITS).alias("run"), "node", line.alias("line")
        )
        texts = (
            runs.repartition(_count_tasks(keyed_docs), "run")
            .distinct()
            .withColumn("length", F.length("line"))
        )
        return scratch.store(
            texts.select("node", "length", "line").sortWithinPartitions(
                "length", "node"
            )
        )


def find_repeated_lines(
    docs: DataFrame,
    matching: LineMatching = LineMatching(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_size: int = TILE_SIZE,
    min_pass_bytes: int = MIN_PASS_BYTES,
) -> DataFrame:
    """Return the ``ROW_KEY`` of each document with lines to drop, and their 0-based indices as array ``repeated``."""
    keyed_docs = with_row_key(docs, id_col, text_col)
    has_unique_ids = (
        docs.groupBy(id_col)
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .isEmpty()
    )
    with releasing_shuffles(docs.sparkSession), ScratchDirectory(
        docs.sparkSession
    ) as scratch:
        occurrences = _store_occurrences(
            keyed_docs, has_unique_ids, scratch
        ).withColumn("place", struct(*_LINE_KEY))
        distinct = occurrences.groupBy(*_CONTENT_KEY, "length", "n_words")
        distinct = distinct.agg(
            F.min("place").alias("first"), count("*").alias("n_places")
        )
        by_length = distinct.sortWithinPartitions("length")
        lines = scratch.store(
            by_length.withColumn("node", monotonically_increasing_id())
        )

        eligible = lines.filter(
            (col("length") >= matching.min_length)
            | (col("n_words") >= matching.min_words)
        )
        texts = _store_texts(keyed_docs, eligible, scratch)
        n_by_length = dict(eligible.groupBy("length").count().collect())
        pass_bytes = max(
            min_pass_bytes,
            sum(length * n_lines for length, n_lines in n_by_length.items()),
        )
        labels = _Linker(
            eligible, texts, n_by_length, matching, scratch, tile_size, pass_bytes
        ).label_lines()
        matched = scratch.store(
            lookup_join(lines, labels, ["node"]).filter(
                "n_places > 1 OR label IS NOT NULL"
            )
        )
        labelled = matched.withColumn("label", coalesce("label", "node"))
        first_occurrences = scratch.store(
            labelled.groupBy("label").agg(F.min("first").alias("keeper"))
        )
        canonical = scratch.store(
            labelled.join(first_occurrences, "label").select(*_CONTENT_KEY, "keeper")
        )
        duplicates = lookup_join(occurrences, canonical, _CONTENT_KEY).filter(
            "place != keeper"
        )
        return store(
            duplicates.groupBy(*ROW_KEY).agg(collect_set("line_no").alias("repeated"))
        )


def drop_repeated_lines(
    docs: DataFrame,
    matching: LineMatching = LineMatching(),
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str | None = None,
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence by id and line number. No rows are dropped.

    Text is split on line feeds, and retained lines are unmodified. Lines without a letter or digit are always kept, so
    null and empty texts are unchanged. A text becomes empty if all its lines are removed. Lines are compared in full,
    regardless of length. ``count_col``, if given, is set to the number of lines removed; other columns pass through.

    Null ids sort last, and a hash of the text breaks ties between equal ids. Rows with the same id and text are
    treated as one document and get the same result. Empty input returns an empty DataFrame.
    """
    duplicates = find_repeated_lines(docs, matching, id_col, text_col)
    joined = lookup_join(
        with_row_key(docs, id_col, text_col).drop("text"), duplicates, ROW_KEY
    )

    def remove_duplicates(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), F.size(lines) - 1), "repeated")
        return concat_ws("\n", transform(keep_indices, lambda i: lines[i]))

    text = col("row")[text_col]
    deduplicated = when(col("repeated").isNull(), text).otherwise(
        let(split(text, "\n"), remove_duplicates)
    )
    row = col("row").withField(text_col, deduplicated)
    if count_col is not None:
        row = row.withField(
            count_col, coalesce(array_size("repeated"), lit(0)).cast("bigint")
        )
    return joined.select(row.alias("row")).select("row.*")


@dataclass(frozen=True)
class _Linker:
    """Finds connected components among distinct ``lines``, given their ``texts`` and line counts by length."""

    lines: DataFrame
    texts: DataFrame
    n_by_length: dict[int, int]
    matching: LineMatching
    scratch: ScratchDirectory
    tile_size: int
    pass_bytes: int

    def label_lines(self) -> DataFrame:
        pairs, large_buckets = (
            reduce(DataFrame.union, parts)
            for parts in zip(*map(self._meet, self._passes()))
        )
        best_pair = max_by(
            struct(*_PAIR_KEY, "low_is_hub"), struct("n_shared", "high")
        ).alias("pair")
        # One shared key is usually a random collision. Defer those pairs to round two, which reads their texts anyway.
        best_pairs = (
            pairs.filter("n_shared > 1").groupBy("low").agg(best_pair).select("pair.*")
        )
        initial_pairs = self.scratch.store(
            _distinct_pairs(best_pairs.union(self._pairs_with_pivots(large_buckets)))
        )
        labels = label_components(self._verified(initial_pairs), self.scratch)

        unconnected = _filter_unconnected_pairs(pairs, labels).union(
            self._pairs_across_groups(large_buckets, labels)
        )
        remaining_pairs = _distinct_pairs(unconnected).join(
            initial_pairs.hint("merge"), list(_PAIR_KEY), "anti"
        )
        edges = self._verified(self.scratch.store(remaining_pairs))
        if edges.isEmpty():
            return labels
        half_labelled = relabel(edges.toDF("label", "other"), labels).select(
            "other", "label"
        )
        merged = label_components(
            relabel(half_labelled.toDF("label", "other"), labels), self.scratch
        )
        return self.scratch.store(relabel(labels, merged).union(merged).distinct())

    def _passes(self) -> Iterator[DataFrame]:
        """Yield all bucket entries in batches sized for one pass, without splitting any bucket."""
        max_rows = math.ceil(self.pass_bytes / _ENTRY_BYTES)
        masks = block_masks(self.matching.n_blocks, self.matching.key_blocks)
        buckets = explode(masked_buckets(col("fingerprint"), masks)).alias("bucket")
        simhash_entries = self.lines.select(
            "node", "length", lit(0).cast("bigint").alias("places"), buckets
        )
        ngram_batches = gram_buckets(
            self.texts, self.n_by_length, self.matching.min_similarity, max_rows
        )

        pending, n_pending = [], 0
        for entries, n_rows in [
            (simhash_entries, len(masks) * sum(self.n_by_length.values())),
            *ngram_batches,
        ]:
            n_shards = max(1, round(n_rows / max_rows))
            for shard in range(n_shards):
                if pending and n_pending + n_rows / n_shards > max_rows:
                    yield reduce(DataFrame.union, pending)
                    pending, n_pending = [], 0
                pending.append(
                    entries.filter(pmod(xxhash64("bucket"), lit(n_shards)) == shard)
                )
                n_pending += n_rows / n_shards
        yield reduce(DataFrame.union, pending)

    def _meet(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the candidate pairs from small buckets and the entries of large buckets.

        Sampling detects hot buckets that are too big for one task. These are treated as large without a full count.
        """
        with ScratchDirectory(entries.sparkSession) as temp_dir:
            sample = entries.filter(xxhash64("node") % _LINES_PER_PROBE == 0)
            hot = temp_dir.store(
                sample.groupBy("bucket")
                .count()
                .filter(col("count") > _LARGE_BUCKET_THRESHOLD)
            )
            members = temp_dir.store(_drop_singleton_buckets(entries, hot))

            small_buckets = members.filter("NOT is_crowded").select(
                "length", "places", "node", "bucket"
            )
            sketches = small_buckets.repartition("bucket").select(
                "bucket", sketch().alias("line")
            )
            joined = sketches.join(
                sketches.toDF("bucket", "other").hint("merge"), "bucket"
            ).filter("line.node < other.node")
            large_buckets = members.filter("is_crowded").drop("is_crowded")
            pairs = (
                self._candidates(joined)
                .groupBy(*_PAIR_KEY, "low_is_hub")
                .agg(count("*").alias("n_shared"))
            )
            return self.scratch.store(pairs), self.scratch.store(large_buckets)

    def _pairs_with_pivots(self, members: DataFrame) -> DataFrame:
        """Return candidate pairs between each line and its bucket's pseudo-randomly chosen pivot."""
        pivot_cols = (
            min_by(name, xxhash64("node")).alias(name) for name in _SKETCH_COLUMNS
        )
        pivots = self.scratch.store(
            members.groupBy("bucket")
            .agg(*pivot_cols)
            .select("bucket", sketch().alias("other"))
        )
        joined = lookup_join(
            members.select("bucket", sketch().alias("line")), pivots, ["bucket"]
        )
        return self._candidates(joined.filter("line.node != other.node"))

    def _pairs_across_groups(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """Return candidate pairs of lines that share a bucket but are not yet in the same component.

        Each bucket is ordered by component, largest first and unlinked lines last, then split into tiles. A line is
        only compared with entries before its component, so lines in the largest one are never replicated across tiles.

        Lines with a common substring share many large buckets. A line's largest bucket is its primary bucket
        (``home``). Pairs that are candidates in a shared primary bucket are not emitted again from other buckets.
        """
        labelled = lookup_join(members, labels, ["node"]).fillna({"label": _UNLINKED})
        is_unlinked = col("label") == _UNLINKED
        window = Window.partitionBy("bucket").orderBy(
            is_unlinked, desc("count"), "label"
        )
        sizes = labelled.groupBy("bucket", "label").count()
        start = F.sum("count").over(window) - col("count")
        size = F.sum("count").over(Window.partitionBy("bucket"))
        offsets = self.scratch.store(sizes.withColumns({"start": start, "size": size}))

        position = col("start") + pmod(xxhash64("node"), "count")
        upper_bound = when(is_unlinked, position).otherwise(col("start") - 1)
        unresolved = lookup_join(labelled, offsets, ["bucket", "label"]).filter(
            is_unlinked | expr("count < size")
        )
        indexed = unresolved.select(
            "bucket",
            "size",
            *_SKETCH_COLUMNS,
            position.alias("seat"),
            upper_bound.alias("last"),
        )
        entries = self._with_homes(self.scratch.store(indexed))

        def alias_columns(side: str) -> list[Column]:
            return [
                sketch().alias(side),
                col("home").alias(f"{side}_home"),
                sketch("at_home").alias(f"{side}_there"),
            ]

        tile, last_tile = (
            floor(col(name) / self.tile_size) for name in ("seat", "last")
        )
        targets = entries.select(
            "bucket", tile.alias("tile"), "seat", *alias_columns("line")
        )
        probes = entries.filter("last >= 0").select(
            "bucket", "last", col("seat").alias("own"), *alias_columns("other")
        )
        replicated = probes.withColumn("tile", explode(sequence(lit(0), last_tile)))
        joined = replicated.join(targets.hint("merge"), ["bucket", "tile"])
        same_primary = col("line_home") == col("other_home")
        is_new = when(
            same_primary, ~self._may_match(col("line_there"), col("other_there"))
        ).otherwise(True)
        return self._candidates(
            joined.filter(
                "seat <= last AND (seat < own OR line.node < other.node)"
            ).filter(is_new)
        )

    def _with_homes(self, entries: DataFrame) -> DataFrame:
        """Add each stored entry's primary bucket (``home``, if different) and its positions there (``at_home``)."""
        large = entries.filter(col("size") > self.tile_size // _HOMES_PER_TILE)
        largest = large.groupBy("node").agg(
            F.max(struct("size", "bucket", "places")).alias("entry")
        )
        primary = self.scratch.store(
            largest.selectExpr(
                "node", "entry.bucket AS home", "entry.places AS at_home"
            )
        )
        return lookup_join(entries, primary, ["node"]).withColumn(
            "home", nullif("home", "bucket")
        )

    def _may_match(self, line: Column, other: Column) -> Column:
        """Check whether the edit distance lower bound for two sketches in the same bucket is within the limit."""
        min_edits = greatest(
            F.abs(line["length"] - other["length"]), alignment_lower_bound(line, other)
        )
        return min_edits <= self._max_edits(line["length"], other["length"])

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Return ``(low, high, n_chars, low_is_hub)`` for each ``line`` and ``other`` that pass the sketch filter.

        ``other`` is the hub: the potentially high-degree node of the pair.
        """
        line, other = col("line"), col("other")
        may_match = self._may_match(line, other)
        nodes = least("line.node", "other.node").alias("low"), greatest(
            "line.node", "other.node"
        ).alias("high")
        n_chars = (line["length"].cast("bigint") + other["length"]).alias("n_chars")
        return pairs.filter(may_match).select(
            *nodes, n_chars, (other["node"] < line["node"]).alias("low_is_hub")
        )

    def _max_edits(self, length: Column, other_length: Column) -> Column:
        return floor(
            greatest(length, other_length) * (1 - self.matching.min_similarity) + 1e-9
        ).cast("int")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify materialised, distinct candidate pairs and return the matches as edges.

        Paired lines have similar lengths, so batching pairs by size means few texts are read in more than one pass.
        """
        size_class = floor(log2("n_chars") * _SIZE_CLASSES_PER_DOUBLING).cast("int")
        chars_by_class = dict(pairs.groupBy(size_class).agg(F.sum("n_chars")).collect())
        oriented = pairs.selectExpr(
            "IF(low_is_hub, low, high) AS hub",
            "IF(low_is_hub, high, low) AS spoke",
            "n_chars",
        )
        if not chars_by_class:
            return oriented.drop("n_chars")
        sizes = [chars_by_class.get(i, 0) for i in range(max(chars_by_class) + 1)]
        end, size = (
            array_literal(values, "bigint")[size_class]
            for values in (list(accumulate(sizes)), sizes)
        )
        n_passes = math.ceil(sum(sizes) * _CHARACTER_BYTES / self.pass_bytes)
        pass_index = floor(
            (end - size + pmod(xxhash64("spoke"), size))
            / math.ceil(sum(sizes) / n_passes)
        )
        batches = (
            oriented.filter(pass_index == i).drop("n_chars") for i in range(n_passes)
        )
        return reduce(DataFrame.union, map(self._links, batches))

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Return the ``(hub, spoke)`` pairs whose texts meet the similarity threshold.

        Pairs are shuffled by spoke carrying only the hub's text. This also spreads a hub's comparisons across tasks.
        """
        left = col("hub_line")
        right = col("spoke_line")
        max_edits = self._max_edits(F.length(left), F.length(right))
        direct_match = call_function("levenshtein", left, right, max_edits) >= 0
        is_match = when(F.length(left) <= _MAX_PLAIN_LENGTH, direct_match).otherwise(
            within_edit_distance(left, right, max_edits)
        )
        with ScratchDirectory(pairs.sparkSession) as temp_dir:

            def fetch_texts(side: str) -> DataFrame:
                nodes = temp_dir.store(pairs.groupBy(side).count())
                texts = self.texts.select(
                    col("node").alias(side), col("line").alias(f"{side}_line")
                )
                # Force a sort-merge join: near-duplicates compress so well that Spark would wrongly broadcast them.
                return (
                    lookup_join(texts, nodes, [side])
                    .dropna(subset="count")
                    .drop("count")
                    .hint("merge")
                )

            with_hub = pairs.join(fetch_texts("hub"), "hub").repartition(
                _count_tasks(pairs), "spoke"
            )
            compared = with_hub.join(fetch_texts("spoke"), "spoke").select(
                "hub", "spoke", evaluate_columns_once(is_link=is_match)
            )
            return self.scratch.store(compared.filter("is_link").drop("is_link"))


def _drop_singleton_buckets(entries: DataFrame, hot: DataFrame) -> DataFrame:
    """Drop single-entry buckets and flag large ones with ``is_crowded``. ``hot`` buckets are salted, not counted.

    This is the largest shuffle. Sorting on a single key is fastest, and this column order keeps the bytes that vary
    between rows adjacent, which compresses best.
    """
    is_hot = col("count").isNotNull()
    salted_key = (
        when(is_hot, xxhash64("bucket", "node")).otherwise(col("bucket")).alias("slot")
    )
    joined = lookup_join(entries, hot, ["bucket"])
    salted = joined.select(
        "length", "places", salted_key, "node", when(is_hot, col("bucket")).alias("hot")
    )
    with_size = salted.withColumn("size", count("*").over(Window.partitionBy("slot")))
    is_large = col("hot").isNotNull() | (col("size") > _LARGE_BUCKET_THRESHOLD)
    filtered = with_size.filter(is_large | (col("size") > 1))
    return filtered.select(
        coalesce("hot", "slot").alias("bucket"),
        *_SKETCH_COLUMNS,
        is_large.alias("is_crowded"),
    )


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(*_PAIR_KEY).agg(F.max("low_is_hub").alias("low_is_hub"))


def _filter_unconnected_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the candidate pairs whose lines are not in the same component."""
    for side in ("low", "high"):
        pairs = lookup_join(pairs, labels.toDF(side, f"{side}_label"), [side])
    return pairs.filter("nvl(low_label, low) != nvl(high_label, high)").select(
        *_PAIR_KEY, "low_is_hub"
    )
