"""Detect benchmark contamination in documents with SimHash, using only Spark's built-in functions.

For each distinct item length, a window of that length slides over each document. Its SimHash is looked up in a
multi-index of the items' fingerprints, which returns every item within a Hamming radius. Candidates are then verified
by the exact weighted Jaccard similarity of their shingles, where a shingle's weight is its frequency.

Shingles that occur in no item cannot increase similarity. They are excluded from fingerprints, and windows with too
many of them to reach the threshold are pruned, which costs no recall and skips nearly all of a clean corpus. Advancing
a window to the next shingle of its item never lowers its similarity, so at each position only the lengths of the items
containing that shingle are tried.

A long item is indexed in parts, and a document that matches any part is verified against the whole item. An item
shorter than a shingle is treated as a single shingle of its own length, whose hash is its fingerprint.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_remove,
    array_repeat,
    bit_count,
    bool_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from brewledger.functions.columns import alias_columns
from brewledger.operators.frames import union_all
from brewledger.sources.scratch import (
    broadcast_if_small,
    checkpoint_df,
    has_at_most_rows,
    stored,
)

# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces, so each character is tokenised as a word.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD_CHAR_CLASSES = r"\p{L}\p{N}\p{M}"
WORD_PATTERN = f"[0-9A-Z[{WORD_CHAR_CLASSES}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[{UNSPACED_SCRIPT_RANGES}&&[{WORD_CHAR_CLASSES}]]"
BROADCAST_ROWS = 2_000_000
# The 64 vote counts of a SimHash are packed into 16 longs, each holding four 16-bit counters.
COUNTER_BITS = 16
EVERY_COUNTER = 0x0001_0001_0001_0001
MAJORITY_BIT = 14
SEGMENT_SHINGLES = 1024
EPSILON = 1e-9


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash matching.

    With the defaults, a window exactly at the threshold falls within the radius with probability 0.997.
    Items with more than `passage_shingles` shingles are indexed in equal parts of at most that size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 14
    blocks: int = 5
    passage_shingles: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 < self.passage_shingles <= SEGMENT_SHINGLES
            or not 2 <= self.blocks <= 64
        ):
            raise ValueError(
                f"passage_shingles must be from 1 to {SEGMENT_SHINGLES}, and blocks from 2 to 64"
            )

    @property
    def tolerance(self) -> int:
        """Per-block Hamming radius. By the pigeonhole principle, a pair within `radius` meets it in some block."""
        return self.radius // self.blocks

    def block_bits(self) -> list[tuple[int, int]]:
        """Return the bit offset and width of each fingerprint block."""
        bounds = [64 * block // self.blocks for block in range(self.blocks + 1)]
        return [(low, high - low) for low, high in zip(bounds, bounds[1:])]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return one row per document: `doc_id`, `contaminated`, `n_items`, and the best `item_id` and its `similarity`.

    Case, punctuation and whitespace are ignored. Documents and items whose text is null, empty or has no words match
    nothing. There is no other minimum item length, so filter out items too short to indicate contamination. Rows with
    a duplicate or null `doc_id` are each evaluated on their own text, and ties between items go to the smallest id. A
    clean document has a null `item_id` and similarity 0; all documents are clean if `benchmark` is empty.
    """
    best_item = F.min(struct((-col("similarity")).alias("rank"), "item_id"))["item_id"]
    match_stats = (
        _find_matches(docs, benchmark, settings)
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            best_item.alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    scored_docs = (
        docs.select(_row_key())
        .join(match_stats, "key", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    contaminated = (col("n_items") > 0).alias("contaminated")
    return scored_docs.select(
        "key.doc_id", contaminated, "n_items", "item_id", "similarity"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag, with all their columns."""
    matched_keys = broadcast_if_small(
        _find_matches(docs, benchmark, settings).select("key").distinct()
    )
    return (
        docs.select(_row_key(), struct("*").alias("row"))
        .join(matched_keys, "key", "left_anti")
        .select("row.*")
    )


def build_hamming_index(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Explode each row into every `probe` join key that a fingerprint within the radius of its `target` may match."""
    variants = [
        transform(
            lit(_bit_flip_masks(width, settings.tolerance)),
            lambda mask: probe.bitwiseXOR(mask),
        )
        for probe, (_, width) in zip(
            _probe_keys(col("target"), settings), settings.block_bits()
        )
    ]
    return fingerprints.withColumn("probe", explode(concat(*variants)))


def within_radius(
    rows: DataFrame, index: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Join each row exactly once to every same-`size` entry with a `target` within the radius of its `fingerprint`."""
    probes = rows.select(
        "*",
        posexplode(array(*_probe_keys(col("fingerprint"), settings))).alias(
            "block", "probe"
        ),
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("target"))
    is_close = [
        bit_count(_extract_bits(diff_bits, *block)) <= settings.tolerance
        for block in settings.block_bits()
    ]
    first_close_block = coalesce(
        *(when(close, block) for block, close in enumerate(is_close))
    )
    is_first_match = (bit_count(diff_bits) <= settings.radius) & (
        col("block") == first_close_block
    )
    return (
        probes.join(index, ["size", "probe"])
        .filter(is_first_match)
        .drop("block", "probe")
    )


def _row_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("version")
    ).alias("key")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return the highest `similarity` per document `key` and `item_id`, for pairs that reach the threshold."""
    item_key = struct(
        col("item_id").cast("long").alias("item_id"), xxhash64("text")
    ).alias("key")
    items = benchmark.select(item_key, "text").dropDuplicates(["key"])
    texts = docs.select(_row_key(), "text")
    passages = stored(_build_passages(items, settings))
    min_size, max_size, has_parts = passages.agg(
        F.min("size"), F.max("size"), bool_or("is_part")
    ).first()
    matches = _match_passages(texts, passages, min_size or 1, max_size or 1, settings)
    if has_parts:
        matches = stored(matches)
        matches = union_all(
            [
                matches.filter("NOT is_part"),
                _match_long_items(texts, items, matches.filter("is_part"), settings),
            ]
        )
    widths = (
        benchmark.select(least(F.size(_words()), lit(settings.shingle_words)))
        .distinct()
        .collect()
    )
    short_matches = [
        _match_short_items(texts, items, width)
        for (width,) in widths
        if 0 < width < settings.shingle_words
    ]
    best_matches = (
        union_all([matches, *short_matches])
        .groupBy("key", "item.item_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return best_matches.filter(col("similarity") >= settings.threshold)


def _match_passages(
    texts: DataFrame,
    passages: DataFrame,
    min_size: int,
    max_size: int,
    settings: SimHashSettings,
) -> DataFrame:
    """Compute the exact `similarity` of each window within the Hamming radius of an `item` or one of its parts."""
    segments = stored(
        _find_candidate_segments(
            _filter_benchmark_shingles(texts, passages, settings),
            min_size,
            max_size,
            settings,
        )
    )
    index = broadcast_if_small(
        build_hamming_index(passages.select("passage", "size", "target"), settings),
        BROADCAST_ROWS,
    )
    grouped_hits = within_radius(
        _fingerprint_windows(segments), index, settings
    ).groupBy("key", "segment", "passage")
    # The lists are bounded: a segment has at most one window of each size per shingle. Shingles are joined afterwards.
    window_lists = grouped_hits.agg(
        collect_list(struct("first", "votes", "span")).alias("windows")
    )
    joined = window_lists.join(
        segments.drop("windows").hint("merge"), ["key", "segment"]
    ).join(passages, "passage")
    candidates = joined.select("*", inline("windows"))

    def add_shared_repeats(acc: Column, entry: Column) -> Column:
        window_count = F.size("window") - F.size(
            array_remove("window", entry["shingle"])
        )
        return acc + greatest(least(window_count, entry["count"]) - 1, lit(0))

    shared_count = aggregate(
        "repeated", F.size(array_intersect("window", "shingles")), add_shared_repeats
    )
    windows = candidates.withColumn(
        "window", F.slice("known", col("first") + 1, "votes")
    )
    return windows.withColumn("shared", shared_count).select(
        "key", "item", "is_part", _jaccard()
    )


def _match_long_items(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Compute the exact `similarity` of item-sized windows for each candidate `key` and `item` with a sweep line.

    If a shingle occurs m times in an item, an occurrence in the document counts towards the windows that contain it
    and fewer than m earlier occurrences. The start positions of those windows form an interval, so a running sum over
    the interval endpoints gives each window's intersection size.
    """
    pairs = candidates.select("key", "item").distinct()
    item_shingles = (
        _extract_shingles(items, settings.shingle_words)
        .groupBy(*alias_columns(item="key", size="n_shingles"), "shingle")
        .count()
    )
    candidate_texts = texts.join(
        broadcast_if_small(pairs.select("key").distinct()), "key", "left_semi"
    )
    doc_shingles = _extract_shingles(
        candidate_texts.dropDuplicates(["key"]), settings.shingle_words
    )
    positions = sort_array(collect_list("position")).alias("positions")
    occurrences = doc_shingles.groupBy("key", "n_shingles", "shingle").agg(positions)

    def to_endpoints(position: Column, ordinal: Column) -> Column:
        mth_previous = get("positions", (ordinal - col("count")).cast("int"))
        start_event = struct(
            *alias_columns(
                start=greatest(position - col("size"), mth_previous) + 1, change=lit(1)
            )
        )
        return array(
            start_event, struct(*alias_columns(start=position, change=lit(-1)))
        )

    shared_shingles = occurrences.join(pairs, "key").join(
        item_shingles, ["item", "shingle"]
    )
    endpoints = shared_shingles.select(
        "key",
        "item",
        "n_shingles",
        "size",
        inline(flatten(transform("positions", to_endpoints))),
    )
    sweep_window = Window.partitionBy("key", "item").orderBy("start", desc("change"))
    overlap_columns = {
        "shared": F.sum("change").over(
            sweep_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "span": least("size", col("n_shingles") - col("start")),
    }
    return (
        endpoints.withColumns(overlap_columns)
        .filter("change < 0")
        .select("key", "item", _jaccard())
    )


def _match_short_items(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Find exact matches for items of `width` words. Each is a single shingle, so no partial match is possible."""
    item_shingles = (
        _extract_shingles(items, width)
        .filter("n_shingles = 1")
        .select(col("key").alias("item"), "shingle")
    )
    matches = _extract_shingles(texts, width).join(
        broadcast_if_small(item_shingles, BROADCAST_ROWS), "shingle"
    )
    return matches.select("key", "item", lit(1.0).alias("similarity"))


def _jaccard() -> Column:
    return (col("shared") / (col("span") + col("size") - col("shared"))).alias(
        "similarity"
    )


def _words() -> Column:
    return regexp_extract_all(upper("text"), lit(WORD_PATTERN), 0)


def _extract_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per `key` and `position`, with the `shingle` hash and the text's `n_shingles`."""
    words = texts.select("key", _words().alias("words"))
    n_shingles = F.size("words") - width + 1
    positions = when(n_shingles > 0, sequence(lit(0), n_shingles - 1))
    shingle = xxhash64(
        *(col("words")[col("position") + offset] for offset in range(width))
    )
    return words.withColumn("position", explode(positions)).select(
        "key", "position", n_shingles.alias("n_shingles"), shingle.alias("shingle")
    )


def _build_passages(items: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return one row per item, or part of a long item, with its shingles, repeated shingle counts and fingerprint."""
    n_parts = ceil(col("n_shingles") / settings.passage_shingles)
    grouped = (
        _extract_shingles(items, settings.shingle_words)
        .groupBy(
            *alias_columns(item="key", is_part=n_parts > 1),
            floor(col("position") * n_parts / col("n_shingles")),
        )
        .agg(
            collect_list("shingle").alias("shingles"),
            F.count("*").cast("int").alias("size"),
        )
    )

    def with_count(shingle: Column) -> Column:
        count = col("size") - F.size(array_remove("shingles", shingle))
        return struct(shingle.alias("shingle"), count.alias("count"))

    return grouped.select(
        monotonically_increasing_id().alias("passage"),
        "item",
        "is_part",
        "size",
        "shingles",
        F.filter(
            transform(array_distinct("shingles"), with_count), lambda x: x["count"] > 1
        ).alias("repeated"),
        _majority_fingerprint(
            aggregate("shingles", _zero_counters(), _add_bit_votes), col("size")
        ).alias("target"),
    )


def _filter_benchmark_shingles(
    texts: DataFrame, passages: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return the document shingles that occur in any passage, each with the `sizes` of those passages."""
    passage_shingles = passages.select("size", explode("shingles").alias("shingle"))
    vocabulary = checkpoint_df(
        passage_shingles.groupBy("shingle").agg(collect_set("size").alias("sizes"))
    )
    if has_at_most_rows(passage_shingles, BROADCAST_ROWS):
        vocabulary = broadcast(vocabulary)
    return _extract_shingles(texts, settings.shingle_words).join(vocabulary, "shingle")


def _find_candidate_segments(
    known: DataFrame, min_size: int, max_size: int, settings: SimHashSettings
) -> DataFrame:
    """Return each text `segment` with its `known` shingles and the candidate `windows` that start in it.

    A window is a candidate if it could reach the threshold; segments without one are dropped. It covers `span`
    positions, fewer than its `size` only at the end of the text. Its known shingles are the `votes` entries starting at
    index `first`. Segments overlap by `max_size`, so each fully contains its windows.
    """
    position = col("position")
    own_segment = floor(position / SEGMENT_SHINGLES)
    prev_segment = floor((position - max_size) / SEGMENT_SHINGLES)
    segments = (
        known.withColumn(
            "segment", explode(sequence(greatest(prev_segment, lit(0)), own_segment))
        )
        # Set the partition count explicitly so AQE does not coalesce this small but CPU-heavy shuffle into one task.
        .repartition(
            int(known.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "key",
            "segment",
        )
        .groupBy("key", "n_shingles", "segment")
        .agg(
            sort_array(collect_set(struct("position", "shingle", "sizes"))).alias(
                "hits"
            )
        )
        .filter(F.size("hits") >= min_size * settings.threshold - EPSILON)
    )
    strides = lit([1 << bit for bit in reversed(range(max_size.bit_length()))])

    def build_candidate_windows(hit: Column, hit_index: Column) -> Column:
        def build_window(size: Column) -> Column:
            def binary_search_step(votes: Column, stride: Column) -> Column:
                is_inside = (
                    get("hits", hit_index + votes + stride - 1)["position"]
                    < hit["position"] + size
                )
                return when(is_inside, votes + stride).otherwise(votes)

            span = least(size, col("n_shingles") - hit["position"])
            return struct(
                *alias_columns(
                    first=hit_index,
                    size=size,
                    span=span,
                    votes=aggregate(strides, lit(0), binary_search_step),
                )
            )

        return F.filter(transform(hit["sizes"], build_window), can_reach_threshold)

    def can_reach_threshold(window: Column) -> Column:
        return (
            window["votes"] / (window["span"] + window["size"] - window["votes"])
            >= settings.threshold
        )

    start_hits = F.filter(
        "hits", lambda hit: floor(hit["position"] / SEGMENT_SHINGLES) == col("segment")
    )
    windows = flatten(transform(start_hits, build_candidate_windows))
    return segments.select(
        "key", "segment", *alias_columns(known="hits.shingle", windows=windows)
    ).filter("size(windows) > 0")


def _fingerprint_windows(segments: DataFrame) -> DataFrame:
    """Return one fixed-width row per window, with its `fingerprint` derived from the difference of two prefix sums."""

    def with_fingerprint(window: Column) -> Column:
        before, after = (
            col("tallies")[window["first"] + offset] for offset in (0, window["votes"])
        )
        counters = zip_with(after, before, lambda end, start: end - start)
        return window.withField(
            "fingerprint", _majority_fingerprint(counters, window["votes"])
        )

    with_prefix_sums = segments.withColumn(
        "tallies", _cumulative_counters(col("known"))
    )
    return with_prefix_sums.select(
        "key", "segment", inline(transform("windows", with_fingerprint))
    )


def _zero_counters() -> Column:
    return array_repeat(lit(0).cast("long"), COUNTER_BITS)


def _add_bit_votes(tally: Column, shingle: Column) -> Column:
    """Add each bit of the shingle hash to its SimHash counter."""
    return transform(
        tally, lambda counts, bit: counts + _extract_counter_bits(shingle, bit)
    )


def _cumulative_counters(shingles: Column) -> Column:
    """Return the prefix sums of the counters: one entry before each shingle and one after the last."""

    def append_prefix_sum(acc: Column, shingle: Column) -> Column:
        return concat(acc, array(_add_bit_votes(element_at(acc, -1), shingle)))

    return aggregate(shingles, array(_zero_counters()), append_prefix_sum)


def _majority_fingerprint(tally: Column, votes: Column) -> Column:
    """Set each fingerprint bit whose count exceeds half of `votes`. The bias carries such counts into MAJORITY_BIT."""
    bias = ((1 << MAJORITY_BIT) - 1 - shiftright(votes, 1)) * EVERY_COUNTER

    def append_majority_bits(acc: Column, counts: Column) -> Column:
        return shiftleft(acc, 1).bitwiseOR(
            _extract_counter_bits(counts + bias, lit(MAJORITY_BIT))
        )

    return aggregate(tally, lit(0).cast("long"), append_majority_bits)


def _extract_counter_bits(value: Column, bit: Column) -> Column:
    return call_function("shiftrightunsigned", value, bit).bitwiseAND(EVERY_COUNTER)


def _extract_bits(value: Column, offset: int, width: int) -> Column:
    return shiftrightunsigned(value, offset).bitwiseAND((1 << width) - 1)


def _probe_keys(fingerprint: Column, settings: SimHashSettings) -> list[Column]:
    return [
        _extract_bits(fingerprint, *bits) + (block << 32)
        for block, bits in enumerate(settings.block_bits())
    ]


def _bit_flip_masks(width: int, max_flips: int) -> list[int]:
    bit_subsets = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_subsets]
