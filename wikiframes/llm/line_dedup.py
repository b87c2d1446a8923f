"""Line-level near-deduplication using an exact set-similarity join in pure Spark SQL.

The join follows PPJoin (Xiao, Wang, Lin and Yu, 2008). With words globally ordered by ascending frequency, two
similar lines must share a word in their prefixes. Only those prefixes are joined, and length and positional filters
prune the candidates. All self joins are semi joins, which stop at a line's first match, so the pairs in a large
cluster of near-duplicates are never enumerated.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, xxhash64

from wikiframes.llm.tables import DOCUMENT_KEY
from wikiframes.llm.tasks import Steps, cleanup_shuffle_files
from wikiframes.operators.relational import join_lookup, hint_sort_merge, summarize
from wikiframes.sources.workspace import WorkTable, materialize

_SPLIT_LINES_SQL = "split(text, '\\n')"
_WHITESPACE_SQL = "'\t\x0b\x0c\r '"

# A leading trim stops at the first word, whereas a trailing trim indexes every character of the line.
_HAS_WORD_SQL = f"trim(LEADING {_WHITESPACE_SQL} FROM line) != ''"

# Unrelated sets differ in about 64 of 128 parity bits, so sets that may differ in over 40 words also get a
# 512-bit parity bitmap.
_NARROW_DIFFERENCE = 40
_LANES = 8

# Expected number of redundant near-duplicate matches an entry skips before accepting one to end the scan early.
_PATIENCE = 32

_LOW_32_BITS_MASK = 2**32 - 1

# Word buckets counted per row. Spark aggregates much faster when a task has at most 65,536 groups.
_BLOCK = 8

# The lines table is on disk during the largest shuffle, so it uses stronger compression than other temp tables.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.75, frequency_bits: int = 18
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line.

    Lines are split on ``\\n``; words are lowercased and split on ASCII whitespace. A line is earlier if it has a
    lower ``doc_id`` or comes first in the same text, even if it is itself removed. The default threshold allows one
    word in seven to differ.

    Returns every row with its ``text`` cleaned, plus ``n_lines`` and ``n_removed``, which count non-blank lines and
    overwrite existing columns of those names. Blank lines and null texts are preserved, and lines are never
    truncated. Null ids sort first, ties on id are broken by text hash, and rows with the same id and hash are treated
    as one document and get the same result. Empty input produces empty output.

    Word frequencies are counted over all distinct lines in ``2 ** frequency_bits`` hash buckets, which bounds the
    lookup table every task needs. More buckets improve the ordering and yield fewer candidates, but never change
    the result.
    """
    if not 0 < threshold <= 1 or not 1 <= frequency_bits <= 24:
        raise ValueError(
            "threshold must be above 0 and at most 1, and frequency_bits from 1 to 24"
        )
    spark = docs.sparkSession
    ratio = Fraction(threshold).limit_denominator(10_000)
    with Steps() as temp_tables:
        lines = temp_tables.enter_context(
            WorkTable(options=_PARQUET_WRITE_OPTIONS)
        ).save(_distinct_lines(docs))
        cleanup_shuffle_files(spark)
        frequencies = temp_tables.save(_frequency_classes(lines, frequency_bits))
        candidates = temp_tables.save(
            _entries_with_candidates(
                _word_sets(lines, frequencies, frequency_bits), ratio
            )
        )
        cleanup_shuffle_files(spark)
        candidate_lines = temp_tables.save(_candidate_lines(candidates, lines, ratio))
        candidates = temp_tables.save(
            _drop_redundant_prefix_words(
                temp_tables.save(
                    _filter_by_wide_parity(candidates, candidate_lines, ratio)
                )
            )
        )
        cleanup_shuffle_files(spark)
        kept_lines = materialize(
            _kept_line_numbers(
                lines, _find_verified_duplicates(candidates, candidate_lines, ratio)
            )
        )
    cleanup_shuffle_files(spark)
    return _rebuild_texts(docs, kept_lines)


def _normalize_line_sql(line: str) -> str:
    """Return SQL to lowercase a line and convert whitespace to spaces. The regex is slow, so it runs only if needed."""
    has_other_whitespace = " OR ".join(
        f"contains({line}, '{char}')" for char in "\t\x0b\x0c\r"
    )
    return rf"lower(if({has_other_whitespace}, regexp_replace({line}, r'[\t-\r]+', ' '), {line}))"


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct normalized ``line`` with its ``first`` occurrence. Only these lines are tokenized.

    Exact duplicates are merged before the shuffle, however many there are. ``set_id`` is stable once rows are saved.
    """
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS document", "text")
    lines = texts.selectExpr(
        "document", f"posexplode({_SPLIT_LINES_SQL}) AS (line_no, line)"
    ).filter(_HAS_WORD_SQL)
    lines = lines.selectExpr(
        f"{_normalize_line_sql('line')} AS line", "struct(document, line_no) AS place"
    )
    # This aggregation is sort-based, and sorting by a numeric hash is faster than sorting by text.
    lines = summarize(
        lines.withColumn("digest", xxhash64("line")),
        ["digest", "line"],
        first="min(place)",
    )
    return lines.selectExpr("monotonically_increasing_id() AS set_id", "first", "line")


def _frequency_classes(lines: DataFrame, frequency_bits: int) -> DataFrame:
    """Return a single row with an array of each hash bucket's frequency class: ``2 * log2(count)`` as a byte."""
    words = lines.selectExpr("explode(split(line, ' ')) AS word")
    buckets = words.selectExpr(
        f"shiftrightunsigned(hash(word), {32 - frequency_bits}) AS bucket"
    )
    bitmasks = buckets.selectExpr(
        f"bucket DIV {_BLOCK} AS block", f"shiftleft(1L, bucket & {_BLOCK - 1}) AS mark"
    )
    count_exprs = {
        f"count_{slot}": f"sum(shiftright(mark, {slot}) & 1L)" for slot in range(_BLOCK)
    }
    all_blocks = lines.sparkSession.range(
        max((1 << frequency_bits) // _BLOCK, 1)
    ).selectExpr("id", *["1L"] * _BLOCK)
    counts = summarize(bitmasks, ["block"], **count_exprs).union(all_blocks)
    classes = ", ".join(
        f"tinyint(floor(2 * log2(sum({count_col}))))" for count_col in count_exprs
    )
    blocks = summarize(counts, ["block"], part=f"array({classes})")
    return blocks.selectExpr(
        "flatten(sort_array(collect_list(struct(block, part))).part) AS classes"
    )


def _word_sets(
    lines: DataFrame, frequencies: DataFrame, frequency_bits: int
) -> DataFrame:
    """Return each line's distinct ``words`` as ranks, rarest first, with the set ``size`` and parity bitmaps."""
    ranks = (
        f"transform(split(line, ' '), word -> {_word_rank_sql('word', frequency_bits)})"
    )
    # Extra spaces produce an empty word, which is cheaper to remove by rank than to search for in the text.
    (empty_rank,) = frequencies.selectExpr(_word_rank_sql("''", frequency_bits)).first()
    # Sorting a sentinel into the array separates rare from common words without another slow lambda call per word.
    sentinel = f"{_common_rank_threshold(frequencies)}L"
    sorted_ranks = f"sort_array(concat(array_remove(array_distinct({ranks}), {empty_rank}L), array({sentinel})))"
    sets = lines.withColumn("classes", frequencies.scalar()).selectExpr(
        "set_id", f"{sorted_ranks} AS ordered"
    )
    split_pos = f"int(array_position(ordered, {sentinel}))"
    rare = f"slice(ordered, 1, {split_pos} - 1)"
    common = f"slice(ordered, {split_pos} + 1, size(ordered))"
    sets = sets.selectExpr("set_id", f"{rare} AS rare", f"{common} AS common")
    # Make the columns non-nullable to avoid a null check per column in every join comparison.
    return sets.selectExpr(
        "concat(rare, common) AS words",
        "coalesce(set_id, 0L) AS set_id",
        "coalesce(size(rare) + size(common), 0L) AS size",
        f"coalesce({_parity_bitmap_sql('rare')}, 0L) AS rare_parity",
        f"coalesce({_parity_bitmap_sql('common')}, 0L) AS common_parity",
    )


def _common_rank_threshold(frequencies: DataFrame) -> int:
    """Return the rank cutoff for the rarest third of word occurrences, about half of those that distinguish lines."""
    classes = frequencies.selectExpr("explode(classes) AS class")
    (max_rare_class,) = classes.selectExpr(
        "int(percentile(class, 1 / 3, ceil(pow(2, class / 2)) - 1))"
    ).first()
    return ((max_rare_class or 0) + 1) << 56


def _word_rank_sql(word: str, frequency_bits: int) -> str:
    """Return SQL for a word's hash with its frequency class in the top byte, so that rare words sort first."""
    frequency_class = f"coalesce(classes[shiftrightunsigned(hash({word}), {32 - frequency_bits})], 0L)"
    return f"shiftleft({frequency_class}, 56) ^ shiftrightunsigned(xxhash64({word}), 8)"


def _parity_bitmap_sql(words: str) -> str:
    """Return SQL for a 64-bit bitmap in which each of ``words`` flips one bit."""
    return f"aggregate({words}, 0L, (bits, word) -> bits ^ shiftleft(1L, hash(word)))"


def _candidate_pair_condition(ratio: Fraction) -> Column:
    """Build the filters for same-word prefix entries ``a`` and ``b``. True matches pass at their rarest shared word.

    Each word flips one bit of either ``rare_parity`` or ``common_parity``, so the Hamming distance over these 128
    bits is a lower bound on the symmetric difference. That filter rejects nearly all pairs, so it runs first.
    """
    num, denom = ratio.numerator, ratio.denominator
    length_filter = (
        f"{denom} * least(a.size, b.size) >= {num} * greatest(a.size, b.size)"
    )
    position_filter = f"{denom + num} * least(a.size - a.position, b.size - b.position) >= {num} * (a.size + b.size)"
    distance = "double(bit_count(a.rare_parity ^ b.rare_parity)) + bit_count(a.common_parity ^ b.common_parity)"
    parity_filter = _within_hamming_bound_sql(distance, ratio)
    return expr(
        f"{parity_filter} AND a.set_id != b.set_id AND {length_filter} AND {position_filter}"
    )


def _within_hamming_bound_sql(distance: str, ratio: Fraction) -> str:
    """Return SQL to check if sets ``a`` and ``b`` can match given a symmetric difference of at least ``distance``.

    Doubles are as exact as integers here and need no overflow checks.
    """
    num, denom = ratio.numerator, ratio.denominator
    return (
        f"{denom + num}D * ({distance}) <= {denom - num}D * (double(a.size) + b.size)"
    )


def _self_semi_join(
    entries: DataFrame, condition: Column, join_key: str = "word"
) -> DataFrame:
    """Return the entries ``a`` for which some entry ``b`` with the same ``join_key`` satisfies ``condition``."""
    same_key = expr(f"(a.{join_key}) = (b.{join_key})")
    return entries.alias("a").join(
        hint_sort_merge(entries).alias("b"), same_key & condition, "left_semi"
    )


def _band_ratio_sql(ratio: Fraction) -> str:
    """Return SQL for the ratio between the lower bounds of consecutive size bands."""
    return f"{float(max(2, 1 / ratio))}D"


def _size_band_sql(size: str, ratio: Fraction) -> str:
    """Return SQL for the index of the size band that contains ``size``."""
    return f"floor(log({_band_ratio_sql(ratio)}, {size}))"


def _prefix_entries(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Explode each set into its prefix words, with their ``position``, for every size ``band`` it could match in.

    Two sets are compared in the larger one's band, so lines of very different lengths are never compared. In the
    band above its own, a set emits only the words that allow enough overlap with the smallest set in that band.
    """
    num, denom = ratio.numerator, ratio.denominator
    own_band = _size_band_sql("size", ratio)
    max_band = _size_band_sql(f"size * {denom} DIV {num}", ratio)
    bands = sets.selectExpr(
        "*", f"posexplode(sequence({own_band}, {max_band})) AS (above, band)"
    )
    min_size = f"floor(pow({_band_ratio_sql(ratio)}, band))"
    min_overlap = f"if(above = 0, ceil(size * {num} / {denom}), ceil((size + {min_size}) * {num} / {denom + num}))"
    return bands.selectExpr(
        "*",
        f"posexplode(slice(words, 1, int(size - {min_overlap} + 1))) AS (position, word)",
    )


def _entries_with_candidates(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the prefix entries that pass the filters against another set. Only these need their words fetched.

    ``pair`` packs 32 bits of a word mixed with its band and 32 bits of the preceding word. Hash collisions only add
    candidates. Sets with the same pair were already compared on the preceding word, so near-duplicates need only a
    few of their entries. Some of these redundant matches are accepted anyway; otherwise every entry in a large
    cluster of near-duplicates would scan the whole cluster.
    """
    banded_word = f"(shiftleft(word, 1) ^ band) & {_LOW_32_BITS_MASK}"
    pair = f"coalesce(shiftleft(get(words, position - 1), 32), 0L) | coalesce({banded_word}, 0L) AS pair"
    entries = _prefix_entries(sets, ratio)
    entries = entries.selectExpr(
        "position", "size", pair, "rare_parity", "common_parity", "set_id"
    )
    # A pair's lowest bit is its band's lowest bit, which is enough to distinguish adjacent bands.
    in_larger_band = (
        f"((a.pair ^ {_size_band_sql('greatest(a.size, b.size)', ratio)}) & 1) = 0"
    )
    is_new_pair = (
        f"(a.pair != b.pair OR least(a.position, b.position) = 0) AND {in_larger_band}"
    )
    is_sampled = f"(hash(a.set_id) ^ hash(b.set_id)) % {_PATIENCE} = 0"
    join_key = f"pair & {_LOW_32_BITS_MASK}"
    matched = _self_semi_join(
        entries,
        _candidate_pair_condition(ratio) & expr(f"{is_new_pair} OR {is_sampled}"),
        join_key,
    )
    return matched.selectExpr("* EXCEPT (pair)", f"{join_key} AS word")


def _candidate_lines(
    entries: DataFrame, lines: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the ``lines`` that have a prefix entry, adding a 512-bit ``wide_parity`` bitmap for large sets."""
    candidates = lines.join(entries.select("set_id", "size").distinct(), "set_id")
    is_large = f"size * {float(2 * (1 - ratio) / (1 + ratio))}D > {_NARROW_DIFFERENCE}"
    hashes = "array_remove(array_distinct(transform(split(line, ' '), word -> xxhash64(word))), xxhash64(''))"
    candidates = candidates.selectExpr(
        *lines.columns, f"if({is_large}, {hashes}, NULL) AS words"
    )
    lanes = ", ".join(
        _parity_bitmap_sql(f"filter(words, word -> (word & {_LANES - 1}) = {lane})")
        for lane in range(_LANES)
    )
    return candidates.selectExpr(
        *lines.columns, f"if(words IS NULL, NULL, array({lanes})) AS wide_parity"
    )


def _filter_by_wide_parity(
    entries: DataFrame, lines: DataFrame, ratio: Fraction
) -> DataFrame:
    """Keep the entries that still have a candidate after applying the Hamming bound to large sets' ``wide_parity``."""
    with_parity = join_lookup(
        entries,
        lines.filter("wide_parity IS NOT NULL").select("set_id", "wide_parity"),
        ["set_id"],
        "left",
    )
    distance = " + ".join(
        f"bit_count(a.wide_parity[{lane}] ^ b.wide_parity[{lane}])"
        for lane in range(_LANES)
    )
    within_bound = expr(_within_hamming_bound_sql(f"coalesce({distance}, 0)", ratio))
    return _self_semi_join(
        with_parity, _candidate_pair_condition(ratio) & within_bound
    ).drop("wide_parity")


def _drop_redundant_prefix_words(entries: DataFrame) -> DataFrame:
    """Deduplicate prefix words that occur in exactly the same sets, keeping the position of the rarest."""
    words = summarize(
        entries, ["word"], members="sum(cast(xxhash64(set_id) AS decimal(20)))"
    )
    group_keys = ["set_id", "size", "rare_parity", "common_parity", "members"]
    merged = summarize(
        join_lookup(entries, words, ["word"]),
        group_keys,
        position="min(position)",
        word="min(word)",
    )
    return merged.drop("members")


def _find_verified_duplicates(
    entries: DataFrame, lines: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the ``first`` occurrences of the lines that match an earlier line by exact Jaccard similarity."""
    entries = join_lookup(entries, lines.drop("wide_parity"), ["set_id"])
    # A set difference needs half as many hash lookups as an intersection.
    overlap = "(a.size - size(array_remove(array_except(split(a.line, ' '), split(b.line, ' ')), '')))"
    is_similar = f"{ratio.denominator + ratio.numerator} * {overlap} >= {ratio.numerator} * (a.size + b.size)"
    return _self_semi_join(
        entries,
        _candidate_pair_condition(ratio) & expr(f"b.first < a.first AND {is_similar}"),
    ).select("first")


def _kept_line_numbers(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the line numbers to keep per ``document``: first occurrences that match no earlier line."""
    occurrences = lines.selectExpr("first.*", "false AS matched").union(
        duplicates.selectExpr("first.*", "true")
    )
    # Collecting lists is slow, so first aggregate every 32 lines of a document into one bitmask.
    bitmasks = occurrences.selectExpr(
        "document", "line_no & -32 AS start", "shiftleft(1, line_no) AS mark", "matched"
    )
    unmatched_mask = "bit_or(mark) ^ bit_or(if(matched, mark, 0))"
    chunks = summarize(
        bitmasks.repartition("document"), ["document", "start"], marks=unmatched_mask
    )
    line_numbers = "filter(sequence(start, start + 31), line_no -> getbit(marks, line_no - start) = 1)"
    return summarize(
        chunks, ["document"], kept=f"flatten(collect_list({line_numbers}))"
    )


def _rebuild_texts(docs: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in ``kept_lines``."""
    df = docs.selectExpr(f"{DOCUMENT_KEY} AS document", "struct(*) AS original")
    df = join_lookup(df, kept_lines, ["document"], "left").selectExpr(
        "original",
        "coalesce(kept, array()) AS kept",
        r"split(nvl(original.text, ''), '\n') AS lines",
    )
    blank_lines = f"array_compact(transform(lines, (line, line_no) -> if({_HAS_WORD_SQL}, NULL, line_no)))"
    # The explode blocks predicate pushdown, so a downstream filter on the counts does not split the text again.
    df = df.selectExpr("*", f"explode(array({blank_lines})) AS blank")
    rebuilt = expr(
        "array_join(transform(sort_array(concat(kept, blank)), line_no -> lines[line_no]), '\\n')"
    )
    n_lines = expr("bigint(size(lines) - size(blank))")
    n_removed = n_lines - F.size("kept")
    cleaned = col("original").withField(
        "text", when(n_removed > 0, rebuilt).otherwise(col("original.text"))
    )
    with_counts = cleaned.withField("n_lines", n_lines).withField(
        "n_removed", n_removed
    )
    return df.select(with_counts.alias("row")).select("row.*")
