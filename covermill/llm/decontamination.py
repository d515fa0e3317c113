"""Detect benchmark items in documents, even when numbers, names or units have been changed.

Texts are normalized to templates that replace those words with typed placeholders (slots): "Tom ran
5 km" and "Maria ran twelve miles" both become ``<name> ran <number> <unit>``. Sliding windows over
document and item templates are joined by hash. A match counts only if its slot substitutions are
consistent: each name in the item must map to a single name in the document.

A window that is mostly placeholders matches too many texts, so on its own it must match verbatim.
When its values differ, such text is matched with anchored spans: half a window's worth of
consecutive literal words (anchors), plus any number of slots between and around them. Anchored
spans are joined on the template from the first anchor to the last, and the match extends outwards
for as long as the placeholders agree.

This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.llm.corpus import select_texts_with_id, exclude_documents
from covermill.operators.joins import bloom_filter_by_keys
from covermill.sources.scratch import materialize

# Kana and Han are written without spaces, so each character counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
# A word is a run of letters, a number with its separators, or a unit symbol.
_WORD_PATTERN = (
    rf"[a-z\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]+"
    r"|[0-9]+(?:[.,][0-9]+){0,8}"
    rf"|[\p{{N}}{_CJK_RANGES}$€£¥%°]"
)

# English number words.
_NUMBERS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of currency, percentage, length, mass, volume, time, speed and temperature.
_UNITS = """
    $ € £ ¥ dollar dollars cent cents euro euros yen
    % percent
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres
    kilometer kilometers kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    ° degree degrees celsius fahrenheit
""".split()

# Window hashes are 8 bytes each, so this limit keeps the broadcast hash table under 100 MB.
_MAX_BROADCAST_WINDOWS = 2_000_000


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for flagging a document as containing a benchmark item.

    Attributes:
        window_words: Length in words of the windows used in the join.
        min_item_words: Minimum item length. Items shorter than a window are matched whole, but
            those below this length are too common to indicate contamination.
        min_coverage: Flag a document that matches at least this fraction of an item's words.
        passage_words: Also flag a document that matches this many words in a single alignment.
        min_consistency: Minimum fraction of slots that a match must substitute consistently. Below
            this threshold, only verbatim window matches count.
    """

    window_words: int = 8
    min_item_words: int = 5
    min_coverage: float = 0.5
    passage_words: int = 13
    min_consistency: float = 0.8

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_words <= self.window_words <= self.passage_words:
            raise ValueError(
                "expected 1 <= min_item_words <= window_words <= passage_words"
            )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) contained in each document.

    Matching ignores punctuation and whitespace, and detects all-lowercase and all-uppercase copies.
    Null and empty texts never match. Items with identical text are reported under their smallest
    id, which may be null. Documents with a null id are skipped, and rows that share an id are
    treated as one document.

    Returns:
        One row per document and item: ``doc_id``, ``item_id``, the item's ``matched_words`` count,
        the matched fraction as ``coverage``, the highest ``slot_consistency`` of any match, and
        ``reparameterised``, which is true if any match relies on a substituted slot value.
    """
    matches = match_windows(documents, benchmark, rules)
    return _filter_contaminated(_group_alignments(matches), rules)


def match_windows(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the window and anchored span matches that :func:`find_contamination` aggregates.

    Windows that appear in no item are pruned before the shuffle, using a broadcast join if the item
    hashes are few enough and a fixed-size Bloom filter otherwise.

    Returns:
        The document's ``doc_id``, ``start`` (1-based) and ``words``; the item's ``item_id``, text
        hash ``item``, ``item_length``, ``item_start`` and ``item_words``; the window's ``size``,
        the offsets of its ``slots``, and ``is_verbatim``.
    """
    index = materialize(_item_windows(benchmark, rules))
    count, specs = index.agg(
        F.count("*"), F.collect_set(F.struct("anchors", "min_size"))
    ).first()
    texts = _with_templates(select_texts_with_id(documents))
    windows = _explode_windows(
        texts, _candidate_spans(specs or [(0, rules.window_words)])
    )
    if count <= _MAX_BROADCAST_WINDOWS:
        windows = windows.join(F.broadcast(index.select("window").distinct()), "window")
    else:
        windows = bloom_filter_by_keys(windows, index.select("window"))
    candidates = windows.select(
        "doc_id", "start", "words", "before", "after", "window", _exact_match_hash()
    ).join(index, ["window", "required_words"])
    # Items with very few literal words need as much overlap as the shortest regular item.
    has_min_overlap = _matched_word_count() * 2 >= rules.min_item_words
    return (
        _trim_to_matching_template(candidates)
        .withColumn("slots", _word_offsets(_is_placeholder))
        .withColumn("is_verbatim", F.col("words") == F.col("item_words"))
        .where(
            (F.col("size") >= F.col("min_size"))
            & (F.col("is_verbatim") | has_min_overlap)
        )
        .drop("template", "min_size")
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    contaminated = find_contamination(documents, benchmark, rules)
    return exclude_documents(
        documents, materialize(contaminated.select("doc_id").distinct())
    )


def _with_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercased ``words`` and their ``template``.

    ``bounds`` holds the offsets of the literal words, between the sentinels -1 and the word count.
    """
    raw_words = F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    literal_offsets = _word_offsets(lambda word: ~_is_placeholder(word))
    return (
        texts.withColumn("written", raw_words)
        .withColumn("words", F.transform("written", lambda word: F.lower(word)))
        .withColumn("template", F.zip_with("written", "words", _template_word))
        .withColumn(
            "bounds",
            F.concat(F.array(F.lit(-1)), literal_offsets, F.array(F.size("template"))),
        )
        .drop("text", "written")
    )


def _template_word(written: Column, word: Column) -> Column:
    starts_with_digit = (word < ":") & (word >= "0")
    is_capitalised = (written != word) & (written != F.upper(written))
    return (
        F.when(starts_with_digit | word.isin(_NUMBERS), "<number>")
        .when(word.isin(_UNITS), "<unit>")
        .when(is_capitalised, "<name>")
        .otherwise(word)
    )


def _is_placeholder(word: Column) -> Column:
    return word.startswith("<")


def _word_offsets(predicate: Callable[[Column], Column]) -> Column:
    """Return the offsets of the words in ``template`` that satisfy ``predicate``."""
    return F.array_compact(
        F.transform("template", lambda word, i: F.when(predicate(word), i))
    )


def _one_based_range(last: Column) -> Column:
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array())


def _span(
    start: Column,
    size: Column,
    anchors: Column | int,
    lead: Column | int,
    trail: Column | int,
) -> Column:
    """Build a span struct whose join key excludes its first ``lead`` and last ``trail`` words.

    ``anchors`` is the number of literal words in an anchored span, or 0 for a fixed-size window.
    """
    fields = {
        "start": start,
        "size": size,
        "anchors": anchors,
        "lead": lead,
        "trail": trail,
    }
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def _fixed_spans(size: Column) -> Column:
    return F.transform(
        _one_based_range(F.size("words") - size + 1), lambda i: _span(i, size, 0, 0, 0)
    )


def _anchored_spans(anchors: Column, min_size: Column) -> Column:
    """Build spans of ``anchors`` consecutive literal words plus slots between and around them."""
    bounds = F.col("bounds")

    def count_between(left: Column, right: Column) -> Column:
        return bounds[right] - bounds[left] - 1

    def build_span(i: Column) -> Column:
        end = i + anchors
        lead = count_between(i - 1, i)
        trail = count_between(end - 1, end)
        return _span(
            bounds[i] - lead + 1, count_between(i - 1, end), anchors, lead, trail
        )

    starts = _one_based_range(F.size(bounds) - anchors - 1)
    return F.transform(
        F.filter(starts, lambda i: count_between(i - 1, i + anchors) >= min_size),
        build_span,
    )


def _candidate_spans(specs: Sequence[tuple[int, int]]) -> Column:
    """Build a document's candidate spans for the items' ``(anchors, min_size)`` span specs."""
    fixed = [
        _fixed_spans(F.lit(size)) for anchors, size in sorted(specs) if not anchors
    ]
    min_sizes = {
        anchors: size for anchors, size in sorted(specs, reverse=True) if anchors
    }
    return F.concat(
        *fixed,
        *[_anchored_spans(F.lit(n), F.lit(size)) for n, size in min_sizes.items()],
    )


def _explode_windows(texts: DataFrame, spans: Column) -> DataFrame:
    """Explode to one row per span, with its fields, ``words``, ``template`` and join key hash.

    ``before`` and ``after`` hold the placeholders excluded from the hash, innermost first.
    """
    # Exploding a column stays within whole-stage codegen, which avoids copying the text per span.
    # explode_outer stops the optimizer from recomputing the spans to filter out empty arrays.
    exploded = (
        texts.withColumn("spans", spans)
        .select(*texts.columns, F.explode_outer("spans").alias("span"))
        .where(F.col("span").isNotNull())
        .select(*texts.columns, "span.*")
    )
    start, size, lead, trail = map(F.col, ("start", "size", "lead", "trail"))
    key_template = F.slice("template", start + lead, size - lead - trail)
    return exploded.withColumns(
        {
            "window": F.xxhash64(key_template, "anchors"),
            "before": F.reverse(F.slice("template", start, lead)),
            "after": F.slice("template", start + size - trail, trail),
            **{name: F.slice(name, start, size) for name in ("words", "template")},
        }
    )


def _item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    # Names cannot be detected in single-case text, so also index a lowercased copy of each item.
    case_variants = items.select(
        "item_id",
        F.xxhash64("text").alias("item"),
        F.explode(F.array("text", F.lower("text"))).alias("text"),
    )
    texts = _with_templates(case_variants).withColumn("item_length", F.size("words"))
    eligible = texts.where(F.col("item_length") >= rules.min_item_words)
    window_size = F.least("item_length", F.lit(rules.window_words))
    # An item with fewer literal words than half a window forms a single anchored span. A span is
    # needed only if it is longer than a window or covers a whole item of mostly placeholders.
    anchors = F.least(F.size("bounds") - 2, F.lit((rules.window_words + 1) // 2))
    min_size = F.least(
        F.greatest("item_length", anchors * 2 + 1), F.lit(rules.window_words + 1)
    )
    anchored = F.when(anchors > 0, _anchored_spans(anchors, min_size)).otherwise(
        F.array()
    )
    windows = _explode_windows(
        eligible.withColumn("shortest", min_size),
        F.concat(_fixed_spans(window_size), anchored),
    )
    return windows.select(
        "window",
        _exact_match_hash(),
        "item_id",
        "item",
        "item_length",
        "size",
        "anchors",
        "template",
        F.when(F.col("anchors") > 0, F.col("shortest"))
        .otherwise(F.col("size"))
        .alias("min_size"),
        *[
            F.col(name).alias(f"item_{name}")
            for name in ("start", "words", "before", "after")
        ],
    ).distinct()


def _exact_match_hash() -> Column:
    """Return the hash of a window's words if it must match verbatim, or 0 otherwise.

    A window that is mostly placeholders matches any list of names or numbers. Adding its words to
    the join key stops tabular text in the corpus from joining to every item that lists different
    numbers. Anchored spans are already distinguished by their literal words.
    """
    is_distinctive = (F.col("anchors") > 0) | (
        F.size(_word_offsets(_is_placeholder)) * 2 <= F.col("size")
    )
    return (
        F.when(is_distinctive, 0).otherwise(F.xxhash64("words")).alias("required_words")
    )


def _trim_to_matching_template(pairs: DataFrame) -> DataFrame:
    """Trim each pair of joined spans to the range where their templates match."""

    def common_prefix_length(side: str) -> Column:
        is_equal = F.zip_with(
            side, f"item_{side}", lambda left, right: left.eqNullSafe(right)
        )
        return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1

    doc_offset, item_offset = (
        F.size(name) - F.col("lead") for name in ("before", "item_before")
    )
    size = F.col("size") - item_offset - (F.size("item_after") - F.col("trail"))
    return pairs.withColumns(
        {"lead": common_prefix_length("before"), "trail": common_prefix_length("after")}
    ).select(
        "doc_id",
        (F.col("start") + doc_offset).alias("start"),
        F.slice("words", doc_offset + 1, size).alias("words"),
        "item_id",
        "item",
        "item_length",
        size.alias("size"),
        (F.col("item_start") + item_offset).alias("item_start"),
        *[
            F.slice(name, item_offset + 1, size).alias(name)
            for name in ("item_words", "template")
        ],
        "min_size",
    )


def _matched_word_count() -> Column:
    """Count the item words matched exactly. All numbers together count as one, equal or not."""
    is_equal = F.zip_with("words", "item_words", lambda left, right: left == right)
    is_counted = F.zip_with(
        is_equal, "template", lambda equal, word: equal & (word != "<number>")
    )
    has_numbers = F.array_contains("template", "<number>")
    return F.size(F.filter(is_counted, lambda flag: flag)) + has_numbers.cast("int")


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _group_alignments(matches: DataFrame) -> DataFrame:
    """Group matches by alignment (the item's offset in the document), one match per item window."""
    item_start = F.col("item_start")
    covered_positions = F.sequence(item_start, item_start + F.col("size") - 1)
    slot_values = F.transform(
        "slots",
        lambda i: F.struct(
            (item_start + i).alias("position"),
            F.col("item_words")[i].alias("original"),
            F.col("words")[i].alias("value"),
        ),
    )
    offset = (F.col("start") - item_start).alias("shift")
    alignments = matches.groupBy(
        "doc_id", "item_id", "item", "item_length", offset
    ).agg(
        _collect_array_union(covered_positions).alias("covered"),
        _collect_array_union(F.when(F.col("is_verbatim"), covered_positions)).alias(
            "verbatim"
        ),
        _collect_array_union(slot_values).alias("fillings"),
    )
    originals = F.col("fillings.original")
    substitutions = F.array_distinct(F.arrays_zip(originals, F.col("fillings.value")))
    conflict_count = F.size(substitutions) - F.size(F.array_distinct(originals))
    slot_count = F.greatest(F.size(originals), F.lit(1))
    return alignments.withColumn("consistency", 1 - conflict_count / slot_count)


def _filter_contaminated(alignments: DataFrame, rules: MatchRules) -> DataFrame:
    is_consistent = F.col("consistency") >= rules.min_consistency
    matched_positions = F.when(is_consistent, F.col("covered")).otherwise(
        F.col("verbatim")
    )
    matches = alignments.groupBy("doc_id", "item_id", "item", "item_length").agg(
        F.size(_collect_array_union(matched_positions)).alias("matched_words"),
        F.max(F.size(matched_positions)).alias("longest"),
        F.max("consistency").alias("slot_consistency"),
        F.bool_or(F.size(matched_positions) > F.size("verbatim")).alias(
            "reparameterised"
        ),
    )
    coverage = F.col("matched_words") / F.col("item_length")
    is_contaminated = (coverage >= rules.min_coverage) | (
        F.col("longest") >= rules.passage_words
    )
    return matches.where(is_contaminated).select(
        "doc_id",
        "item_id",
        "matched_words",
        coverage.alias("coverage"),
        "slot_consistency",
        "reparameterised",
    )
