"""Line-level quality filtering: remove non-prose lines, then flag documents that lose too much."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    get,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from halfstar.llm import arrays
from halfstar.llm.batches import make_text_udf, to_utf8_bytes
from halfstar.llm.tables import (
    document_key,
    stage,
    unpack_row_with_fields,
    join_document_results,
)
from halfstar.llm.texts import WORD_PATTERN, Texts, is_utf8_start_byte
from halfstar.operators.bloom import bloom_inner_join
from halfstar.storage.scratch import discard
from halfstar.storage.sized import Sized

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
NOISE_PATTERN = rf"{SYMBOL_PATTERN}|[!?](?=[!?])"
MENU_SEPARATOR_PATTERN = r"[|›·•>](?<=\s.)(?:\s|$)"
# Patterns for lines that contain only a link or button label.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "about us",
    "contact us",
    "(?:log|sign) ?(?:in|out|up)",
    "(?:next|previous)(?: page| post)?",
    "read more",
    "back to top",
    "skip to (?:main )?content",
)
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]"
LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level filters. Ratios are percentages.

    A line is a menu if it has at least one separator per ``menu_item_chars`` characters. It is
    boilerplate if it appears in at least ``boilerplate_texts`` distinct texts after normalizing
    case, numbers and punctuation, unless it is longer than ``notice_chars``. A sentence may wrap
    across up to ``wrapped_lines`` lines of at least ``wrapped_chars`` before its final line.
    """

    menu_item_chars: int = 30
    boilerplate_texts: int = 10
    notice_chars: int = 300
    wrapped_chars: int = 40
    wrapped_lines: int = 20
    max_noise_percent: int = 8
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 40


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that fail any of ``LINE_RULES`` from ``text`` and flag the documents to keep.

    The punctuation rule requires a sentence terminator and limits symbols and repeated punctuation.
    Blank lines always pass. Boilerplate is detected across all of ``docs``, in any language. Exact
    duplicates are counted once, but near duplicates count separately, so deduplicate those first.

    Adds the following columns, replacing any with the same name. They describe the input text.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by 5-grams that occur more than once in the text.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: the base checks passed and at most ``max_lost_percent`` of characters were removed.
    - ``lost_chars`` and ``RULE_lines``: removal counts. A line counts under its first failed rule.

    Null or empty texts get zero counts and are not kept. Long texts are never truncated.
    Duplicate rows get identical results, and empty input produces empty output.
    """
    word_stats_udf = make_text_udf(
        _compute_word_stats, "n_words bigint, word_chars bigint, n_repeat_words bigint"
    )
    stats_df = join_document_results(docs, _find_boilerplate_lines(docs, rules)).select(
        "row",
        coalesce("boilerplate", array()).alias("boilerplate"),
        to_utf8_bytes("row.text").cast("string").alias("text"),
        word_stats_udf("row.text").alias("counts"),
    )
    classified_df = _apply_line_rules(stats_df, rules)

    def lines_failing(rule: str | None) -> Column:
        return F.filter("lines", lambda line: line.failed.eqNullSafe(rule))["line"]

    def count_chars(lines: Column) -> Column:
        return aggregate(
            lines, lit(0).cast("long"), lambda acc, line: acc + F.length(line)
        )

    counts = col("counts")
    non_blank_lines = F.filter("lines.line", lambda line: line.rlike(WORD_PATTERN))
    lost_chars = count_chars(
        F.filter("lines", lambda line: line.failed.isNotNull())["line"]
    )
    base_failed = (counts.n_words < rules.min_words) | (
        100 * counts.n_repeat_words > rules.max_repeat_percent * counts.n_words
    )
    within_loss_limit = 100 * lost_chars <= rules.max_lost_percent * count_chars(
        col("lines.line")
    )
    result = struct(
        array_join(lines_failing(None), "\n").alias("text"),
        counts.n_words.alias("n_words"),
        counts.word_chars.alias("word_chars"),
        regexp_count("text", lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        (size(non_blank_lines) - size(array_distinct(non_blank_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        counts.n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & within_loss_limit).alias("kept"),
        lost_chars.alias("lost_chars"),
        *(
            size(lines_failing(rule)).cast("long").alias(f"{rule}_lines")
            for rule in LINE_RULES
        ),
    )
    return unpack_row_with_fields(classified_df, result)


def _find_boilerplate_lines(docs: DataFrame, rules: QualityRules) -> Sized:
    """Return the sorted ``boilerplate`` line numbers for each ``doc`` that has any."""
    text = to_utf8_bytes().cast("string")
    keyed_df = docs.select(
        document_key().alias("doc"), xxhash64(text).alias("content"), "text"
    )
    normalized_line = regexp_replace(
        regexp_replace("line", r"\p{N}+", "0"), f"{NON_ALPHANUMERIC_PATTERN}+", ""
    )
    lines = stage(
        keyed_df.select(
            "doc", "content", posexplode(split(text, "\n")).alias("number", "line")
        )
        .filter((F.length("line") <= rules.notice_chars) & col("line").rlike(r"\p{L}"))
        .select(
            "doc",
            "content",
            "number",
            xxhash64(lower(normalized_line)).alias("wording"),
        )
    )
    doc_freq_df = lines.rows.groupBy("wording").agg(
        count_distinct("content").alias("n")
    )
    frequent_lines = stage(doc_freq_df.filter(col("n") >= rules.boilerplate_texts))
    line_numbers = sort_array(collect_set("number")).alias("boilerplate")
    boilerplate = stage(
        bloom_inner_join(lines.rows, "wording", frequent_lines)
        .groupBy("doc")
        .agg(line_numbers)
    )
    discard(lines)
    discard(frequent_lines)
    return boilerplate


def _apply_line_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add a ``lines`` array with each ``line`` and the rule it ``failed`` (null if it passed)."""

    def build_mask_segment(line_number: Column, index: Column) -> Column:
        gap = line_number - coalesce(get("boilerplate", index - 1) + 1, lit(0))
        return array_append(array_repeat(lit(False), gap), True)

    def classify_line(line: Column, is_boilerplate: Column) -> Column:
        length = F.length(line)
        padding = f"{NON_ALPHANUMERIC_PATTERN}*+"
        is_menu = (
            regexp_count(line, lit(MENU_SEPARATOR_PATTERN))
            >= length / rules.menu_item_chars
        )
        is_label = line.rlike(f"(?i)^{padding}(?:{'|'.join(MENU_LABELS)}){padding}$")
        is_noisy = (
            100.0 * regexp_count(line, lit(NOISE_PATTERN)) / length
            > rules.max_noise_percent
        )
        return (
            when(~line.rlike(WORD_PATTERN), "blank")
            .when(is_menu | is_label, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(is_noisy, "punctuation")
            .when(line.rlike(SENTENCE_END_PATTERN), "closed")
            .when(length >= rules.wrapped_chars, "open")
            .otherwise("punctuation")
        )

    def resolve_failed_rule(line: Column, index: Column) -> Column:
        kind = get("kinds", index)
        lookahead = sequence(index, index + rules.wrapped_lines)
        lookahead_kinds = transform(lookahead, lambda i: get("kinds", i))
        is_wrapped = get(array_remove(lookahead_kinds, "open"), 0).eqNullSafe("closed")
        failed_rule = when(kind.isin(*LINE_RULES), kind)
        failed_rule = failed_rule.when((kind == "open") & ~is_wrapped, "punctuation")
        return struct(line.alias("line"), failed_rule.alias("failed"))

    boilerplate_mask = flatten(transform("boilerplate", build_mask_segment))
    kinds_df = docs.withColumn(
        "kinds", zip_with(split("text", "\n"), boilerplate_mask, classify_line)
    )
    return kinds_df.withColumn(
        "lines", transform(split("text", "\n"), resolve_failed_rule)
    )


def _compute_word_stats(texts: Texts) -> dict:
    words = texts.words()
    repeat_starts = words.repeated_windows(REPEAT_WINDOW)
    word_bytes = arrays.sums(words.ends - words.starts, words.offsets)
    continuation_offsets = np.searchsorted(
        np.flatnonzero(~is_utf8_start_byte(texts.data)), texts.offsets
    )
    repeat_mask = arrays.span_mask(
        len(words), repeat_starts, repeat_starts + REPEAT_WINDOW
    )
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - np.diff(continuation_offsets),
        "n_repeat_words": arrays.sums(repeat_mask, words.offsets),
    }
