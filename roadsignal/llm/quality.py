"""Filter out documents whose character or common-word distributions deviate from their language's reference.

Implemented entirely in Spark SQL. Scoring does not shuffle or explode the texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame

from roadsignal.functions.sql import column_map, literal, aliased_columns
from roadsignal.llm.documents import (
    WORD_PATTERN,
    pack_extra_columns,
    let_expr,
    unpack_extra_columns,
    texts,
)
from roadsignal.operators.ordering import top_k
from roadsignal.runtime import MaterializedTable, materialize, materialize_with_metrics

# Space is an implicit first class. Other characters fall into the first matching class below, or a final catch-all.
CHARACTER_CLASSES = {
    "plain_letters": r"a-z",
    "breaks": r"\x09-\x0D",
    "symbols": r"#*$%&|<>",
    "exclamations": r"!?",
    "punctuation": r"\p{P}",
    "capitals": r"\p{Lu}",
    "other_letters": r"\p{L}\p{M}",
    "digits": r"\p{N}",
}
N_COMMON_WORDS = 24

_SHORT_WORD_BYTES = 5
_LONG_WORD_BUCKETS = 4096
_LANGUAGE = "coalesce(string(lang), '') as lang"
# Normalizing whitespace to spaces and then splitting is more than twice as fast as matching words with a regex.
_NORMALIZED_TEXT = reduce(
    lambda expr, code: f"replace({expr}, chr({code}), ' ')", range(0x09, 0x0E), "text"
)
_WORDS = f"array_remove(split({_NORMALIZED_TEXT}, ' '), '')"


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances are base-2 Jensen-Shannon distances, ranging from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.17
    max_word_distance: float = 0.36
    # Below these sample sizes the distance is null, so the check passes.
    min_chars_judged: int = 200
    min_words_judged: int = 50
    min_reference_documents: int = 10
    # Sampling noise inflates the divergence of small histograms; allow this multiple of its expected value on top.
    chance_allowance: float = 2.0


def _sum(values: str, zero: str = "0D") -> str:
    return f"aggregate({values}, {zero}, (so_far, item) -> so_far + item)"


def _class_counts() -> str:
    """Count characters per class by stripping each in turn and diffing lengths. The first two cover most text."""
    first, *others = CHARACTER_CLASSES.values()
    stripped = [
        f"regexp_replace(rest, {literal(f'[{chars}]+')}, '')"
        for chars in accumulate(others)
    ]
    return let_expr(
        "transform(lengths, (n, i) -> n - coalesce(get(lengths, i + 1), 0))",
        unspaced="replace(text, ' ', '')",
        rest=f"regexp_replace(unspaced, '[{first}]+', '')",
        lengths=f"array({', '.join(f'length({expr})' for expr in ['text', 'unspaced', 'rest', *stripped])})",
    )


def _repeated_word_count() -> str:
    """Count the ``words`` covered by a repeated trigram. Only trigrams that match in ``hashed`` are compared."""
    trigram = "concat_ws(' ', words[place], words[place + 1], words[place + 2])"
    mask = f"{2**31 - 1}L"
    pack_positions = f"(a, b) -> if(shiftright(a ^ b, 31) = 0L, shiftleft(a & {mask}, 31) | b & {mask}, 0L)"
    matches_neighbour = "item.content = get(windows, i - 1).content or item.content = get(windows, i + 1).content"
    return let_expr(
        _sum(
            "transform(places, (place, i) -> least(3, get(places, i + 1) - place))",
            "0L",
        ),
        alike=f"array_remove(zip_with(hashed, slice(hashed, 2, size(hashed)), {pack_positions}), 0L)",
        suspects=f"array_distinct(flatten(transform(alike, two -> array(int(shiftright(two, 31)), int(two & {mask})))))",
        windows=f"sort_array(transform(suspects, place -> struct({trigram} as content, place as place)))",
        places=f"sort_array(filter(windows, (item, i) -> {matches_neighbour}).place)",
    )


def _compute_text_counts(docs: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Compute per-text counts. ``word_counts`` holds the out-of-vocabulary count, then the ``common_words`` counts.

    Spark only generates code for array functions outside lambdas, so large arrays are built in separate projections.
    """
    trigram_slices = ", ".join(
        f"slice(words, {start}, greatest(size(words) - 2, 0))" for start in (1, 2, 3)
    )
    hash_with_position = "(three, place) -> shiftleft(xxhash64(three), 31) | place"
    common_word_counts = ", ".join(
        f"size(hits) - size(array_remove(hits, {i + 1}))" for i in range(N_COMMON_WORDS)
    )
    non_blank_lines = f"filter(split(text, '\\n'), line -> line rlike {WORD_PATTERN})"
    count_columns = column_map(
        n_chars="length(text)",
        n_words="bigint(size(words))",
        n_repeat_words=_repeated_word_count(),
        n_dup_lines=let_expr(
            "bigint(size(lines) - size(array_distinct(lines)))", lines=non_blank_lines
        ),
        char_counts=_class_counts(),
        word_counts=f"slice(array(size(words) - size(hits), {common_word_counts}), 1, n_common + 1)",
    )
    array_columns = column_map(
        hashed=f"sort_array(transform(arrays_zip({trigram_slices}), {hash_with_position}))",
        hits="array_remove(transform(words, word -> find_in_set(word, listed)), 0)",
    )
    word_lists = vocabularies.select(
        "lang",
        *aliased_columns(
            listed="array_join(common_words, ',')", n_common="size(common_words)"
        ),
    )
    df = pack_extra_columns(docs, _LANGUAGE).join(
        materialize_with_metrics(word_lists).join_side(), "lang", "left"
    )
    df = (
        df.withColumns(column_map(words=_WORDS))
        .withColumns(array_columns)
        .withColumns(count_columns)
    )
    # The generator blocks predicate pushdown, so a downstream filter on the result does not recompute the counts.
    return df.selectExpr(
        "carried", "text", "lang", f"inline(array(({', '.join(count_columns)})))"
    )


def _common_words(df: DataFrame, bucket_condition: str) -> DataFrame:
    """Return ``n_words`` and the ``common`` words per ``lang``. Bucketed words are counted by hash with a null word."""
    entries = df.selectExpr("lang", f"explode({_WORDS}) as word").selectExpr(
        "lang",
        "contains(word, ',') as has_comma",
        f"if(has_comma or {bucket_condition}, null, word) as entry",
        f"if(entry is null, pmod(hash(word), {_LONG_WORD_BUCKETS}), 0) as bucket",
    )
    counts = entries.groupBy(*entries.columns).agg(*aliased_columns(n="count(1)"))
    top_words = top_k(
        counts, ["has_comma", "n desc", "entry"], N_COMMON_WORDS, by=["lang"]
    ).where("not has_comma")
    common = top_words.groupBy("lang").agg(
        *aliased_columns(
            common="sort_array(collect_list(struct(position, entry as word, n)))"
        )
    )
    return (
        counts.groupBy("lang")
        .agg(*aliased_columns(n_words="sum(n)"))
        .join(common, "lang")
    )


def _jensen_shannon_distance(counts: str, n: str, reference: str) -> str:
    """Build SQL for the Jensen-Shannon distance of a histogram of ``n`` observations from a reference distribution."""
    term = "if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)"
    terms = f"zip_with(transform({counts}, observed -> try_divide(observed, {n})), {reference}, (p, q) -> {term})"
    return f"if({reference} is null, null, sqrt(greatest({_sum(terms)} / 2, 0)))"


def _build_vocabularies(docs: DataFrame) -> DataFrame:
    """Return ``common_words`` and ``word_shares`` per ``lang``.

    Long words have high cardinality and low frequency, so they are counted in hash buckets. A language is
    recounted exactly only if one of those buckets ranks among its common words.
    """
    df = texts(docs, _LANGUAGE)
    needs_recount = "exists(common, item -> item.word is null)"
    first_pass = materialize_with_metrics(
        _common_words(df, f"octet_length(word) > {_SHORT_WORD_BYTES}"),
        n_unsure=f"count_if({needs_recount})",
    )
    words = first_pass.rows.where(f"not {needs_recount}")
    if first_pass.figures["n_unsure"]:
        recount_df = df.join(
            first_pass.join_side().where(needs_recount), "lang", "left_semi"
        )
        words = materialize(
            words.hint("rebalance").unionByName(_common_words(recount_df, "false"))
        )
    shares = f"transform(array(n_words - {_sum('common.n', '0L')}) || common.n, n -> n / n_words)"
    return words.select(
        "lang", *aliased_columns(common_words="common.word", word_shares=shares)
    )


def _build_references(
    counts_df: DataFrame, vocabularies: DataFrame, rules: QualityRules
) -> DataFrame:
    has_min_chars = f"n >= {max(rules.min_chars_judged, 1)}"
    shares = [
        f"if({has_min_chars}, rint(1000D * char_counts[{i}] / n), null)"
        for i in range(len(CHARACTER_CLASSES) + 2)
    ]
    medians = ", ".join(f"median({share})" for share in shares)
    char_shares = f"transform(medians, share -> try_divide(share, {_sum('medians')}))"
    return (
        counts_df.selectExpr("lang", "char_counts", f"{_sum('char_counts')} as n")
        .groupBy("lang")
        .agg(
            *aliased_columns(
                n_documents=f"count_if({has_min_chars})", medians=f"array({medians})"
            )
        )
        .where(f"n_documents >= {rules.min_reference_documents}")
        .selectExpr("lang", "n_documents", f"{char_shares} as char_shares")
        .join(vocabularies, "lang", "left")
    )


def _apply_quality_rules(
    counts_df: DataFrame,
    docs: DataFrame,
    references: MaterializedTable,
    rules: QualityRules,
) -> DataFrame:
    def within_threshold(distance: str, threshold: float, counts: str, n: str) -> str:
        expected_divergence = f"(size({counts}) - 1) / (8 * ln(2) * greatest({n}, 1))"
        return f"coalesce(pow({distance}, 2) <= pow({threshold}, 2) + {rules.chance_allowance} * {expected_divergence}, true)"

    char_distance = _jensen_shannon_distance("char_counts", "n_chars", "char_shares")
    word_distance = _jensen_shannon_distance("word_counts", "n_words", "word_shares")
    scored_df = counts_df.join(references.join_side(), "lang", "left").selectExpr(
        "*",
        f"n_words < {rules.min_words} or 100 * n_repeat_words > {rules.max_repeat_percent} * n_words as failed",
        f"if(n_chars >= {rules.min_chars_judged}, {char_distance}, null) as char_distance",
        f"if(n_words >= {rules.min_words_judged}, {word_distance}, null) as word_distance",
    )
    class_counts = {
        name: f"char_counts[{i}]"
        for i, name in enumerate(["spaces", *CHARACTER_CLASSES])
    }
    return unpack_extra_columns(
        scored_df,
        docs,
        n_words="n_words",
        word_chars=f"bigint(n_chars - {class_counts['spaces']} - {class_counts['breaks']})",
        n_symbols=f"bigint({class_counts['symbols']})",
        n_dup_lines="n_dup_lines",
        n_repeat_words="n_repeat_words",
        base_failed="failed",
        kept=f"not failed and {within_threshold('char_distance', rules.max_char_distance, 'char_counts', 'n_chars')} "
        f"and {within_threshold('word_distance', rules.max_word_distance, 'word_counts', 'n_words')}",
        char_distance="char_distance",
        word_distance="word_distance",
    )


def language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``char_shares``, ``common_words`` and ``word_shares`` (out-of-vocabulary share first) per ``lang``.

    Common words are the most frequent words without a comma, and their shares are pooled over all documents.
    Character shares are medians, to a thousandth, over documents that meet the minimum length, which makes them
    robust to junk and large duplicate clusters. A null language is treated as '', and languages with too few
    qualifying documents are omitted.
    """
    counts_df = texts(docs, _LANGUAGE).selectExpr(
        "lang", f"explode(array({_class_counts()})) as char_counts"
    )
    return _build_references(counts_df, _build_vocabularies(docs), rules)


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to ``docs``, which must also have a ``lang`` column.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line), ``n_repeat_words``, ``char_distance`` and ``word_distance``. ``base_failed`` flags texts
    that are too short (including null and empty ones) or too repetitive. The rest are kept if both distances
    are within their thresholds. A distance is null, and passes, if the text is too short to score or its
    language has no reference. ``references`` defaults to the ``language_references`` computed from ``docs``.
    Output columns replace input columns of the same name.
    """
    reference_table = materialize_with_metrics(
        language_references(docs, rules) if references is None else references
    )
    return _apply_quality_rules(
        _compute_text_counts(docs, reference_table.rows), docs, reference_table, rules
    )


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Like ``evaluate_quality``, but without ``text``. The rest is small enough to materialize, saving a scan."""
    vocabularies = _build_vocabularies(docs)
    counts_df = materialize(_compute_text_counts(docs, vocabularies).drop("text"))
    return _apply_quality_rules(
        counts_df,
        docs.drop("text"),
        materialize_with_metrics(_build_references(counts_df, vocabularies, rules)),
        rules,
    )
