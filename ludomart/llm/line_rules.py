"""Line-level cleaning: remove non-prose lines, then reject documents that lost too much text.

Filtering lines first preserves an article that has a menu and a cookie notice, which a
document-level rule would either discard or keep with its boilerplate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions import quoted
from ludomart.llm.batches import text_slices
from ludomart.llm.documents import with_struct_fields

# Common website boilerplate, in lower case.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Common link and button labels, in lower case.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
_IS_BOILERPLATE = " OR ".join(
    f"contains(lower(line), '{phrase}')" for phrase in BOILERPLATE_PHRASES
)
_SEPARATOR_COUNT = r"regexp_count(line, '[|»›•·]| [>/] ')"

# Each rule is a SQL predicate that is true if ``line`` should be removed. The first matching rule is reported.
LINE_RULES = {
    # A standalone label, or entries of at most four words between separators.
    "navigation": (
        rf"length(line) <= 40 AND line RLIKE r'(?i)^\W*({'|'.join(NAVIGATION_LABELS)})\W*$' "
        rf"OR {_SEPARATOR_COUNT} >= 2 AND regexp_count(line, r'\S+') <= 5 * {_SEPARATOR_COUNT} + 4"
    ),
    # Match short notices only, since a long paragraph may be prose that mentions one of the phrases.
    "boilerplate": f"length(line) <= 200 AND ({_IS_BOILERPLATE})",
    # The line contains no sentence-ending punctuation.
    "no_punctuation": r"NOT line RLIKE r'[.!?…؟।][\p{Pf}\p{Pe}\x22\x27]*+(?!\S)|[。！？]'",
    # Runs of symbols, exclamation marks or question marks make up more than 10% of the line.
    "punctuation_runs": r"10 * length(regexp_replace(line, r'[!?#*$%&|<>=~^_]{2,}', '')) < 9 * length(line)",
}

REPEAT_WINDOW = 5
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def clean_lines(
    docs: DataFrame, rules: Mapping[str, str] = LINE_RULES, max_loss: float = 0.3
) -> DataFrame:
    """Apply line ``rules`` to ``docs``, adding ``clean_text``, ``removed_lines``, ``lost_share`` and a ``kept`` flag.

    Text is split on line feeds, and blank lines are never removed. ``removed_lines`` lists each removed
    line's zero-based number and the rule it matched. A document is kept if those lines account for at most
    ``max_loss`` of its characters and at least one word remains; null text counts as empty and is not kept.
    Rows are evaluated independently, without a shuffle.
    """
    when_clauses = "".join(
        f" WHEN {predicate} THEN {quoted(name)}" for name, predicate in rules.items()
    )
    tagged_lines_sql = rf"""transform(split(coalesce(text, ''), '\n'), (line, number) ->
        struct(line, number, CASE WHEN NOT line RLIKE r'\S' THEN string(NULL){when_clauses} END AS rule))"""
    cleaned_sql = rf"""transform(array({tagged_lines_sql}), lines -> struct(
        array_join(filter(lines, each -> each.rule IS NULL).line, '\n') AS clean_text,
        transform(filter(lines, each -> each.rule IS NOT NULL), each -> struct(each.number, each.rule)) AS removed,
        aggregate(lines, 0L, (lost, each) -> lost + nvl2(each.rule, length(each.line), 0))
            / greatest(length(text), 1) AS lost_share))"""
    result_sql = rf"""transform({cleaned_sql}, doc -> struct(
        doc.clean_text, doc.removed AS removed_lines, doc.lost_share,
        doc.lost_share <= {max_loss!r}D AND doc.clean_text RLIKE r'\S' AS kept))[0]"""
    return with_struct_fields(docs, F.expr(result_sql))


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add metrics computed on the full, uncleaned text of ``docs``. All are 0 for null text.

    The columns are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``, the
    characters among ``#*$%&|<>``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, the words covered by repeated 5-grams, including their first occurrence.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in _METRIC_COLUMNS))
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        struct_type = pa.struct([(name, pa.int64()) for name in _METRIC_COLUMNS])
        for texts in batches:
            for text_slice in text_slices(texts):
                yield pa.array(
                    [
                        _compute_text_metrics(text or "")
                        for text in texts[text_slice].to_pylist()
                    ],
                    struct_type,
                )

    return with_struct_fields(docs, compute_metrics("text"))


def evaluate_quality(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, **clean_kwargs
) -> DataFrame:
    """Compute metrics and clean ``docs``, marking overly short or repetitive ones as ``base_failed`` and not kept."""
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    cleaned_df = clean_lines(with_text_metrics(docs), **clean_kwargs)
    return cleaned_df.withColumns(
        {"base_failed": base_failed, "kept": F.col("kept") & ~base_failed}
    )


def _compute_text_metrics(text: str) -> tuple[int, int, int, int, int]:
    # Unlike strings, bytes split and strip on ASCII whitespace only.
    data = text.encode()
    words = data.split()
    num_spaces = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
    num_symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - num_spaces,
        num_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + sum(
        min(next_start - start, REPEAT_WINDOW)
        for start, next_start in zip(starts, starts[1:])
    )
