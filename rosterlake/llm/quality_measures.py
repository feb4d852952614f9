"""Text quality measures and default filter rules, defined as Spark SQL expressions.

The thresholds follow those published for the Gopher (Rae et al., 2021) and C4 (Raffel et al., 2020)
corpora, relaxed where they are specific to English.
"""

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WINDOW_SIZE = 5

_WINDOW_WORDS_SQL = ", ".join(
    f"words[start + {offset}]" for offset in range(_WINDOW_SIZE)
)
_IS_REPEATED_SQL = "entry.words IN (get(sorted_windows, place - 1).words, get(sorted_windows, place + 1).words)"

# A measure may reference ``content`` (the text, with null coalesced to empty) and any earlier measure.
MEASURES = {
    "words": f"regexp_extract_all(content, r'[^{_WHITESPACE_CHARS}]+', 0)",
    "n_words": "bigint(size(words))",
    "word_chars": "bigint(length(array_join(words, '')))",
    "n_symbols": "bigint(regexp_count(content, '[#*$%&|<>]'))",
    "n_letterless_words": rf"bigint(regexp_count(content, r'(?<![^{_WHITESPACE_CHARS}])[^{_WHITESPACE_CHARS}\p{{L}}]++(?![^{_WHITESPACE_CHARS}])'))",
    "n_capitals": r"bigint(regexp_count(content, r'\p{Lu}'))",
    "text_lines": rf"filter(split(content, '\n'), line -> line RLIKE r'[^{_WHITESPACE_CHARS}]')",
    "n_lines": "bigint(size(text_lines))",
    "n_dup_lines": "n_lines - size(array_distinct(text_lines))",
    "n_bullet_lines": r"bigint(size(filter(text_lines, line -> line RLIKE r'^\s*+[-*•‣◦▪]')))",
    "n_cut_off_lines": r"bigint(size(filter(text_lines, line -> right(rtrim(line), 4) RLIKE r'(\.{3}|…)\s*$')))",
    "windows": f"""transform(slice(words, 1, greatest(size(words) - {_WINDOW_SIZE - 1}, 0)),
        (word, start) -> concat_ws(' ', {_WINDOW_WORDS_SQL}))""",
    # Sorting makes duplicate n-grams adjacent, and is skipped when there are no duplicates.
    "sorted_windows": """if(size(array_distinct(windows)) = size(windows), array(),
        sort_array(transform(windows, (joined, start) -> named_struct('words', joined, 'start', start))))""",
    "repeat_starts": f"sort_array(filter(sorted_windows, (entry, place) -> {_IS_REPEATED_SQL}).start)",
    "n_repeat_words": f"""aggregate(
        transform(repeat_starts, (start, place) -> least({_WINDOW_SIZE}, get(repeat_starts, place + 1) - start)),
        0L, (total, covered) -> total + covered)""",
}

# Each rule is a SQL predicate that is true when the text should be rejected.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
}
RULES = BASE_RULES | {
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "few_real_words": "100 * n_letterless_words > 40 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "only_bullets": "100 * n_bullet_lines > 90 * n_lines AND n_lines > 2",
    "cut_off_lines": "100 * n_cut_off_lines > 30 * n_lines AND n_lines > 2",
    "filler_text": "content RLIKE '(?i)lorem ipsum'",
}
