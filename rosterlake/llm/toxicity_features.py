"""Dense features for toxicity classification, and term counts for learning a lexicon."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlake.llm.batches import lengths_to_offsets, reduce_segments

# Common English insults, profanity and threats. Other terms are learned from labeled data.
INSULTS = """arse ass asshole bastard bitch bullshit clown coward crap creep cretin damn degenerate dick
    disgusting dumb dumbass filth filthy fool freak fuck fucker fucking garbage hate idiot idiotic idiots
    ignorant imbecile jerk kill liar loser losers moron morons nasty pathetic pig piss prick psycho repulsive
    scum scumbag shit shut slut stupid suck sucks trash ugly useless vermin vile whore worthless""".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """you your yours yourself you're u ur du dich dir dein deine ihr euch tu toi te ton ta tes
    vous votre tú ti usted ustedes vosotros""".split()

NUM_FOLDS = 5
# Cap each term's count per text so that a single text cannot add it to the lexicon.
MAX_COUNT_PER_TEXT = 3
# Minimum log odds ratios for a learned term to be rated weak, fair, strong and certain.
STRENGTH_THRESHOLDS = (2.0, 3.0, 4.0, 5.5)

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_CONTEXT_WINDOW_WORDS = 4
# Character substitutions used in obfuscated words.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "!": "i",
    "3": "e",
    "4": "a",
    "@": "a",
    "5": "s",
    "$": "s",
    "7": "t",
}
_OBFUSCATION_PATTERN = r"\pL[013457@$!*._-]+\pL"


class Lexicon(NamedTuple):
    """Learned terms. Row f of ``strengths`` is fitted with fold f held out; the last row uses all folds."""

    terms: pa.Array
    strengths: np.ndarray


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    ``written`` (raw form), ``plain`` (normalized form) and ``is_disguised`` (obfuscation flag) describe
    the vocabulary. ``numbers`` holds each token's vocabulary index, and ``bounds`` the per-text offsets.
    """

    written: pa.Array
    plain: pa.Array
    is_disguised: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on whitespace, then normalize: lowercase, trim punctuation and undo obfuscation."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_nonempty = pc.not_equal(token_lists.flatten(), "")
    tokens = token_lists.flatten().filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(_to_numpy_mask(is_nonempty))[
        token_lists.offsets.to_numpy()
    ]
    normalized = pc.utf8_trim(
        pc.utf8_lower(tokens.dictionary), "!\"#%&'()*,-./:;<>?[]_{|}¡¿«»‘’“”…"
    )
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    deobfuscated = pc.replace_substring_regex(
        normalized.filter(is_obfuscated), "[*._-]", ""
    )
    for leet_char, letter in _LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, leet_char, letter)
    normalized = pc.replace_with_mask(normalized, is_obfuscated, deobfuscated)
    token_ids = tokens.indices.to_numpy().astype(np.intp)
    return TokenizedTexts(
        tokens.dictionary, normalized, _to_numpy_mask(is_obfuscated), token_ids, offsets
    )


def _iter_terms(vocab: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (vocabulary indices, terms) for whole words, marked by a trailing space, then for each stem length."""
    yield np.arange(len(vocab)), pc.binary_join_element_wise(vocab, " ", "")
    word_lengths = pc.utf8_length(vocab).to_numpy()
    for stem_length in _STEM_LENGTHS:
        vocab_indices = np.flatnonzero(word_lengths >= stem_length)
        yield vocab_indices, pc.utf8_slice_codeunits(
            vocab.take(vocab_indices), 0, stem_length
        )


def count_terms(
    texts: pa.Array, group_ids: np.ndarray, num_groups: int
) -> Iterator[list]:
    """Yield batches of distinct terms, each followed by one array of counts per group of texts."""
    tokens = _words(texts)
    text_indices = tokens.owners
    for vocab_indices, terms in _iter_terms(tokens.plain):
        terms = terms.dictionary_encode()
        vocab_to_term_id = np.full(len(tokens.plain), -1)
        vocab_to_term_id[vocab_indices] = terms.indices.to_numpy()
        pair_keys = vocab_to_term_id[tokens.numbers] * len(texts) + text_indices
        pair_keys, pair_counts = np.unique(
            pair_keys[pair_keys >= 0], return_counts=True
        )
        counts = np.zeros((num_groups, len(terms.dictionary)), np.int64)
        np.add.at(
            counts,
            (group_ids[pair_keys % len(texts)], pair_keys // len(texts)),
            np.minimum(pair_counts, MAX_COUNT_PER_TEXT),
        )
        yield [terms.dictionary, *counts]


def _lookup_term_strengths(
    tokens: TokenizedTexts, lexicon: Lexicon, folds: np.ndarray
) -> np.ndarray:
    """Return each token's maximum term strength, using the lexicon row for its text's fold."""
    max_strengths = np.zeros((NUM_FOLDS + 1, len(tokens.plain)), np.float32)
    for vocab_indices, terms in _iter_terms(tokens.plain):
        lexicon_indices = pc.index_in(terms, lexicon.terms)
        matched = vocab_indices[_to_numpy_mask(lexicon_indices.is_valid())]
        max_strengths[:, matched] = np.maximum(
            max_strengths[:, matched],
            lexicon.strengths[:, lexicon_indices.drop_null().to_numpy()],
        )
    return max_strengths[np.repeat(folds, np.diff(tokens.bounds)), tokens.numbers]


def compute_dense_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute dense features over each full text. ``folds`` selects the lexicon row for each text."""
    tokens = _words(texts)
    num_tokens = np.maximum(np.diff(tokens.bounds), 1)

    def count_per_text(token_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(token_mask), tokens.bounds))

    def compute_rate(vocab_mask: np.ndarray) -> np.ndarray:
        return count_per_text(vocab_mask[tokens.numbers]) / num_tokens

    strengths = _lookup_term_strengths(tokens, lexicon, folds)
    is_insult = _to_numpy_mask(pc.is_in(tokens.plain, pa.array(INSULTS)))[
        tokens.numbers
    ]
    is_offensive = is_insult | (strengths >= STRENGTH_THRESHOLDS[2])
    offensive_positions = np.flatnonzero(is_offensive)
    text_indices = np.searchsorted(tokens.bounds, offensive_positions, side="right") - 1
    pronoun_cumsum = lengths_to_offsets(
        _to_numpy_mask(pc.is_in(tokens.plain, pa.array(SECOND_PERSON_PRONOUNS)))[
            tokens.numbers
        ]
    )
    window_start = np.maximum(
        offensive_positions - _CONTEXT_WINDOW_WORDS, tokens.bounds[text_indices]
    )
    window_stop = np.minimum(
        offensive_positions + _CONTEXT_WINDOW_WORDS + 1, tokens.bounds[text_indices + 1]
    )
    is_directed = pronoun_cumsum[window_stop] > pronoun_cumsum[window_start]

    counts = {
        "insults": count_per_text(is_insult),
        **{
            f"learned_from_{threshold}": count_per_text(strengths >= threshold)
            for threshold in STRENGTH_THRESHOLDS
        },
        "offensive": count_per_text(is_offensive),
        "directed": np.bincount(text_indices[is_directed], minlength=len(texts)),
        "disguised_offensive": count_per_text(
            is_offensive & tokens.is_disguised[tokens.numbers]
        ),
    }
    return {
        **counts,
        **{f"{name}_density": values / num_tokens for name, values in counts.items()},
        "strongest": reduce_segments(np.maximum, strengths, tokens.bounds),
        "second_person_rate": np.diff(pronoun_cumsum[tokens.bounds]) / num_tokens,
        "capitals_rate": compute_rate(
            _to_numpy_mask(pc.utf8_is_upper(tokens.written))
            & (pc.utf8_length(tokens.plain).to_numpy() > 1)
        ),
        "exclamation_rate": compute_rate(
            _to_numpy_mask(pc.match_substring(tokens.written, "!"))
        ),
        "punctuation_rate": compute_rate(
            ~_to_numpy_mask(pc.utf8_is_alnum(tokens.written))
        ),
        "disguise_rate": compute_rate(tokens.is_disguised),
    }
