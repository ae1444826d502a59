"""Split texts into sentences of normalized words, reversing simple word obfuscation."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelake.llm.batches import group_values_by_row, split_words

MAX_WORD_LETTERS = 24
MAX_SENTENCE_WORDS = 32
SPELLED_OUT_LETTERS = 3
SENTENCE_TERMINATORS = ".!?"
PAUSE_PUNCTUATION = ",;:\"')"


class Sentences(NamedTuple):
    """A vocabulary (``words``) and the distinct (``word``, ``sentence``) index pairs, sorted by sentence.

    ``text`` maps each sentence to its source text. ``reading`` holds the same pairs in reading order, including
    duplicates, as parallel arrays of word and sentence indices.
    """

    words: pa.Array
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    reading: tuple[np.ndarray, np.ndarray]


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at line breaks, at ``.``, ``!`` or ``?`` before a space, or after ``MAX_SENTENCE_WORDS`` words.

    Words are lowercased and stripped of non-letters, and a run of single letters is merged into one word, so
    ``I.D.I.O.T``, ``id*iot`` and ``i d i o t`` all normalize to ``idiot``. Overlong words are split into several.
    """
    lines = pc.split_pattern(texts, "\n")
    tokens, line_ids = split_words(lines.flatten())
    tokens = tokens.dictionary_encode()
    stripped = pc.ascii_rtrim(
        tokens.dictionary, SENTENCE_TERMINATORS + PAUSE_PUNCTUATION
    )
    ends_sentence = pc.not_equal(
        stripped, pc.ascii_rtrim(tokens.dictionary, PAUSE_PUNCTUATION)
    ).to_numpy(False)[tokens.indices]
    after_break = (np.diff(line_ids, prepend=-1) != 0) | np.roll(ends_sentence, 1)
    vocab, token_ids, keep_mask = _merge_single_letters(
        stripped, tokens.indices.to_numpy().copy(), after_break
    )

    starts_sentence = after_break[keep_mask]
    positions = np.arange(len(starts_sentence))
    starts_sentence |= (
        positions - np.maximum.accumulate(positions * starts_sentence)
    ) % MAX_SENTENCE_WORDS == 0
    text_ids = pc.list_parent_indices(lines).to_numpy()[
        line_ids[keep_mask][starts_sentence]
    ]

    normalized, vocab_ids = split_words(_normalize_words(vocab))
    normalized = normalized.dictionary_encode()
    words_by_token = group_values_by_row(
        normalized.indices, vocab_ids, len(vocab)
    ).take(token_ids)
    sentence_ids = (np.cumsum(starts_sentence) - 1)[
        pc.list_parent_indices(words_by_token).to_numpy()
    ]
    word_ids = words_by_token.flatten().to_numpy()
    pairs = np.sort(sentence_ids << 32 | word_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return Sentences(
        normalized.dictionary,
        pairs & 0xFFFFFFFF,
        pairs >> 32,
        text_ids,
        (word_ids, sentence_ids),
    )


def join_adjacent_words(
    sentences: Sentences, prefixes: pa.Array
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Concatenate each word with the following words in its sentence while the string so far is in ``prefixes``.

    Yields the concatenated strings, word indices (one row per n-gram) and sentence indices for n = 2, 3 and so on.
    """
    word_ids, sentence_ids = sentences.reading
    has_next = np.diff(sentence_ids, append=-1) == 0
    starts = np.flatnonzero(
        pc.is_in(sentences.words, prefixes).to_numpy(False)[word_ids] & has_next
    )
    ngrams = sentences.words.take(word_ids[starts])
    length = 1
    while len(starts):
        next_words = sentences.words.take(word_ids[starts + length])
        ngrams = pc.binary_join_element_wise(
            ngrams, next_words, pa.scalar("", ngrams.type)
        )
        length = length + 1
        yield ngrams, word_ids[starts[:, None] + np.arange(length)], sentence_ids[
            starts
        ]
        can_extend = (
            pc.is_in(ngrams, prefixes).to_numpy(False) & has_next[starts + length - 1]
        )
        ngrams = ngrams.filter(can_extend)
        starts = starts[can_extend]


def _merge_single_letters(
    vocab: pa.Array, token_ids: np.ndarray, after_break: np.ndarray
) -> tuple:
    """Merge each run of single letters into its first token. Return the vocabulary, token ids and keep mask."""
    is_letter = pc.and_(
        pc.equal(pc.utf8_length(vocab), 1), pc.utf8_is_alpha(vocab)
    ).to_numpy(False)[token_ids]
    continues_run = is_letter & np.roll(is_letter, 1) & ~after_break
    run_ids = np.cumsum(~continues_run) - 1
    spelled_out = np.bincount(run_ids)[run_ids] >= SPELLED_OUT_LETTERS
    run_starts = np.flatnonzero(spelled_out & ~continues_run)
    runs = group_values_by_row(
        vocab.take(token_ids[spelled_out]),
        np.cumsum(~continues_run[spelled_out]) - 1,
        len(run_starts),
    )
    token_ids[run_starts] = len(vocab) + np.arange(len(run_starts))
    keep_mask = ~(spelled_out & continues_run)
    return (
        pa.concat_arrays([vocab, pc.binary_join(runs, pa.scalar("", vocab.type))]),
        token_ids[keep_mask],
        keep_mask,
    )


def _normalize_words(tokens: pa.Array) -> pa.Array:
    lowered = pc.utf8_lower(tokens)
    needs_cleanup = pc.or_(
        pc.invert(pc.utf8_is_alpha(lowered)),
        pc.greater(pc.binary_length(lowered), MAX_WORD_LETTERS),
    )
    # Punctuation between two longer letter runs is a word separator; anywhere else it is noise within a word.
    separated = pc.replace_substring_regex(
        lowered.filter(needs_cleanup), r"(\pL{3})\PL+(\pL{4})", r"\1 \2"
    )
    letters = pc.replace_substring_regex(separated, r"[^\pL ]+", "")
    chunked = pc.replace_substring_regex(
        letters, f"([^ ]{{{MAX_WORD_LETTERS}}})", r"\1 "
    )
    return pc.replace_with_mask(lowered, needs_cleanup, chunked)
