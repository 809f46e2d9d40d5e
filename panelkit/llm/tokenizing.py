"""Encode texts as token ids using a ``tokenizers`` definition file."""

import string
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from panelkit.llm.batches import Ragged, split_words

# Frequent words appear early, so a full cache (about 70 MB) stops growing instead of evicting entries.
_MAX_CACHED_WORDS = 2_000_000
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  1\t2\n.\v,\fA\rb " + " ".join(
    f"aB{char}{char}s" for char in string.punctuation
)


class TextEncoder:
    """Encodes texts without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.id_limit = max(self.tokenizer.get_vocab().values()) + 1

    def encode(self, slices: Sequence[pa.Array]) -> Iterator[Ragged]:
        """Yield the token ids for each slice of texts."""
        return (_encode(self.tokenizer, texts.to_pylist()) for texts in slices)


class WordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` several times faster by encoding each distinct word once.

    The tokenizer must lowercase text, drop whitespace, split letters from punctuation and use an
    end-of-word suffix, and must match added tokens before those steps. Other tokenizers are rejected.
    Only words made of ASCII letters are lowercased here. Other words are passed through unchanged,
    because case can affect how the tokenizer handles combining marks and added tokens.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ()
        word_end_ids = [
            i
            for token, i in self.tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
        self._ends_word = np.isin(np.arange(self.id_limit), word_end_ids)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._added = list(map(str, added_tokens))
        # Words containing only a-z can skip the tokenizer's normalization and pre-tokenization.
        self._bare = Tokenizer(self.tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        self._words, self._ids = pa.array([], pa.string()), _encode(self._bare, [])

        probe = [f"{_PROBE_TEXT} {string.ascii_letters}"]
        actual = next(self.encode([pa.array(probe)]))
        expected = _encode(self.tokenizer, probe)
        all_literal = not any(
            token.normalized or " " in token.content for token in added_tokens
        )
        if (
            not word_end_ids
            or not all_literal
            or not np.array_equal(actual.values, expected.values)
        ):
            raise ValueError("This tokenizer cannot work word by word")

    def encode(self, slices: Sequence[pa.Array]) -> Iterator[Ragged]:
        # Texts that contain an added token must be passed to the tokenizer unchanged.
        added_token_masks = [
            np.array(list(map(self._has_added_token, texts.to_pylist())))
            for texts in slices
        ]
        plain_slices = (
            texts.filter(~mask) for texts, mask in zip(slices, added_token_masks)
        )
        split_slices = [
            split_words(_separate_punctuation(texts)) for texts in plain_slices
        ]

        # Put cached words first so their dictionary indices stay stable.
        vocabs = [
            self._words,
            *(_lowercase_ascii_words(vocab) for vocab, _ in split_slices),
        ]
        encoded_words = pa.concat_arrays(vocabs).dictionary_encode()
        ids = Ragged.stacked(
            [self._ids, self._spell(encoded_words.dictionary[len(self._words) :])]
        )
        if len(self._words) < _MAX_CACHED_WORDS:
            self._words, self._ids = encoded_words.dictionary, ids
        vocab_indices = np.split(
            encoded_words.indices.to_numpy(), np.cumsum(list(map(len, vocabs)))
        )[1:]
        for texts, mask, (_, words), indices in zip(
            slices, added_token_masks, split_slices, vocab_indices
        ):
            fallback_ids = _encode(self.tokenizer, texts.filter(mask).to_pylist())
            yield ids.take(indices).take(words.values).joined(
                words.offsets
            ).interleaved(fallback_ids, mask)

    def _has_added_token(self, text: str) -> bool:
        return any(token in text for token in self._added)

    def _spell(self, words: pa.Array) -> Ragged:
        is_fallback = ~pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        fallback = words.filter(is_fallback)
        non_alpha = ~pc.utf8_is_alpha(fallback).to_numpy(zero_copy_only=False)
        alpha_ids = self._spell_together(self.tokenizer, fallback.filter(~non_alpha))
        ids = alpha_ids.interleaved(
            _encode(self.tokenizer, fallback.filter(non_alpha).to_pylist()), non_alpha
        )
        return self._spell_together(self._bare, words.filter(~is_fallback)).interleaved(
            ids, is_fallback
        )

    def _spell_together(self, tokenizer: Tokenizer, words: pa.Array) -> Ragged:
        """Encode alphabetic words in batches, splitting the output at end-of-word tokens."""
        words = words.to_numpy(zero_copy_only=False)
        results = []
        for batch in np.array_split(words, len(words) // _WORDS_PER_CALL + 1):
            ids = _encode(tokenizer, [" ".join(batch)]).values
            bounds = np.concatenate([[0], np.flatnonzero(self._ends_word[ids]) + 1])
            is_aligned = len(bounds) == len(batch) + 1
            results.append(
                Ragged(ids, bounds) if is_aligned else _encode(tokenizer, batch)
            )
        return Ragged.stacked(results)


def _encode(tokenizer: Tokenizer, texts: Sequence[str]) -> Ragged:
    # Encode one text per call so the tokenizer uses only the task's own core.
    rows = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return Ragged.of_lengths(
        np.fromiter(chain(*rows), np.uint32), [len(row) for row in rows]
    )


def _lowercase_ascii_words(words: pa.Array) -> pa.Array:
    return pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space wherever a letter in ``[a-z]`` is followed by punctuation in ``[!-/:-?]``."""
    utf8 = Ragged.of_strings(texts)
    before, after = utf8.values[:-1], utf8.values[1:]
    is_punctuation = (after >= ord("!")) & (after <= ord("/")) | (after >= ord(":")) & (
        after <= ord("?")
    )
    positions = (
        np.flatnonzero((before >= ord("a")) & (before <= ord("z")) & is_punctuation) + 1
    )
    offsets = utf8.offsets + np.searchsorted(positions, utf8.offsets)
    return (
        Ragged(np.insert(utf8.values, positions, ord(" ")), offsets)
        .to_binary()
        .view(pa.string())
    )
