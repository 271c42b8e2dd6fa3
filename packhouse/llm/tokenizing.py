"""Tokenization on executors, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from packhouse.llm.arrays import lengths_to_offsets, iter_text_slices, to_lists

# When an encoder's word cache exceeds this size, the least frequently used half is evicted.
REMEMBERED_WORDS = 1_500_000

_LOOKUP_BYTES = 6 << 20
_ENCODE_BYTES = 1 << 13

_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_CAPITAL, _LETTER, _MARKS = "[A-ZÀ-ÖØ-Þ]", "[A-Za-zÀ-ÖØ-öø-ÿ]", "[!#$%&*,.:;?]+"
_PROBE_TEXT = " It's  a\tProbe,\n\nof 12 3 wörds . ÉTÉ?! so;# it:$ be%&*. \r\n\x0b\x0c'll ( ́x )  한 글 "


def _encode_in_batches(
    texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.Array:
    """Encode texts in small batches, so token ids are only briefly held as Python objects."""
    encoded_batches = []
    for batch in iter_text_slices(texts, _ENCODE_BYTES):
        ids = encode(batch.to_pylist())
        bounds = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        encoded_batches.append(
            to_lists(np.fromiter(chain.from_iterable(ids), np.int32), bounds)
        )
    return pa.concat_arrays(encoded_batches)


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once, then concatenate the token ids of each text's words."""
    words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    dict_encoded = words.values.dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase capitalized or punctuated Latin-1 words and add a space before trailing punctuation; keep the rest."""
    needs_normalizing = pc.match_substring_regex(
        words, f"^(?:{_LETTER}+{_MARKS}|{_CAPITAL}{_LETTER}*)$"
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.filter(needs_normalizing)), f"{_MARKS}$", r" \0"
    )
    return pc.replace_with_mask(words, needs_normalizing, normalized)


class Encoder:
    """A tokenizer wrapper with a per-word cache. Returns the same ids as the tokenizer without special tokens.

    Caching is only valid if the tokenizer discards whitespace and never uses context across it. A probe text detects
    other tokenizers, which receive full texts instead. If the probe also shows that the tokenizer is case-insensitive
    and encodes trailing punctuation separately, those variants of a word share one cache entry.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        expected_ids = self._directly(pa.array([probe])).flatten()
        words = pa.array(probe.split())
        self.works_by_word = self._directly(words).flatten().equals(expected_ids)
        self._model_letters = {
            ord(letter): self._as_the_model_sees(letter)
            for letter in _LOWERCASE_LETTERS
        }
        lowercase_words = pa.array(
            [*_LOWERCASE_LETTERS, _LOWERCASE_LETTERS, _LOWERCASE_LETTERS[::-1] * 9]
        )
        normalized_ids = self._directly(_normalize_words(words)).flatten()
        self.ignores_spelling = normalized_ids.equals(expected_ids) and self._by_model(
            lowercase_words
        ).equals(self._directly(lowercase_words))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Nulls count as empty; ``eos_id``, if set, ends each text."""
        encode = self._by_word if self.works_by_word else self._directly
        id_lists = pa.concat_arrays(
            [encode(batch) for batch in iter_text_slices(texts, _LOOKUP_BYTES)]
        )
        ids = id_lists.values.to_numpy()
        bounds = id_lists.offsets.to_numpy().astype(np.int64)
        if eos_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))

    def _directly(self, texts: pa.Array) -> pa.Array:
        def encode(batch: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]

        return _encode_in_batches(texts, encode)

    def _by_model(self, words: pa.Array) -> pa.Array:
        """Encode lowercase words with the model alone. Normalization and pre-tokenization would cost three times more."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._model_letters

        def encode(batch: list[str]) -> list[list[int]]:
            return [
                [token.id for token in tokenize(word.translate(translation_table))]
                for word in batch
            ]

        return _encode_in_batches(words, encode)

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer is not None
            else letter
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(
            texts, self._respelt if self.ignores_spelling else self._look_up
        )

    def _respelt(self, words: pa.Array) -> pa.Array:
        return _encode_by_word(_normalize_words(words), self._look_up)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > REMEMBERED_WORDS:
            most_used = np.sort(np.argsort(self._uses)[len(self._words) // 2 :])
            self._words, self._ids, self._uses = (
                self._words.take(most_used),
                self._ids.take(most_used),
                self._uses[most_used] // 2,
            )
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        use_fast_path = (
            pc.match_substring_regex(
                words.take(misses), f"^[{_LOWERCASE_LETTERS}]+$"
            ).to_numpy(False)
            & self.ignores_spelling
        )
        fast_path_words = words.take(misses[use_fast_path])
        other_words = words.take(misses[~use_fast_path])
        cache_indices[
            np.concatenate([misses[use_fast_path], misses[~use_fast_path]])
        ] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._by_model(fast_path_words), self._directly(other_words)]
        )
        self._words = pa.concat_arrays([self._words, fast_path_words, other_words])
        self._uses = np.concatenate([self._uses, np.ones(len(misses), np.int32)])
        return self._ids.take(cache_indices)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer definition and return a function that tasks call to get their worker process's encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
