"""Encode texts as token ids within a Spark task, using a ``tokenizers`` vocabulary."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattmill.llm.frames import lengths_to_offsets, concat_ranges

# Size limit of the per-worker word cache. Once exceeded, the less frequently used half is evicted.
_REMEMBERED_WORDS = 1 << 20
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its end-of-document token id.

    Set ``by_word`` only if the tokenizer drops whitespace and no token spans it. Each distinct
    word is then encoded once, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, by_word: bool = False, directory: str | None = None
    ) -> "Vocabulary":
        """Load a file from ``directory`` (default ``$TOKENIZER_DIR``). Executors need no copy."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, by_word)


class Encoder:
    """Encodes whole texts, without the tokenizer's own special tokens, padding or truncation."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        max_token_id = max(vocabulary.end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._words = pa.array([], pa.string())
        self._uses = np.zeros(0, np.int64)
        self._ids = np.zeros(0, self.dtype)
        self._bounds = lengths_to_offsets([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, with ``end_id`` after each text. Nulls count as empty."""
        texts = texts.fill_null("")
        ids, offsets = (
            self._by_word(texts) if self._vocabulary.by_word else self._whole(texts)
        )
        return np.insert(
            ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), self.dtype), lengths_to_offsets(
            list(map(len, ids))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().cast(pa.string()).dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]
        ids, offsets = self._ids_of(cache_indices)
        return ids, offsets[word_lists.offsets.to_numpy()]

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses."""
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        self._uses += match_indices >= 0
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids]
        lengths = [np.diff(self._bounds)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self.dtype))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        self._words = pa.concat_arrays([self._words, words])
        self._uses = np.append(self._uses, np.ones(len(words), np.int64))
        self._ids, self._bounds = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )

    def _forget(self) -> None:
        most_used = np.argsort(self._uses, kind="stable")[-_REMEMBERED_WORDS // 2 :]
        self._words, self._uses = self._words.take(most_used), self._uses[most_used]
        self._ids, self._bounds = self._ids_of(most_used)

    def _ids_of(self, cache_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return self._ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(vocabulary)
