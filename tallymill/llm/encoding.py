"""Tokenize text inside Spark tasks, using a tokenizer file from the `tokenizers` library."""

import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallymill.llm.columns import text_or_empty

_IDS = pa.list_(pa.uint32())
# Limits on task memory: text bytes per chunk, cached words, and inputs per tokenizer call.
_CHUNK_BYTES = 8 * 2**20
_KNOWN_WORDS = 2_000_000
_CALL_SIZE = 2_000


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path to `name` in the directory set by the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def map_encoded(
    docs: DataFrame,
    tokenizer_path: str,
    convert: Callable[[pa.Array, pa.ListArray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Tokenize `docs` in chunks of a few megabytes and apply `convert(doc_ids, token_ids)` to each.

    Texts are encoded without truncation or special tokens; a null text yields no token ids. The
    tokenizer file is read on the driver and broadcast, so executors don't need access to it.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers keep broadcast values between tasks, so storing the encoder here reuses its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["json"])
        for batch in batches:
            for chunk in _split_batch(batch):
                yield convert(
                    chunk["doc_id"], broadcast.value["encoder"].encode(chunk["text"])
                )
                # Release unused memory, or the worker would stay at its peak usage even between stages.
                pa.default_memory_pool().release_unused()

    texts = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(encode_partition, schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    chunk_ids = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        // _CHUNK_BYTES
    )
    _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, lengths)


class Encoder:
    """Tokenizer wrapper that caches token ids per word when the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

        probe = "It's  a\ttest,\r\n42\x0btimes\x0cover. "
        text_ids, *per_word_ids = self._encode_each(
            pa.array([probe, *probe.split()])
        ).to_pylist()
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self._by_word = has_word_suffix and text_ids == sum(per_word_ids, [])
        letters = pa.array([string.ascii_letters])
        self._lowers_letters = self._by_word and self._encode_each(
            letters
        ) == self._merge_each(letters)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if not self._by_word:
            return self._encode_each(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        per_word_ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            per_word_ids.offsets.take(word_lists.offsets), per_word_ids.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct `words`, encoding and caching only the cache misses."""
        if len(self._words) > _KNOWN_WORDS:
            self._words, self._ids = self._words[:0], self._ids[:0]
        is_requested = pc.is_in(self._words, words)
        cached_words = self._words.filter(is_requested)
        cached_ids = self._ids.filter(is_requested)
        new_words = words.filter(pc.invert(pc.is_in(words, cached_words)))
        use_fast_path = pc.and_(pc.ascii_is_alpha(new_words), self._lowers_letters)
        alpha_words = new_words.filter(use_fast_path)
        other_words = new_words.filter(pc.invert(use_fast_path))
        new_ids = [self._merge_each(alpha_words), self._encode_each(other_words)]

        self._words = pa.concat_arrays([self._words, alpha_words, other_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        indices = pc.index_in(
            words, pa.concat_arrays([cached_words, alpha_words, other_words])
        )
        return pa.concat_arrays([cached_ids, *new_ids]).take(indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        return _encode_in_batches(
            texts,
            lambda batch: [
                encoding.ids for encoding in encode(batch, add_special_tokens=False)
            ],
        )

    def _merge_each(self, words: pa.Array) -> pa.ListArray:
        """Encode ASCII alphabetic words directly with the BPE model, as they only need lowercasing."""
        tokenize = self._tokenizer.model.tokenize
        return _encode_in_batches(
            pc.ascii_lower(words),
            lambda batch: [[t.id for t in tokenize(w)] for w in batch],
        )


def _encode_in_batches(
    texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    starts = range(0, len(texts) + 1, _CALL_SIZE)
    return pa.concat_arrays(
        [
            pa.array(encode(texts[start : start + _CALL_SIZE].to_pylist()), _IDS)
            for start in starts
        ]
    )
