"""Encode a corpus as the IDs of its frequent words, with separate IDs for each language.

Texts are lowercased (ASCII only) and split into phrases at line breaks and the punctuation marks
``.,;:!?``. Each phrase is then split into words on spaces and tabs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.cleaning import zero_if_null
from panelkit.llm.batches import (
    Ragged,
    build_lowercase_table,
    map_slices,
    slice_by_size,
    split_words,
)
from panelkit.operators.joins import is_broadcastable
from panelkit.operators.running import add_row_numbers
from panelkit.session import get_broadcast_threshold, get_shuffle_partitions
from panelkit.storage import materialize

PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_LOWERCASE_TABLE = build_lowercase_table(PHRASE_DELIMITERS)
# Larger blocks have a lower ratio of distinct words to total words.
_BLOCK_BYTES = 8 * 2**20
# Approximate maximum number of words per task when the vocabulary is too large to broadcast.
_SHARD_WORDS = 1_000_000
# This byte never occurs in UTF-8.
_KEY_SEPARATOR = b"\xff"
_SHARD_BATCH_SCHEMA = "struct<shard: int, keys: binary, numbers: array<long>>"
_LOOKUP_RESULT_SCHEMA = "block long, places array<long>, ids array<long>"


class Vocabulary:
    """The words in the ``text`` column that occur at least ``min_count`` times in their ``lang``.

    ``words`` has the columns ``id`` (from 1 to ``size``), ``lang``, ``word`` and ``count``.
    ``totals`` has the total word count ``n`` for each ``lang``, including rare words.
    """

    def __init__(self, texts: DataFrame, min_count: int):
        self._texts = texts
        is_total = F.col("word").isNull()
        partial_counts = map_slices(
            texts, _count, "lang string, word string, count long", _BLOCK_BYTES
        )
        counts = partial_counts.groupBy("lang", "word").agg(
            F.sum("count").alias("count")
        )
        counts = materialize(counts.where(is_total | (F.col("count") >= min_count)))
        self.totals = counts.where(is_total).select("lang", F.col("count").alias("n"))
        numbered = add_row_numbers(counts.where(~is_total), ["lang", "word"], "id")
        self.words = materialize(numbered.drop("id_total"))
        aggregates = (
            F.count("*"),
            zero_if_null(F.sum("count")),
            is_broadcastable(self.words),
        )
        self.size, self.occurrences, self.is_small = self.words.agg(*aggregates).first()
        self.id_type = np.min_scalar_type(self.size)

    def encode(self) -> DataFrame:
        """Encode all texts as blocks of ``ids``, each the raw bytes of an ``id_type`` array.

        ID 0 marks a phrase boundary or a run of out-of-vocabulary words.
        """
        return self._encode_by_broadcast() if self.is_small else self._encode_by_join()

    def _encode_by_broadcast(self) -> DataFrame:
        table = self.words.toArrow().sort_by("id")
        id_type = self.id_type
        broadcast_keys = self._texts.sparkSession.sparkContext.broadcast(
            _build_lookup_keys(table["lang"], table["word"])
        )

        def encode_block(rows: pa.RecordBatch) -> Iterator[dict]:
            block = _Block.of(rows)
            indices = pc.index_in(
                _build_lookup_keys(block.langs, block.words), broadcast_keys.value
            ).fill_null(-1)
            yield _with_ids(block.entries, indices.to_numpy() + 1, id_type)

        return map_slices(self._texts, encode_block, "ids binary", _BLOCK_BYTES)

    def _encode_by_join(self) -> DataFrame:
        """Encode texts with a vocabulary that is too large to broadcast in full.

        The most frequent words are still broadcast. The rest are hash-partitioned into shards, and
        each block sends one batched lookup of its distinct words to each shard. A word is therefore
        shuffled once per block regardless of its frequency, with no per-word sort or join.
        """
        is_common = F.col("count") >= self._least_common_count()
        id_type = self.id_type
        table = self.words.where(is_common).toArrow()
        common_lookup = _build_lookup_keys(table["lang"], table["word"]), table[
            "id"
        ].to_numpy().astype(id_type)
        common_lookup = self._texts.sparkSession.sparkContext.broadcast(common_lookup)
        shards = max(
            get_shuffle_partitions(self._texts.sparkSession),
            self.size // _SHARD_WORDS + 1,
        )

        def shard_vocabulary(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                packed = _pack_by_shard(
                    _build_lookup_keys(batch["lang"], batch["word"]),
                    batch["id"].to_numpy(),
                    shards,
                )
                yield pa.RecordBatch.from_struct_array(packed)

        def prepare_block(rows: pa.RecordBatch) -> Iterator[dict]:
            (langs, words, entries), (common_keys, common_ids) = (
                _Block.of(rows),
                common_lookup.value,
            )
            keys = _build_lookup_keys(langs, words)
            ids = (
                pa.array(common_ids)
                .take(pc.index_in(keys, common_keys))
                .fill_null(0)
                .to_numpy()
            )
            requests = _pack_by_shard(
                keys.filter(ids == 0), np.flatnonzero(ids == 0), shards
            )
            request_list = pa.ListArray.from_arrays([0, len(requests)], requests)
            yield {
                "asked": request_list,
                "entries": [entries.tobytes()],
                "ids": [ids.tobytes()],
            }

        def encode_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries, ids, matches in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                ids = np.frombuffer(ids.as_buffer(), id_type).copy()
                if matches.is_valid:
                    positions, matched_ids = (
                        field.flatten() for field in matches.values.flatten()
                    )
                    ids[positions.to_numpy()] = matched_ids.to_numpy()
                entries = np.frombuffer(entries.as_buffer(), np.int32)
                yield pa.record_batch(_with_ids(entries, ids, id_type))

        schema = f"asked array<{_SHARD_BATCH_SCHEMA}>, entries binary, ids binary"
        blocks = map_slices(self._texts, prepare_block, schema, _BLOCK_BYTES)
        blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        sharded_vocab = self.words.where(~is_common).mapInArrow(
            shard_vocabulary, _SHARD_BATCH_SCHEMA
        )
        requests = blocks.select("block", F.inline("asked"))
        colocated = sharded_vocab.unionByName(
            requests, allowMissingColumns=True
        ).repartitionById(shards, "shard")
        results_by_block = (
            colocated.sortWithinPartitions("block")
            .mapInArrow(_lookup_ids, _LOOKUP_RESULT_SCHEMA)
            .groupBy("block")
        )
        matches = results_by_block.agg(
            F.collect_list(F.struct("places", "ids")).alias("found")
        )
        joined = blocks.join(matches.hint("merge"), "block", "left")
        return joined.select("entries", "ids", "found").mapInArrow(
            encode_blocks, "ids binary"
        )

    def _least_common_count(self) -> int:
        """Return a count threshold such that all words at or above it fit in a broadcast.

        Counts are bucketed by ``floor(4 * log2(count))``, so fewer than 256 rows are collected.
        """
        row_bytes = 32 + F.octet_length("lang") + F.octet_length("word")
        buckets = self.words.groupBy(F.floor(4 * F.log2("count"))).agg(
            F.min("count"), F.sum(row_bytes)
        )
        threshold = self.occurrences + 1
        remaining_bytes = get_broadcast_threshold(self._texts.sparkSession)
        for _, count, bucket_bytes in sorted(buckets.collect(), reverse=True):
            if (remaining_bytes := remaining_bytes - bucket_bytes) < 0:
                break
            threshold = count
        return threshold


class _Block(NamedTuple):
    """A batch of texts, dictionary-encoded by its distinct (language, word) pairs.

    ``entries`` holds indices into those pairs, with -1 terminating each phrase.
    """

    langs: pa.Array
    words: pa.Array
    entries: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "_Block":
        utf8 = Ragged.of_strings(rows["text"])
        langs = rows["lang"].dictionary_encode()
        delimiter_table = bytes(byte in PHRASE_DELIMITERS for byte in range(256))
        phrase_ends = np.flatnonzero(
            np.frombuffer(utf8.values.tobytes().translate(delimiter_table), bool)
        )
        bounds = np.sort(np.r_[utf8.offsets, phrase_ends], kind="stable")
        words, phrases = split_words(
            Ragged(utf8.values, bounds).translated(_LOWERCASE_TABLE)
        )

        text_indices = np.searchsorted(utf8.offsets[:-1], bounds[:-1], "right") - 1
        word_langs = np.repeat(langs.indices.to_numpy()[text_indices], phrases.lengths)
        pairs = pa.array(
            word_langs.astype(np.int64) << 32 | phrases.values
        ).dictionary_encode()
        lang_indices, word_indices = np.divmod(pairs.dictionary.to_numpy(), 2**32)
        entries = Ragged(pairs.indices.to_numpy(), phrases.offsets).ending_in(-1).values
        return cls(
            langs.dictionary.take(lang_indices), words.take(word_indices), entries
        )


def _count(rows: pa.RecordBatch) -> Iterator[dict]:
    """Yield per-word counts, followed by per-language totals in rows with a null ``word``."""
    langs, words, entries = _Block.of(rows)
    counts = np.bincount(entries + 1)[1:]
    yield {"lang": langs, "word": words, "count": counts}
    by_lang = pa.table({"lang": langs, "n": counts}).group_by("lang", use_threads=False)
    lang, total = (
        column.combine_chunks() for column in by_lang.aggregate([("n", "sum")]).columns
    )
    yield {"lang": lang, "word": pa.nulls(len(lang), pa.string()), "count": total}


def _pack_by_shard(keys: pa.Array, values: np.ndarray, shards: int) -> pa.StructArray:
    """Hash-partition key-value pairs by key and pack them into one struct per non-empty shard."""
    shard_ids = (
        pd.util.hash_array(keys.to_numpy(zero_copy_only=False), categorize=False)
        % shards
    )
    order = np.argsort(shard_ids, kind="stable")
    nonempty_shards, starts = np.unique(shard_ids[order], return_index=True)
    to_list_array = partial(
        pa.ListArray.from_arrays, np.r_[starts, len(order)].astype(np.int32)
    )
    packed_keys = pc.binary_join(
        to_list_array(keys.take(order).cast(pa.binary())), _KEY_SEPARATOR
    )
    fields = [
        nonempty_shards.astype(np.int32),
        packed_keys,
        to_list_array(values[order]),
    ]
    return pa.StructArray.from_arrays(fields, ["shard", "keys", "numbers"])


def _lookup_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the positions and word IDs of the requested keys that are found in a shard.

    Vocabulary rows must come first; they have a null ``block`` and word IDs in ``numbers``. In
    request rows, ``numbers`` holds positions in the block's dictionary.
    """

    def unpack_keys(packed: pa.RecordBatch) -> pa.Array:
        return pc.split_pattern(packed["keys"], _KEY_SEPARATOR).flatten()

    keys, ids = [], []
    for batch in batches:
        vocab_rows = batch.filter(batch["block"].is_null())
        request_rows = batch.drop_null()
        keys = [*keys, unpack_keys(vocab_rows)]
        ids = [*ids, vocab_rows["numbers"].flatten()]
        if not len(request_rows):
            continue
        keys = [pa.concat_arrays(keys)]
        ids = [pa.concat_arrays(ids)]
        for requests in slice_by_size(
            request_rows, pc.binary_length(request_rows["keys"]), _BLOCK_BYTES
        ):
            vocab_indices = pc.index_in(unpack_keys(requests), keys[0])
            positions = requests["numbers"]
            hits = pc.indices_nonzero(vocab_indices.is_valid()).to_numpy()
            offsets = np.searchsorted(
                hits, np.r_[0, np.cumsum(positions.value_lengths())]
            )
            to_list_array = partial(pa.ListArray.from_arrays, offsets.astype(np.int32))
            columns = to_list_array(positions.flatten().take(hits)), to_list_array(
                ids[0].take(vocab_indices.drop_null())
            )
            yield pa.record_batch(
                [requests["block"], *columns], names=["block", "places", "ids"]
            )


def _build_lookup_keys(langs: pa.Array, words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(words, langs, " ")


def _with_ids(entries: np.ndarray, ids: np.ndarray, id_type: np.dtype) -> dict:
    sequence = np.append(ids, 0).astype(id_type)[entries]
    return {"ids": [sequence[(sequence > 0) | (np.roll(sequence, 1) > 0)].tobytes()]}
