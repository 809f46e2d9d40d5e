"""SentencePiece BPE encoding and decoding in NumPy, matching the sentencepiece library's ids.

Texts are pre-tokenized into words at boundaries that no vocabulary piece can span. The words in
each batch are deduplicated and merged together in rounds. The model is serialized with the tasks,
and no shuffle is needed.
"""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import as_column
from panelkit.llm.batches import Ragged, map_texts, slice_by_size
from panelkit.llm.expressions import expand_struct
from panelkit.llm.piece_file import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    SentencePieceModel,
    read_sentencepiece_model,
)
from panelkit.llm.piece_merges import MergeTable

# SentencePiece escapes spaces with this marker.
_SPACE_SIGN = "\u2581"
_REPLACE_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_texts(
    docs: DataFrame,
    model_path: str,
    add_end: bool = True,
    with_decoded: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add the token ``ids`` of each text and, optionally, the round-tripped ``decoded`` text.

    Null or empty text yields no ids other than the optional EOS id. Rows are encoded independently,
    so duplicates are preserved. Runtime is linear in text length, even for a single long word.
    """
    codec = SentencePieceCodec(read_sentencepiece_model(model_path))

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts, add_end)
        fields = {"ids": ids.to_lists()} | (
            {"decoded": codec.decode(ids)} if with_decoded else {}
        )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return_type = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return expand_struct(docs, map_texts(encode, return_type, text))


def decode_ids(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Decode each array of token ids into a ``decoded`` text column.

    Null or empty arrays decode to an empty string, and null ids are skipped. Each invalid UTF-8
    byte is replaced with U+FFFD. An out-of-range id fails the job.
    """
    codec = SentencePieceCodec(read_sentencepiece_model(model_path))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for id_lists in slice_by_size(batch, pc.list_value_length(batch)):
                lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
                yield codec.decode(
                    Ragged.of_lengths(id_lists.flatten().to_numpy(), lengths)
                )

    non_null_ids = F.array_compact(as_column(ids).cast("array<int>"))
    return df.withColumn("decoded", F.arrow_udf(decode, "string")(non_null_ids))


class SentencePieceCodec:
    """Encodes and decodes one batch of texts at a time."""

    def __init__(self, model: SentencePieceModel):
        self._end_id = model.end_id
        self._dummy_prefix = model.dummy_prefix
        self._kinds = np.array(model.kinds, np.uint8)
        self._unknown = model.kinds.index(UNKNOWN)
        vocab = {
            text: i for i, text in enumerate(model.texts) if model.kinds[i] == NORMAL
        }
        if not set("".join(vocab)) <= vocab.keys():
            raise ValueError("Every character of a piece must be a piece itself")
        self._merges = MergeTable(vocab, model.scores)
        self._byte_ids = np.array(
            [model.texts.index(f"<0x{n:02X}>") for n in range(256)], np.int32
        )

        char_ids = {ord(text): i for text, i in vocab.items() if len(text) == 1}
        id_type = np.min_scalar_type(len(model.texts))
        self._id_of_point = np.full(sys.maxunicode + 1, self._unknown, id_type)
        self._id_of_point[list(char_ids)] = list(char_ids.values())

        # Index the character bigrams that occur in any piece. Class 0 never merges.
        bigrams = np.array(
            [(vocab[a], vocab[b]) for text in vocab for a, b in pairwise(text)], int
        )
        mergeable_ids = np.unique(bigrams)
        self._class_of_id = np.zeros(len(model.texts), id_type)
        self._class_of_id[mergeable_ids] = np.arange(1, len(mergeable_ids) + 1)
        self._may_join = np.zeros((len(mergeable_ids) + 1,) * 2, bool)
        self._may_join[tuple(self._class_of_id[bigrams.reshape(-1, 2)].T)] = True

        surfaces = [
            _piece_to_bytes(*piece, model.unknown_text)
            for piece in zip(model.texts, model.kinds)
        ]
        # The second half holds each piece's start-of-text form, with the dummy prefix stripped.
        surfaces += [
            (
                surface.removeprefix(b" ")
                if kind == NORMAL and model.dummy_prefix
                else surface
            )
            for surface, kind in zip(surfaces, model.kinds)
        ]
        surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self._surfaces = Ragged.of_lengths(
            surface_bytes, [len(surface) for surface in surfaces]
        )

    def encode(self, texts: pa.Array, add_end: bool) -> Ragged:
        code_points = self._normalize(texts)
        classes = self._class_of_id[self._id_of_point[code_points.values]]
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[classes[:-1], classes[1:]]
        is_boundary[code_points.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = Ragged(code_points.values, word_offsets)
        dict_encoded = words.to_binary().dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        unique_idx = np.empty(len(dict_encoded.dictionary), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        ids = self._spell(words.take(unique_idx)).take(codes)
        ids = ids.joined(np.searchsorted(word_offsets, code_points.offsets))
        return ids.ending_in(self._end_id) if add_end else ids

    def decode(self, ids: Ragged) -> pa.Array:
        if ((ids.values < 0) | (ids.values >= len(self._kinds))).any():
            raise ValueError(f"Ids must lie between 0 and {len(self._kinds) - 1}")
        kinds = self._kinds[ids.values]
        non_control_idx = np.append(np.flatnonzero(kinds != CONTROL), len(kinds))
        first_idx = non_control_idx[np.searchsorted(non_control_idx, ids.offsets[:-1])]
        surface_ids = ids.values.astype(np.int64)
        surface_ids[first_idx[first_idx < ids.offsets[1:]]] += len(self._kinds)
        surfaces = self._surfaces.take(surface_ids)

        # Bytes separated by a control piece must not be decoded as a single character.
        breaks = np.flatnonzero((kinds[1:] == BYTE) & (kinds[:-1] == CONTROL)) + 1
        segment_offsets = np.sort(
            np.concatenate([ids.offsets, np.setdiff1d(breaks, ids.offsets)])
        )
        row_ids = np.cumsum(np.isin(segment_offsets[:-1], ids.offsets))
        segments = zip(
            row_ids.tolist(), map(_decode_utf8, surfaces.joined(segment_offsets).rows())
        )
        texts = [
            "".join(text for _, text in group)
            for _, group in groupby(segments, lambda s: s[0])
        ]
        return pa.array(texts, pa.string())

    def _normalize(self, texts: pa.Array) -> Ragged:
        """Convert texts to code points, adding the dummy prefix if enabled and escaping spaces."""
        prefix = " " if self._dummy_prefix else ""
        prefixed = [text and prefix + text for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        code_points = np.where(code_points == ord(" "), ord(_SPACE_SIGN), code_points)
        return Ragged.of_lengths(code_points, [len(text) for text in prefixed])

    def _spell(self, words: Ragged) -> Ragged:
        """Encode words from code points to token ids, with byte fallback.

        Each out-of-vocabulary character must be a separate word.
        """
        merged = self._merges.merge(
            Ragged(self._id_of_point[words.values], words.offsets)
        )
        oov_idx = np.flatnonzero(merged.values[merged.offsets[:-1]] == self._unknown)
        utf8 = [
            chr(code_point).encode()
            for code_point in words.values[words.offsets[oov_idx]]
        ]
        fallback_ids = self._byte_ids[np.frombuffer(b"".join(utf8), np.uint8)]
        lengths = np.concatenate(
            [merged.lengths, np.fromiter(map(len, utf8), np.int64)]
        )
        row_idx = np.arange(len(merged.lengths))
        row_idx[oov_idx] = len(row_idx) + np.arange(len(oov_idx))
        return Ragged.of_lengths(
            np.concatenate([merged.values, fallback_ids]), lengths
        ).take(row_idx)


def _piece_to_bytes(text: str, kind: int, unknown_text: str) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(text[3:5])
    return (
        {CONTROL: "", UNKNOWN: unknown_text}
        .get(kind, text.replace(_SPACE_SIGN, " "))
        .encode()
    )


def _decode_utf8(utf8: np.ndarray) -> str:
    try:
        return utf8.tobytes().decode()
    except UnicodeDecodeError:
        return (
            utf8.tobytes()
            .decode(errors="surrogateescape")
            .translate(_REPLACE_ESCAPED_BYTES)
        )
