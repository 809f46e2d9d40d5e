"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

N-grams are counted exactly, with one pass per length. Each task pre-aggregates its n-grams into
lossless counting quotient filters, one per fingerprint range, and each range's filters are merged
after the shuffle. As a result, a task shuffles only a few bytes per distinct n-gram, a very common
phrase costs one counter per task, and the ranges are evenly balanced.

An n-gram can be frequent only if both of its (n-1)-grams are. A bounded-size bitmap of frequent
(n-1)-grams prunes nearly all singleton n-grams before they reach the filters. It may produce false
positives, but never drops a frequent n-gram.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import as_column
from panelkit.llm.expressions import floor_ratio, text_of
from panelkit.llm.quotient_filter import FingerprintCodec, QuotientFilter, Tally
from panelkit.llm.word_ids import Vocabulary
from panelkit.models.training import to_arrays
from panelkit.operators.joins import fits_broadcast, lookup_join
from panelkit.operators.ranking import top_n_rows
from panelkit.operators.reshape import stacked, union_all
from panelkit.session import get_shuffle_partitions
from panelkit.storage import materialize

UNKNOWN_LANG = "und"

# Approximate number of unpacked n-grams buffered per task. Ranges are sized to stay within it.
_HELD_NGRAMS = 2_000_000
# A task splits its n-grams into at most 2**_FAN_OUT_BITS ranges. More require another shuffle.
_FAN_OUT_BITS = 12
# Bitmap size in bits per phrase, capped at 32 MiB in total.
_SIEVE_BITS_EACH, _MAX_SIEVE_BITS = 32, 2**28
_FILTER_SCHEMA = "prefix long, filter binary"
_COUNTS_SCHEMA = "ids array<long>, count long, head long"


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
    covering_percent: int = 100,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the ``top`` collocations per language, with a one-based ``rank``.

    Candidates are the multi-word results of ``find_frequent_phrases``. ``a`` is the count of the
    ``phrase`` and ``n`` is the total word count of its ``lang``. Each two-way split has left and
    right counts ``l`` and ``r``, and a ``score`` of floor(1000 * a * n / (l * r)), computed exactly.
    The lowest-scoring split is used, with ties going to the first. A candidate is dropped if a
    longer one contains it and has at least ``covering_percent`` percent of its count. Results are
    ranked by descending score, then descending count, then phrase byte order.

    Nulls, empty texts and duplicate rows are handled as in ``find_frequent_phrases``. Languages
    with no candidates produce no rows.
    """
    counts, totals = find_frequent_phrases(docs, min_count, max_words, text, lang)
    words = F.col("words")
    split_pos = F.col("cut")
    count = F.col("a")
    splits = counts.filter(F.size(words) > 1).withColumnRenamed("count", "a")
    splits = splits.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    subphrases = {
        "l": F.slice(words, 1, split_pos),
        "r": F.slice(words, split_pos + 1, max_words),
    }
    can_broadcast = fits_broadcast(counts)
    for name, subphrase in subphrases.items():
        lookup = counts.toDF("lang", "part", name)
        splits = lookup_join(
            splits.withColumn("part", subphrase),
            lookup,
            ["lang", "part"],
            small=can_broadcast,
        )
    splits = materialize(lookup_join(splits.drop("part"), totals, ["lang"]))

    # Prefixes and suffixes suffice: any superphrase contains a one-word extension at least as frequent.
    subphrase_counts = stacked(
        {"words": subphrase, "count": F.col(name)}
        for name, subphrase in subphrases.items()
    )
    is_subsumed = 100 * count >= covering_percent * F.col("count")
    subsumed = splits.select("lang", "a", subphrase_counts).filter(is_subsumed)

    score = floor_ratio([F.lit(1000), count, F.col("n")], [F.col("l"), F.col("r")])
    min_score_split = F.min(F.struct(score.alias("score"), split_pos, "l", "r")).alias(
        "weakest"
    )
    scored = splits.groupBy("lang", "words", "a", "n").agg(min_score_split)
    collocations = scored.join(
        subsumed.select("lang", "words").distinct(), ["lang", "words"], "left_anti"
    )
    phrases = collocations.select(
        "lang", F.array_join(words, " ").alias("phrase"), "a", "n", "weakest.*"
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = top_n_rows(materialize(phrases), order, top, ["lang"], "rank")
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    text: str = "text",
    lang: str = "lang",
) -> tuple[DataFrame, DataFrame]:
    """Find phrases of up to ``max_words`` words occurring at least ``min_count`` times in a language.

    Returns two DataFrames: the phrases (``lang``, ``words``, ``count``) and the total word count
    per language (``lang``, ``n``). Neither has to fit on a single machine.

    ASCII letters are lowercased. Phrases never span a line break or any of ``.,;:!?``. Overlapping
    occurrences and duplicate rows are all counted. A null text is treated as empty, and a null
    language as ``und``.
    """
    if min(min_count, max_words) < 1:
        raise ValueError("min_count and max_words must be positive")
    language = text_of(F.coalesce(as_column(lang).cast("string"), F.lit(UNKNOWN_LANG)))
    vocabulary = Vocabulary(
        docs.select(language, text_of(text)).toDF("lang", "text"), min_count
    )
    blocks = materialize(vocabulary.encode())

    phrases = [vocabulary.words.select("lang", F.array("word").alias("words"), "count")]
    ngram_counts, bitmap = [], None
    for n in range(2, max_words + 1):
        codec = FingerprintCodec(n, id_bits=max(16, vocabulary.size.bit_length()))
        ngram_counts.append(
            materialize(_count(blocks, vocabulary, codec, bitmap, min_count))
        )
        if (
            n < max_words
            and (bitmap := _broadcast_phrase_bitmap(ngram_counts[-1])) is None
        ):
            break
    if ngram_counts:
        phrases.append(_spell(union_all(ngram_counts), vocabulary))
    return materialize(union_all(phrases)), vocabulary.totals


def _count(
    blocks: DataFrame,
    vocabulary: Vocabulary,
    packing: FingerprintCodec,
    sieve: Broadcast | None,
    min_count: int,
) -> DataFrame:
    """Return the word ``ids``, ``count`` and fingerprint ``head`` of each frequent n-gram."""
    partition_bits = get_shuffle_partitions(blocks.sparkSession).bit_length() - 1
    final_bits = max(
        partition_bits, (vocabulary.occurrences // _HELD_NGRAMS).bit_length()
    )
    bits, id_type = min(final_bits, _FAN_OUT_BITS), vocabulary.id_type

    def repartition_by_prefix(filters: DataFrame, bits: int) -> DataFrame:
        """Shuffle filters by range prefix, salting each range by its number of final subranges."""
        num_salts = 2 ** (final_bits - bits)
        salted_key = F.col("prefix") * num_salts + F.pmod(
            F.xxhash64("filter"), num_salts
        )
        partitioned = filters.repartitionById(
            2**partition_bits, F.pmod(salted_key, 2**partition_bits).cast("int")
        )
        return partitioned.sortWithinPartitions("prefix")

    def extract_frequent_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, filters in groupby(_deserialize_filters(batches), attrgetter("prefix")):
            merged = []
            for chunk in _batch_by_size(
                map(QuotientFilter.tally, filters), lambda tally: len(tally.counts)
            ):
                merged = [Tally.merged(merged + chunk)]
            [(fingerprints, counts)] = merged
            fingerprints = fingerprints[:, counts >= min_count]
            counts = counts[counts >= min_count]
            ids = packing.ngrams(fingerprints).astype(int)
            heads = fingerprints[0].astype(int)
            yield pa.record_batch(
                {"ids": to_arrays(ids), "count": counts, "head": heads}
            )

    filters = blocks.mapInArrow(
        partial(_build_filters, packing, id_type, sieve, bits), _FILTER_SCHEMA
    )
    while bits < final_bits:
        filters, bits = repartition_by_prefix(filters, bits), min(
            final_bits, bits + _FAN_OUT_BITS
        )
        filters = filters.mapInArrow(
            partial(_merge_and_split_filters, packing, bits), _FILTER_SCHEMA
        )
    return repartition_by_prefix(filters, bits).mapInArrow(
        extract_frequent_ngrams, _COUNTS_SCHEMA
    )


def _build_filters(
    packing: FingerprintCodec,
    id_type: np.dtype,
    sieve: Broadcast | None,
    bits: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build quotient filters from the n-grams in each block that pass the ``sieve`` bitmap."""

    def fingerprint_candidates(block: pa.Scalar) -> np.ndarray:
        ids = np.frombuffer(block.as_buffer(), id_type)
        is_valid_start = ids > 0
        for _ in range(packing.words - 2):
            is_valid_start = is_valid_start[:-1] & is_valid_start[1:]
        if sieve:
            starts = np.flatnonzero(is_valid_start)
            subgram_codec = packing._replace(words=packing.words - 1)
            bit_indices = (
                subgram_codec.fingerprints(ids, starts)[0].view(np.int64)
                & 8 * len(sieve.value) - 1
            )
            is_valid_start[starts] = (
                sieve.value.take(bit_indices >> 3) >> (bit_indices & 7) & 1
            )
        return packing.fingerprints(
            ids, np.flatnonzero(is_valid_start[:-1] & is_valid_start[1:])
        )

    ngrams = (
        fingerprint_candidates(block) for batch in batches for block in batch["ids"]
    )
    for chunk in _batch_by_size(ngrams, lambda fingerprints: fingerprints.shape[1]):
        yield _serialize_filters(
            Tally.of(np.hstack(chunk)).filters(packing.widths, bits)
        )


def _merge_and_split_filters(
    packing: FingerprintCodec, bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each range's filters in memory-bounded chunks, then split them into finer ranges."""
    for _, filters in groupby(_deserialize_filters(batches), attrgetter("prefix")):
        for chunk in _batch_by_size(
            map(QuotientFilter.tally, filters), lambda tally: len(tally.counts)
        ):
            yield _serialize_filters(Tally.merged(chunk).filters(packing.widths, bits))


def _batch_by_size(items: Iterable, size: Callable) -> Iterator[list]:
    """Group consecutive items into lists of about ``_HELD_NGRAMS`` n-grams."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        if (chunk_size := chunk_size + size(item)) >= _HELD_NGRAMS:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _serialize_filters(filters: Iterable[QuotientFilter]) -> pa.RecordBatch:
    rows = [{"prefix": qf.prefix, "filter": pickle.dumps(tuple(qf))} for qf in filters]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"prefix": "int64", "filter": "binary"})
    )


def _deserialize_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[QuotientFilter]:
    buffers = (value.as_buffer() for batch in batches for value in batch["filter"])
    return (QuotientFilter(*fields) for fields in map(pickle.loads, buffers))


def _broadcast_phrase_bitmap(ngram_counts: DataFrame) -> Broadcast | None:
    """Broadcast a bitmap indexed by the low bits of each phrase's ``head``.

    Returns None if there are no phrases.
    """
    if not (num_phrases := ngram_counts.count()):
        return None
    num_bits = min(_MAX_SIEVE_BITS, 2 ** (_SIEVE_BITS_EACH * num_phrases).bit_length())
    by_cell = ngram_counts.groupBy(
        F.shiftright(F.pmod("head", num_bits), 6).alias("cell")
    )
    bitmasks = by_cell.agg(
        F.expr("bit_or(shiftleft(1L, int(head & 63)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return ngram_counts.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _spell(ngram_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    exploded = ngram_counts.select(
        "ids", "count", F.posexplode("ids").alias("place", "id")
    )
    decoded = lookup_join(
        exploded, vocabulary.words.drop("count"), ["id"], small=vocabulary.is_small
    )
    words = F.array_sort(F.collect_list(F.struct("place", "word")))["word"]
    return decoded.groupBy("lang", "ids", "count").agg(words.alias("words")).drop("ids")
