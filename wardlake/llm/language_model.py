"""Score texts with a hidden Markov language model, trained by Baum-Welch on the whole corpus.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended to each.
The states emit *symbols*: the end token, each sufficiently common word, and one catch-all for other
words. Those split its probability by their counts, which stay in a distributed table of any size.
The model is therefore a distribution over the same tokens as the smoothed unigram model, and
reduces to it with one state.

Emissions of the most frequent words are broadcast. Those of the remaining words (`tabled`) stay in
a sharded table, from which each block of texts receives only the entries it references.
Texts are bucketed by block, and the table and word lookups by shard, so no training pass shuffles
them. Emissions and counts move between blocks and shards as packed binary values, because Spark
copies those whole but converts arrays element by element.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wardlake.llm.documents import select_id_and_text
from wardlake.llm.kernels.batches import (
    Texts,
    make_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from wardlake.llm.kernels.hmm import Hmm
from wardlake.sources.scratch import (
    WorkingTables,
    one_file_per_bucket,
    eager_shuffle_cleanup,
    store,
)

log = logging.getLogger(__name__)

# Limits on the number and byte length of broadcast words; the rest go in the sharded table.
BROADCAST_WORDS = 65_534
MAX_SYMBOL_BYTES = 64

_END, _OTHER, _FIRST_WORD = range(3)
_RARE_BAND, _LONG_BAND = -2, -1
_SLICE_BYTES = 2**22
_BLOCK_BYTES = 2**24
_TOKENS_PER_SHARD = 2**21
_LEAST_TRANSITION = 1e-6
_SPARK_HASH_SEED = 42
_PACKED = {
    "places": "<i4",
    "seen": "<i8",
    "emissions": "<f4",
    "counts": "<f4",
}


@dataclass(frozen=True)
class Vocabulary:
    """Training counts, indexed by symbol for the frequent `words` and in DataFrames for the rest.

    Each `tabled` word has an index (`place`) in one of the `shards`; the `others` share one symbol.
    """

    words: pa.Array
    tabled: DataFrame
    others: DataFrame
    counts: np.ndarray
    shards: int
    tabled_tokens: int
    distinct_tabled: int
    distinct_others: int
    smoothing: float

    @property
    def priors(self) -> np.ndarray:
        """Pseudocounts by symbol: `smoothing` for each word covered, and once for unknown words."""
        priors = np.full(len(self.counts), self.smoothing)
        priors[_OTHER] *= self.distinct_others + 1
        return priors

    @property
    def tabled_mass(self) -> float:
        """The sum of counts and pseudocounts over all sharded words."""
        return self.tabled_tokens + self.smoothing * self.distinct_tabled


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and the hidden Markov model over its symbols.

    `table` holds the `emissions` of each `shard`, ordered by word index, then by state.
    """

    vocabulary: Vocabulary
    hmm: Hmm
    table: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` per row.

        `score` is the exact log10 probability of the whole text, however long, and `base_score` is
        the unigram equivalent. `n_known` counts the tokens seen in training. A null or empty text
        has only an end token. Duplicate rows and rows without an id are scored normally.
        If the training set was empty, every token is the unknown token and both scores are 0.
        """
        spark = docs.sparkSession
        vocabulary = self.vocabulary
        smoothing = self.vocabulary.smoothing
        masses = vocabulary.counts + vocabulary.priors
        total_mass = masses.sum() + vocabulary.tabled_mass
        other_mass = masses[_OTHER]
        train_tokens = int(vocabulary.counts.sum()) + vocabulary.tabled_tokens
        model_broadcast = spark.sparkContext.broadcast(
            (vocabulary.counts, _get_broadcast_params(self.hmm, float))
        )

        def score_block(texts: pa.Table, lookups: pa.Table) -> pa.Table:
            frequent_counts, parameters = model_broadcast.value
            block = _Block.of(texts, lookups, *parameters)
            train_counts = np.pad(
                frequent_counts, (0, len(block.symbol_of) - len(frequent_counts))
            )
            train_counts[len(frequent_counts) + _expand_slot_ranges(lookups)] = (
                _unpack_column(lookups, "seen")
            )
            within_symbol_probs = np.where(
                block.symbol_of == _OTHER, (train_counts + smoothing) / other_mass, 1
            )
            hmm_scores = block.hmm.log_likelihoods(
                block.symbols, block.offsets
            ) / math.log(10)
            return pa.table(
                {
                    "doc_id": texts["doc_id"],
                    "n_tokens": np.diff(block.offsets),
                    "n_known": block.sums(np.minimum(train_counts, 1)),
                    "base_score": block.sums(
                        np.log10((train_counts + smoothing) / total_mass)
                    ),
                    "score": hmm_scores + block.sums(np.log10(within_symbol_probs)),
                }
            )

        words = vocabulary.tabled.unionByName(
            vocabulary.others, allowMissingColumns=True
        )
        with eager_shuffle_cleanup(spark):
            texts, lookups = _encode_blocks(
                docs, vocabulary, words, WorkingTables(spark)
            )
            lookups = store(lookups, "word-uses")
        block_emissions = _look_up_emissions(lookups, self).drop("shard")
        scores = (
            texts.groupBy("block")
            .cogroup(block_emissions.groupBy("block"))
            .applyInArrow(
                score_block,
                "doc_id long, n_tokens long, n_known long, base_score double, score double",
            )
        )
        return scores.select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(train_tokens).cast("long").alias("train_tokens"),
            *(
                name if train_tokens else lit(0.0).alias(name)
                for name in ("base_score", "score")
            ),
        )


@dataclass(frozen=True)
class _Block:
    """A block's encoded texts, code-to-symbol map, and `hmm` extended with its sharded words."""

    hmm: Hmm
    codes: np.ndarray
    offsets: np.ndarray
    symbol_of: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Table,
        lookups: pa.Table,
        transitions: np.ndarray,
        frequent_emissions: np.ndarray,
    ) -> "_Block":
        (n_broadcast, states), packed = frequent_emissions.shape, Texts.of(
            texts["codes"].combine_chunks()
        )
        codes = packed.data.view("<u4")
        slots = _expand_slot_ranges(lookups)[_flatten_to_numpy(lookups["is_tabled"])]
        code_to_symbol = np.arange(max(n_broadcast, codes.max() + 1), dtype=np.int32)
        code_to_symbol[n_broadcast:] = _OTHER
        code_to_symbol[n_broadcast + slots] = n_broadcast + np.arange(len(slots))
        emissions = np.vstack(
            [
                frequent_emissions,
                _unpack_column(lookups, "emissions").reshape(-1, states),
            ]
        )
        return cls(
            Hmm(transitions, emissions.T), codes, packed.offsets // 4, code_to_symbol
        )

    @property
    def symbols(self) -> np.ndarray:
        return self.symbol_of.take(self.codes)

    def sums(self, values_by_code: np.ndarray) -> np.ndarray:
        """Look up each token's value by its code and sum the values per text."""
        return np.add.reduceat(values_by_code.take(self.codes), self.offsets[:-1])


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 5,
    max_words: float = math.inf,
    min_count: int = 4,
    smoothing: float = 0.1,
    seed: int = 42,
) -> LanguageModel:
    """Count every token of `docs`, then run `iterations` passes of Baum-Welch over all of them.

    Every word seen at least `min_count` times gets its own symbol, unless `max_words` caps the
    vocabulary. Collected and broadcast data is bounded in size. Duplicate rows count each time.
    """
    if max_words < 0 or states < 1 or smoothing <= 0:
        raise ValueError("need zero or more words, a state, and positive smoothing")
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark), WorkingTables(spark) as temp_tables:
        texts = select_id_and_text(docs).select("text")
        vocabulary = _count_words(texts, max_words, min_count, smoothing)
        sequences, lookups = _encode_blocks(
            docs, vocabulary, vocabulary.tabled, temp_tables
        )
        lookups = lookups.drop("seen").withColumn(
            "use_id", monotonically_increasing_id()
        )
        lookups = temp_tables.store_bucketed(lookups, "word-uses", "shard", sort=True)
        model = _init_model(vocabulary, states, seed)
        for iteration in range(iterations):
            # The last pass's counts must survive cleanup because the returned model reads them.
            tables = temp_tables if iteration + 1 < iterations else WorkingTables(spark)
            model = _run_m_step(_run_e_step(sequences, lookups, model, tables), model)
            log.info(
                "Finished pass %d of %d over the corpus", iteration + 1, iterations
            )
    return model


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and each text's offset into it."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    tokens = split.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return tokens.filter(is_word), lengths_to_offsets(is_word)[split.offsets.to_numpy()]


def _encode_texts(
    texts: pa.Array, frequent_words: pa.Array, n_partitions: int
) -> tuple[pa.Array, pa.Array]:
    """Return each text's packed 32-bit codes, and a dictionary of the distinct infrequent words.

    The end token and frequent words use their symbols as codes; the dictionary's slots follow.
    """
    words, offsets = _tokenize(texts)
    frequent_indices = pc.index_in(words, frequent_words)
    infrequent = words.filter(frequent_indices.is_null()).dictionary_encode()
    slots, dictionary = _partition_words(infrequent.dictionary, n_partitions)
    codes = frequent_indices.fill_null(_OTHER - _FIRST_WORD).to_numpy() + _FIRST_WORD
    codes[codes == _OTHER] = (
        slots[infrequent.indices.to_numpy()] + _FIRST_WORD + len(frequent_words)
    )
    terminated_codes = np.insert(codes, offsets[1:], _END).astype("<u4")
    return _to_binary_array(terminated_codes, np.diff(offsets) + 1), dictionary


def _partition_words(words: pa.Array, n_partitions: int) -> tuple[np.ndarray, pa.Array]:
    """Return each word's slot in a dictionary ordered by `_word_partition_id`, and the dictionary.

    It has one entry per partition (`part`), with its `first` slot and its space-separated `words`.
    """
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh64_intdigest, word_bytes, repeat(_SPARK_HASH_SEED)), np.uint64
    )
    partition_ids = hashes.view(np.int64) % n_partitions
    order = pc.sort_indices(pa.array(partition_ids)).to_numpy()
    slots = np.empty(len(words), np.int32)
    slots[order] = np.arange(len(words))
    starts = np.flatnonzero(np.diff(partition_ids[order], prepend=-1))
    joined = pc.binary_join(
        make_list_array(np.append(starts, len(words)), words.take(order)), " "
    )
    entries = [partition_ids[order[starts]], starts, joined]
    return slots, pa.StructArray.from_arrays(entries, ["part", "first", "words"])


def _word_partition_id(word_col: str, n_partitions: int) -> Column:
    return pmod(xxhash64(word_col), lit(n_partitions))


def _encode_blocks(
    docs: DataFrame,
    vocabulary: Vocabulary,
    known_words: DataFrame,
    tables: WorkingTables,
) -> tuple[DataFrame, DataFrame]:
    """Return encoded texts stored by `block`, and each block's `known_words` lookups per `shard`.

    A lookup row covers consecutive slots of the block's dictionary, starting at `first`. It holds
    each word's training count (`seen`), whether it is sharded (`is_tabled`), and the indices of
    the sharded words within the shard (`places`).
    """
    spark = docs.sparkSession
    shards = vocabulary.shards
    words_broadcast = spark.sparkContext.broadcast(vocabulary.words)
    # Each partition maps to one shard. There are enough for all tasks, however small the model.
    n_partitions = shards * math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / shards
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            split_text_batches(batches, _BLOCK_BYTES), first_block_id
        ):
            codes, dictionary = _encode_texts(
                batch["text"], words_broadcast.value, n_partitions
            )
            yield pa.record_batch(
                {
                    "block": np.full(len(batch), block_id),
                    "doc_id": batch["doc_id"],
                    "codes": codes,
                    # Store the whole dictionary on the block's first row.
                    "listed": make_list_array(
                        np.append(0, np.full(len(batch), len(dictionary))), dictionary
                    ),
                }
            )

    def look_up_words(requests: pa.Table, words: pa.Table) -> pa.Table:
        requested_words, offsets = _tokenize(requests["words"].combine_chunks())
        matches = words.select(["place", "count"]).take(
            pc.index_in(requested_words, words["word"])
        )
        is_sharded = matches["place"].is_valid().to_numpy()
        indices = matches["place"].drop_null()
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["part"].to_numpy() % shards,
                "first": requests["first"],
                "is_tabled": make_list_array(offsets, is_sharded),
                **_pack_columns(
                    np.diff(lengths_to_offsets(is_sharded)[offsets]),
                    places=indices.to_numpy(),
                ),
                **_pack_columns(
                    np.diff(offsets), seen=matches["count"].fill_null(0).to_numpy()
                ),
            }
        )

    entry_type = "struct<part: long, first: long, words: string>"
    schema = f"block long, doc_id long, codes binary, listed array<{entry_type}>"
    encoded = select_id_and_text(docs).mapInArrow(encode, schema)
    texts = tables.store_bucketed(encoded, "symbols", "block")
    grouped_requests = texts.select("block", inline("listed")).groupBy("part")
    word_index = known_words.select(
        _word_partition_id("word", n_partitions).alias("part"), "word", "place", "count"
    )
    lookups = grouped_requests.cogroup(word_index.groupBy("part")).applyInArrow(
        look_up_words,
        "block long, shard long, first long, is_tabled array<boolean>, places binary, seen binary",
    )
    return texts.drop("listed"), lookups


def _count_words(
    texts: DataFrame, max_words: float, min_count: int, smoothing: float
) -> Vocabulary:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 2 * _SLICE_BYTES):
            batch_counts = pc.value_counts(_tokenize(batch["text"])[0])
            yield pa.record_batch(batch_counts.flatten(), ["word", "count"])

    partial_counts = texts.mapInArrow(count_batches, "word string, count long")
    counts = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )

    # A histogram of the counts gives the thresholds without sorting the vocabulary.
    band = (
        when(col("count") < min_count, _RARE_BAND)
        .when(octet_length("word") > MAX_SYMBOL_BYTES, _LONG_BAND)
        .otherwise(floor(16 * log2("count")))
    )
    histogram = counts.groupBy(band).agg(F.count("*"), F.sum("count")).collect()
    min_broadcast_band = math.inf
    min_sharded_band = math.inf
    n_distinct = 0
    for band_id, words_in_band, _ in sorted(histogram, reverse=True):
        n_distinct += words_in_band
        if band_id > _RARE_BAND and n_distinct <= max_words:
            min_sharded_band = band_id
            if band_id > _LONG_BAND and n_distinct <= BROADCAST_WORDS:
                min_broadcast_band = band_id
    band_ids, words_per_band, tokens_per_band = (
        np.array(histogram, np.int64).reshape(-1, 3).T
    )
    is_other = band_ids < min_sharded_band
    is_sharded = ~is_other & (band_ids < min_broadcast_band)

    # Scale the shard count with the corpus to bound both the words and the lookups per shard.
    shards = int(tokens_per_band.sum()) // _TOKENS_PER_SHARD + 1
    sharded_words = (
        counts.where((band >= min_sharded_band) & (band < min_broadcast_band))
        .withColumn("shard", _word_partition_id("word", shards))
        .withColumn(
            "place", row_number().over(Window.partitionBy("shard").orderBy("word")) - 1
        )
    )
    frequent_words = counts.where(band >= min_broadcast_band).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    frequent_counts = frequent_words["count"].to_numpy()
    return Vocabulary(
        words=frequent_words["word"].combine_chunks().cast(pa.string()),
        tabled=store(sharded_words, "tabled-words"),
        others=counts.where(band < min_sharded_band),
        counts=np.concatenate(
            [[texts.count(), tokens_per_band[is_other].sum()], frequent_counts]
        ),
        shards=shards,
        tabled_tokens=int(tokens_per_band[is_sharded].sum()),
        distinct_tabled=int(words_per_band[is_sharded].sum()),
        distinct_others=int(words_per_band[is_other].sum()),
        smoothing=smoothing,
    )


def _init_model(vocabulary: Vocabulary, states: int, seed: int) -> LanguageModel:
    """Initialise sticky states with perturbed emissions, so they soon specialise by text type."""
    noise = (
        np.random.default_rng(seed).exponential(size=(len(vocabulary.counts), states)).T
    )
    transitions = np.eye(states + 1, states) + 0.05 / states
    weights = (vocabulary.counts + vocabulary.priors) * noise
    smoothing = vocabulary.smoothing
    totals = weights.sum(axis=1) + vocabulary.tabled_mass

    def init_shard_emissions(words: pa.Table) -> pa.Table:
        shard = words["shard"][0].as_py()
        masses = words.sort_by("place")["count"].to_numpy()[:, None] + smoothing
        perturbed = masses * np.random.default_rng([seed, shard + 1]).exponential(
            size=(len(masses), states)
        )
        emissions = _normalise_rows(perturbed.T).T * masses.sum() / totals
        return pa.table(
            {"shard": [shard], "emissions": _to_list_array(emissions, [len(masses)])}
        )

    by_shard = vocabulary.tabled.drop("word").groupBy("shard")
    table = by_shard.applyInArrow(
        init_shard_emissions, "shard long, emissions array<float>"
    )
    return LanguageModel(
        vocabulary, Hmm(_normalise_rows(transitions), weights / totals[:, None]), table
    )


def _get_broadcast_params(hmm: Hmm, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the transition matrix and the (symbol, state) emission matrix to broadcast."""
    return hmm.transitions.astype(dtype), np.ascontiguousarray(hmm.emissions.T, dtype)


def _look_up_emissions(lookups: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each row's word indices (`places`) with their `emissions` from its `shard`."""
    states = len(model.hmm.emissions)

    def look_up(requests: pa.Table, shard: pa.Table) -> pa.Table:
        emissions = _flatten_to_numpy(shard["emissions"]).reshape(-1, states)
        matches = emissions.take(_unpack_column(requests, "places"), axis=0)
        packed = _pack_columns(
            _get_packed_lengths(requests, "places"), emissions=matches
        )
        return requests.drop_columns("places").append_column(
            "emissions", packed["emissions"]
        )

    cogrouped = lookups.groupBy("shard").cogroup(model.table.groupBy("shard"))
    return cogrouped.applyInArrow(
        look_up, f"{lookups.drop('places').schema.toDDL()}, emissions binary"
    )


def _run_e_step(
    sequences: DataFrame,
    lookups: DataFrame,
    model: LanguageModel,
    tables: WorkingTables,
) -> DataFrame:
    """Run the expectation step: compute expected `counts` per block, then sum them by `shard`.

    Negative shard ids hold the concatenated counts of the broadcast symbols, the transitions, and
    the total over all sharded words. Counts of sharded words are returned in the same order as
    their emissions were sent, so the shard can recover their indices from `use_id` alone.
    """
    (states, n_broadcast), shards = model.hmm.emissions.shape, model.vocabulary.shards
    model_broadcast = sequences.sparkSession.sparkContext.broadcast(
        _get_broadcast_params(model.hmm, np.float32)
    )

    def compute_expected_counts(texts: pa.Table, block_lookups: pa.Table) -> pa.Table:
        block = _Block.of(texts, block_lookups, *model_broadcast.value)
        counts = Hmm(
            np.zeros((states + 1, states)), np.zeros_like(block.hmm.emissions, float)
        )
        block.hmm.add_expected_counts(block.symbols, block.offsets, counts)
        frequent_counts, sharded_counts = np.split(counts.emissions.T, [n_broadcast])
        sharded_totals = [state_counts.sum() for state_counts in sharded_counts.T]
        global_counts = np.vstack([frequent_counts, counts.transitions, sharded_totals])
        sizes = np.bincount(
            np.arange(len(global_counts)) // (len(global_counts) // shards + 1)
        )
        return pa.table(
            {
                "shard": np.append(
                    np.arange(len(sizes)) - shards, block_lookups["shard"].to_numpy()
                ),
                "use_id": pa.chunked_array(
                    [pa.nulls(len(sizes), pa.int64()), *block_lookups["use_id"].chunks]
                ),
                **_pack_columns(
                    np.append(
                        sizes, _get_packed_lengths(block_lookups, "emissions") // states
                    ),
                    counts=np.vstack([global_counts, sharded_counts], dtype=np.float32),
                ),
            }
        )

    def sum_shard_counts(rows: pa.Table, shard_lookups: pa.Table) -> pa.Table:
        counts = _unpack_column(rows, "counts").reshape(-1, states)
        if rows["shard"][0].as_py() < 0:
            indices = np.tile(np.arange(len(counts) // len(rows)), len(rows))
        else:
            indices = _unpack_column(
                shard_lookups.take(
                    pc.index_in(rows["use_id"], shard_lookups["use_id"])
                ),
                "places",
            )
        sums = np.column_stack(
            [np.bincount(indices, state_counts) for state_counts in counts.T]
        )
        return pa.table(
            {"shard": rows["shard"][:1], "counts": _to_list_array(sums, [len(sums)])}
        )

    block_emissions = _look_up_emissions(lookups, model).groupBy("block")
    blocks = (
        sequences.select("block", "codes").groupBy("block").cogroup(block_emissions)
    )
    partial_counts = blocks.applyInArrow(
        compute_expected_counts, "shard long, use_id long, counts binary"
    )
    lookup_indices = lookups.select("shard", "use_id", "places")
    cogrouped = partial_counts.groupBy("shard").cogroup(lookup_indices.groupBy("shard"))
    totals = cogrouped.applyInArrow(sum_shard_counts, "shard long, counts array<float>")
    with one_file_per_bucket(sequences.sparkSession):
        totals = tables.store_bucketed(totals, "state-counts", "shard")
    model_broadcast.destroy()
    return totals


def _run_m_step(counts: DataFrame, model: LanguageModel) -> LanguageModel:
    """Run the maximisation step, splitting pseudocounts in proportion to state occupancy."""
    vocabulary, (states, n_broadcast) = model.vocabulary, model.hmm.emissions.shape
    collected = _flatten_to_numpy(
        counts.where(col("shard") < 0).toArrow().sort_by("shard")["counts"]
    )
    global_counts = np.zeros((n_broadcast + states + 2, states))
    global_counts.flat[: len(collected)] = collected
    frequent_counts = global_counts[:n_broadcast]
    transition_counts = global_counts[n_broadcast:-1]
    sharded_totals = global_counts[-1]

    occupancy = frequent_counts.sum(axis=0) + sharded_totals + 1
    weights = frequent_counts + vocabulary.priors[:, None] * occupancy / occupancy.sum()
    pseudocounts = vocabulary.smoothing * occupancy / occupancy.sum()
    totals = (
        weights.sum(axis=0) + sharded_totals + pseudocounts * vocabulary.distinct_tabled
    )

    def compute_emission(count: Column, index: Column) -> Column:
        prior, total = (
            lit(values.tolist())[index % states] for values in (pseudocounts, totals)
        )
        return ((count + prior) / total).cast("float")

    emissions = transform("counts", compute_emission).alias("emissions")
    table = counts.where(col("shard") >= 0).select("shard", emissions)
    transitions = _normalise_rows(
        _normalise_rows(transition_counts + 0.01) + _LEAST_TRANSITION
    )
    return LanguageModel(vocabulary, Hmm(transitions, (weights / totals).T), table)


def _expand_slot_ranges(lookups: pa.Table) -> np.ndarray:
    """Return the dictionary slots covered by a block's lookup rows, in row order."""
    offsets = lengths_to_offsets(pc.list_value_length(lookups["is_tabled"]).to_numpy())
    shifts = np.repeat(lookups["first"].to_numpy() - offsets[:-1], np.diff(offsets))
    return np.arange(offsets[-1]) + shifts


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _to_binary_array(rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack `rows` into a binary array, with `sizes[i]` consecutive rows in value `i`."""
    starts = lengths_to_offsets(sizes) * rows.itemsize * math.prod(rows.shape[1:])
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(rows.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def _pack_columns(sizes: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: _to_binary_array(np.asarray(rows, _PACKED[name]), sizes)
        for name, rows in columns.items()
    }


def _unpack_column(rows: pa.Table, name: str) -> np.ndarray:
    return Texts.of(rows[name].drop_null().combine_chunks()).data.view(_PACKED[name])


def _get_packed_lengths(rows: pa.Table, name: str) -> np.ndarray:
    return pc.binary_length(rows[name]).to_numpy() // np.dtype(_PACKED[name]).itemsize


def _to_list_array(rows: np.ndarray, sizes: np.ndarray | list[int]) -> pa.ListArray:
    """Flatten `rows` into a list array, with `sizes[i]` consecutive rows in list `i`."""
    return make_list_array(
        lengths_to_offsets(sizes) * rows.shape[1], rows.astype(np.float32).ravel()
    )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
