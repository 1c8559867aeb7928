"""Join every word, line or passage of a corpus to corpus-wide aggregates.

Shuffling one Spark row per word would move many times the size of the text. Instead, documents are
partitioned into shards of a few megabytes, and a join runs in three steps:

1. Each shard derives its request records, such as n-grams, and pre-aggregates them by key.
2. The records are shuffled by a hash key, as one row of packed columns per shard and partition.
   Each partition computes one response per record, such as the key's count in the corpus.
3. The responses are shuffled back and cogrouped with their shard.

Per-row overhead is only amortised if a row holds many records, so each sender is limited to
``FAN_OUT`` receivers. With more shards than that, records pass through relays, each of which merges
one key range from a group of senders. Responses follow the same path in reverse. Even a hot key
that occurs in every document therefore reaches a task at most ``FAN_OUT`` times.

Sharding depends only on the documents, so a retried task sees the same records in the same order.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from delaylab.functions.columns import sum_or_zero
from delaylab.llm.arrays import (
    KeyGroups,
    change_mask,
    to_list_array,
    pack_binary_rows,
    lengths_to_offsets,
    unpack_binary_rows,
)
from delaylab.llm.staging import keep, staging
from delaylab.operators.running_totals import running_totals
from delaylab.workspace import collect_aggregates

SHARD_BYTES = 4 * 1024 * 1024
# Added to each row's text size, so that large numbers of empty texts are also split across shards.
ROW_OVERHEAD_BYTES = 64
FAN_OUT = 8192

_REPLIES = "shard int, topic string, partition int, replies binary"
_QUESTIONS = (
    "topic string, partition int, shard int, n_records int, fields array<binary>"
)
_LAST = np.iinfo(np.int64).max


def _sort_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(_hashes(records), kind="stable")
    return records.take(order), np.argsort(order)


@dataclass(frozen=True)
class RequestType:
    """A request's ``record`` and ``reply`` dtypes, and its per-partition handler ``answer``.

    Records have a ``key`` field that begins with a 64-bit hash. Equal keys share a partition.
    ``merge`` returns the records that a relay forwards, sorted by key, and the index of the
    forwarded record for each input record.
    """

    name: str
    record: np.dtype
    reply: np.dtype
    answer: Callable[[np.ndarray], np.ndarray]
    merge: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]] = _sort_by_key


class Shard:
    """The documents of one shard, sorted by id and text, and the responses it has received."""

    def __init__(self, rows: pa.Table, replies: pa.Table | None = None):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = self.rows["shard"][0].as_py()
        self.texts = self.rows["text"].combine_chunks().cast(pa.string())
        self._replies = replies

    @property
    def seniority(self) -> np.ndarray:
        """The document ids as an ordering key, with nulls last."""
        return self.rows["doc_id"].fill_null(_LAST).to_numpy()

    def received(self, topic: str, dtype: np.dtype) -> np.ndarray:
        """Return the responses for a topic, in request order."""
        return _unpack_responses(
            self._replies.filter(pc.equal(self._replies["topic"], topic)), dtype
        )


@dataclass(frozen=True)
class KeyedAggregate:
    """A hash-partitioned aggregate of one value per key, built and joined in a single shuffle.

    ``combine`` reduces the values for a key. Keys are one or two 64-bit columns. With ascending
    ``thresholds``, each total is rounded down to a threshold (or 0) and encoded in one byte.
    """

    name: str
    combine: np.ufunc = np.add
    wide_keys: bool = False
    thresholds: tuple[int, ...] = ()

    @property
    def topic(self) -> RequestType:
        """The request type that looks up each key's total across all shards."""
        key_field = ("key", np.uint64, (2,) if self.wide_keys else ())
        record_dtype = np.dtype([key_field, ("value", np.int64)])
        response_dtype = np.dtype(np.uint8 if self.thresholds else np.int64)
        return RequestType(
            self.name, record_dtype, response_dtype, self._join_to_totals, self._merge
        )

    def records(self, keys: np.ndarray, values: np.ndarray | int = 1) -> np.ndarray:
        """Pre-aggregate a shard's values into one record per distinct key."""
        groups = KeyGroups(keys)
        partial_totals = groups.reduce(self.combine, np.broadcast_to(values, len(keys)))
        return build_records(
            self.topic.record, key=keys[groups.examples], value=partial_totals
        )

    def totals(self, shard: Shard, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide total for each of the keys used to build the shard's records."""
        responses = shard.received(self.name, self.topic.reply)
        if self.thresholds:
            responses = np.array([0, *self.thresholds])[responses]
        return KeyGroups(keys).spread(responses)

    def _join_to_totals(self, records: np.ndarray) -> np.ndarray:
        groups = KeyGroups(np.ascontiguousarray(records["key"]))
        totals = groups.reduce(self.combine, records["value"])
        if self.thresholds:
            totals = np.searchsorted(self.thresholds, totals, side="right")
        return groups.spread(totals)

    def _merge(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.records(records["key"], records["value"]),
            KeyGroups(records["key"]).numbers(),
        )


class ShardedCorpus:
    """Documents partitioned into shards of about ``shard_bytes`` of text. Null text counts as empty.

    A shard's rows have ``doc_id``, ``text`` and ``extra_cols``. Rows are hash-partitioned by id, or
    by text if the id is null. Skewed keys, whose rows exceed the size of a shard, are split across
    consecutive shards, ordered by id and text.
    """

    def __init__(
        self,
        docs: DataFrame,
        shard_bytes: int = SHARD_BYTES,
        extra_cols: Sequence[Column] = (),
    ):
        doc_id = col("doc_id").cast("long")
        text = coalesce(col("text"), lit(""))
        rows = docs.select(doc_id.alias("doc_id"), text.alias("text"), *extra_cols)
        shard_key = when(isnull("doc_id"), xxhash64("text")).otherwise(
            xxhash64("doc_id")
        )
        group_bytes = F.sum(_row_bytes())
        skewed_bytes = when(
            group_bytes - F.max(_row_bytes()) > shard_bytes, group_bytes
        )
        key_stats = rows.groupBy(shard_key.alias("lot")).agg(
            group_bytes.alias("load"), skewed_bytes.alias("flood")
        )
        sizes = collect_aggregates(
            key_stats, total=sum_or_zero("load"), flooded=sum_or_zero("flood")
        )

        n_hash_shards = max(1, ceil((sizes.total - sizes.flooded) / shard_bytes))
        self.n_shards = n_hash_shards + ceil(sizes.flooded / shard_bytes)
        self.rows = rows.select(
            pmod(shard_key, lit(n_hash_shards)).cast("int").alias("shard"), "*"
        )
        if sizes.flooded:
            skewed_keys = keep(key_stats.dropna().select("lot"), "floods")
            skewed_rows = _assign_shards_in_order(
                rows.join(skewed_keys, shard_key == skewed_keys.lot, "semi"),
                n_hash_shards,
                shard_bytes,
            )
            self.rows = self.rows.join(
                skewed_keys, shard_key == skewed_keys.lot, "anti"
            ).unionByName(skewed_rows)

    def apply(
        self,
        func: Callable[[Shard], pa.Table],
        schema: StructType | str,
        replies: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Apply ``func`` to each shard, cogrouped with its responses from ``replies``."""
        shards = self.rows.groupBy("shard")
        if not replies:
            return shards.applyInArrow(lambda rows: func(Shard(rows)), schema)
        responses_by_shard = reduce(DataFrame.unionByName, replies).groupBy("shard")
        return shards.cogroup(responses_by_shard).applyInArrow(
            lambda rows, responses: func(Shard(rows, responses)), schema
        )

    def ask(
        self,
        topics: Sequence[RequestType],
        build_requests: Callable[[Shard], Sequence[np.ndarray]],
        replies: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Send every shard's requests and return the responses.

        ``build_requests`` must return one array of records per topic, sorted by key.
        """
        network = _Network.between(self.n_shards, topics)
        requests = self.apply(
            partial(network.send, build_requests), _QUESTIONS, replies
        )
        return network.replies_to(requests)


def build_records(record_dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[record_dtype.names[0]]), record_dtype)
    for name in record_dtype.names:
        records[name] = fields[name]
    return records


def pack_responses(shard_values: DataFrame, topic: str) -> DataFrame:
    """Pack (``shard``, long value) rows into per-shard responses, in no guaranteed order."""

    def pack_shard(rows: pa.Table) -> pa.Table:
        shard_ids, values = (column.to_numpy() for column in rows.columns)
        return _build_response_rows(
            topic, 0, shard_ids[:1], values, np.array([0, len(values)])
        )

    return shard_values.groupBy("shard").applyInArrow(pack_shard, _REPLIES)


def _row_bytes() -> Column:
    return octet_length("text").cast("long") + ROW_OVERHEAD_BYTES


def _assign_shards_in_order(
    rows: DataFrame, first_shard: int, shard_bytes: int
) -> DataFrame:
    """Assign rows to consecutive shards by cumulative size.

    The result is materialised because only a nondeterministic row id distinguishes duplicate rows.
    """
    helper_cols = {"row": monotonically_increasing_id(), "size": _row_bytes()}
    with staging(rows.sparkSession, "flood") as stage:
        numbered = stage(rows.withColumns(helper_cols))
        with_totals = running_totals(numbered, [], ["doc_id", "text", "row"], ["size"])
        shard = first_shard + floor((col("size_so_far") - col("size")) / shard_bytes)
        return keep(
            with_totals.select(shard.cast("int").alias("shard"), *rows.columns), "flood"
        )


@dataclass(frozen=True)
class _Network:
    """A multi-hop shuffle: each receiver gets one of ``radix`` key ranges from ``radix`` senders."""

    topics: Mapping[str, RequestType]
    hops: int
    radix: int

    @classmethod
    def between(cls, n_shards: int, topics: Sequence[RequestType]) -> "_Network":
        hops = next(hops for hops in count(1) if FAN_OUT**hops >= n_shards)
        radix = next(radix for radix in count(1) if radix**hops >= n_shards)
        return cls({topic.name: topic for topic in topics}, hops, radix)

    def send(
        self, build_requests: Callable[[Shard], Sequence[np.ndarray]], shard: Shard
    ) -> pa.Table:
        requests = zip(self.topics.values(), build_requests(shard), strict=True)
        return pa.concat_tables(
            [
                _build_request_rows(topic, records, shard.number, self.radix)
                for topic, records in requests
            ]
        )

    def replies_to(self, requests: DataFrame, hop: int = 1) -> DataFrame:
        if hop == self.hops:
            partitions = requests.groupBy("topic", "partition")
            return partitions.applyInArrow(lambda rows: self._answer(rows), _REPLIES)

        def get_parent_index(col_name: str) -> Column:
            return floor(col(col_name) / self.radix).cast("int")

        relays = requests.withColumn("relay", get_parent_index("shard")).groupBy(
            "topic", "partition", "relay"
        )
        forwarded = relays.applyInArrow(
            lambda rows: self._pass_on(rows, hop + 1), _QUESTIONS
        )
        responses = self.replies_to(forwarded, hop + 1).withColumn(
            "range", get_parent_index("partition")
        )
        cogrouped = relays.cogroup(responses.groupBy("topic", "range", "shard"))
        return cogrouped.applyInArrow(
            lambda rows, response_rows: self._pass_back(rows, response_rows), _REPLIES
        )

    def _answer(self, rows: pa.Table) -> pa.Table:
        received = _ReceivedRecords(self.topics, rows)
        return received.reply(received.topic.answer(received.records))

    def _pass_on(self, rows: pa.Table, hop: int) -> pa.Table:
        received = _ReceivedRecords(self.topics, rows)
        merged, _ = received.topic.merge(received.records)
        return _build_request_rows(
            received.topic, merged, received.senders[0] // self.radix, self.radix**hop
        )

    def _pass_back(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        received = _ReceivedRecords(self.topics, rows)
        _, inverse_indices = received.topic.merge(received.records)
        return received.reply(
            _unpack_responses(replies, received.topic.reply)[inverse_indices]
        )


class _ReceivedRecords:
    """The request records sent to one receiver, ordered by sender."""

    def __init__(self, topics: Mapping[str, RequestType], rows: pa.Table):
        rows = rows.sort_by("shard")
        self.topic = topics[rows["topic"][0].as_py()]
        self.senders = rows["shard"].to_numpy()
        self._partition = rows["partition"][0].as_py()
        self._bounds = lengths_to_offsets(rows["n_records"].to_numpy())
        self.records = np.empty(self._bounds[-1], self.topic.record)
        for field_index, name in enumerate(self.topic.record.names):
            packed = pc.list_element(rows["fields"], field_index).combine_chunks()
            self.records[name] = unpack_binary_rows(packed, self.topic.record[name])

    def reply(self, replies: np.ndarray) -> pa.Table:
        responses = replies.astype(self.topic.reply.base, copy=False)
        return _build_response_rows(
            self.topic.name, self._partition, self.senders, responses, self._bounds
        )


def _hashes(records: np.ndarray) -> np.ndarray:
    return np.atleast_2d(records["key"].T)[0]


def _build_request_rows(
    topic: RequestType, records: np.ndarray, sender: int, n_partitions: int
) -> pa.Table:
    # Range-partition on the hash, so that responses sorted by partition match the record order.
    partitions = (
        (_hashes(records) >> np.uint64(32)) * np.uint64(n_partitions)
    ) >> np.uint64(32)
    starts = np.flatnonzero(change_mask(partitions))
    offsets = np.append(starts, len(records))
    n_rows = len(starts)
    n_fields = len(topic.record.names)
    by_field = pa.concat_arrays(
        [pack_binary_rows(records[name], offsets) for name in topic.record.names]
    )
    by_row = by_field.take(np.arange(len(by_field)).reshape(n_fields, n_rows).T.ravel())
    return pa.table(
        {
            "topic": pa.repeat(topic.name, n_rows),
            "partition": partitions[starts].astype(np.int32),
            "shard": np.full(n_rows, sender, np.int32),
            "n_records": np.diff(offsets).astype(np.int32),
            "fields": to_list_array(by_row, np.arange(n_rows + 1) * n_fields),
        }
    )


def _build_response_rows(
    topic: str,
    partition: int,
    senders: np.ndarray,
    replies: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    """Build the rows that return ``replies[offsets[i]:offsets[i + 1]]`` to ``senders[i]``."""
    return pa.table(
        {
            "shard": pa.array(senders, pa.int32()),
            "topic": pa.repeat(topic, len(senders)),
            "partition": np.full(len(senders), partition, np.int32),
            "replies": pack_binary_rows(replies, offsets),
        }
    )


def _unpack_responses(rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    return unpack_binary_rows(
        rows.sort_by("partition")["replies"].combine_chunks(), dtype
    )
