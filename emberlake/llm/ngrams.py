"""Exact corpus-wide aggregates of word n-grams, joined back to every occurrence.

Grouping and joining one row per occurrence would shuffle many times the corpus size and send hot keys such as "of the"
to a single task. Instead, documents are stored in blocks of a few megabytes and aggregated in three steps:

1. Each block pre-aggregates its occurrences and emits each distinct n-gram once, in one request row per hash bucket.
2. Spark groups the requests by bucket. Each bucket aggregates its n-grams and responds to each row in request order.
3. Spark cogroups the responses with their blocks, where the totals are mapped back to the occurrences.

The bucket count grows with the corpus, so each bucket is about the size of a block. If millions of blocks each wrote
to millions of buckets, rows would shrink to single n-grams, and the bucket for "the" would get a row from every block.
Requests are therefore routed over enough hops to limit each sender to ``MAX_FAN_OUT`` receivers. A relay between two
hops pre-aggregates its requests and forwards them as a block does, so no group exceeds the size of a block, regardless
of corpus size or key skew.

Blocks and responses are written to shared storage, so losing an executor only reruns tasks of the current step.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from emberlake.llm.arrays import (
    LARGE_ROW_WRITE_OPTIONS,
    ArrayRow,
    lengths_to_bounds,
    splitmix64,
    pack_lists,
    run_bounds,
    unpack_lists,
)
from emberlake.llm.frames import select_texts_with_id
from emberlake.llm.words import CHUNK_BYTES, Words, iter_text_chunks
from emberlake.scratch import Scratch
from emberlake.session import with_default_settings, get_shuffle_partitions

# With 4 MB blocks, one hop supports 128 GB of text and two hops support 4 PB.
MAX_FAN_OUT = 2**15
_RESPONSE_SCHEMA = (
    "sender long, receiver long, bucket_sum long, bucket_keys long, others binary"
)
# A block or bucket takes about a second, so a worker that is idle for a minute has stalled. Kill it to retry the task.
_IDLE_TIMEOUT_CONF = {
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "60",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}


class Block(ArrayRow):
    """A batch of whole documents, with per-document ``doc_ids``, caller-supplied ``tags`` and ``lengths`` in words."""

    FIELDS = {
        "doc_ids": np.int64,
        "tags": np.int64,
        "lengths": np.int64,
        "vocabulary": np.uint64,
        "codes": np.int32,
    }

    @property
    def words(self) -> np.ndarray:
        """The word hashes of all documents, concatenated."""
        return self.vocabulary[self.codes]

    @property
    def bounds(self) -> np.ndarray:
        return lengths_to_bounds(self.lengths)


# Parallel arrays with one element per n-gram occurrence: its 64-bit ``key``, the values to aggregate, and any extra
# fields the caller needs. An optional second hash, ``route``, selects the bucket, which widens the key at no cost.
Occurrences = dict[str, np.ndarray]
# Maps each measure name to its aggregate function, ``np.add`` or ``np.minimum``.
Measures = dict[str, np.ufunc]


@dataclass
class Totals:
    """The arguments of a :meth:`Corpus.total` call and its materialized responses."""

    occurrences: Callable[[Block], Occurrences]
    measures: Measures
    answers: DataFrame

    def overall(self) -> tuple[int, int]:
        """Return the sum and the non-zero count of the first measure over all distinct n-grams."""
        return tuple(
            value or 0
            for value in self.answers.agg(
                F.sum("bucket_sum"), F.sum("bucket_keys")
            ).first()
        )


class Corpus:
    """Documents split into words once and stored as blocks in ``scratch``. ``tag`` is a per-document integer."""

    def __init__(
        self,
        docs: DataFrame,
        scratch: Scratch,
        tag: Column,
        lower: bool,
        block_bytes: int = CHUNK_BYTES,
    ):
        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, block_bytes):
                words = Words.of(
                    pc.ascii_lower(chunk["text"]) if lower else chunk["text"]
                )
                doc_fields = {
                    "doc_ids": chunk["doc_id"],
                    "tags": chunk["tag"],
                    "lengths": words.lengths,
                }
                yield Block(
                    **doc_fields, vocabulary=words.hashes(), codes=words.codes
                ).as_row()

        blocks = select_texts_with_id(docs, tag=tag.cast("long")).mapInArrow(
            encode_blocks, Block.schema()
        )
        self._work = scratch
        self._blocks = scratch.keep(
            blocks.withColumn("block", monotonically_increasing_id()),
            **LARGE_ROW_WRITE_OPTIONS,
        )
        self._hop = _Hop.first(
            buckets=max(self._blocks.count(), get_shuffle_partitions(docs.sparkSession))
        )

    def total(
        self, get_occurrences: Callable[[Block], Occurrences], **measures: np.ufunc
    ) -> Totals:
        """Aggregate each measure by key across the corpus, using ``np.add`` or ``np.minimum``."""
        hop = self._hop

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, block in zip(
                    batch["block"].to_pylist(), Block.read(batch)
                ):
                    yield _PartialAggregate(
                        get_occurrences(block), measures, hop
                    ).questions(block_id)

        requests = self._blocks.mapInArrow(
            build_requests, _PartialAggregate.schema(measures, hop)
        )
        with with_default_settings(requests.sparkSession, _IDLE_TIMEOUT_CONF):
            return Totals(
                get_occurrences,
                measures,
                _compute_responses(requests, measures, hop, self._work),
            )

    def map(
        self, func: Callable[..., pa.Table], schema: str, *totals: Totals
    ) -> DataFrame:
        """Apply ``func(block, *occurrences)`` to each block, with measures replaced by their corpus-wide totals."""
        hop = self._hop
        aggregations = [(total.occurrences, total.measures) for total in totals]

        def apply_to_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            block = next(Block.read(block_table))
            occurrences = []
            for index, (get_occurrences, measures) in enumerate(aggregations):
                matching_responses = responses.filter(
                    pc.equal(responses["asked"], index)
                )
                occurrences.append(
                    _PartialAggregate(get_occurrences(block), measures, hop).completed(
                        matching_responses
                    )
                )
            return func(block, *occurrences)

        response_dfs = [
            total.answers.select(
                "sender", "receiver", "others", lit(index).alias("asked")
            )
            for index, total in enumerate(totals)
        ]
        responses_by_block = reduce(DataFrame.union, response_dfs).groupBy("sender")
        return (
            self._blocks.groupBy("block")
            .cogroup(responses_by_block)
            .applyInArrow(apply_to_block, schema)
        )


@dataclass(frozen=True)
class _Hop:
    """One routing step towards the buckets. Addresses are in base ``fan_out``, and each hop resolves one digit."""

    buckets: int
    fan_out: int
    place_value: int = 1

    @classmethod
    def first(cls, buckets: int) -> "_Hop":
        """Return the first hop of the shortest route with uniform fan-out that reaches at least ``buckets`` buckets."""
        n_hops = next(n for n in count(1) if MAX_FAN_OUT**n >= buckets)
        fan_out = min(math.ceil(buckets ** (1 / n_hops)), MAX_FAN_OUT)
        return cls(fan_out**n_hops, fan_out)

    @property
    def following(self) -> "_Hop | None":
        place_value = self.place_value * self.fan_out
        return (
            replace(self, place_value=place_value)
            if place_value < self.buckets
            else None
        )

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        return (splitmix64(hashes) % np.uint64(self.buckets)).astype(np.uint32)

    def digits(self, addresses: np.ndarray) -> np.ndarray:
        return (addresses // self.place_value % self.fan_out).astype(
            np.min_scalar_type(self.fan_out)
        )

    def receivers(self, sender: int, digits: np.ndarray) -> np.ndarray:
        """Substitute each of ``digits`` into the sender's address, which is a block's hashed id or a relay's id."""
        sender_address = (
            int(self.addresses(np.array([sender]))[0])
            if self.place_value == 1
            else sender
        )
        return (
            sender_address
            + (
                digits.astype(np.int64)
                - sender_address // self.place_value % self.fan_out
            )
            * self.place_value
        )


class _PartialAggregate:
    """The distinct n-grams of a block or relay, with their local totals and request order."""

    def __init__(self, occurrences: Occurrences, measures: Measures, hop: _Hop):
        self.occurrences, self.hop = occurrences, hop
        self.codes, self.keys = pd.factorize(occurrences["key"])
        self.own = {
            name: _reduce_by_key(agg_func, self.codes, occurrences[name])
            for name, agg_func in measures.items()
        }
        if "bucket" in occurrences:
            self.buckets = self._per_key("bucket")
        else:
            self.buckets = hop.addresses(
                self._per_key("route") if "route" in occurrences else self.keys
            )
        self.digits = hop.digits(self.buckets)
        self.order = np.argsort(self.digits, kind="stable")

    @staticmethod
    def schema(measures: Measures, hop: _Hop) -> str:
        list_columns = ["key", *measures, *(["bucket"] if hop.following else [])]
        return f"sender long, receiver long, {', '.join(f'{name} binary' for name in list_columns)}"

    def questions(self, sender: int) -> pa.RecordBatch:
        digits = self.digits[self.order]
        bounds = run_bounds(digits)
        receivers = self.hop.receivers(sender, digits[bounds[:-1]])
        list_columns = {
            "key": self.keys,
            **self.own,
            **({"bucket": self.buckets} if self.hop.following else {}),
        }
        list_columns = {
            name: pack_lists(values[self.order], bounds)
            for name, values in list_columns.items()
        }
        return pa.record_batch(
            {"sender": np.full(len(receivers), sender), "receiver": receivers}
            | list_columns
        )

    def completed(self, responses: pa.Table) -> Occurrences:
        deltas = np.empty((len(self.keys), len(self.own)), np.int64)
        deltas[self.order] = unpack_lists(
            responses.sort_by("receiver")["others"], np.int64
        )[0].reshape(deltas.shape)
        totals = {
            name: (local_total + delta)[self.codes]
            for (name, local_total), delta in zip(self.own.items(), deltas.T)
        }
        return self.occurrences | totals

    def _per_key(self, name: str) -> np.ndarray:
        values = np.empty(len(self.keys), self.occurrences[name].dtype)
        values[self.codes] = self.occurrences[name]
        return values


class _RequestBatch:
    """The requests received by a bucket or relay. ``occurrences`` holds their concatenated n-grams."""

    def __init__(self, requests: pa.Table, measures: Measures):
        self._questions = requests
        self._measures = measures
        keys, self._bounds = unpack_lists(requests["key"], np.uint64)
        self.occurrences = {"key": keys} | {
            name: unpack_lists(requests[name], np.int64)[0] for name in measures
        }
        if "bucket" in requests.column_names:
            self.occurrences["bucket"] = unpack_lists(requests["bucket"], np.uint32)[0]

    def answers(
        self, totals: Occurrences, bucket_sum: int, bucket_keys: int
    ) -> pa.Table:
        """Build each sender's response as deltas from its local totals. Deltas are mostly 0, so they compress well."""
        deltas = np.stack(
            [totals[name] - self.occurrences[name] for name in self._measures], axis=1
        )
        is_first_row = (np.arange(self._questions.num_rows) == 0).astype(np.int64)
        return pa.table(
            {
                "sender": self._questions["sender"],
                "receiver": self._questions["receiver"],
                "bucket_sum": is_first_row * bucket_sum,
                "bucket_keys": is_first_row * bucket_keys,
                "others": pack_lists(
                    deltas.ravel(), self._bounds * len(self._measures)
                ),
            }
        )


def _compute_responses(
    requests: DataFrame, measures: Measures, hop: _Hop, scratch: Scratch
) -> DataFrame:
    """Compute the responses to one hop's requests and materialize them in ``scratch``."""
    next_hop = hop.following

    def aggregate_bucket(request_table: pa.Table) -> pa.Table:
        batch = _RequestBatch(request_table, measures)
        codes, _ = pd.factorize(batch.occurrences["key"])
        totals = [
            _reduce_by_key(agg_func, codes, batch.occurrences[name])
            for name, agg_func in measures.items()
        ]
        occurrence_totals = {
            name: total[codes] for name, total in zip(measures, totals)
        }
        return batch.answers(
            occurrence_totals, totals[0].sum(), np.count_nonzero(totals[0])
        )

    # A relay reads its requests twice, so sort by sender to get the same n-gram order both times.
    def forward_requests(key: tuple, request_table: pa.Table) -> pa.Table:
        batch = _RequestBatch(request_table.sort_by("sender"), measures)
        return pa.table(
            _PartialAggregate(batch.occurrences, measures, next_hop).questions(
                key[0].as_py()
            )
        )

    def relay_responses(request_table: pa.Table, response_table: pa.Table) -> pa.Table:
        batch = _RequestBatch(request_table.sort_by("sender"), measures)
        totals = _PartialAggregate(batch.occurrences, measures, next_hop).completed(
            response_table
        )
        return batch.answers(
            totals,
            *(
                pc.sum(response_table[name]).as_py()
                for name in ("bucket_sum", "bucket_keys")
            ),
        )

    if not next_hop:
        return scratch.keep(
            requests.groupBy("receiver").applyInArrow(
                aggregate_bucket, _RESPONSE_SCHEMA
            ),
            **LARGE_ROW_WRITE_OPTIONS,
        )
    with Scratch(requests.sparkSession, "relays") as relay_scratch:
        relays = relay_scratch.keep(requests, **LARGE_ROW_WRITE_OPTIONS).groupBy(
            "receiver"
        )
        responses = _compute_responses(
            relays.applyInArrow(
                forward_requests, _PartialAggregate.schema(measures, next_hop)
            ),
            measures,
            next_hop,
            relay_scratch,
        )
        return scratch.keep(
            relays.cogroup(responses.groupBy("sender")).applyInArrow(
                relay_responses, _RESPONSE_SCHEMA
            ),
            **LARGE_ROW_WRITE_OPTIONS,
        )


def _reduce_by_key(
    agg_func: np.ufunc, codes: np.ndarray, values: np.ndarray
) -> np.ndarray:
    identity = np.iinfo(np.int64).max if agg_func is np.minimum else 0
    totals = np.full(codes.max(initial=-1) + 1, identity, np.int64)
    agg_func.at(totals, codes, values.astype(np.int64, copy=False))
    return totals
