"""Build a trie of conversations to find common prefixes and count the tokens saved by sharing them.

Each text is read once and reduced to a digest and a word count. A prefix is identified by a 128-bit key: the running
sums of the hashes of its turns and their positions, computed over balanced range partitions. This keeps both very long
conversations and a first turn shared by most conversations from ending up in a single task. Subtree aggregates come
from :mod:`factmill.llm.tree_contraction`.
"""

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factmill.llm.tables import limit_arrow_batch_size, prepare_join_side
from factmill.llm.tree_contraction import subtree_totals
from factmill.plans.ordering import with_position, with_prefix_sums
from factmill.plans.skew import skew_join
from factmill.plans.workspace import written

_LANE_COLUMNS = [f"lane_{k}" for k in range(4)]
_LOW_32_MASK = 2**32 - 1
_IDS_PER_PIECE, _DIGESTS_PER_BATCH = 4096, 10_000


def number_turns(conversations: DataFrame) -> DataFrame:
    """Compute a zero-based ``position``, ``content`` and ``words`` per row (``conv_id``, ``turn``, ``role``, ``text``).

    ``content`` is a digest of role and text, and ``words`` counts tokens separated by ASCII whitespace. A null role or
    text is treated as empty. Turns are ordered by ``turn``, nulls first, and then by role and text; duplicate rows count
    as separate turns. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    # Wrap the turn in a struct to make the join key null-safe.
    turns = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn").alias("place"), role, text
    )
    duplicate_keys = (
        turns.groupBy("conv_id", "place")
        .agg(F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    # Shuffle the text only where it is needed as a tie-breaker.
    hashed_turns = skew_join(
        turns, prepare_join_side(written(duplicate_keys)), ["conv_id", "place"], "left"
    ).select(
        "conv_id",
        "place.turn",
        "role",
        F.when(F.col("rivals").isNotNull(), F.col("text")).alias("tied_text"),
        F.expr(
            "unhex(left(sha2(concat_ws(':', length(role), role, text), 256), 32)) AS content"
        ),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    numbered_turns = with_position(
        written(hashed_turns), ["conv_id"], ["turn", "role", "tied_text"], "position"
    )
    return written(numbered_turns.drop("tied_text"))


def _pack_lanes(lanes: list[Column]) -> Column:
    halves = [
        F.shiftleft(high, 32).bitwiseOR(low.bitwiseAND(_LOW_32_MASK))
        for high, low in itertools.batched(lanes, 2)
    ]
    return F.struct(halves[0].alias("high"), halves[1].alias("low"))


def _build_prefixes(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return each conversation's prefixes, including the empty one, with a ``prefix`` key and parent key ``shorter``."""
    hashes = {
        name: F.xxhash64(F.lit(name), "position", "content").bitwiseAND(_LOW_32_MASK)
        for name in _LANE_COLUMNS
    }
    prefix_sums = with_prefix_sums(turns, ["conv_id"], ["position"], **hashes)
    prefix = _pack_lanes([F.col(name) + hashes[name] for name in _LANE_COLUMNS])
    parent_prefix = _pack_lanes([*map(F.col, _LANE_COLUMNS)])
    depth = (F.col("position") + 1).alias("depth")
    zero = F.lit(0).cast("long")
    non_empty_prefixes = prefix_sums.select(
        "conv_id",
        depth,
        "words",
        prefix.alias("prefix"),
        parent_prefix.alias("shorter"),
    )
    return non_empty_prefixes.union(
        conv_ids.select(
            "conv_id", zero, zero, _pack_lanes([zero] * len(_LANE_COLUMNS)), F.lit(None)
        )
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie: ``nodes`` has one row per distinct prefix, and ``ends`` the last ``node`` per ``conv_id``.

    A node's members are the conversations that start with its prefix. Each node has an id ``node``, its ``parent``
    (null at the root), its ``depth``, the word count of its last turn (``words``), its smallest member id (``conv_id``),
    that of its parent (``parent_conv_id``), a member count ``n_convs`` and ``n_children``. Two columns aggregate over
    the subtree, including the node itself: ``n_leaves`` counts the leaf nodes, and ``saved_tokens`` counts the words
    saved by storing each node only once.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(cls, turns: DataFrame, conv_ids: DataFrame | None = None) -> "PrefixTrie":
        """Build the trie from ``turns`` as returned by :func:`number_turns`, with contiguous zero-based positions.

        ``conv_ids`` may list additional conversations, which have no turns and end at the root; null and duplicate ids
        in it are ignored. If there are no conversations, the trie is empty and has no root.
        """
        turns = turns.select(
            "conv_id", F.col("position").cast("long"), "content", "words"
        )
        all_conv_ids = turns.filter("position = 0").select("conv_id")
        if conv_ids is not None:
            all_conv_ids = all_conv_ids.union(
                conv_ids.select("conv_id").dropna()
            ).distinct()
        prefixes = written(_build_prefixes(turns, all_conv_ids))
        nodes = written(
            prefixes.groupBy("prefix", "shorter", "depth", "words")
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        parents = nodes.selectExpr(
            "prefix AS shorter", "node AS parent", "conv_id AS parent_conv_id"
        )
        linked_nodes = written(
            skew_join(nodes.drop("prefix"), parents, ["shorter"], "left").drop(
                "shorter"
            )
        )

        internal_nodes = linked_nodes.selectExpr(
            "parent AS node", "TRUE AS is_inner"
        ).distinct()
        totals = subtree_totals(
            linked_nodes.join(internal_nodes, "node", "left"),
            n_leaves=F.col("is_inner").isNull(),
            saved_tokens=(F.col("n_convs") - 1) * F.col("words"),
        )
        longest_prefixes = prefixes.groupBy("conv_id").agg(
            F.max_by("prefix", "depth").alias("prefix")
        )
        ends = skew_join(
            longest_prefixes, nodes.select("prefix", "node"), ["prefix"]
        ).drop("prefix")
        return cls(linked_nodes.join(totals, "node"), ends)

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, which identifies the identical conversations ending at each node.

        The digest is the SHA-256 of their integer ids, sorted ascending and joined by commas. SHA-256 is sequential, so
        the ids are concatenated into chunks in parallel, and each node's chunks are then streamed through a single task.
        """

        def hash_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
            )
            for node, node_rows in itertools.groupby(rows, lambda row: row[0]):
                digest = hashlib.sha256(next(node_rows)[1].encode())
                for _, ids in node_rows:
                    digest.update(f",{ids}".encode())
                yield node, digest.hexdigest()

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for digest_rows in itertools.batched(
                hash_nodes(batches), _DIGESTS_PER_BATCH
            ):
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*digest_rows)],
                    ["node", "ends_sha256"],
                )

        joined_ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        chunks = self.ends.groupBy(
            "node", F.expr(f"conv_id DIV {_IDS_PER_PIECE} AS piece")
        ).agg(joined_ids.alias("ids"))
        sorted_chunks = limit_arrow_batch_size(
            chunks.repartition("node").sortWithinPartitions("node", "piece")
        )
        nodes_with_digests = self.nodes.join(
            sorted_chunks.mapInArrow(hash_partition, "node long, ends_sha256 string"),
            "node",
            "left",
        )
        return nodes_with_digests.fillna({"ends_sha256": hashlib.sha256().hexdigest()})
