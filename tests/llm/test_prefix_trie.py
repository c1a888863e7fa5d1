"""Test tree contraction and the conversation trie against naive reference implementations. All turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from factmill.llm import tree_contraction
from factmill.llm.prefix_trie import PrefixTrie, number_turns
from factmill.llm.tree_contraction import subtree_totals
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
_REPORT_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def group_conversations(rows):
    """Map each conversation ID to its ordered list of (role, text) tuples."""
    conversations = defaultdict(list)
    for conv_id, _, _, *message in sorted(
        (c, t is not None, t or 0, r or "", x or "") for c, t, r, x in rows
    ):
        conversations[conv_id].append(tuple(message))
    return dict(conversations)


def build_reference_trie(conversations):
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts, saved_tokens = Counter(), Counter()
    for node, conv_ids in conv_ids_by_node.items():
        n_tokens = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += (len(conv_ids) - 1) * n_tokens
    for node, conv_ids in conv_ids_by_node.items():
        ends_digest = hashlib.sha256(
            ",".join(
                str(c) for c in conv_ids if len(conversations[c]) == len(node)
            ).encode()
        ).hexdigest()
        parent_conv_id = conv_ids_by_node[node[:-1]][0] if node else None
        yield conv_ids[0], len(node), parent_conv_id, len(conv_ids), len(
            children[node]
        ), leaf_counts[node], saved_tokens[node], ends_digest


def test_subtree_totals_converge_in_few_rounds_on_chain_star_and_random_trees(spark):
    rng = random.Random(0)
    parents = {i: i - 1 if i else None for i in range(2000)} | dict.fromkeys(
        range(2000, 4000), 1000
    )
    parents |= {4000: -5, 4001: None} | {
        i: rng.randrange(max(4000, i - 9), i) for i in range(4002, 6000)
    }
    sizes = Counter(parents.keys())
    sums = Counter({i: i % 7 for i in parents})
    child_counts = Counter(parents.values())
    for node, parent in reversed(parents.items()):
        sizes[parent] += sizes[node]
        sums[parent] += sums[node]

    forest_df = with_conflicting_columns(
        spark.createDataFrame([*parents.items(), (None, 3)], "node long, parent long")
    )
    with mock.patch.object(
        tree_contraction, "_rake", wraps=tree_contraction._rake
    ) as rake_spy:
        totals_df = subtree_totals(
            forest_df, size=F.lit(1), children=F.expr("nullif(node % 7, 0)")
        )
    assert_same_rows(
        totals_df, [(i, child_counts[i], sizes[i], sums[i]) for i in parents]
    )
    assert rake_spy.call_count < 25


def test_subtree_totals_rejects_cycles(spark):
    with pytest.raises(ValueError, match="cycle"):
        subtree_totals(
            spark.createDataFrame([(1, 2), (2, 1), (3, 1)], ["node", "parent"]),
            size=F.lit(1),
        )


def test_trie_handles_shared_prefixes_duplicates_and_edge_case_rows(spark):
    rng = random.Random(1)
    messages = [
        ("user", "hi there"),
        ("user", "a\tb c "),
        ("bot", "hi there"),
        (None, ""),
        ("", None),
        ("u", "serhi"),
    ]
    rows = [
        (i, 2 * turn, *rng.choice(messages))
        for i in range(-20, 200)
        for turn in range(rng.randint(1, 5))
    ]
    rows += [
        (i, turn, *messages[turn])
        for i in range(-9000, 9000, 3)
        if abs(i) > 400
        for turn in range(2)
    ]
    rows += [
        (300, None, *messages[0]),
        (300, -1, *messages[2]),
        (301, 0, "user", "b"),
        (301, 0, "user", "a"),
    ]
    rows += [
        (302, 7, "user", "a"),
        (302, 7, "user", "a"),
        *((i, 0, "user", "word " * 200_000) for i in (303, 304)),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, 0, "user", "no id")], TURNS_SCHEMA)
    )
    trie = PrefixTrie.build(
        number_turns(turns_df),
        spark.createDataFrame(zip([305, 305, 7, None]), "conv_id long"),
    )

    conversations = group_conversations(rows) | {305: []}
    assert_same_rows(
        trie.with_end_digests().select(_REPORT_COLUMNS),
        build_reference_trie(conversations),
    )
    depths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").drop("node")
    assert_same_rows(
        depths_df, [(conv_id, len(turns)) for conv_id, turns in conversations.items()]
    )


def test_empty_input_produces_empty_trie(spark):
    assert (
        PrefixTrie.build(number_turns(spark.createDataFrame([], TURNS_SCHEMA)))
        .with_end_digests()
        .isEmpty()
    )
