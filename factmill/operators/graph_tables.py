"""Match a graph pattern against flat token and edge tables using equi-joins.

Each pattern node is a filtered scan of the token table and each relation is a filtered scan of the edge table, so
literal predicates are pushed down to the files. Scan row counts are computed first, in one pass per table. Join order
is greedy: start with the smallest scan, then repeatedly join the smallest one that shares a node with the result.
Optional and negated subpatterns are matched separately and attached with a left outer or anti join.

In intermediate DataFrames, ``t<n>`` is the token index of node ``n``, ``word<n>`` is its word and ``reln<n>`` is the
label of the edge leading to it.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.errors import InvalidCall
from factmill.functions.arrays import each, flat_map, let
from factmill.functions.dependencies import index_by_governor, path_endpoints
from factmill.functions.quoting import Sql, identifier, struct
from factmill.operators.base import validate_regexes, unique_column_names
from factmill.operators.patterns import GraphPattern, Step, walk_steps
from factmill.plans.concurrency import run_in_parallel
from factmill.plans.workspace import written


class _Scan(NamedTuple):
    size: int
    nodes: tuple[int, ...]
    rows: DataFrame


def _counts(df: DataFrame, conditions: Sequence[Sql]) -> Sequence[int]:
    return df.selectExpr(
        *(f"count_if({condition})" for condition in conditions)
    ).first()


class _Matcher:
    def __init__(
        self,
        pattern: GraphPattern,
        tokens: DataFrame,
        edges: DataFrame,
        keys: Sequence[str],
    ):
        self.keys = [f"key{i}" for i in range(len(keys))]
        self._renamed_keys = [
            f"{identifier(name)} AS {key}" for name, key in zip(keys, self.keys)
        ]
        self._tokens = tokens.alias("token")
        self._edges = edges
        self._tests = [node.test.on("token") for node in pattern.nodes]
        self._never_null = {
            0,
            *(step.number for step in walk_steps(pattern.steps) if step.is_required),
        }
        edge_filters = [
            "TRUE",
            *(step.branch.admits("reln") for step in walk_steps(pattern.steps)),
        ]
        self._token_counts, self._edge_counts = run_in_parallel(
            tokens.sparkSession,
            lambda: _counts(self._tokens, self._tests),
            lambda: _counts(edges, edge_filters),
        )

    def node(self, node_id: int) -> _Scan:
        """Return a scan of the tokens that satisfy the node's predicate."""
        filtered_df = self._tokens.filter(self._tests[node_id])
        df = filtered_df.selectExpr(
            *self._renamed_keys, f"token_idx AS t{node_id}", f"word AS word{node_id}"
        )
        return _Scan(self._token_counts[node_id], (node_id,), df)

    def solve(
        self,
        df: DataFrame | None,
        scans: list[_Scan],
        planned: list[Step],
        steps: Sequence[Step],
    ) -> DataFrame:
        """Join ``df``, if given, with the ``scans`` of the ``planned`` steps and with the remaining ``steps``."""
        bound_nodes = {node_id for scan in scans for node_id in scan.nodes} | set(
            self._bound_in(df)
        )
        stack, deferred = list(reversed(steps)), []
        while stack:
            step = stack.pop()
            if (
                step.branch.optional
                or step.branch.negated
                or step.branch.is_deep
                or not bound_nodes >= set(step.same_as)
            ):
                deferred.append(step)
            else:
                scans, planned = [
                    *scans,
                    self._relation(step),
                    self.node(step.number),
                ], [*planned, step]
                bound_nodes.add(step.number)
                stack.extend(reversed(step.below))
        df = self._smallest_first(df, scans)
        for step in (step for step in planned if step.same_as):
            ref_cols = [f"t{node_id}" for node_id in step.same_as]
            ref = (
                F.col(ref_cols[0])
                if step.same_as[0] in self._never_null
                else F.coalesce(*ref_cols, f"t{step.number}")
            )
            df = df.filter(ref == F.col(f"t{step.number}"))
        for step in deferred:
            df = self._attached(df, step)
        return df

    def _bound_in(self, df: DataFrame | None) -> Iterator[int]:
        columns = () if df is None else df.columns
        return (
            node_id for node_id in range(len(self._tests)) if f"t{node_id}" in columns
        )

    def _smallest_first(
        self, df: DataFrame | None, scans: Sequence[_Scan]
    ) -> DataFrame:
        pending = sorted(scans, key=lambda scan: scan.size)
        df = pending.pop(0).rows if df is None else df
        while pending:
            bound_nodes = set(self._bound_in(df))
            scan = pending.pop(
                next(
                    i
                    for i, scan in enumerate(pending)
                    if bound_nodes.intersection(scan.nodes)
                )
            )
            df = df.join(
                scan.rows,
                [
                    *self.keys,
                    *(
                        f"t{node_id}"
                        for node_id in scan.nodes
                        if node_id in bound_nodes
                    ),
                ],
            )
        return df

    def _directed_edges(self, step: Step) -> DataFrame:
        src_col, dst_col = ("dep", "gov") if step.branch.is_upward else ("gov", "dep")
        return self._edges.selectExpr(
            *self._renamed_keys, f"{src_col} AS gov", "reln", f"{dst_col} AS dep"
        )

    def _relation(self, step: Step) -> _Scan:
        filtered_df = (
            self._directed_edges(step).filter(step.branch.admits("reln")).distinct()
        )
        df = filtered_df.toDF(
            *self.keys, f"t{step.origin}", f"reln{step.number}", f"t{step.number}"
        )
        return _Scan(self._edge_counts[step.number], (step.origin, step.number), df)

    def _paths(self, step: Step, starts_df: DataFrame) -> _Scan:
        """Return a scan for a transitive relation.

        Each sentence that has a start token is traversed in a single expression, avoiding one join per depth level.
        """
        tokens_df = self._tokens.selectExpr(*self._renamed_keys, "token_idx AS dep")
        origins_df = starts_df.groupBy(*self.keys).agg(
            F.expr(f"collect_set(int(t{step.origin})) AS origins")
        )
        edges_df = (
            self._directed_edges(step)
            .filter("reln IS NOT NULL")
            .join(origins_df, self.keys, "left_semi")
        )
        for endpoint in ("gov", "dep"):
            edges_df = edges_df.join(
                tokens_df.withColumnRenamed("dep", endpoint),
                [*self.keys, endpoint],
                "left_semi",
            )
        edge = struct(gov="int(gov)", reln="reln", dep="int(dep)")
        graphs_df = edges_df.groupBy(*self.keys).agg(
            F.expr(f"sort_array(collect_list({edge})) AS edges")
        )
        row = struct(
            **{
                f"t{step.origin}": "origin",
                f"reln{step.number}": "last.reln",
                f"t{step.number}": "last.dep",
            }
        )
        endpoints = each(
            path_endpoints("outgoing", "origin", step.branch.admits("edge.reln")),
            f"last -> {row}",
        )
        paths_sql = let(
            outgoing=index_by_governor("edges"),
            then=flat_map("origins", f"origin -> {endpoints}"),
        )
        df = graphs_df.join(origins_df, self.keys).select(
            *self.keys, F.inline(F.expr(paths_sql))
        )
        return _Scan(0, (step.origin, step.number), df)

    def _attached(self, df: DataFrame, step: Step) -> DataFrame:
        """Match a step and its descendants separately, then join the result to ``df`` on the tokens they depend on."""
        outer_refs = {
            node_id
            for substep in walk_steps([step])
            for node_id in substep.same_as
            if node_id < step.number
        }
        join_cols = [f"t{node_id}" for node_id in sorted({step.origin, *outer_refs})]
        starts_df = None
        if len(join_cols) > 1 or step.branch.is_deep:
            df = written(df)
            starts_df = df.select(*self.keys, *join_cols).distinct()
        relation_scan = (
            self._paths(step, starts_df)
            if step.branch.is_deep
            else self._relation(step)
        )
        matches_df = self.solve(
            starts_df, [relation_scan, self.node(step.number)], [step], step.below
        )
        # Wrap the join keys in a struct to make the join null-safe for unbound tokens.
        df, matches_df = (
            side.withColumn("given", F.struct(*join_cols)) for side in (df, matches_df)
        )
        join_type = (
            "left_anti"
            if step.branch.negated
            else "left" if step.branch.optional else "inner"
        )
        return df.join(
            matches_df.drop(*join_cols), [*self.keys, "given"], join_type
        ).drop("given")


def match_flat_tables(
    pattern: str | GraphPattern,
    tokens: DataFrame,
    edges: DataFrame,
    keys: Sequence[str] = ("article_id", "sentence_idx"),
) -> DataFrame:
    """Match a pattern against flat tables, as :class:`factmill.GraphPatternExtractor` does for nested annotations.

    ``keys`` identify a sentence in both tables and must not be null. ``tokens`` has one row per ``token_idx``, with
    ``word`` and any other attributes the pattern tests. ``edges`` has ``gov``, ``reln`` and ``dep``. Edges are
    deduplicated and invalid ones are ignored. The result has the keys, ``match`` and one column per pattern name.
    """
    pattern = (
        pattern if isinstance(pattern, GraphPattern) else GraphPattern.parse(pattern)
    )
    validate_regexes(tokens.sparkSession, pattern.regexes)
    attributes = (
        condition.attribute
        for node in pattern.nodes
        for condition in node.test.conditions
    )
    requirements = ("token", tokens, ["token_idx", "word", *attributes]), (
        "edge",
        edges,
        ["gov", "reln", "dep"],
    )
    for table_name, df, required_cols in requirements:
        if missing := sorted({*keys, *required_cols} - set(df.columns)):
            raise InvalidCall(f"The {table_name} table lacks {', '.join(missing)}.")

    matcher = _Matcher(pattern, tokens, edges, keys)
    matches_df = matcher.solve(None, [matcher.node(0)], [], pattern.steps)
    named_cols = (
        F.coalesce(*(f"{kind}{node_id}" for node_id in node_ids))
        for kind, node_ids in pattern.names.values()
    )
    return matches_df.select(*matcher.keys, "word0", *named_cols).toDF(
        *keys, *unique_column_names(["match", *pattern.names], keys)
    )
