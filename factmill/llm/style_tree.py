"""Main content extraction from web pages using site style trees.

Following Yi, Liu and Li, "Eliminating noisy information in web pages for data mining" (2003), the DOM trees of each
host's pages are merged. An element's importance is the entropy of its layout and text across pages. Subtrees with no
important element are pruned from every page.

Entropy alone scores a short rotating ad as highly as an article, so the tree also measures *information*: entropy
times text length. The smallest subtree containing the headline and the most informative text is treated as the
article, and subtrees outside it are scaled down by their information relative to the article's. The page's markup
contributes an additional weight.

The merged tree is built by aggregation as a table with one row per host and element, so no task holds an entire site.
Pages with the same elements share a *layout*, and importances are computed once per layout.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from factmill.functions.row_wise import row_wise_udf
from factmill.llm.page_outline import HEADLINE, HOLDER, PROSE, PageParser, assign_roles
from factmill.llm.tables import limit_arrow_batch_size, prepare_join_side
from factmill.llm.words import rebatch_by_text_size
from factmill.plans.skew import skew_join
from factmill.plans.workspace import written

_OUTLINE_SCHEMA = (
    "nodes array<struct<key:long,parent:int,role:int,weight:double>>, styles array<long>, "
    "blocks array<struct<node:int,text:string,linked:int>>"
)

# The more distinct styles (child layouts) an element has, the less its children contribute to its importance.
_ATTENUATION = 0.9


def _extract_host(url: str) -> Column:
    host = F.regexp_extract(
        url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _parse_outlines(pages: DataFrame, use_markup: bool) -> DataFrame:
    """Parse each page into its ``site``, ``nodes``, node ``styles``, text ``blocks`` and ``layout`` hash."""
    outline_schema = StructType.fromDDL(_OUTLINE_SCHEMA)
    arrow_types = {
        field.name: to_arrow_type(field.dataType) for field in outline_schema
    }

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = PageParser()
        for batch in rebatch_by_text_size(batches):
            rows = []
            for html in batch["text"].to_pylist():
                nodes, blocks = parser.read(html or "")
                assign_roles(nodes, use_markup)
                node_records = [
                    (node.key, node.parent, node.role, node.weight) for node in nodes
                ]
                rows.append((node_records, [node.style for node in nodes], blocks))
            columns = {
                name: pa.array(values, arrow_types[name])
                for name, values in zip(arrow_types, zip(*rows))
            }
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], **columns}
            )

    html_df = pages.select("page_id", "url", F.make_valid_utf8("html").alias("text"))
    outlines = limit_arrow_batch_size(html_df).mapInArrow(
        parse_partition, StructType([*html_df.schema.fields[:2], *outline_schema])
    )
    # Treat a page with no host as its own site.
    site = F.when(
        _extract_host("url").isNull(), F.xxhash64("nodes", "blocks")
    ).otherwise(F.xxhash64(_extract_host("url")))
    return outlines.withColumn("site", site).withColumn(
        "layout", F.xxhash64("site", "nodes")
    )


def _build_style_trees(digests: DataFrame) -> DataFrame:
    """Aggregate the ``pages`` and ``styles`` counts and the entropy statistics for each ``element`` of a site.

    A variant that occurs on ``c`` pages adds ``c * ln(c)`` to the repetition sum, weighted by length for text.
    """
    variants = digests.selectExpr("""inline(concat(
            zip_with(nodes, styles, (node, style) -> named_struct(
                'element', xxhash64(site, node.key), 'variant', style, 'chars', 0, 'linked', 0)),
            transform(blocks, block -> named_struct(
                'element', xxhash64(site, nodes[block.node].key), 'variant', block.digest,
                'chars', block.chars, 'linked', block.linked))))""")
    return (
        variants.groupBy(*variants.columns)
        .agg(F.count("*").alias("c"))
        .groupBy("element")
        .agg(
            F.expr("sum(if(chars = 0, c, 0)) AS pages"),
            F.expr("count_if(chars = 0 AND variant != 0) AS styles"),
            F.expr("sum(if(chars = 0, c * ln(c), 0)) AS style_repetition"),
            F.expr("sum(c * chars) AS chars"),
            F.expr("sum(c * linked) AS linked"),
            F.expr("sum(c * ln(c) * chars) AS text_repetition"),
        )
    )


def _entropy(repetition: float, total: float, n_pages: int) -> float:
    """Return normalized entropy (0 if all pages match, 1 if all differ), smoothed toward 1 for small samples."""
    entropy = (
        1 - repetition / total / math.log(n_pages) if n_pages > 1 and total else 1.0
    )
    return (n_pages * entropy + 1) / (n_pages + 1)


def _content_importance(node: dict) -> float:
    """Return the importance of an element's own text. Link text is navigational and contributes nothing."""
    if not node["chars"]:
        return 0.0
    return _entropy(node["text_repetition"], node["chars"], node["pages"]) * (
        1 - node["linked"] / node["chars"]
    )


def _score_subtrees(nodes: list[dict]) -> tuple[list[float], list[float]]:
    """Compute the maximum importance and total information of each node's subtree, bottom-up."""
    chars, weighted_chars, max_importance, information = (
        [0.0] * (len(nodes) + 1) for _ in range(4)
    )
    for i, node in reversed(list(enumerate(nodes))):
        own_chars = node["chars"] / node["pages"]
        content_score = _content_importance(node)
        parent = node["parent"]
        chars[i] += own_chars
        weighted_chars[i] += content_score * own_chars
        information[i] += content_score * own_chars
        if chars[i]:
            child_weight = _ATTENUATION ** node["styles"]
            style_entropy = _entropy(
                node["style_repetition"], node["pages"], node["pages"]
            )
            composite_score = (
                1 - child_weight
            ) * style_entropy + child_weight * weighted_chars[i] / chars[i]
            max_importance[i] = max(max_importance[i], composite_score, content_score)
            chars[parent] += chars[i]
            weighted_chars[parent] += composite_score * chars[i]
            information[parent] += information[i]
            max_importance[parent] = max(max_importance[parent], max_importance[i])
    return max_importance, information


def _path(nodes: list[dict], index: int) -> Iterator[int]:
    while index >= 0:
        yield index
        index = nodes[index]["parent"]


def _find_main_content(nodes: list[dict]) -> tuple[int, int]:
    """Return the main text node and the root of the smallest subtree with it and a comparably important headline."""
    scores = [
        (node["weight"], _content_importance(node) * node["chars"] / node["pages"])
        for node in nodes
    ]
    main_index = max(
        range(len(nodes)),
        key=lambda i: (scores[i][1] > 0, scores[i][0] > 0.5, math.prod(scores[i])),
    )
    headline_scores = {
        i: node["weight"] * _content_importance(node)
        for i, node in enumerate(nodes)
        if node["role"] == HEADLINE
    }
    headline_ancestors = {
        i
        for headline, score in headline_scores.items()
        if 2 * score >= _content_importance(nodes[main_index])
        for i in _path(nodes, headline)
    }
    candidate_roots = headline_ancestors or {
        i for i, node in enumerate(nodes) if node["role"] == HOLDER
    }
    return main_index, next(
        (i for i in _path(nodes, main_index) if i in candidate_roots), 0
    )


def _importances(nodes: list[dict]) -> list[float]:
    """Return the importance of each node's subtree in a layout, relative to the importance of the main text."""
    (max_importance, information), (main_index, article_root) = _score_subtrees(
        nodes
    ), _find_main_content(nodes)
    article_nodes = {article_root}
    article_ancestors = set(_path(nodes, article_root))
    scores = []
    for i, node in enumerate(nodes):
        score = (
            min(
                max_importance[i] / (_content_importance(nodes[main_index]) or 1.0), 1.0
            )
            * node["weight"]
        )
        if node["parent"] in article_nodes:
            article_nodes.add(i)
        elif i != article_root and information[article_root]:
            outside_information = (
                _content_importance(node) * node["chars"] / node["pages"]
                if i in article_ancestors
                else information[i]
            )
            score *= min(outside_information / information[article_root], 1.0)
        inherits_score = node["role"] == PROSE or (
            node["role"] == HEADLINE and nodes[node["parent"]]["role"] == HOLDER
        )
        scores.append(
            scores[node["parent"]]
            if inherits_score and node["weight"]
            else round(score, 9)
        )
    return scores


def score_blocks(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``blocks``: structs of ``text`` and ``importance`` (0 to 1)."""
    outlines = _parse_outlines(pages, use_markup)
    hashed_blocks = F.expr(
        """transform(blocks, block -> named_struct(
            'node', block.node, 'digest', xxhash64(block.text), 'chars', length(block.text), 'linked', block.linked))"""
    )
    distinct_blocks = F.filter(
        "blocks", lambda block, i: ~block.eqNullSafe(F.get("blocks", i - 1))
    )
    digests = written(
        outlines.select(
            "site",
            "layout",
            "nodes",
            "styles",
            F.sort_array(hashed_blocks).alias("blocks"),
        )
        .distinct()
        .withColumn("blocks", distinct_blocks)
    )

    layout_nodes = (
        digests.select("site", "layout", "nodes")
        .distinct()
        .select("site", "layout", F.posexplode("nodes"))
        .select(
            "layout",
            "pos",
            "col.parent",
            "col.role",
            "col.weight",
            F.xxhash64("site", "col.key").alias("element"),
        )
    )
    node_stats = skew_join(layout_nodes, _build_style_trees(digests), ["element"])
    sorted_nodes = F.sort_array(F.collect_list(F.struct(*node_stats.columns[1:])))
    layouts = node_stats.groupBy("layout").agg(sorted_nodes.alias("nodes"))
    layout_scores = written(
        layouts.select(
            "layout",
            row_wise_udf(_importances, "array<double>")("nodes").alias("importances"),
        )
    )

    scored_pages = skew_join(
        outlines.select("page_id", "url", "layout", "blocks"),
        prepare_join_side(layout_scores),
        ["layout"],
        "left",
    )
    blocks = "transform(blocks, block -> named_struct('text', block.text, 'importance', importances[block.node]))"
    return scored_pages.selectExpr("page_id", "url", f"{blocks} AS blocks")


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, use_markup: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from the full ``html`` of each row in ``pages``.

    Only blocks with an importance below ``threshold`` are removed. The style tree cannot identify long user comments
    as noise and has little signal for single-page hosts. To compensate, ``use_markup`` down-weights elements that the
    markup identifies as menus, ads or similar boilerplate.

    Blocks are joined with a single space, with character references decoded and whitespace collapsed. Null HTML yields
    empty text. There is one output row per input row, regardless of id, but duplicate pages count only once in their
    host's tree. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    content_blocks = F.filter("blocks", lambda block: block["importance"] >= threshold)
    text = F.array_join(content_blocks["text"], " ")
    return score_blocks(pages, use_markup).select("page_id", "url", text.alias("text"))
