"""Predefined jobs that train, save, reload and apply a model.

Jobs that output ``held_out`` exclude every fifth article from training so that accuracy can be evaluated.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from factmill.annotation.flat import explode_per_sentence, explode_tokens
from factmill.learning import baseline
from factmill.learning.likeness import cluster_relations, find_similar_names
from factmill.model import ARGUMENT_RELATIONS, ENTITY_TYPES, Layer
from factmill.operators.entities import EntityExtractor
from factmill.operators.graph_pattern import GraphPatternExtractor
from factmill.operators.relations import TRIPLE_COLUMNS, VerbRelationExtractor
from factmill.plans.concurrency import run_in_parallel
from factmill.plans.skew import deduplicate_stream
from factmill.plans.workspace import new_folder_path
from factmill.sources import files
from factmill.sources.inputs import (
    read_articles,
    read_post_texts,
    read_table,
    stream_table,
)
from factmill.sources.outputs import overwrite_and_read

_LOG = logging.getLogger(__name__)

_PARSE_LAYERS = Layer.LEMMAS | Layer.ENTITIES | Layer.EDGES


def _read_articles_with_holdout(
    spark: SparkSession, data_dir: str, layers: Layer
) -> DataFrame:
    return read_articles(spark, data_dir, layers).withColumn(
        "held_out", F.col("article_id") % 5 == 0
    )


def _train_model(spark: SparkSession, data_dir: str, model_cls: type, layers: Layer):
    path = new_folder_path(spark, "model")
    model_cls.train(
        _read_articles_with_holdout(spark, data_dir, layers).filter("NOT held_out"),
        path,
    )
    return model_cls(spark, path)


def _read_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, posts = (
        read_table(spark, data_dir, name) for name in ("labelled_posts", "posts")
    )
    return labelled.join(posts, ["post_id", "text"], "left_semi")


def learned_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each frequent name, find five names used in similar contexts, as candidates for dictionary expansion."""
    return find_similar_names(read_articles(spark, data_dir, Layer.ENTITIES))


def learned_relation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster graph patterns that express the same relation, as candidates for new extraction rules."""
    return cluster_relations(
        read_articles(spark, data_dir, Layer.LEMMAS | Layer.ENTITIES | Layer.EDGES)
    )
