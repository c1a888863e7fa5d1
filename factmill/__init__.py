"""Extract entities, relations and pattern matches from text tables and streams with Apache Spark."""

import sys

from pyspark import cloudpickle

from factmill.annotation.annotator import Annotator, RuleAnnotator
from factmill.annotation.search import SearchableStore
from factmill.annotation.store import AnnotationStore
from factmill.errors import InvalidCall
from factmill.model import ENTITY_TYPES, Layer
from factmill.operators.entities import EntityExtractor
from factmill.operators.graph_pattern import GraphPatternExtractor
from factmill.operators.graph_tables import match_flat_tables
from factmill.operators.relations import RelationPatternExtractor, VerbRelationExtractor
from factmill.operators.token_pattern import TokenPatternExtractor
from factmill.session import get_session
from factmill.sources.inputs import read_stream

__all__ = [
    "ENTITY_TYPES",
    "AnnotationStore",
    "Annotator",
    "EntityExtractor",
    "GraphPatternExtractor",
    "InvalidCall",
    "Layer",
    "RelationPatternExtractor",
    "RuleAnnotator",
    "SearchableStore",
    "TokenPatternExtractor",
    "VerbRelationExtractor",
    "get_session",
    "match_flat_tables",
    "read_stream",
]

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
