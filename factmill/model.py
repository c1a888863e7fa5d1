"""Label constants and the annotation schema shared by all jobs."""

from enum import Flag, auto

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Supported entity types. The first three are name types, listed in tie-breaking order.
ENTITY_TYPES = (
    "PERSON",
    "LOCATION",
    "ORGANIZATION",
    "MONEY",
    "PERCENT",
    "DATE",
    "TIME",
)
NAME_TYPES = ENTITY_TYPES[:3]
NO_ENTITY = "O"
# Part-of-speech tag for non-word tokens such as URLs and emoji.
SYMBOL = "SYM"

# Dependency relations from a verb to its logical subject (agent) and object (patient).
SUBJECT_RELATIONS = ("nsubj", "agent", "xsubj")
OBJECT_RELATIONS = ("dobj", "iobj", "nsubjpass")
ARGUMENT_RELATIONS = SUBJECT_RELATIONS + OBJECT_RELATIONS

TOKEN_SCHEMA = StructType(
    [
        StructField("i", IntegerType()),
        StructField("word", StringType()),
        StructField("lemma", StringType()),
        StructField("pos", StringType()),
        StructField("ner", StringType()),
        StructField("begin_char", IntegerType()),
        StructField("end_char", IntegerType()),
    ]
)
EDGE_SCHEMA = StructType(
    [
        StructField("gov", IntegerType()),
        StructField("reln", StringType()),
        StructField("dep", IntegerType()),
    ]
)


class Layer(Flag):
    """Annotation layers. Jobs declare the layers they read, so that the others are neither computed nor scanned."""

    WORDS = 0
    OFFSETS = auto()
    LEMMAS = auto()
    ENTITIES = auto()
    EDGES = auto()
    ALL = OFFSETS | LEMMAS | ENTITIES | EDGES


_LAYER_OF_FIELD = {
    "i": Layer.WORDS,
    "word": Layer.WORDS,
    "lemma": Layer.LEMMAS,
    "pos": Layer.LEMMAS,
    "ner": Layer.ENTITIES,
    "begin_char": Layer.OFFSETS,
    "end_char": Layer.OFFSETS,
}


def layer_of(token_field: str) -> Layer:
    """Return the layer that populates a token field."""
    return _LAYER_OF_FIELD[token_field]


def sentences_type(layers: Layer = Layer.ALL) -> ArrayType:
    """Return the data type of an annotation column, pruned to ``layers``.

    A sentence's ``idx`` and a token's ``i`` are 0-based array indices. An edge points from token ``gov`` to token
    ``dep`` in the same sentence. Offsets are measured in code points, and end offsets are exclusive.
    """
    token_schema = StructType(
        [field for field in TOKEN_SCHEMA if layer_of(field.name) in layers]
    )
    fields = [
        StructField("idx", IntegerType()),
        StructField("tokens", ArrayType(token_schema)),
    ]
    if Layer.EDGES in layers:
        fields.append(StructField("edges", ArrayType(EDGE_SCHEMA)))
    return ArrayType(StructType(fields))
