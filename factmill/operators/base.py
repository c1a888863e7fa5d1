"""Shared extractor logic: argument validation, on-demand annotation and exploding matches into rows."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from factmill.annotation.annotator import Annotator
from factmill.annotation.imported import require_annotations, require_columns
from factmill.errors import BadPattern, InvalidCall, UnknownType
from factmill.functions.arrays import each
from factmill.functions.quoting import Sql, regexes_to_validate, identifier, struct
from factmill.model import ENTITY_TYPES, Layer
from factmill.operators.patterns import TokenTest
from factmill.session import allow_deep_expressions

Annotations = str | Annotator
"""An annotation source: the name of an existing annotation column, or an annotator that computes one."""


def normalize_strings(value: str | Sequence[str], arg_name: str) -> tuple[str, ...]:
    """Validate a string or list of strings and return its distinct values in order."""
    values = value if isinstance(value, list | tuple) else [value]
    if not values or not all(isinstance(item, str) for item in values):
        raise InvalidCall(f"The {arg_name} must be a constant string, not {value!r}.")
    return tuple(dict.fromkeys(values))


def normalize_entity_types(value: str | Sequence[str]) -> tuple[str, ...]:
    """Validate entity types case-insensitively and return the distinct types in upper case."""
    entity_types = normalize_strings(value, "entity type")
    for entity_type in entity_types:
        if entity_type.upper() not in ENTITY_TYPES:
            raise UnknownType(
                f"The entity type must be one of {', '.join(ENTITY_TYPES)}, not {entity_type!r}."
            )
    return tuple(dict.fromkeys(entity_type.upper() for entity_type in entity_types))


def lemmas(value: str | Sequence[str]) -> tuple[str, ...]:
    """Validate that each verb lemma is a single word and return the distinct lemmas."""
    verbs = normalize_strings(value, "verb")
    for verb in verbs:
        if not re.fullmatch(r"\w+", verb):
            raise BadPattern(
                f"The verb must consist of letters, digits and underscores, not {verb!r}."
            )
    return verbs


def validate_regexes(spark: SparkSession, regexes: Iterable[str]) -> None:
    """Raise :class:`BadPattern` if a regex does not compile on the JVM, where it will be evaluated."""
    for regex in regexes_to_validate(regexes):
        try:
            spark._jvm.java.util.regex.Pattern.compile(regex)
        except IllegalArgumentException as error:
            raise BadPattern(
                f"The regular expression /{regex}/ does not parse."
            ) from error


def unique_column_names(requested: Iterable[str], existing: Iterable[str]) -> list[str]:
    """Return the requested column names, resolving collisions with the suffixes ``_2``, ``_3`` and so on."""
    used = {name.lower() for name in existing}
    names = []
    for base in requested:
        name, suffix = base, 1
        while name.lower() in used:
            suffix += 1
            name = f"{base}_{suffix}"
        used.add(name.lower())
        names.append(name)
    return names


class Extractor(ABC):
    """A validated extraction that can be applied to any batch or streaming DataFrame.

    The ``results`` columns are always appended. ``details`` selects optional columns from ``known_details``.
    """

    results: tuple[str, ...] = ("match",)
    known_details: tuple[str, ...] = ()

    def __init__(self, details: Sequence[str] = ()):
        if unknown := [name for name in details if name not in self.known_details]:
            raise InvalidCall(
                f"Unknown details {unknown}; this extractor offers {list(self.known_details)}."
            )
        self.details = tuple(details)

    @property
    def columns(self) -> tuple[str, ...]:
        """All appended columns, in order."""
        return self.results + self.details

    def check(
        self, df: DataFrame, text: str = "text", annotations: Annotations = "sentences"
    ) -> None:
        """Raise :class:`InvalidCall` if the extractor cannot run on ``df``. Does not read any rows."""
        if not isinstance(text, str):
            raise InvalidCall(
                f"The text must be given as the name of a column, not as {text!r}."
            )
        require_columns(df, StructType().add(text, StringType()))
        allow_deep_expressions(df.sparkSession)

    def __call__(
        self,
        df: DataFrame,
        text: str = "text",
        annotations: Annotations = "sentences",
        rename: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return one row per match, with all columns of ``df``; rows without a match are dropped.

        ``rename`` maps appended columns to new names. Input columns are never overwritten.
        """
        self.check(df, text, annotations)
        return self._extract(df, text, annotations).toDF(
            *self.output_names(df.columns, rename)
        )

    def output_names(
        self, input_columns: Sequence[str], rename: Mapping[str, str] | None = None
    ) -> list[str]:
        """Return the output column names for the given input columns."""
        return [
            *input_columns,
            *unique_column_names(
                ((rename or {}).get(name, name) for name in self.columns), input_columns
            ),
        ]

    @abstractmethod
    def _extract(self, df: DataFrame, text: str, annotations: Annotations) -> DataFrame:
        """Return the input columns followed by the values of ``columns``. The caller assigns the final names."""


class AnnotationExtractor(Extractor):
    """An extractor that computes matches with a per-row expression over annotations, without a shuffle or state."""

    layers: Layer = Layer.WORDS
    focus: tuple[str, ...] = ()
    """If non-empty, only sentences containing one of these lemmas can match."""
    required: tuple[TokenTest, ...] = ()
    """A text can match only if each of these predicates is satisfied by at least one token."""
    regexes: tuple[str, ...] = ()

    @abstractmethod
    def matches(self, text: Sql, sentences: Sql) -> Sql:
        """Build SQL for a row's matches: an array of structs with fields ``_0``, ``_1``, ... for the ``columns``."""

    def check(
        self, df: DataFrame, text: str = "text", annotations: Annotations = "sentences"
    ) -> None:
        super().check(df, text, annotations)
        if isinstance(annotations, Annotator):
            annotations.require(self.layers)
        else:
            require_annotations(df, annotations, self.layers)
        validate_regexes(df.sparkSession, self.regexes)

    def _extract(self, df: DataFrame, text: str, annotations: Annotations) -> DataFrame:
        annotated, sentences_col = df, annotations
        if isinstance(annotations, Annotator):
            sentences_col = "_sentences"
            annotated = annotations.annotate(
                df, text, sentences_col, self.layers, self.focus
            )
        found = F.inline(
            F.expr(self.matches(identifier(text), identifier(sentences_col)))
        )
        return annotated.select(*map(identifier, df.columns), found)

    def _rows(self, found: Sql, results: Sequence[Sql], **details: Sql) -> Sql:
        """Project raw matches to output structs; ``results`` and ``details`` are expressions over the match ``m``."""
        details = {"match_pos": "match_pos", **details}
        values = [*results, *(details[name] for name in self.details)]
        return each(
            found,
            f"(m, match_pos) -> {struct(**{f'_{k}': value for k, value in enumerate(values)})}",
        )
